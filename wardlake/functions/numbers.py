"""Parse numbers from dirty text and round ratios without floating-point error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.text import to_ascii

_NUMBER_PATTERN = (
    r"\A\p{IsWhite_Space}*+"
    r"([+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
    r"\p{IsWhite_Space}*+\z"
)
_SMALL_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"


def to_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null.

    Stricter than a cast, which also accepts '3d', 'nan' and 'inf'.
    """
    number = _to_double(text)
    return F.when(text.rlike(_SMALL_INTEGER_PATTERN), text.cast("int")).when(
        F.abs(number) < math.inf, number
    )


def to_integer(
    text: Column, default: int | None = None, *, folded: bool = False
) -> Column:
    """Parse a number and truncate toward zero; return ``default`` on invalid input or 32-bit overflow.

    With ``folded``, the text is first normalized to ASCII, so full-width digits are accepted.
    """
    number = _to_double(to_ascii(text) if folded else text)
    integer = F.when(text.rlike(_SMALL_INTEGER_PATTERN), text.cast("int")).otherwise(
        number.try_cast("int")
    )
    return integer if default is None else F.coalesce(integer, F.lit(default))


def rounded_ratio(total: Column, count: Column, decimals: int) -> Column:
    """Divide an integer total by a count, rounding half away from zero; return null if the count is 0.

    Uses exact integer arithmetic, so 201 / 200 gives 1.01 although the nearest double is below 1.005.
    """
    scale = 10**decimals
    numerator = F.abs(total.cast("decimal(20,0)")) * (2 * scale) + count
    scaled_ratio = F.call_function("div", numerator, F.when(count > 0, count * 2))
    return F.signum(total).cast("long") * scaled_ratio / scale


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100, total)


def rounded_percentage(part: Column, total: Column) -> Column:
    """Return a percentage rounded half to even to one decimal place, or null if ``total`` is 0."""
    # Scale to tenths of a percent so that rounding ties are exactly representable as doubles.
    return F.rint(F.try_divide(part * 1000, total)) / 10


def _to_double(text: Column) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(_NUMBER_PATTERN), 1), 0).cast(
        "double"
    )
