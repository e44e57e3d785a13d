"""Parse mixed-format dates and convert to and from the warehouse's YYYYMMDD date keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.text import strip

# Regex for each date component. Years are limited to 1678-2261, so dates can be exported to tools
# with nanosecond timestamps. Uppercase M and D match exactly two digits.
_DATE_PART_PATTERNS = {
    "Y": "2[01][0-9]{2}|1[7-9][0-9]{2}|16[89][0-9]|167[89]|22[0-5][0-9]|226[01]",
    "M": "0[1-9]|1[0-2]",
    "m": "0?[1-9]|1[0-2]",
    "D": "[0-3][0-9]",
    "d": "[0-3]?[0-9]",
}
_TIME_PATTERN = "(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"


def parse_date(
    text: Column,
    *,
    day_first: bool = True,
    extra_formats: Sequence[str] = (),
    trim: bool = True,
) -> Column:
    """Parse Y-M-D, YYYYMMDD, D/M/Y or D-M-Y, ignoring a trailing time; return null if unparseable.

    ``day_first`` resolves ambiguous dates such as 05/01/2023; the other order is used only if the
    preferred one gives an invalid date. ``extra_formats`` are Spark datetime patterns, tried last.
    ``text`` is evaluated repeatedly, so on large tables trim it in a prior select and pass ``trim=False``.
    """
    text = strip(text) if trim else text
    dashed = F.replace(text, F.lit("/"), F.lit("-"))
    first = F.substring_index(dashed, "-", 1)
    second = F.substring_index(F.substring_index(dashed, "-", 2), "-", -1)
    year = F.substring_index(dashed, "-", -1).substr(1, 4)

    def extract_parts(
        year_pos: int, month_pos: int, day_pos: int
    ) -> tuple[Column, ...]:
        return (
            text.substr(year_pos, 4),
            text.substr(month_pos, 2),
            text.substr(day_pos, 2),
        )

    # Map each format to (year, month, day). Fixed-width formats come first, as they parse faster.
    dmy_parts = {
        "D/M/Y|D-M-Y": extract_parts(7, 4, 1),
        "d/m/Y|d-m-Y": (year, second, first),
    }
    mdy_parts = {"m/d/Y|m-d-Y": (year, first, second)}
    parts_by_format = {"YMD": extract_parts(1, 5, 7)} | (
        dmy_parts | mdy_parts if day_first else mdy_parts | dmy_parts
    )
    iso = F.when(_matches_date_format(text, "Y-m-d"), text)
    for fmt, parts in parts_by_format.items():
        iso = iso.when(_matches_date_format(text, fmt), F.concat_ws("-", *parts))
    return F.coalesce(
        iso.try_cast("date"),
        *(F.try_to_date(text, pattern) for pattern in extra_formats),
    )


def date_key(date: Column) -> Column:
    """Convert a date to an integer YYYYMMDD key, using 0 for a null date."""
    return F.coalesce(month_key(date) * 100 + F.dayofmonth(date), F.lit(0))


def month_key(date: Column) -> Column:
    """Convert a date to an integer YYYYMM key."""
    return F.year(date) * 100 + F.month(date)


def year_from_date_key(key: Column) -> Column:
    """Extract the year (YYYY) from a date key."""
    return (key / 10000).cast("int")


def month_key_from_date_key(key: Column) -> Column:
    """Extract the month key (YYYYMM) from a date key."""
    return (key / 100).cast("int")


def key_date(key: Column) -> Column:
    """Convert a YYYYMMDD key to a date; return null unless it is a valid eight-digit date."""
    year = year_from_date_key(key)
    month = month_key_from_date_key(key) % 100
    day = key % 100
    is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    last_day = (
        F.when(month == 2, 28 + is_leap.cast("int"))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    is_valid = (
        year.between(1000, 9999) & month.between(1, 12) & day.between(1, last_day)
    )
    return F.when(is_valid, F.make_date(year, month, day))


def _matches_date_format(text: Column, fmt: str) -> Column:
    date_pattern = "".join(
        f"(?:{_DATE_PART_PATTERNS[c]})" if c in _DATE_PART_PATTERNS else c for c in fmt
    )
    return text.rlike(rf"\A(?:{date_pattern}){_TIME_PATTERN}\z")
