"""Trimming, accent folding and code padding. Nulls are preserved unless documented otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.when(_may_need_normalization(text), _trim_whitespace(text)).otherwise(text)


def to_ascii(text: Column) -> Column:
    """Apply NFKD and drop non-ASCII characters: 'ñ' -> 'n', '½' -> '12', 'ß' -> ''."""
    return F.when(_has_non_ascii(text), _ascii_decomposition(text)).otherwise(text)


def fold(text: Column) -> Column:
    """Normalize free text for the warehouse: trim, remove accents and convert to uppercase."""
    return (
        F.when(text.rlike(r"\A[0-9A-Z]*+\z"), text)
        .when(
            _has_non_ascii(text), F.upper(_ascii_decomposition(_trim_whitespace(text)))
        )
        .otherwise(F.upper(_trim_whitespace(text)))
    )


def normalize_facility_key(text: Column) -> Column:
    """Trim and uppercase a facility key to match the catalog format, preserving accents."""
    return F.upper(strip(text))


def alphanumeric(text: Column) -> Column:
    """Lowercase and keep only a-z and 0-9, so 'K31.7' becomes 'k317'. Null becomes an empty string."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+", "")


def zero_pad(code: Column, width: int) -> Column:
    """Left-pad with zeros. Unlike ``lpad``, this never truncates a longer code."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(width)), F.lit("0"))


def restore_code(code: Column, width: int) -> Column:
    """Restore a zero-padded code that a spreadsheet converted to a number: '9' and '9.0' become '09'."""
    return zero_pad(F.regexp_replace(strip(code), r"\.0\z", ""), width)


def extract_digit_runs(text: Column) -> Column:
    """Extract the distinct digit sequences from a string, without leading zeros.

    Values remain strings to avoid overflow. Null input returns an empty array.
    """
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("0*([0-9]+)"), 1)
    return F.array_distinct(runs)


def sort_numerically(runs: Column) -> Column:
    """Sort the result of :func:`extract_digit_runs` by numeric value."""
    sort_keys = F.transform(
        runs, lambda run: F.struct(F.length(run).alias("size"), run.alias("run"))
    )
    return F.sort_array(sort_keys)["run"]


# Nearly all values are already trimmed ASCII. These two cheap checks let them skip normalization.
def _may_need_normalization(text: Column) -> Column:
    return _has_non_ascii(text) | (F.least(text, F.substring(text, -1, 1)) < "!")


def _has_non_ascii(text: Column) -> Column:
    return F.octet_length(text) > F.length(text)


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def _ascii_decomposition(text: Column) -> Column:
    # Spark has no function for Unicode normalization, but it ships ICU for its collations.
    # Spark allows java_method only in projections and filters: select the result as a column
    # before joining or aggregating on it.
    normalizer_class = F.lit("com.ibm.icu.text.Normalizer")
    compatibility = F.lit(True)
    decomposed = F.java_method(
        normalizer_class, F.lit("decompose"), text, compatibility
    )
    return F.regexp_replace(decomposed, r"[^\x00-\x7F]+", "")
