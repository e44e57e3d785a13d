"""Clean raw discharges and facility catalogs. Cleaning itself never triggers a shuffle."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.ages import (
    parse_age_amount,
    parse_age_unit,
    to_years,
    extract_unit_from_description,
)
from wardlake.functions.dates import date_key, parse_date
from wardlake.functions.numbers import to_integer
from wardlake.functions.sentinels import (
    NOT_SPECIFIED_BY_COLUMN,
    NOT_SPECIFIED_CODES,
    null_if_in,
)
from wardlake.functions.text import normalize_facility_key, fold, restore_code, strip
from wardlake.operators.joins import first_per_key, lookup_join
from wardlake.schema import (
    CATEGORIES,
    DIAGNOSIS_KEY,
    FACILITY_KEY,
    FACILITY_COLUMNS,
    FACILITY_TEXT_LIMITS,
    MUNICIPALITY_KEY,
    NOT_SPECIFIED,
    RAW_DISCHARGE_COLUMNS,
    RESOURCE_COLUMNS,
    STAY_KEY,
)

DATE_COLUMNS = ("fecha_ingreso", "fecha_egreso")
LONG_STAY_DAYS = 14
UNKNOWN_AGE_CODE = "999"

_REQUIRED_COLUMNS = ("clues", *DATE_COLUMNS, "dias_estancia")
_WAREHOUSE_COLUMN_MAPPING = {
    "clues": FACILITY_KEY,
    "diagnostico": DIAGNOSIS_KEY,
    "edad": "edad_anios",
    **{category.name: category.key for category in CATEGORIES},
}


def mask_sentinels(
    df: DataFrame,
    columns: Iterable[str],
    sentinels: Collection[str] = NOT_SPECIFIED_CODES,
) -> DataFrame:
    """Trim the given columns and replace 'not specified' sentinels with null. Missing columns are skipped."""
    existing_columns = [name for name in columns if name in df.columns]
    return df.withColumns(
        {name: null_if_in(strip(F.col(name)), sentinels) for name in existing_columns}
    )


def mask_sentinels_by_column(
    df: DataFrame, sentinels: Mapping[str, Collection[str]] = NOT_SPECIFIED_BY_COLUMN
) -> DataFrame:
    """Normalize each listed column and replace its column-specific 'not specified' sentinels with null."""
    existing_columns = [name for name in sentinels if name in df.columns]
    return df.withColumns(_normalize_text_columns(existing_columns)).withColumns(
        {name: null_if_in(F.col(name), sentinels[name]) for name in existing_columns}
    )


def parse_dates(raw_df: DataFrame, *, day_first: bool = True) -> DataFrame:
    """Parse the admission and discharge date strings and add their date dimension keys."""
    trimmed, dates, keys = _date_parsing_steps(day_first)
    return raw_df.withColumns(trimmed).withColumns(dates).withColumns(keys)


def conform_discharges(
    raw_df: DataFrame, *, unknown_measure: int | None = 0, day_first: bool = True
) -> DataFrame:
    """Cast and rename raw discharge columns to the warehouse schema without dropping rows.

    An unknown age or length of stay defaults to ``unknown_measure``, and an unknown category to 9.
    Only the facility key, both dates and the days of stay are required; other missing columns are
    treated as null. Extra columns pass through, and are normalized if they are strings.
    """
    if missing := [name for name in _REQUIRED_COLUMNS if name not in raw_df.columns]:
        raise ValueError(f"Discharges lack the columns {missing}")
    integer_columns = _discharge_integer_columns(unknown_measure)
    parsed_df = parse_dates(
        _add_missing_columns(raw_df, RAW_DISCHARGE_COLUMNS), day_first=day_first
    )
    text_columns = [
        name
        for name, dtype in parsed_df.dtypes
        if dtype == "string" and name not in integer_columns
    ]
    typed_df = parsed_df.withColumns(
        integer_columns | _normalize_text_columns(text_columns)
    ).withColumnsRenamed(_WAREHOUSE_COLUMN_MAPPING)
    return typed_df.withColumn("esta_complicado", is_complicated())


def is_complicated() -> Column:
    """Return whether a complication was reported or the stay exceeded ``LONG_STAY_DAYS``. Never null."""
    flagged = (F.col("complicacion") == "1") | (F.col("dias_estancia") > LONG_STAY_DAYS)
    return F.coalesce(flagged, F.lit(False))


def has_required_fields() -> Column:
    """Return whether a conformed row has a discharge date and a plausible facility key. Never null."""
    has_key = F.col(FACILITY_KEY).isNotNull() & F.col(FACILITY_KEY).rlike("[A-Z0-9]{5}")
    return F.col("fecha_egreso").isNotNull() & has_key


def clean_discharges(
    raw_df: DataFrame, *, unknown_measure: int | None = 0, day_first: bool = True
) -> DataFrame:
    """Run :func:`conform_discharges` and drop rows missing required fields. Keeps duplicates and implausible values."""
    conformed_df = conform_discharges(
        raw_df, unknown_measure=unknown_measure, day_first=day_first
    )
    return conformed_df.filter(has_required_fields())


def clean_facilities(raw_df: DataFrame) -> DataFrame:
    """Normalize keys and text, pad codes and cast resource counts to integers, keeping every row."""
    return _add_missing_columns(raw_df, FACILITY_COLUMNS).withColumns(
        _facility_columns()
    )


def dedup_discharges(clean_df: DataFrame, order_by: str = "row_id") -> DataFrame:
    """Deduplicate on the stay key, keeping the first row and recording the row count in ``n_copies``."""
    non_key_columns = [name for name in clean_df.columns if name not in STAY_KEY]
    first_values = [F.min_by(name, order_by).alias(name) for name in non_key_columns]
    stays = clean_df.groupBy(*STAY_KEY).agg(
        *first_values, F.count("*").alias("n_copies")
    )
    return stays.select(*clean_df.columns, "n_copies")


def flag_short_stays(clean_df: DataFrame) -> DataFrame:
    """Flag stays under one day and stays of unknown length separately, then impute 0 for the latter.

    Expects discharges cleaned with ``unknown_measure=None``.
    """
    days = F.col("dias_estancia")
    return clean_df.withColumns(
        {
            "estancia_corta": days.eqNullSafe(0),
            "estancia_imputada": days.isNull(),
            "dias_estancia": F.coalesce(days, F.lit(0)),
        }
    )


def normalize_ages(raw_df: DataFrame, default_unit: Column | None = None) -> DataFrame:
    """Parse the mixed-unit string column ``edad`` and convert it to years.

    Adds ``unidad_edad`` (years, months, weeks, days or hours), ``edad_decimal`` in fractional years
    and ``edad_anios`` in completed years; all are null for an unknown or negative age. Values without
    a unit are treated as years unless ``default_unit`` is given, e.g. from a column of the extract.
    """
    text = F.col("_age_text")
    unit = F.col("unidad_edad")
    years = F.col("edad_decimal")
    fallback_unit = F.lit("years") if default_unit is None else default_unit
    is_valid = (years >= 0) & (text != UNKNOWN_AGE_CODE)
    return (
        raw_df.withColumn("_age_text", fold(F.col("edad")))
        .withColumn("unidad_edad", parse_age_unit(text, fallback_unit))
        .withColumn("edad_decimal", to_years(parse_age_amount(text), unit))
        .withColumns(
            {
                "unidad_edad": F.when(is_valid, unit),
                "edad_decimal": F.when(is_valid, years),
            }
        )
        .withColumn("edad_anios", years.try_cast("int"))
        .drop("_age_text")
    )


def decode_ages(raw_df: DataFrame, unit_codes: DataFrame) -> DataFrame:
    """Apply :func:`normalize_ages` to extracts that store an age unit code in ``tipo_edad``.

    ``unit_codes`` is a lookup table per ``extract_id``, with ``code``, ``meaning``, ``file_id`` and ``record_no``.
    Among entries that name a unit, the first in the latest file is used. A unit in the age string overrides
    the code. A unitless age with an unmatched code is null, since it could be either days or years.
    """
    join_keys = ["extract_id", "_unit_code"]
    entries = unit_codes.withColumns(
        {"_unit_code": to_integer(F.col("code")), "meaning": fold(F.col("meaning"))}
    )
    valid_entries = entries.withColumn(
        "_unit", extract_unit_from_description(F.col("meaning"))
    ).dropna(subset=["_unit_code", "_unit"])
    units = first_per_key(
        valid_entries, join_keys, [F.desc("file_id"), "record_no"]
    ).select(*join_keys, "_unit")
    joined_df = lookup_join(
        raw_df.withColumn("_unit_code", to_integer(F.col("tipo_edad"))),
        units,
        join_keys,
        "row_id",
    )
    return normalize_ages(joined_df, F.col("_unit")).drop("_unit_code", "_unit")


# Building these expressions takes hundreds of JVM calls, one per operation. Expressions are
# immutable and session-independent, so they are cached.
@cache
def _date_parsing_steps(day_first: bool) -> tuple[dict[str, Column], ...]:
    return (
        {name: strip(F.col(name)) for name in DATE_COLUMNS},
        {
            name: parse_date(F.col(name), day_first=day_first, trim=False)
            for name in DATE_COLUMNS
        },
        {f"{name}_id": date_key(F.col(name)) for name in DATE_COLUMNS},
    )


@cache
def _discharge_integer_columns(unknown_measure: int | None) -> dict[str, Column]:
    defaults = dict.fromkeys(
        ["edad", "dias_estancia", "horas_estancia"], unknown_measure
    )
    defaults |= {category.name: NOT_SPECIFIED for category in CATEGORIES}
    integer_columns = {
        name: to_integer(F.col(name), default, folded=True)
        for name, default in defaults.items()
    }
    is_unknown_age = (F.octet_length("edad") > 2) & (
        fold(F.col("edad")) == UNKNOWN_AGE_CODE
    )
    return integer_columns | {
        "edad": F.when(is_unknown_age, unknown_measure).otherwise(
            integer_columns["edad"]
        )
    }


@cache
def _facility_columns() -> dict[str, Column]:
    codes = {
        name: restore_code(F.col(name), FACILITY_TEXT_LIMITS[name])
        for name in MUNICIPALITY_KEY
    }
    counts = {name: to_integer(F.col(name), 0) for name in RESOURCE_COLUMNS}
    overrides = {"clues_id": normalize_facility_key(F.col("clues_id"))} | codes | counts
    return overrides | _normalize_text_columns(
        name for name in FACILITY_COLUMNS if name not in overrides
    )


def _normalize_text_columns(columns: Iterable[str]) -> dict[str, Column]:
    return {name: fold(F.col(f"`{name}`")) for name in columns}


def _add_missing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    missing = [name for name in columns if name not in df.columns]
    return (
        df.withColumns({name: F.lit(None).cast("string") for name in missing})
        if missing
        else df
    )
