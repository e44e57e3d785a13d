"""Queries that clean and enrich the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.numbers import to_integer
from wardlake.functions.sentinels import NOT_SPECIFIED_BY_COLUMN
from wardlake.operators import cleaning, enrichment
from wardlake.operators.partitioning import repartition_if_small
from wardlake.plans.clean import run_cleaning
from wardlake.schema import (
    CATEGORIES,
    DATE_KEYS,
    DIAGNOSIS_KEY,
    FACILITY_KEY,
    FACILITY_COLUMNS,
    STAY_KEY,
)
from wardlake.sources.code_lists import read_code_list_entries
from wardlake.sources.store import create_scratch_store
from wardlake.sources.tables import read_table, read_tables


def raw_discharges(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw discharges, repartitioning small inputs so that cleaning uses all cores."""
    return repartition_if_small(read_table(spark, folder, "raw_discharges"), "row_id")


def parse_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse mixed-format admission and discharge dates and derive their date keys."""
    parsed = cleaning.parse_dates(raw_discharges(spark, folder))
    return parsed.select("row_id", *cleaning.DATE_COLUMNS, *DATE_KEYS)


def safe_cast_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Cast age, days and hours to integers, defaulting unparseable values to 0, -1 and null respectively."""
    defaults = {"edad": 0, "dias_estancia": -1, "horas_estancia": None}
    integer_columns = [
        to_integer(F.col(name), default).alias(name)
        for name, default in defaults.items()
    ]
    return read_table(spark, folder, "raw_discharges").select(
        "row_id", *integer_columns
    )


def mask_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Replace all 'not specified' sentinel values with null in the age, category and state columns."""
    columns = ["edad", *(category.name for category in CATEGORIES), "entidad_id"]
    masked = cleaning.mask_sentinels(
        read_table(spark, folder, "raw_discharges"), columns
    )
    return masked.select(
        "row_id", *(name for name in columns if name in masked.columns)
    )


def mask_sentinels_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize age, length of stay and category text, replacing column-specific sentinels with null."""
    masked = cleaning.mask_sentinels_by_column(
        read_table(spark, folder, "raw_discharges")
    )
    return masked.select("row_id", *NOT_SPECIFIED_BY_COLUMN)


def clean_discharges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned, typed rows that have a discharge date and a usable facility key."""
    return cleaning.clean_discharges(raw_discharges(spark, folder)).select(
        "row_id",
        FACILITY_KEY,
        *cleaning.DATE_COLUMNS,
        DIAGNOSIS_KEY,
        "edad_anios",
        *(category.key for category in CATEGORIES),
        "dias_estancia",
        "horas_estancia",
        "complicacion",
        "esta_complicado",
        *DATE_KEYS,
    )


def clean_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return all facility rows with canonical keys, zero-padded codes, normalized text and integer counts."""
    catalog = cleaning.clean_facilities(read_table(spark, folder, "raw_facilities"))
    return catalog.select("row_id", *FACILITY_COLUMNS)


def clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage raw discharges and facilities, and return cleaning metrics and discharge validation results."""
    catalog = read_table(spark, folder, "raw_facilities")
    return run_cleaning(
        raw_discharges(spark, folder), catalog, create_scratch_store(spark)
    )


def dedup_discharges(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate cleaned discharges by stay key, returning the first row and the row count for each key."""
    columns = ("row_id", *STAY_KEY, "fecha_egreso_id", "dias_estancia")
    return cleaning.dedup_discharges(clean_discharges(spark, folder).select(*columns))


def flag_short_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each zero-day stay lasted under a day or was imputed from a missing value."""
    raw = raw_discharges(spark, folder)
    flagged = cleaning.flag_short_stays(
        cleaning.clean_discharges(raw, unknown_measure=None)
    )
    return flagged.select(
        "row_id", "dias_estancia", "estancia_corta", "estancia_imputada"
    )


def normalize_age_units(spark: SparkSession, folder: str) -> DataFrame:
    """Convert ages to years, including those reported in months or days."""
    ages = cleaning.normalize_ages(raw_discharges(spark, folder))
    return ages.select("row_id", "edad", "unidad_edad", "edad_decimal", "edad_anios")


def decode_age_units(spark: SparkSession, folder: str) -> DataFrame:
    """Convert ages with a unit code to years, using each extract's own age unit code list."""
    raw, files = read_tables(spark, folder, "raw_unit_discharges", "code_list_files")
    unit_files = files.filter(F.upper("file_name") == "CATTIPOEDAD.CSV")
    unit_codes = read_code_list_entries(unit_files).join(
        unit_files.select("file_id", "extract_id"), "file_id"
    )
    ages = cleaning.decode_ages(raw, unit_codes)
    return ages.select(
        "row_id",
        "extract_id",
        "edad",
        "tipo_edad",
        "unidad_edad",
        "edad_decimal",
        "edad_anios",
    )


def enrich_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each facility row with numeric coordinates and its latest capacity census."""
    return enrichment.enrich_facilities(
        *read_tables(spark, folder, "raw_facilities", "raw_resources")
    )
