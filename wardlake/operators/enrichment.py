"""Enrich facilities from the capacity census and diagnoses from the official catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import to_integer, to_number
from wardlake.functions.text import alphanumeric, normalize_facility_key
from wardlake.operators.joins import first_per_key, lookup_join
from wardlake.schema import PLACEHOLDER_DIAGNOSIS

CENSUS_COUNT_COLUMNS = (
    "camas_censables",
    "camas_no_censables",
    "consultorios_especialidad",
    "quirofanos",
    "medicos",
    "enfermeras",
)
DIAGNOSIS_TEXT_COLUMNS = ("descripcion", "grupo_cie10", "capitulo_cie10")


def clean_census(resources: DataFrame) -> DataFrame:
    """Cast census counts to integers and drop rows missing a facility key or year."""
    typed_df = resources.select(
        normalize_facility_key(F.col("clues")).alias("clues_id"),
        *(
            to_integer(F.col(name)).alias(name)
            for name in ("anio", *CENSUS_COUNT_COLUMNS)
        ),
    )
    return typed_df.filter((F.col("clues_id") != "") & F.col("anio").isNotNull())


def get_latest_census(resources: DataFrame) -> DataFrame:
    """Return each facility's counts for its latest census year, taking the maximum on conflicts."""
    # Structs compare by year first, and null counts sort lowest within a year.
    latest_counts = [
        F.max(F.struct("anio", name))[name].alias(name) for name in CENSUS_COUNT_COLUMNS
    ]
    return (
        clean_census(resources)
        .groupBy("clues_id")
        .agg(F.max("anio").alias("anio"), *latest_counts)
    )


def enrich_facilities(raw_facilities: DataFrame, resources: DataFrame) -> DataFrame:
    """Return each catalog row's facility key, numeric coordinates and latest census counts."""
    locations = raw_facilities.select(
        "row_id",
        normalize_facility_key(F.col("clues_id")).alias("clues_id"),
        *(to_number(F.col(name)).alias(name) for name in ("latitud", "longitud")),
    )
    enriched_df = lookup_join(
        locations, get_latest_census(resources), ["clues_id"], "row_id"
    )
    return enriched_df.select(*locations.columns, "anio", *CENSUS_COUNT_COLUMNS)


def enrich_diagnoses(diagnoses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Backfill placeholder diagnoses from the latest catalog edition that describes their code.

    Codes match with or without the dot. ``edition`` records which edition populated the row,
    in this run or an earlier one.
    """
    code = alphanumeric(F.col("codigo_cie10"))
    valid_entries = catalog.withColumn("code", code).filter(
        "code != '' AND descripcion IS NOT NULL"
    )
    latest_entries = first_per_key(
        valid_entries, ["code"], [F.desc("edition"), "row_id"]
    ).select("code", F.struct(*DIAGNOSIS_TEXT_COLUMNS, "edition").alias("official"))
    if "edition" not in diagnoses.columns:
        diagnoses = diagnoses.withColumn("edition", F.lit(None).cast("int"))
    joined_df = lookup_join(
        diagnoses.withColumn("code", code), latest_entries, ["code"], "codigo_cie10"
    )
    can_backfill = (F.col("descripcion") == PLACEHOLDER_DIAGNOSIS) & F.col(
        "official"
    ).isNotNull()
    return joined_df.select(
        "codigo_cie10",
        *(
            F.when(can_backfill, F.col(f"official.{name}"))
            .otherwise(F.col(name))
            .alias(name)
            for name in (*DIAGNOSIS_TEXT_COLUMNS, "edition")
        ),
    )
