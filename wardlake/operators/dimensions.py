"""Build and upsert the star schema's dimension rows for a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import key_date
from wardlake.operators.constraints import MAX_DIAGNOSIS_LENGTH
from wardlake.operators.joins import union_all
from wardlake.schema import (
    DATE_KEYS,
    DIAGNOSIS_KEY,
    FACILITY_COLUMNS,
    MUNICIPALITY_KEY,
    PLACEHOLDER_DIAGNOSIS,
    UNKNOWN,
    Category,
)
from wardlake.sources.tables import create_literal_table

# Facility columns that a newer catalog row updates. All others are insert-only.
UPDATABLE_COLUMNS = (
    "nombre_unidad",
    "estado_operacion",
    "camas_sensibles",
    "total_medicos",
    "total_enfermeras",
)
_INSERT_ONLY_COLUMNS = tuple(
    name for name in FACILITY_COLUMNS if name not in ("clues_id", *UPDATABLE_COLUMNS)
)


def build_category_dimension(spark: SparkSession, category: Category) -> DataFrame:
    """Build a dimension table from a category's static codes and labels."""
    schema = f"{category.key} int, {category.label_column} string"
    return create_literal_table(spark, category.members.items(), schema).coalesce(1)


def build_placeholder_municipalities(facilities: DataFrame) -> DataFrame:
    """Build a placeholder geography row for each municipality that has a facility."""
    return (
        facilities.select(*MUNICIPALITY_KEY)
        .distinct()
        .withColumns(
            {
                "nombre_entidad": F.lit(UNKNOWN),
                "nombre_municipio": F.lit(UNKNOWN),
                "region_ssa": F.lit(None).cast("string"),
            }
        )
    )


def build_placeholder_diagnoses(discharges: DataFrame) -> DataFrame:
    """Build a placeholder diagnosis row for each code within the dimension's key length limit."""
    return (
        discharges.filter(F.length(DIAGNOSIS_KEY) <= MAX_DIAGNOSIS_LENGTH)
        .select(F.col(DIAGNOSIS_KEY).alias("codigo_cie10"))
        .distinct()
        .withColumns(
            {
                "descripcion": F.lit(PLACEHOLDER_DIAGNOSIS),
                "grupo_cie10": F.lit(None).cast("string"),
                "capitulo_cie10": F.lit(None).cast("string"),
            }
        )
    )


def build_observed_dates(*tables: DataFrame) -> DataFrame:
    """Build a date dimension row for each distinct admission or discharge date in ``tables``."""
    keys = union_all(
        df.select(F.explode(F.array(*DATE_KEYS)).alias("fecha_id")) for df in tables
    )
    # Use explode to drop invalid date keys. A filter would be pushed down below the distinct and
    # parse the key of every row.
    valid_date = F.explode(F.array_compact(F.array(key_date(F.col("fecha_id")))))
    month = F.month("fecha")
    weekday = F.weekday("fecha") + 1
    return (
        keys.distinct()
        .withColumn("fecha", valid_date)
        .withColumns(
            {
                "anio": F.year("fecha"),
                "mes": month,
                "mes_nombre": F.concat(F.lit("Mes "), month),
                "dia": F.dayofmonth("fecha"),
                "dia_semana": weekday,
                "dia_semana_nombre": F.concat(F.lit("Dia "), weekday),
                "trimestre": F.quarter("fecha"),
                "es_fin_semana": weekday >= 6,
            }
        )
    )


def upsert_facilities(existing_df: DataFrame | None, catalog: DataFrame) -> DataFrame:
    """Upsert a full catalog into the dimension, using the row with the highest ``row_id`` per key.

    ``action`` indicates whether a facility was 'inserted', 'updated' or 'kept'.
    """
    merged_df = _merge_facilities(
        None if existing_df is None else existing_df.select(*FACILITY_COLUMNS),
        catalog,
        insert_order=F.bitwise_not("row_id"),
    )
    action = (
        F.when(F.col("refreshed_by").isNull(), "kept")
        .when(F.col("inserted_by").isNull(), "updated")
        .otherwise("inserted")
    )
    return merged_df.select(*FACILITY_COLUMNS, action.alias("action"))


def apply_facility_changes(
    existing_df: DataFrame | None, changes: DataFrame
) -> DataFrame:
    """Upsert catalog rows as if they were applied sequentially in ``row_id`` order.

    ``inserted_by`` and ``refreshed_by`` track the source rows of each facility's values. Pass the
    result back as ``existing_df`` to handle late-arriving changes correctly and make replays idempotent.
    """
    return _merge_facilities(existing_df, changes, insert_order=F.col("row_id"))


def _merge_facilities(
    existing_df: DataFrame | None, incoming_df: DataFrame, insert_order: Column
) -> DataFrame:
    # Merge both tables in one aggregation. Nulls sort first in a struct, so an existing row without
    # lineage keeps its insert-only columns and has its updatable columns overwritten.
    versions = incoming_df.select(
        *FACILITY_COLUMNS,
        insert_order.alias("inserted_by"),
        F.col("row_id").alias("refreshed_by"),
    )
    if existing_df is not None:
        versions = versions.unionByName(existing_df, allowMissingColumns=True)
    return (
        versions.groupBy("clues_id")
        .agg(
            F.min(F.struct("inserted_by", *_INSERT_ONLY_COLUMNS)).alias("first"),
            F.max(F.struct("refreshed_by", *UPDATABLE_COLUMNS)).alias("last"),
        )
        .select("clues_id", "first.*", "last.*")
        .select(*FACILITY_COLUMNS, "inserted_by", "refreshed_by")
    )
