"""Build fact table rows and join facts to their dimensions."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.codes import decode
from wardlake.functions.dates import key_date
from wardlake.operators.joins import lookup_join
from wardlake.schema import DIAGNOSIS_KEY, FACILITY_KEY, FACT_COLUMNS, SEX


def build_facts(valid_discharges: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert valid discharges to fact rows with new IDs, retaining the extra columns in ``keep``.

    IDs use the UUID format. The first half is generated once per call and the second half encodes
    ``row_id``, so IDs are unique within a load and stable across task retries.
    """
    load_prefix = str(uuid.uuid4())[:18]
    row_id_hex = F.lower(F.lpad(F.hex("row_id"), 16, "0"))
    fact_id = F.concat_ws(
        "-", F.lit(load_prefix), row_id_hex.substr(1, 4), row_id_hex.substr(5, 12)
    )
    new_columns = {
        "id_egreso": fact_id,
        "costo_estimado": F.lit(None).cast("decimal(12,2)"),
    }
    return valid_discharges.withColumns(new_columns).select(*FACT_COLUMNS, *keep)


def extract_source_row_id(fact_id: Column) -> Column:
    """Extract the source ``row_id`` from a fact ID generated by :func:`build_facts`."""
    row_id_hex = F.concat(fact_id.substr(20, 4), fact_id.substr(25, 12))
    return F.conv(row_id_hex, 16, -10).cast("long")


def add_facility_columns(
    df: DataFrame,
    facilities: DataFrame,
    columns: Sequence[str],
    row_key: str = "id_egreso",
) -> DataFrame:
    """Add ``columns`` from the facility dimension, with nulls for unmatched rows."""
    dimension_df = facilities.select(F.col("clues_id").alias(FACILITY_KEY), *columns)
    return lookup_join(df, dimension_df, [FACILITY_KEY], row_key)


def add_diagnosis_columns(
    df: DataFrame,
    diagnoses: DataFrame,
    columns: Sequence[str],
    row_key: str = "id_egreso",
) -> DataFrame:
    """Add ``columns`` from the diagnosis dimension, with nulls for unmatched rows."""
    dimension_df = diagnoses.select(
        F.col("codigo_cie10").alias(DIAGNOSIS_KEY), *columns
    )
    return lookup_join(df, dimension_df, [DIAGNOSIS_KEY], row_key)


def join_facility_totals(
    totals: DataFrame, facilities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the facility dimension to totals already aggregated by facility.

    Pre-aggregation reduces even the busiest hospital to a few rows, so this join has no hot key.
    """
    return totals.join(
        facilities.withColumnRenamed("clues_id", FACILITY_KEY), FACILITY_KEY, how
    )


def sex_label() -> Column:
    """Return the description for ``sexo_id``, or null if the code is not in the dimension."""
    return decode(F.col(SEX.key), SEX.members)


def build_star_view(
    facts: DataFrame, facilities: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Denormalize facts with facility, sex, diagnosis and calendar dates, preserving every row."""
    with_facility = add_facility_columns(
        facts, facilities, ["nombre_unidad", "institucion"]
    )
    return add_diagnosis_columns(with_facility, diagnoses, ["descripcion"]).select(
        *FACT_COLUMNS,
        "nombre_unidad",
        "institucion",
        sex_label().alias("descripcion_sexo"),
        F.col("descripcion").alias("desc_diagnostico"),
        key_date(F.col("fecha_ingreso_id")).alias("fecha_ingreso_real"),
        key_date(F.col("fecha_egreso_id")).alias("fecha_egreso_real"),
    )
