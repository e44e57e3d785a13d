"""Length-of-stay model features: discharges enriched with facility and diagnosis attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.facts import add_diagnosis_columns, add_facility_columns
from wardlake.operators.joins import lookup_join, union_all
from wardlake.operators.quantiles import add_cumulative_counts
from wardlake.schema import DIAGNOSIS_KEY, FACILITY_KEY, UNKNOWN
from wardlake.sources.folders import materialize

_FACILITY_TEXT_COLUMNS = ["institucion", "tipologia"]
_FACILITY_COUNT_COLUMNS = ["camas_sensibles", "total_medicos"]


def add_dimension_attributes(
    discharges: DataFrame,
    facilities: DataFrame,
    diagnoses: DataFrame,
    row_key: str = "id_egreso",
) -> DataFrame:
    """Add the diagnosis ``grupo`` and facility attributes, filling nulls with 'Desconocido' or 0."""
    return _add_diagnosis_group(
        _add_facility_attributes(discharges, facilities, row_key), diagnoses, row_key
    )


def build_one_hot_features(
    facts: DataFrame, facilities: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Apply :func:`add_dimension_attributes` and add each fact's indices in a shared one-hot vector.

    The vector has ``n_positions`` zero-based indices: observed diagnosis groups first, then sexes,
    then institutions, each in ascending order. Categories are never collected to the driver, so
    their cardinality is not limited.
    """

    def select_distinct(key: str) -> DataFrame:
        return facts.select(key).distinct()

    sort_keys = _one_hot_sort_keys()
    observed_categories = [
        _add_diagnosis_group(
            select_distinct(DIAGNOSIS_KEY), diagnoses, DIAGNOSIS_KEY
        ).select(sort_keys["grupo_pos"]),
        select_distinct("sexo_id").select(sort_keys["sexo_pos"]),
        _add_facility_attributes(
            select_distinct(FACILITY_KEY), facilities, FACILITY_KEY
        ).select(sort_keys["institucion_pos"]),
    ]
    category_indices = _assign_indices(
        union_all(df.toDF("value") for df in observed_categories).distinct()
    )

    encoded = add_dimension_attributes(facts, facilities, diagnoses)
    for name, sort_key in sort_keys.items():
        keyed = encoded.withColumn("_entry", sort_key)
        encoded = lookup_join(
            keyed, category_indices.toDF("_entry", name), ["_entry"], "id_egreso"
        )
    return encoded.drop("_entry").withColumn(
        "n_positions", F.lit(category_indices.count())
    )


def _add_facility_attributes(
    df: DataFrame, facilities: DataFrame, row_key: str
) -> DataFrame:
    enriched = add_facility_columns(
        df, facilities, _FACILITY_TEXT_COLUMNS + _FACILITY_COUNT_COLUMNS, row_key
    )
    return enriched.fillna(UNKNOWN, _FACILITY_TEXT_COLUMNS).fillna(
        0, _FACILITY_COUNT_COLUMNS
    )


def _add_diagnosis_group(
    df: DataFrame, diagnoses: DataFrame, row_key: str
) -> DataFrame:
    groups = diagnoses.withColumnRenamed("grupo_cie10", "grupo")
    return add_diagnosis_columns(df, groups, ["grupo"], row_key).fillna(
        {"grupo": UNKNOWN}
    )


def _one_hot_sort_keys() -> dict[str, Column]:
    """Map each index column name to a string key that sorts its categories in one-hot index order."""
    unsigned_sex = F.lpad(F.col("sexo_id").cast("long") + 2**31, 10, "0")
    return {
        "grupo_pos": F.concat(F.lit("1"), "grupo"),
        "sexo_pos": F.concat(F.lit("2"), unsigned_sex),
        "institucion_pos": F.concat(F.lit("3"), "institucion"),
    }


def _assign_indices(categories: DataFrame) -> DataFrame:
    unit_counts = materialize(
        categories.withColumns({"code": F.lit(0), "n": F.lit(1)}), "values"
    )
    indexed = add_cumulative_counts(
        unit_counts, "code", value_range=F.substring("value", 1, 6)
    )
    return materialize(
        indexed.select("value", F.col("n_before").cast("int")), "positions"
    )
