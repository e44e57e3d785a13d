"""Data quality checks for discharges: rule violations, nulls, orphans, duplicates and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import key_date
from wardlake.functions.numbers import percentage
from wardlake.operators.facts import join_facility_totals
from wardlake.operators.joins import union_all
from wardlake.operators.totals import FactSource, count_by_condition, aggregate_totals
from wardlake.schema import (
    DIAGNOSIS_KEY,
    FACILITY_KEY,
    NOT_SPECIFIED,
    SEX,
    STAY_KEY,
    UNKNOWN,
)

LOW_COVERAGE_PERCENT = 40

_NULL_METRICS = {
    "clues_null": FACILITY_KEY,
    "dx_null": DIAGNOSIS_KEY,
    "sexo_null": "sexo_id",
    "edad_null": "edad_anios",
    "dias_null": "dias_estancia",
    "horas_null": "horas_estancia",
}


def discharge_violation_conditions() -> dict[str, Column]:
    """Return the violation predicates for cleaned discharges. Null dates do not count as inverted."""
    return {
        "clues_nulos": F.col(FACILITY_KEY).isNull(),
        "estancias_negativas": F.col("dias_estancia") < 0,
        "fechas_invertidas": F.col("fecha_ingreso") > F.col("fecha_egreso"),
    }


def check_discharge_rules(cleaned_df: DataFrame) -> DataFrame:
    """Return one row with the record count, mean stay, violations per rule and whether all rules passed."""
    violation_counts = {
        name: F.count_if(condition)
        for name, condition in discharge_violation_conditions().items()
    }
    return cleaned_df.agg(
        F.count("*").alias("valid_records"),
        F.avg("dias_estancia").alias("mean_length_of_stay"),
        *(count.alias(name) for name, count in violation_counts.items()),
        (F.greatest(*violation_counts.values()) == 0).alias("passed"),
    )


def profile_nulls(facts: FactSource) -> DataFrame:
    """Return the total fact count and the null count for each of the main columns."""
    null_checks = {
        name: (column, F.isnull(column)) for name, column in _NULL_METRICS.items()
    }
    return count_by_condition(
        facts, {"total": (SEX.key, F.lit(True))} | null_checks
    ).toDF("metric", "conteo")


def orphan_counts(
    facts: FactSource, facilities: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Count orphaned facts for each foreign key: facility, diagnosis, admission date and sex."""

    def count_unmatched(
        key: str, dimension_keys: DataFrame, dimension: str
    ) -> DataFrame:
        orphans = aggregate_totals(facts, key).join(
            dimension_keys.toDF(key), key, "left_anti"
        )
        return orphans.agg(
            F.lit(f"fact→{dimension}").alias("relacion"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("huerfanos"),
        )

    # No joins needed: a load adds every calendar date to the date dimension, and sex codes are static.
    is_known_sex = F.coalesce(F.col(SEX.key).isin(*SEX.members), F.lit(False))
    orphan_conditions = {
        "fact→dim_fecha": (
            "fecha_ingreso_id",
            key_date(F.col("fecha_ingreso_id")).isNull(),
        ),
        "fact→dim_sexo": (SEX.key, ~is_known_sex),
    }
    return union_all(
        [
            count_unmatched(FACILITY_KEY, facilities.select("clues_id"), "dim_clues"),
            count_unmatched(
                DIAGNOSIS_KEY, diagnoses.select("codigo_cie10"), "dim_cie10"
            ),
            count_by_condition(facts, orphan_conditions).toDF("relacion", "huerfanos"),
        ]
    )


def find_duplicate_groups(facts: DataFrame) -> DataFrame:
    """Return duplicated stay keys with their row counts, largest group first."""
    return (
        facts.groupBy(*STAY_KEY)
        .agg(F.count("*").alias("n_duplicados"))
        .filter(F.col("n_duplicados") > 1)
        .orderBy(F.desc("n_duplicados"))
    )


def coverage_by_state_year(cleaned_df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute the percentage of complete records per state and year.

    A complete record has an admission date, diagnosis, sex, age and length of stay. Expects
    discharges cleaned with ``unknown_measure=None``.
    """
    is_complete = (
        F.col("fecha_ingreso").isNotNull()
        & (F.col(DIAGNOSIS_KEY) != "")
        & (F.col(SEX.key) != NOT_SPECIFIED)
        & F.col("edad_anios").isNotNull()
        & F.col("dias_estancia").isNotNull()
    )
    by_facility = cleaned_df.groupBy(
        FACILITY_KEY, F.year("fecha_egreso").alias("anio")
    ).agg(F.count("*").alias("n_records"), F.count_if(is_complete).alias("n_complete"))
    pct_complete = percentage(F.sum("n_complete"), F.sum("n_records"))
    return (
        join_facility_totals(by_facility, facilities, "left")
        .groupBy(F.coalesce("entidad_id", F.lit(UNKNOWN)).alias("entidad_id"), "anio")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_complete").alias("n_complete"),
            pct_complete.alias("pct_complete"),
            (pct_complete < LOW_COVERAGE_PERCENT).alias("low_coverage"),
        )
    )
