"""Validate rows against the warehouse's constraints and record the rules each row violates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.cleaning import has_required_fields
from wardlake.operators.joins import lookup_join
from wardlake.schema import (
    CATEGORIES,
    DIAGNOSIS_KEY,
    FACILITY_KEY,
    FACILITY_REQUIRED,
    FACILITY_TEXT_LIMITS,
    Category,
)

MAX_AGE = 120
MAX_DIAGNOSIS_LENGTH = 10

# Possible load outcomes for an input row.
DROPPED = "dropped"
SKIPPED = "skipped"
QUARANTINED = "quarantined"
LOADED = "loaded"


def add_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a ``violations`` array with the names of the rules that evaluate to false for the row.

    As with a SQL CHECK constraint, a rule that evaluates to null is not a violation.
    """
    names = F.array(
        *(F.when(~condition, name).otherwise("") for name, condition in rules.items())
    )
    return df.withColumn("violations", F.array_remove(names, ""))


def violates_any_rule(rules: Mapping[str, Column]) -> Column:
    """Return whether :func:`add_violations` would report a violation, without building the array. Never null."""
    return reduce(and_, rules.values()).eqNullSafe(False)


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no ``violations``, dropping that column."""
    return validated_df.filter(F.size("violations") == 0).drop("violations")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with one or more ``violations``."""
    return validated_df.filter(F.size("violations") > 0)


def validate_facilities(clean_df: DataFrame) -> DataFrame:
    """Add ``violations`` for the facility dimension's not-null and length constraints."""
    return add_violations(clean_df, _facility_rules())


@cache
def _facility_rules() -> Mapping[str, Column]:
    not_null_rules = {
        f"{name}_not_null": F.col(name).isNotNull() for name in FACILITY_REQUIRED
    }
    length_rules = {
        f"{name}_length": F.length(name) <= limit
        for name, limit in FACILITY_TEXT_LIMITS.items()
    }
    return not_null_rules | length_rules


def has_both_dates() -> Column:
    """Return whether a discharge has both date keys, which the fact table requires."""
    return (F.col("fecha_ingreso_id") > 0) & (F.col("fecha_egreso_id") > 0)


def fact_value_rules(categories: Sequence[Category] = CATEGORIES) -> dict[str, Column]:
    """Return the fact table constraints that can be evaluated without joining another table."""
    return {
        "chk_edad_valida": F.col("edad_anios").between(0, MAX_AGE),
        "chk_dias_estancia_valida": F.col("dias_estancia") >= 0,
        "chk_fechas_consistentes": F.col("fecha_egreso_id")
        >= F.col("fecha_ingreso_id"),
        "diagnostico_not_null": F.col(DIAGNOSIS_KEY).isNotNull(),
        "diagnostico_length": F.length(DIAGNOSIS_KEY) <= MAX_DIAGNOSIS_LENGTH,
        "clues_length": F.length(FACILITY_KEY) <= FACILITY_TEXT_LIMITS["clues_id"],
        **{
            f"fk_fact_egresos_{c.name}": F.col(c.key).isin(*c.members)
            for c in categories
        },
    }


def validate_discharges(
    conformed_df: DataFrame,
    facilities: DataFrame,
    categories: Sequence[Category] = CATEGORIES,
) -> DataFrame:
    """Add a load ``outcome`` to each conformed or cleaned row, with the reasons in ``violations``.

    A row is 'dropped' if it lacks required fields, 'skipped' if it has no admission date, 'quarantined'
    if it violates a constraint, and 'loaded' otherwise. ``facilities`` must be unique on ``clues_id``.
    New diagnoses and dates are not violations, because the load adds them to their dimensions.
    Input rows must have a ``row_id``.
    """
    facility_keys = facilities.select(
        F.col("clues_id").alias(FACILITY_KEY), F.lit(True).alias("_known")
    )
    rules = {
        **fact_value_rules(categories),
        "fk_fact_egresos_clues": F.col("_known").isNotNull(),
    }
    checked_df = add_violations(
        lookup_join(conformed_df, facility_keys, [FACILITY_KEY], "row_id"), rules
    )
    outcome = (
        F.when(~has_required_fields(), DROPPED)
        .when(~has_both_dates(), SKIPPED)
        .when(violates_any_rule(rules), QUARANTINED)
        .otherwise(LOADED)
    )
    reasons = (
        F.when(F.col("fecha_egreso").isNull(), F.lit(["fecha_egreso_not_null"]))
        .when(F.col("outcome") == DROPPED, F.lit(["clues_usable"]))
        .when(F.col("outcome") == SKIPPED, F.lit(["fecha_ingreso_not_null"]))
        .otherwise(F.col("violations"))
    )
    validated_df = checked_df.withColumn("outcome", outcome)
    return validated_df.select(
        *conformed_df.columns, "outcome", reasons.alias("violations")
    )


def filter_by_outcome(validated_df: DataFrame, outcome: str) -> DataFrame:
    """Filter the output of :func:`validate_discharges` to the given outcome."""
    return validated_df.filter(F.col("outcome") == outcome)
