"""Compare each facility's yearly capacity with its discharge volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.dates import year_from_date_key
from wardlake.operators.enrichment import clean_census
from wardlake.operators.totals import aggregate_totals
from wardlake.schema import FACILITY_KEY

_CAPACITY_COLUMNS = ("camas_censables", "medicos", "enfermeras")


def capacity_workload(resources: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute discharges per bed and per doctor, and patient days per nurse, by facility and year.

    Covers every facility and year in either input. Conflicting census values resolve to the maximum,
    and values are never carried over between years. A ratio is null unless its denominator is positive.
    Both sides are pre-aggregated, so the join has no hot key.
    """
    join_keys = ["clues_id", "anio"]
    max_capacities = (F.max(name).alias(name) for name in _CAPACITY_COLUMNS)
    census = (
        clean_census(resources)
        .groupBy(*join_keys)
        .agg(F.lit(True).alias("in_census"), *max_capacities)
    )
    keyed_facts = facts.withColumns(
        {
            "clues_id": F.col(FACILITY_KEY),
            "anio": year_from_date_key(F.col("fecha_egreso_id")),
        }
    )
    workload = aggregate_totals(keyed_facts, *join_keys).select(
        *join_keys, F.col("n").alias("n_egresos"), F.col("days").alias("total_dias")
    )

    def safe_divide(numerator: str, denominator: str) -> Column:
        return F.when(F.col(denominator) > 0, F.col(numerator) / F.col(denominator))

    return (
        census.join(workload, join_keys, "full")
        .fillna({"in_census": False, "n_egresos": 0, "total_dias": 0})
        .withColumns(
            {
                "alos": safe_divide("total_dias", "n_egresos"),
                "egresos_por_cama": safe_divide("n_egresos", "camas_censables"),
                "egresos_por_medico": safe_divide("n_egresos", "medicos"),
                "dias_por_enfermera": safe_divide("total_dias", "enfermeras"),
            }
        )
    )
