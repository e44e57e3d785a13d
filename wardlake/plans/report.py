"""Build the exploratory warehouse report, including a table inventory and an executive summary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import percentage
from wardlake.operators import charts, integrity, kpis, profiling
from wardlake.operators.totals import (
    PrecomputedTotals,
    count_frequencies,
    aggregate_totals,
)
from wardlake.plans.load_steps import DIAGNOSES, FACILITIES, FACT_TABLE
from wardlake.schema import DIAGNOSIS_KEY, FACILITY_KEY, MEASURES, SEX
from wardlake.sources.store import TableStore

# Every section except the inventory and duplicates is computed from totals pre-aggregated by these groupings.
_GROUPINGS = (
    (FACILITY_KEY, DIAGNOSIS_KEY),
    (SEX.key, "edad_anios", "dias_estancia", "esta_complicado"),
    ("fecha_ingreso_id", "horas_estancia"),
)


def write_report(warehouse: Mapping[str, DataFrame], report_folder: str) -> DataFrame:
    """Publish the report tables to a separate store and return the one-row summary."""
    facts = PrecomputedTotals(warehouse[FACT_TABLE], _GROUPINGS)
    facilities = warehouse[FACILITIES]
    diagnoses = warehouse[DIAGNOSES]
    sections = {
        "inventory": profiling.inventory(warehouse),
        "kpi_overall": kpis.overall_kpis(facts),
        "alos_by_institution": kpis.alos_by_institution(facts, facilities),
        "alos_by_diagnosis": kpis.alos_by_diagnosis(facts),
        "describe_numeric": profiling.describe_from_counts(
            count_frequencies(facts, MEASURES), MEASURES
        ),
        "group_distributions": charts.group_distributions(facts, facilities),
        "age_histogram": charts.age_histogram(facts),
        "age_stay_points": charts.age_stay_points(facts),
        "stay_box_stats": charts.stay_box_stats(facts),
        "null_profile": integrity.profile_nulls(facts),
        "orphan_counts": integrity.orphan_counts(facts, facilities, diagnoses),
        "duplicate_groups": integrity.find_duplicate_groups(warehouse[FACT_TABLE]),
    }
    with TableStore(facilities.sparkSession, report_folder).run() as run:
        return run.replace("summary", _build_summary(facts, run.replace_all(sections)))


def _build_summary(
    facts: PrecomputedTotals, sections: Mapping[str, DataFrame]
) -> DataFrame:
    null_counts = sections["null_profile"].filter(F.col("metric") != "total")
    n_discharges = F.sum("n")
    overall = aggregate_totals(facts, FACILITY_KEY).agg(
        F.coalesce(n_discharges, F.lit(0)).alias("total_egresos"),
        F.count(FACILITY_KEY).alias("n_clues"),
        (F.sum("days") / n_discharges).alias("alos_dias"),
        (F.sum("years_of_age") / n_discharges).alias("edad_promedio"),
        F.coalesce(percentage(F.sum("complicated"), n_discharges), F.lit(0.0)).alias(
            "pct_complicado"
        ),
    )
    return overall.select(
        "total_egresos",
        "n_clues",
        sections["alos_by_diagnosis"]
        .agg(F.count("dx"))
        .scalar()
        .alias("n_diagnosticos"),
        "alos_dias",
        "edad_promedio",
        "pct_complicado",
        null_counts.agg(F.sum("conteo")).scalar().alias("n_nulos"),
        sections["orphan_counts"].agg(F.sum("huerfanos")).scalar().alias("n_huerfanos"),
        sections["duplicate_groups"]
        .agg(F.count("*"))
        .scalar()
        .alias("n_grupos_duplicados"),
    ).withColumn("hay_duplicados", F.col("n_grupos_duplicados") > 0)
