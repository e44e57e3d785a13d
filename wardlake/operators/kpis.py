"""Length-of-stay KPIs computed from the fact table.

Facts are aggregated by facility before joining dimensions, to avoid skew from high-volume hospitals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.codes import official_chapter
from wardlake.functions.dates import month_key_from_date_key, year_from_date_key
from wardlake.functions.numbers import percentage, rounded_ratio
from wardlake.operators.facts import join_facility_totals
from wardlake.operators.joins import lookup_join
from wardlake.operators.quantiles import quantile, add_cumulative_counts
from wardlake.operators.totals import FactSource, aggregate_totals
from wardlake.schema import (
    DIAGNOSIS_KEY,
    FACILITY_KEY,
    MUNICIPALITY_KEY,
    RESOURCE_COLUMNS,
    UNKNOWN,
)

_DASHBOARD_LEVELS = ("region", "entidad_id", "institucion")


def overall_kpis(facts: FactSource) -> DataFrame:
    """Return one row of summary statistics for length of stay, age and complications."""
    by_stay_length = (
        aggregate_totals(facts, "dias_estancia", "edad_anios")
        .groupBy(F.lit("all").alias("scope"), F.col("dias_estancia").alias("value"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n", "days", "years_of_age", "complicated")
            ),
            F.min("edad_anios").alias("youngest"),
            F.max("edad_anios").alias("oldest"),
        )
    )
    n, n_complicated = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("n", "complicated")
    )
    sum_sq_deviations = F.sum(F.col("days").cast("double") * F.col("value")) - F.sum(
        "days"
    ) ** 2 / F.sum("n")
    variance = F.try_divide(F.abs(sum_sq_deviations), n - 1)
    return add_cumulative_counts(by_stay_length, "scope").agg(
        n.alias("total_egresos"),
        rounded_ratio(F.sum("days"), n, 2).alias("alos_dias"),
        quantile(0.5).alias("mediana_estancia"),
        F.min("value").alias("min_estancia"),
        F.max("value").alias("max_estancia"),
        F.round(F.sqrt(variance), 2).alias("stddev_estancia"),
        rounded_ratio(F.sum("years_of_age"), n, 1).alias("edad_promedio"),
        F.min("youngest").alias("edad_min"),
        F.max("oldest").alias("edad_max"),
        n_complicated.alias("n_complicados"),
        rounded_ratio(n_complicated * 100, n, 1).alias("pct_complicado"),
    )


def alos_by_institution(facts: FactSource, facilities: DataFrame) -> DataFrame:
    """Return discharge count, average stay, mean age and complication rate per institution, longest stay first."""
    n = F.sum("n")
    return (
        join_facility_totals(aggregate_totals(facts, FACILITY_KEY), facilities)
        .groupBy("institucion")
        .agg(
            n.alias("n_egresos"),
            rounded_ratio(F.sum("days"), n, 2).alias("alos"),
            rounded_ratio(F.sum("years_of_age"), n, 1).alias("edad_prom"),
            rounded_ratio(F.sum("complicated") * 100, n, 1).alias("pct_complicado"),
        )
        .orderBy(F.desc("alos"))
    )


def alos_by_diagnosis(facts: FactSource) -> DataFrame:
    """Return discharge count and average stay per principal diagnosis, longest stay first."""
    return (
        aggregate_totals(facts, DIAGNOSIS_KEY)
        .select(
            F.col(DIAGNOSIS_KEY).alias("dx"),
            F.col("n").alias("n_egresos"),
            rounded_ratio(F.col("days"), F.col("n"), 2).alias("alos"),
        )
        .orderBy(F.desc("alos"))
    )


def alos_by_chapter(facts: FactSource) -> DataFrame:
    """Return discharge count, distinct code count and average stay per ICD-10 chapter, longest stay first."""
    return (
        aggregate_totals(facts, DIAGNOSIS_KEY)
        .groupBy(official_chapter(F.col(DIAGNOSIS_KEY)).alias("capitulo"))
        .agg(
            F.sum("n").alias("n_egresos"),
            F.count("*").alias("n_diagnosticos"),
            rounded_ratio(F.sum("days"), F.sum("n"), 2).alias("alos"),
        )
        .orderBy(F.desc("alos"))
    )


def case_mix_adjusted_stay(facts: DataFrame) -> DataFrame:
    """Compare each facility's observed average stay with the expected stay for its case mix.

    ``expected_alos`` assigns each patient the overall mean stay for their diagnosis. A ``stay_index``
    above 1 means longer stays than elsewhere for the same diagnoses; it is null if the expected stay is 0.
    """
    case_mix = aggregate_totals(facts, FACILITY_KEY, DIAGNOSIS_KEY)
    baselines = aggregate_totals(facts, DIAGNOSIS_KEY).select(
        DIAGNOSIS_KEY, (F.col("days") / F.col("n")).alias("norm")
    )
    n = F.sum("n")
    days = F.sum("days")
    expected_days = F.sum(F.col("n") * F.col("norm"))
    return (
        lookup_join(case_mix, baselines, [DIAGNOSIS_KEY], FACILITY_KEY, costly=True)
        .groupBy(FACILITY_KEY)
        .agg(
            n.alias("n_egresos"),
            (days / n).alias("alos"),
            (expected_days / n).alias("expected_alos"),
            F.try_divide(days, expected_days).alias("stay_index"),
        )
    )


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Return row count, distinct ID count and total stay days per discharge month, to reconcile loads."""
    return facts.groupBy(
        month_key_from_date_key(F.col("fecha_egreso_id")).alias("month_id")
    ).agg(
        F.count("*").alias("n_egresos"),
        F.count_distinct("id_egreso").alias("n_ids"),
        F.sum("dias_estancia").alias("total_dias"),
    )


def dashboard_measures(
    facts: DataFrame, facilities: DataFrame, geography: DataFrame
) -> DataFrame:
    """Roll up yearly measures at the national (``nivel`` 0), region, state and institution levels.

    Columns outside a level's grouping set are filled with '*'.
    """
    yearly = aggregate_totals(
        facts.withColumn("anio", year_from_date_key(F.col("fecha_egreso_id"))),
        "anio",
        FACILITY_KEY,
    )
    regions = geography.select(*MUNICIPALITY_KEY, F.col("region_ssa").alias("region"))
    facility_dim = facilities.select("clues_id", "institucion", *MUNICIPALITY_KEY)
    facility_dim = lookup_join(facility_dim, regions, MUNICIPALITY_KEY, "clues_id")
    enriched = join_facility_totals(yearly, facility_dim, "left")
    grouping_sets = [
        ["anio", *_DASHBOARD_LEVELS[:depth]]
        for depth in range(len(_DASHBOARD_LEVELS) + 1)
    ]
    n = F.sum("n")
    return (
        enriched.fillna(UNKNOWN, _DASHBOARD_LEVELS)
        .groupingSets(grouping_sets, "anio", *_DASHBOARD_LEVELS)
        .agg(
            (len(_DASHBOARD_LEVELS) - F.bit_count(F.grouping_id())).alias("nivel"),
            n.alias("n_egresos"),
            # There is one row per year and facility, so the row count equals the distinct facility count.
            F.count("*").alias("n_clues"),
            (F.sum("days") / n).alias("alos"),
            percentage(F.sum("complicated"), n).alias("pct_complicado"),
        )
        .fillna("*", _DASHBOARD_LEVELS)
        .select(
            "anio",
            "nivel",
            *_DASHBOARD_LEVELS,
            "n_egresos",
            "n_clues",
            "alos",
            "pct_complicado",
        )
    )


def resource_stay_correlation(facts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between each resource count and average stay across facilities."""
    alos = F.col("days") / F.col("n")

    def build_correlation_stats(resource: str) -> Column:
        count = F.col(resource)
        paired_alos = F.when(count.isNotNull(), alos)
        has_variance = (F.min(count) < F.max(count)) & (
            F.min(paired_alos) < F.max(paired_alos)
        )
        stddev_product = F.stddev_pop(count) * F.stddev_pop(paired_alos)
        return F.struct(
            F.lit(resource).alias("resource"),
            F.count(count).alias("n_facilities"),
            F.when(
                has_variance, F.try_divide(F.covar_pop(count, alos), stddev_product)
            ).alias("correlation"),
        )

    return (
        join_facility_totals(aggregate_totals(facts, FACILITY_KEY), facilities)
        .agg(F.array(*map(build_correlation_stats, RESOURCE_COLUMNS)).alias("figures"))
        .select(F.inline("figures"))
    )


def approx_hour_percentiles(
    facts: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of length of stay in hours per facility, using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("horas_estancia", fractions, round(1 / rank_error))
    return (
        facts.filter(F.col("horas_estancia").isNotNull())
        .groupBy(FACILITY_KEY)
        .agg(
            F.lit(list(percentiles)).alias("percent"),
            F.count("*").alias("n"),
            estimates.alias("horas"),
        )
        .select(FACILITY_KEY, "n", F.inline(F.arrays_zip("percent", "horas")))
        .select(FACILITY_KEY, "percent", "n", "horas")
    )
