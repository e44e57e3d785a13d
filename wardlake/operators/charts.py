"""Aggregations for the warehouse's charts, small enough to pass to any plotting tool."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.facts import join_facility_totals, sex_label
from wardlake.operators.joins import union_all
from wardlake.operators.quantiles import quantile, add_cumulative_counts
from wardlake.operators.totals import FactSource, count_frequencies, aggregate_totals
from wardlake.schema import DIAGNOSIS_KEY, FACILITY_KEY, SEX

_WHISKER_IQR_MULTIPLIER = 1.5


def group_distributions(facts: FactSource, facilities: DataFrame) -> DataFrame:
    """Count discharges by sex, by diagnosis and by institution, excluding unknown dimension members."""

    def sum_by_dimension(dimension: str, counts: DataFrame, value: Column) -> DataFrame:
        labels = F.lit(dimension).alias("dimension"), value.alias("value")
        return counts.groupBy(*labels).agg(F.sum("n").alias("n_egresos"))

    by_sex = aggregate_totals(facts, SEX.key).filter(F.col(SEX.key).isin(*SEX.members))
    by_facility = join_facility_totals(
        aggregate_totals(facts, FACILITY_KEY), facilities
    )
    return union_all(
        [
            sum_by_dimension("sexo", by_sex, sex_label()),
            sum_by_dimension(
                "diagnostico",
                aggregate_totals(facts, DIAGNOSIS_KEY),
                F.col(DIAGNOSIS_KEY),
            ),
            sum_by_dimension("institucion", by_facility, F.col("institucion")),
        ]
    )


def histogram(df: FactSource, column: str, bins: int = 20) -> DataFrame:
    """Count an integer column in equal-width bins from its min to its max; the last bin is closed.

    Empty bins are included, and every row has the column's ``mean``. A constant column uses a
    range of width 1 centered on its value. An empty or all-null column returns no rows.
    """
    value, n = F.col("value").cast("long"), F.col("n")
    frequencies = count_frequencies(df, [column]).filter(value.isNotNull())
    low, high, mean = frequencies.agg(
        F.min(value), F.max(value), F.sum(value * 1.0 * n) / F.sum(n)
    ).first()
    # Scale by 2 so the bounds remain integers when a constant column's range is widened by 0.5 per side.
    if low == high:
        start, span = 2 * (low or 0) - 1, 2
    else:
        start, span = 2 * low, 2 * (high - low)
    bin_index = F.least(
        F.call_function("div", (value * 2 - start) * bins, F.lit(span)), F.lit(bins - 1)
    )
    bin_counts = frequencies.groupBy(bin_index.alias("id")).agg(F.sum(n).alias("count"))

    def bin_edge(position: Column) -> Column:
        return (position * span + start * bins) / (2 * bins)

    return (
        frequencies.sparkSession.range(0 if low is None else bins, numPartitions=1)
        .join(bin_counts, "id", "left")
        .select(
            (F.col("id") + 1).cast("int").alias("bin_no"),
            bin_edge(F.col("id")).alias("bin_low"),
            bin_edge(F.col("id") + 1).alias("bin_high"),
            F.coalesce("count", F.lit(0)).alias("n"),
            F.lit(mean).cast("double").alias("mean"),
        )
    )


def age_histogram(facts: FactSource) -> DataFrame:
    """Count discharges in 20 equal-width bins of patient age."""
    return histogram(facts, "edad_anios").withColumnsRenamed(
        {"n": "n_egresos", "mean": "mean_age"}
    )


def box_stats(
    df: DataFrame, column: str, by: str, weight: str | None = None
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count of a numeric column for each group.

    ``weight`` names an optional frequency column: the number of observations each row represents.
    """
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    counts = (
        df.dropna(subset=[by, column])
        .groupBy(by, F.col(column).alias("value"))
        .agg(F.sum(weight or F.lit(1)).alias("n"))
    )
    quartiles = (
        add_cumulative_counts(counts, by)
        .groupBy(by)
        .agg(
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
        )
    )
    fence_offset = (q3 - q1) * _WHISKER_IQR_MULTIPLIER
    is_inlier = value.between(q1 - fence_offset, q3 + fence_offset)
    return (
        counts.join(quartiles, by)
        .groupBy(by, "q1", "median", "q3")
        .agg(
            F.sum("n").alias("n"),
            F.least(F.min(F.when(is_inlier, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), q3).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
        .select(
            by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
        )
    )


def stay_box_stats(facts: FactSource) -> DataFrame:
    """Compute length-of-stay box plot statistics for each known sex."""
    labeled_df = aggregate_totals(facts, SEX.key, "dias_estancia").withColumn(
        SEX.label_column, sex_label()
    )
    return box_stats(labeled_df, "dias_estancia", SEX.label_column, weight="n")


def age_stay_points(facts: FactSource) -> DataFrame:
    """Count discharges by age, length of stay and complication flag for a weighted scatter plot."""
    is_complicated = F.coalesce("esta_complicado", F.lit(False)).alias(
        "esta_complicado"
    )
    axis_columns = ("edad_anios", "dias_estancia")
    points = aggregate_totals(facts, *axis_columns, "esta_complicado").groupBy(
        *axis_columns, is_complicated
    )
    return points.agg(F.sum("n").alias("n_egresos"))
