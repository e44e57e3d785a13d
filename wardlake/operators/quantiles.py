"""Exact quantiles from value frequencies, without loading a whole distribution into one task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here values are
split into narrow range buckets, each bucket is sorted independently, and only bucket totals are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Each bucket spans about 0.4% of its values' magnitude, so about 750,000 buckets cover all doubles.
_BUCKETS_PER_LOG_UNIT = 256
_LOG_OF_SMALLEST_DOUBLE = -745


def add_cumulative_counts(
    counts: DataFrame, by: str, value_range: Column | None = None
) -> DataFrame:
    """Add per-group cumulative counts, in value order, to a frequency table (``by``, ``value``, ``n``).

    ``n_before`` is the sum of ``n`` over the preceding rows and ``n_total`` is the group total.
    ``by`` and ``value`` must not be null. For values other than finite numbers, pass
    ``value_range``, a coarse bucket key that is non-decreasing in ``value``.
    """
    bucketed = counts.withColumn(
        "_range", _log_bucket() if value_range is None else value_range
    )
    group_window = Window.partitionBy(by)
    bucket_offsets = (
        bucketed.groupBy(by, "_range")
        .agg(F.sum("n").alias("n"))
        .select(
            by,
            "_range",
            _preceding_count(group_window.orderBy("_range")).alias("n_before"),
            F.sum("n").over(group_window).alias("n_total"),
        )
    )
    offset_in_bucket = _preceding_count(
        Window.partitionBy(by, "_range").orderBy("value")
    )
    with_offsets = bucketed.join(bucket_offsets, [by, "_range"])
    return with_offsets.withColumn(
        "n_before", F.col("n_before") + offset_in_bucket
    ).drop("_range")


def quantile(fraction: float) -> Column:
    """Aggregate the output of :func:`add_cumulative_counts` into a group's linearly interpolated quantile."""
    position = (F.col("n_total") - 1) * fraction

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("n_before") <= index, F.col("value").cast("double")))

    weight = F.max(position - F.floor(position))
    return (
        value_at(F.floor(position)) * (1 - weight) + value_at(F.ceil(position)) * weight
    )


def _log_bucket() -> Column:
    value = F.col("value").cast("double")
    magnitude = F.floor(
        (F.log(F.abs(value)) - _LOG_OF_SMALLEST_DOUBLE) * _BUCKETS_PER_LOG_UNIT
    )
    return F.coalesce(
        F.when(value > 0, magnitude).when(value < 0, -magnitude), F.lit(0)
    )


def _preceding_count(ordered_window: WindowSpec) -> Column:
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum("n").over(cumulative_window) - F.col("n")
