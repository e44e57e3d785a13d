"""Generic data profiling: frequencies, null counts, distinct counts and numeric summaries.

Most profiles are built on :func:`value_counts`, which scans the table once regardless of how many
columns are profiled.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import to_number
from wardlake.functions.sentinels import NULL_SENTINELS
from wardlake.operators.joins import top_n_per_key, union_all
from wardlake.operators.quantiles import quantile, add_cumulative_counts
from wardlake.sources.folders import materialize
from wardlake.sources.tables import create_literal_table

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency ``n`` of each ``value``, including null, per ``column_name``."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("n"))


def top_values(counts: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent non-null values per column with their ``rank``; lower values win ties."""
    non_null = counts.filter(F.col("value").isNotNull())
    return top_n_per_key(non_null, ["column_name"], [F.desc("n"), "value"], limit)


def profile_columns(
    df: DataFrame, columns: Sequence[str], sentinels: Collection[str] = NULL_SENTINELS
) -> DataFrame:
    """Profile each string column: null, sentinel and distinct counts, mode and numeric statistics."""
    return profile_from_counts(
        materialize(value_counts(df, columns), "counts"), columns, sentinels
    )


def profile_from_counts(
    counts: DataFrame,
    columns: Sequence[str],
    sentinels: Collection[str] = NULL_SENTINELS,
) -> DataFrame:
    """Compute :func:`profile_columns` from precomputed :func:`value_counts`."""
    names_df = create_literal_table(
        counts.sparkSession, [[name] for name in columns], "column_name string"
    )
    return (
        names_df.join(_summarize_text(counts, sentinels), "column_name", "left")
        .join(_summarize_numbers(counts), "column_name", "left")
        .fillna(
            0,
            ["n_null", "n_sentinel", "n_distinct", "top_count", "n_numbers", "n_zeros"],
        )
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of numeric columns."""
    return describe_from_counts(
        materialize(value_counts(df, columns), "counts"), columns
    )


def describe_from_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute :func:`describe` from precomputed :func:`value_counts`."""
    n = F.col("n")
    value = F.col("value").cast("double")
    non_null = counts.filter(value.isNotNull())
    means = non_null.groupBy("column_name").agg(
        (F.sum(n * value) / F.sum(n)).alias("mean")
    )
    summaries = (
        add_cumulative_counts(non_null, "column_name")
        .join(means, "column_name")
        .groupBy("column_name", "mean")
        .agg(
            F.sum(n).alias("n"),
            F.sqrt(
                F.try_divide(F.sum(n * (value - F.col("mean")) ** 2), F.sum(n) - 1)
            ).alias("std"),
            F.min("value").alias("min_value"),
            *(
                quantile(percentile / 100).alias(f"p{percentile}")
                for percentile in (25, 50, 75)
            ),
            F.max("value").alias("max_value"),
        )
    )
    names_df = create_literal_table(
        counts.sparkSession, [[name] for name in columns], "column_name string"
    )
    column_stats = names_df.join(summaries, "column_name", "left").fillna({"n": 0})
    return column_stats.select("column_name", "n", "mean", *summaries.columns[3:])


def sample_first_values(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    by: Sequence[str] = (),
    n: int = 5,
) -> DataFrame:
    """Return the first ``n`` non-null values per column and group, numbered in ``sample_no``."""
    unpivoted = df.unpivot([*by, *order], list(columns), "column_name", "value")
    non_null = unpivoted.filter(F.col("value").isNotNull())
    samples = top_n_per_key(non_null, [*by, "column_name"], order, n, "sample_no")
    return samples.select(*by, "column_name", "sample_no", *order, "value")


def approx_distinct_counts(
    df: DataFrame, period: Column, items: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct count of each item, per period and overall (period 'all').

    Single-column items ignore nulls; multi-column items treat null as a distinct value. Overall
    counts come from merging the per-period sketches, so the table is scanned once.
    """

    def build_sketch(columns: Sequence[str]) -> Column:
        # xxhash64 skips nulls, so include each column's null flag in the hash.
        value_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns))
        if len(columns) == 1:
            value_hash = F.when(F.isnotnull(columns[0]), value_hash)
        return F.hll_sketch_agg(value_hash, _SKETCH_BITS)

    return (
        df.groupBy(period.cast("string").alias("period"))
        .agg(
            F.count("*").alias("n_rows"),
            *(build_sketch(v).alias(k) for k, v in items.items()),
        )
        .unpivot(["period", "n_rows"], list(items), "item", "sketch")
        .withColumn("period", F.explode(F.array("period", F.lit("all"))))
        .groupBy("period", "item")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
        )
    )


def get_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the column count and row count of each table."""
    return union_all(
        df.agg(
            F.lit(name).alias("tabla"),
            F.lit(len(df.columns)).alias("columnas"),
            F.count("*").alias("filas"),
        )
        for name, df in tables.items()
    )


def inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return sorted :func:`get_table_sizes`, labeling facts and dimensions 'core' and the rest 'staging'."""
    layer = F.when(F.col("tabla").rlike("^(fact|dim)_"), "core").otherwise("staging")
    inventory = get_table_sizes(tables).select(layer.alias("esquema"), "*")
    return inventory.orderBy("esquema", "tabla")


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def _summarize_text(counts: DataFrame, sentinels: Collection[str]) -> DataFrame:
    value = F.col("value")
    mode = F.min(
        F.when(value.isNotNull(), F.struct((-F.col("n")).alias("rank"), "value", "n"))
    )
    return counts.groupBy("column_name").agg(
        _count_rows_where(value.isNull()).alias("n_null"),
        _count_rows_where(value.isin(*sentinels)).alias("n_sentinel"),
        F.count(value).alias("n_distinct"),
        mode["value"].alias("top_value"),
        mode["n"].alias("top_count"),
    )


def _summarize_numbers(counts: DataFrame) -> DataFrame:
    value = F.col("value")
    numeric_counts = counts.withColumn("value", to_number(value)).filter(
        value.isNotNull()
    )
    return (
        add_cumulative_counts(numeric_counts, "column_name")
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_numbers"),
            _count_rows_where(value == 0).alias("n_zeros"),
            # Weight by relative frequency, because summing very large values directly overflows.
            F.sum(value * (F.col("n") / F.col("n_total"))).alias("mean"),
            quantile(0.5).alias("median"),
            F.max(value).alias("max_value"),
        )
    )
