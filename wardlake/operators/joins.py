"""Joins and per-key row selection that handle heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.partitioning import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from wardlake.sources.folders import is_materialized, materialize

MAX_BROADCAST_ROWS = 2_000_000

_KEY_HASH = "_key_hash"
_WAYS = "_ways"
_SALT = "_salt"
_STREAM_WAYS = 16
# Keep salt buckets much smaller than a shuffle partition, since several may hash to the same task.
_SALT_BUCKETS_PER_TASK = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "left",
    *,
    costly: bool = False,
) -> DataFrame:
    """Left or inner equi-join ``df``, whose join keys may be heavily skewed, to ``lookup_df``.

    ``lookup_df`` is broadcast if it is within ``spark.sql.autoBroadcastJoinThreshold`` and
    ``MAX_BROADCAST_ROWS``. Otherwise both sides are shuffled and hot keys are salted using ``salt_by``,
    a column that varies within a key, such as a row ID. Detecting hot keys takes an extra pass over
    ``df``; set ``costly`` to materialize it first if it is expensive to recompute.
    """
    return LookupTable(lookup_df).join(df, on, salt_by, how, costly=costly)


class LookupTable:
    """A reusable lookup table whose broadcast eligibility is checked only once."""

    def __init__(self, table: DataFrame):
        threshold = get_broadcast_threshold(table.sparkSession)
        # Spark greatly overestimates the size of join results; materializing gives the actual size.
        # Check the row count too, because repeated values compress to almost nothing on disk.
        has_usable_estimate = (
            is_materialized(table) or estimate_size_bytes(table) <= threshold
        )
        self._table = table if has_usable_estimate else materialize(table, "lookup")
        self._is_small = (
            estimate_size_bytes(self._table) <= threshold
            and self._table.count() <= MAX_BROADCAST_ROWS
        )

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        salt_by: str,
        how: str = "left",
        *,
        costly: bool = False,
    ) -> DataFrame:
        """Join ``df`` to this table; see :func:`lookup_join`."""
        if how not in ("left", "inner"):
            raise ValueError(f"A lookup is a 'left' or 'inner' join, not {how!r}")
        if self._is_small:
            return df.join(F.broadcast(self._table), list(on), how)
        return _salted_join(
            materialize(df, "rows") if costly else df, self._table, on, salt_by, how
        )


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key; see :func:`top_n_per_key`."""
    return top_n_per_key(df, key, order, 1, "_rank").drop("_rank")


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in ``existing_df``, or all of them if it is None."""
    if existing_df is None:
        return incoming_df
    return incoming_df.join(existing_df.select(*key), list(key), "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_by: str, how: str
) -> DataFrame:
    # A stream's keys cannot be counted up front, so every key gets a small, fixed number of salts.
    hot_keys = None if df.isStreaming else _find_hot_keys(df, on)

    def add_salt_count(side: DataFrame) -> DataFrame:
        if hot_keys is None:
            return side.withColumn(_WAYS, F.lit(_STREAM_WAYS))
        hashed = side.withColumn(_KEY_HASH, _key_hash(on))
        return hashed.join(F.broadcast(hot_keys), _KEY_HASH, "left").fillna({_WAYS: 1})

    row_salt = F.pmod(F.hash(salt_by), F.col(_WAYS))
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col(_WAYS) - 1))
    left = add_salt_count(df).withColumn(_SALT, row_salt).drop(_KEY_HASH, _WAYS)
    right = (
        add_salt_count(lookup_df)
        .withColumn(_SALT, exploded_salts)
        .drop(_KEY_HASH, _WAYS)
    )
    return left.join(right, [*on, _SALT], how).drop(_SALT)


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hashes of keys too large for one salt bucket, and the number of buckets each needs.

    There are fewer hot keys than total buckets, which bounds the broadcast size.
    """
    total_buckets = get_shuffle_partitions(df.sparkSession) * _SALT_BUCKETS_PER_TASK
    counts = df.groupBy(_key_hash(on).alias(_KEY_HASH)).count()
    row_fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    salt_count = F.ceil(row_fraction * total_buckets).cast("int").alias(_WAYS)
    return materialize(
        counts.select(_KEY_HASH, salt_count).filter(F.col(_WAYS) > 1), "hot-keys"
    )


def _key_hash(on: Sequence[str]) -> Column:
    # Cast to string so that equal int and bigint join keys produce the same hash.
    return F.xxhash64(*(F.col(name).cast("string") for name in on))
