"""Shared helpers for corpus operators: document keys, sampling and materializing intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.session import session_settings
from wardlake.sources.folders import materialize

# Narrow result tables are keyed by id and text hash, so they stay correct with null or duplicate ids.
DOCUMENT_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def join_results(
    docs: DataFrame, results: DataFrame, how: str, *extra_keys: str
) -> DataFrame:
    """Join documents to results on ``DOCUMENT_KEY`` and ``extra_keys``, using null-safe equality.

    Document columns are nested in the ``row`` struct to avoid name collisions with result columns.
    """
    key_names = ("doc_id", *extra_keys)
    join_key = F.struct(*key_names, F.xxhash64(text_or_empty()).alias("text_hash"))
    left = docs.select(
        join_key.alias("key"), F.struct(*columns_except(docs)).alias("row")
    )
    right = results.withColumn("key", F.struct(*key_names, "text_hash")).drop(
        *key_names, "text_hash"
    )
    return left.join(right, "key", how).drop("key")


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns not in ``excluded``, quoting their names to allow special characters."""
    remaining = (name for name in df.columns if name.lower() not in excluded)
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in remaining]


def row_hash(df: DataFrame) -> Column:
    """Hash all columns. Use as the final sort key to keep row order deterministic across task retries."""
    hash_inputs = (
        expr
        for column in columns_except(df)
        for expr in (column.isNull(), column.cast("string"))
    )
    return F.xxhash64(*hash_inputs)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def bounded_sample(df: DataFrame, n_rows: int, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` of a DataFrame's ``n_rows`` rows by a seeded hash of ``doc_id`` alone."""
    sample_key = uniform(F.col("doc_id"), seed)
    # Pre-filter to keep the input to the final sort small, regardless of the partition count.
    return (
        df.filter(sample_key * n_rows < 2 * limit + 50)
        .orderBy(sample_key, row_hash(df))
        .limit(limit)
    )


def uniform(key: Column, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by ``key`` and ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)
