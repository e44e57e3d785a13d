"""Helpers for size estimation, Spark size settings and repartitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_BYTES_PER_MB = 1 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes``: how much of a file one task is meant to read."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *key: str, bytes_per_task: int) -> DataFrame:
    """Repartition by ``key`` before a step that multiplies the row count.

    Without an explicit partition count, Spark would coalesce partitions based on their small input size.
    """
    target_partitions = estimate_size_bytes(df) // bytes_per_task + 1
    return df.repartition(
        min(target_partitions, get_shuffle_partitions(df.sparkSession)), *key
    )


def repartition_if_small(
    df: DataFrame, key: str, min_bytes: int = _BYTES_PER_MB
) -> DataFrame:
    """Repartition a DataFrame with too few splits across all cores before expensive per-row work.

    Skips the shuffle if the input is already large enough to use all cores, or is under ``min_bytes``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if min_bytes <= estimate_size_bytes(df) < cores * 2 * _BYTES_PER_MB:
        return df.repartition(cores, key)
    return df
