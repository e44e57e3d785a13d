"""Read tables stored in a folder as ``<name>.parquet``, and create tables from literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.operators.joins import lookup_join
from wardlake.session import run_concurrently
from wardlake.sources.folders import materialize


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables, fetching their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, name) for name in names)
    )


def read_tables_by_name(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the result of :func:`read_tables` as a dict keyed by table name."""
    return dict(zip(names, read_tables(spark, folder, *names)))


def with_row_ids(
    source_df: DataFrame,
    file_column: str = "_metadata.file_path",
    split_column: str = "_metadata.file_block_start",
) -> DataFrame:
    """Add a sequential ``row_id`` to a file scan, ordered by file name and position, unless it has one.

    Also adds an ``origin`` struct with each row's source ``file`` and its ``record_no`` in that file. The rows
    are materialized so that IDs are stable across retries and even a single file is then read in parallel.
    ``file_column`` and ``split_column`` identify each row's source file and the start offset of its split.
    """
    if "row_id" in source_df.columns:
        return source_df
    position_columns = {
        "_file": F.col(file_column),
        "_split": F.col(split_column),
        "_serial": F.monotonically_increasing_id(),
    }
    materialized_df = materialize(source_df.withColumns(position_columns), "delivered")
    splits = materialized_df.groupBy("_file", "_split").agg(
        F.count("*").alias("n"), F.max("_serial").alias("last")
    )
    # These windows process only one row per file split, not the full dataset.
    windows = {
        "_to_id": Window.partitionBy(),
        "_to_record": Window.partitionBy("_file"),
    }
    offsets = (
        (F.sum("n").over(window.orderBy("_file", "_split")) - F.col("last")).alias(name)
        for name, window in windows.items()
    )
    joined_df = lookup_join(
        materialized_df,
        splits.select("_file", "_split", *offsets),
        ["_file", "_split"],
        "_serial",
    )
    monotonic_id = F.col("_serial")
    origin = F.struct(
        F.col("_file").alias("file"),
        (monotonic_id + F.col("_to_record")).alias("record_no"),
    )
    numbered_df = joined_df.select(
        (monotonic_id + F.col("_to_id")).alias("row_id"), "*"
    )
    return numbered_df.withColumn("origin", origin).drop(*position_columns, *windows)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the plan, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
