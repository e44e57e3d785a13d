"""Ingest Latin-1 CSV files into raw string-typed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.joins import union_all
from wardlake.operators.partitioning import (
    get_shuffle_partitions,
    get_max_partition_bytes,
)
from wardlake.session import run_concurrently
from wardlake.sources.csv_folders import read_text_table
from wardlake.sources.store import TableStore

RAW_TABLES = ("raw_discharges", "raw_facilities")


def read_delivery(
    spark: SparkSession,
    input_folder: str,
    *,
    multiline: bool = True,
    spread: bool = False,
) -> dict[str, DataFrame]:
    """Read the CSV files in the ``raw_discharges`` and ``raw_facilities`` subfolders.

    With ``spread``, a table is repartitioned if one of its files exceeds the maximum partition size and
    it has fewer input files (or file chunks) than there are shuffle partitions.
    """

    def read_table(name: str) -> DataFrame:
        folder = f"{input_folder}/{name}"
        df = read_text_table(spark, folder, multiline=multiline, numbered=True)
        # Rows that needed generated ids were materialized, so they are already read back in parallel.
        if not spread or dict(df.dtypes).get("origin", "").startswith("struct"):
            return df
        needs_repartition = len(df.inputFiles()) < get_shuffle_partitions(
            spark
        ) and _has_large_file(spark, folder)
        return df.repartition("row_id") if needs_repartition else df

    return dict(
        zip(
            RAW_TABLES,
            run_concurrently(
                spark, *(partial(read_table, name) for name in RAW_TABLES)
            ),
        )
    )


def ingest(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Overwrite the raw tables with an unmodified delivery and return statistics for each string column."""
    delivery = read_delivery(spark, input_folder, multiline=multiline)
    return _describe_text_columns(
        TableStore(spark, output_folder).replace_all(delivery)
    )


def _has_large_file(spark: SparkSession, folder: str) -> bool:
    (max_file_bytes,) = (
        spark.read.format("binaryFile").load(folder).agg(F.max("length")).first()
    )
    return (max_file_bytes or 0) > get_max_partition_bytes(spark)


def _describe_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    def build_column_stats(table: str, column: str) -> Column:
        values = F.col(f"`{column}`")
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(values.isNull()).alias("n_null"),
            F.coalesce(F.sum(F.length(values)), F.lit(0)).alias("n_chars"),
            F.lit("latin-1").alias("encoding"),
        )

    def describe_table(table: str, df: DataFrame) -> DataFrame:
        column_stats = [
            build_column_stats(table, name)
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(describe_table(table, df) for table, df in tables.items())
