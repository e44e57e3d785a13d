"""DataFrames of files: one row per file, with ``file_id``, ``source``, ``file_name`` and ``content``.

Source files vary in header, encoding and packaging, which Spark's readers cannot handle in a single
scan. The files are therefore distributed to tasks as binary content, and each task parses its files
into Arrow record batches and streams them back.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.sources.folders import materialize
from wardlake.sources.store import Run

log = logging.getLogger(__name__)

CORRUPT_FILES_TABLE = "damaged_files"
_ROWS_PER_BATCH = 2_000

# A columnar block of rows. Each value is an array, or a scalar repeated for every row. Missing columns are null.
Block = Mapping[str, Any]
# Parses a file, given its name and content, into blocks of rows.
FileReader = Callable[[str, bytes], Iterable[Block]]


class CorruptFileError(Exception):
    """Raised by a file reader when a file cannot be fully parsed."""


class ScanResult(NamedTuple):
    """The rows of the readable files, and the ``file_id`` and ``problem`` of the corrupt ones."""

    rows: DataFrame
    damaged: DataFrame


def read_folder(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Load the files directly inside a folder, one row per file, with IDs hashed from their paths."""
    return (
        spark.read.format("binaryFile")
        .load(str(folder))
        .select(
            F.xxhash64("path").alias("file_id"),
            F.lit(source).alias("source"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.lit(None).cast("string").alias("url"),
            F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
            "content",
        )
    )


def filter_by_source(files: DataFrame, source: str) -> DataFrame:
    """Filter files or portal pages to a single source."""
    return files.filter(F.col("source") == source)


def has_extension(*extensions: str) -> Column:
    """Return a case-insensitive predicate matching file names with any of the given extensions."""
    return F.col("file_name").rlike(rf"(?i)\.({'|'.join(extensions)})\z")


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[Sequence[Any]]], schema: str
) -> DataFrame:
    """Call ``func`` with the values of each row and flatten the resulting rows into a DataFrame."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (values for batch in batches for values in zip(*batch.columns))
        output_rows = (
            row
            for values in input_rows
            for row in func(*(value.as_py() for value in values))
        )
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(flat_map_batches, spark_schema)


def read_files(
    files: DataFrame, reader: FileReader, columns: Sequence[str]
) -> DataFrame:
    """Parse each file with non-null content into ``file_id``, ``columns`` (in DDL) and ``problem``.

    The output for a corrupt file ends with a row in which only ``file_id`` and ``problem`` are set.
    """
    spark_schema = StructType.fromDDL(
        ", ".join(["file_id bigint", *columns, "problem string"])
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def parse_file(file_id: int, name: str, content: bytes) -> Iterator[pa.RecordBatch]:
        try:
            for block in reader(name, content):
                yield _to_record_batch({"file_id": file_id, **block}, arrow_schema)
        except CorruptFileError as error:
            yield _to_record_batch(
                {"file_id": file_id, "problem": f"{name}: {error}"}, arrow_schema
            )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_rows = (
            [value.as_py() for value in values]
            for batch in batches
            for values in zip(*batch.columns)
        )
        return _coalesce_batches(
            batch for file_row in file_rows for batch in parse_file(*file_row)
        )

    files_with_content = files.filter(F.col("content").isNotNull()).select(
        "file_id", "file_name", "content"
    )
    return files_with_content.mapInArrow(parse_partition, spark_schema)


def split_corrupt_files(parsed_df: DataFrame) -> ScanResult:
    """Split the output of :func:`read_files` into valid rows and corrupt files, parsing each file once."""
    materialized_df = materialize(parsed_df, "files")
    corrupt_df = materialize(
        materialized_df.filter(F.isnotnull("problem")).select("file_id", "problem"),
        "damaged",
    )
    return ScanResult(
        materialized_df.join(corrupt_df, "file_id", "left_anti").drop("problem"),
        corrupt_df,
    )


def report_corrupt_files(scan: ScanResult, run: Run) -> DataFrame:
    """Record a scan's corrupt files in the ``damaged_files`` table and return its valid rows."""
    if corrupt_count := run.replace(CORRUPT_FILES_TABLE, scan.damaged).count():
        log.warning(
            "Skipped %d damaged files; the table %s lists them",
            corrupt_count,
            CORRUPT_FILES_TABLE,
        )
    return scan.rows


def _to_record_batch(block: Block, schema: pa.Schema) -> pa.RecordBatch:
    arrays = {
        name: value
        for name, value in block.items()
        if isinstance(value, (pa.Array, np.ndarray))
    }
    n_rows = min(map(len, arrays.values()), default=1)
    for field in schema:
        if field.name not in arrays:
            arrays[field.name] = pa.repeat(
                pa.scalar(block.get(field.name), field.type), n_rows
            )
    return pa.record_batch([arrays[name] for name in schema.names], schema=schema)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to reduce the per-batch overhead of sending them to Spark."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)
