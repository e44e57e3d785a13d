"""Read source Parquet files, reporting missing or unreadable ones as failed checks instead of raising."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.checks import FAIL, OK
from wardlake.operators.validation_log import ValidationLog
from wardlake.sources.files import flat_map
from wardlake.sources.folders import SharedPath

EXISTS_CHECK = "existencia_archivo"
READ_CHECK = "lectura_parquet"


def check_parquet_files(files: DataFrame) -> DataFrame:
    """Return one check result per file, with row and column counts for the readable ones."""
    schema = (
        "file_id bigint, table_name string, check_name string, status string, detail string, "
        "n_rows bigint, n_columns int"
    )
    return flat_map(
        files.select("file_id", "file_name", "content"), _check_file, schema
    )


def read_parquet_or_log(
    spark: SparkSession, path: str, log: ValidationLog, table_name: str | None = None
) -> DataFrame | None:
    """Read a Parquet file or folder and validate it with a full scan. On failure, log a FAIL and return None."""
    table_name = table_name or str(path).rstrip("/").rpartition("/")[2]
    if not SharedPath(spark, path).exists():
        log.record(table_name, EXISTS_CHECK, FAIL, f"not found: {path}")
        return None
    try:
        df = spark.read.parquet(str(path))
        df.write.format("noop").mode("append").save()
    except (PySparkException, Py4JJavaError) as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        log.record(table_name, READ_CHECK, FAIL, cause.partition("\n")[0])
        return None
    return df


def _check_file(file_id: int, name: str, content: bytes | None) -> Iterator[tuple]:
    if content is None:
        yield file_id, name, EXISTS_CHECK, FAIL, "the file is missing", None, None
        return
    try:
        parquet_file = pq.ParquetFile(pa.BufferReader(content))
        n_rows = sum(
            batch.num_rows for batch in parquet_file.iter_batches(use_threads=False)
        )
    except (pa.ArrowException, OSError, ValueError) as error:
        yield file_id, name, READ_CHECK, FAIL, str(error), None, None
    else:
        yield file_id, name, READ_CHECK, OK, "read to the end", n_rows, len(
            parquet_file.schema_arrow
        )
