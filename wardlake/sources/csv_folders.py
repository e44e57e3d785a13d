"""Read delimited files that share a known schema using Spark's built-in CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.sentinels import NULL_TOKENS, null_if_in
from wardlake.sources.csv_pieces import CsvChunks, chunk_large_files
from wardlake.sources.folders import SharedPath
from wardlake.sources.tables import with_row_ids

LATIN_1 = "ISO-8859-1"
ID_COLUMNS = ("row_id", "batch_id")

# The UTF-8 byte-order mark (BOM), decoded as UTF-8 and as Latin-1.
_BYTE_ORDER_MARKS = ("\N{BYTE ORDER MARK}", "\xef\xbb\xbf")


def read_text_table(
    spark: SparkSession,
    path: str,
    *,
    separator: str = ",",
    encoding: str = LATIN_1,
    multiline: bool = True,
    numbered: bool = False,
) -> DataFrame:
    """Read a CSV file or folder with headers as untrimmed strings, preserving leading zeros.

    Empty fields and null tokens become null, and ``row_id`` and ``batch_id`` are cast to long. A
    missing input or a header mismatch between files is an error. Large files are first chunked at
    record boundaries so that they can be parsed in parallel. If no value contains a line break, pass
    ``multiline=False`` to skip that step. With ``numbered``, a ``row_id`` is added if the input has
    none; see :func:`with_row_ids`.
    """
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"Input not found: {path}")
    options = {
        "sep": separator,
        "encoding": encoding,
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "multiLine": multiline,
    }
    raw_df = spark.read.csv(str(path), **options)
    columns = []
    for raw_name in raw_df.columns:
        name = _strip_bom(raw_name)
        value = F.col("`" + raw_name.replace("`", "``") + "`")
        typed_value = (
            value.cast("long") if name in ID_COLUMNS else null_if_in(value, NULL_TOKENS)
        )
        columns.append(typed_value.alias(name))
    with_metadata_df = raw_df.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_split": F.col("_metadata.file_block_start"),
        }
    )
    if multiline and (
        chunks := chunk_large_files(spark, str(path), separator, encoding)
    ):
        raw_df = with_metadata_df = _replace_with_chunk_rows(
            with_metadata_df, chunks, options
        )
    result_df = raw_df.select(*columns)
    if numbered and "row_id" not in result_df.columns:
        return with_row_ids(
            with_metadata_df.select(*columns, "_file", "_split"), "_file", "_split"
        )
    return result_df


def _replace_with_chunk_rows(
    df: DataFrame, chunks: CsvChunks, options: dict
) -> DataFrame:
    """Replace the rows of chunked files with the same rows read from their chunks."""
    schema = df.drop(*chunks.origins.columns).schema
    chunked_df = df.sparkSession.read.csv(chunks.folder, schema, **options).join(
        F.broadcast(chunks.origins), "_piece"
    )
    return df.filter(~F.col("_file").isin(chunks.files)).unionByName(
        chunked_df.drop("_piece")
    )


def _strip_bom(column_name: str) -> str:
    for bom in _BYTE_ORDER_MARKS:
        column_name = column_name.removeprefix(bom)
    return column_name
