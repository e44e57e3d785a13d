"""Chunk large CSV files at record boundaries so that they can be parsed in parallel.

Spark reads a multiline CSV file in a single task because it cannot tell whether an input split starts inside a
quoted field. This module computes each split's final quote state for both cases, then chains the results in order.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.partitioning import get_max_partition_bytes
from wardlake.session import clone_session
from wardlake.sources.folders import SharedPath, create_scratch_folder
from wardlake.sources.tables import create_literal_table

# Chunking costs two extra passes, so it is only worthwhile for files that span more splits than this.
_MAX_UNCHUNKED_SPLITS = 2
_HEADER_BYTES = 1 << 18
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


class CsvChunks(NamedTuple):
    """The chunks of ``files``, stored in ``folder`` as CSV files with headers and partitioned by ``_piece``.

    ``origins`` maps each ``_piece`` to its source ``_file``, byte offset ``_split`` and source partition columns.
    """

    folder: str
    files: list[str]
    origins: DataFrame


class _FileLayout(NamedTuple):
    header: str
    line_end: str


class _ChunkBoundary(NamedTuple):
    """Assigns a split's lines from ``first_line`` onward to chunk ``piece``, and preceding lines to chunk ``earlier``."""

    file: str
    split: int
    first_line: int | None
    piece: int
    earlier: int | None
    last_line_of_file: int | None = None


_CHUNK_BOUNDARY_SCHEMA = "_file string, _split bigint, first_line bigint, _piece int, earlier int, last_line_of_file bigint"


def chunk_large_files(
    spark: SparkSession, path: str, separator: str, encoding: str
) -> CsvChunks | None:
    """Copy the large files under ``path`` to a scratch folder, with one chunk per input split.

    Files are skipped if they are compressed, end inside a quoted field, or use a multi-byte separator.
    Returns None if no files were chunked.
    """
    if len(separator.encode(encoding)) != 1 or not separator.isascii():
        return None
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("_file", F.col("_metadata.file_path"))
    )
    is_large = F.col("length") > _MAX_UNCHUNKED_SPLITS * get_max_partition_bytes(spark)
    large_files_df = files_df.filter(
        is_large & ~F.col("path").rlike(_COMPRESSED_FILE_PATTERN)
    )
    open_quote_regex = _open_quote_pattern(separator)
    files_by_layout = defaultdict(list)
    parallelism = spark.sparkContext.defaultParallelism
    for location, length, file in large_files_df.select(
        "path", "length", "_file"
    ).collect():
        # The header must fit within the file's first split.
        head_bytes = SharedPath(spark, location).read_start(
            min(_HEADER_BYTES, get_max_partition_bytes(spark), length // parallelism)
        )
        if layout := _detect_layout(head_bytes, open_quote_regex):
            files_by_layout[layout].append(file)
    if not files_by_layout:
        return None

    # Both passes must see the same splits, even if executors are added or removed between them.
    pinned_session = clone_session(
        spark, {"spark.sql.files.minPartitionNum": str(parallelism)}
    )
    folder, boundaries = create_scratch_folder(spark, "pieces"), []
    for layout, files in files_by_layout.items():
        lines_df = _read_lines(pinned_session, path, files, layout.line_end)
        if new_boundaries := _compute_chunk_boundaries(
            _describe_splits(lines_df, open_quote_regex), layout, len(boundaries)
        ):
            _write_chunks(lines_df, new_boundaries, layout, folder)
            boundaries += new_boundaries
    if not boundaries:
        return None
    boundaries_df = create_literal_table(
        spark, boundaries, _CHUNK_BOUNDARY_SCHEMA
    ).select("_piece", "_file", "_split")
    origins_df = boundaries_df.join(
        large_files_df.drop("path", "modificationTime", "length", "content"), "_file"
    )
    return CsvChunks(
        folder, sorted({boundary.file for boundary in boundaries}), origins_df
    )


def _open_quote_pattern(separator: str) -> str:
    """Build a regex matching a partial record that ends inside a quoted field.

    A quote only opens a quoted field when it is the field's first character.
    """
    escaped_sep = rf"\x{ord(separator):02x}"
    unclosed_field = '"[^"]*+(?:""[^"]*+)*+'
    # In files with non-LF line endings, Spark lets a bare LF terminate a quoted or empty field, but not an unquoted one.
    quoted = rf'{unclosed_field}"[^{escaped_sep}\n]*+[{escaped_sep}\n]'
    empty = rf"[{escaped_sep}\n]"
    unquoted = rf'[^"][^{escaped_sep}]*+{escaped_sep}'
    return rf'\A(?:{quoted}|{empty}|{unquoted})*+{unclosed_field}(?!")'


def _detect_layout(head_bytes: bytes, open_quote_regex: str) -> _FileLayout | None:
    """Detect a file's header and line ending, decoded as Latin-1 to keep one character per byte.

    As in Spark, the first line ending found applies to the whole file.
    """
    text = head_bytes.decode("latin-1")
    line_end = match[0] if (match := re.search(r"\r?\n|\r(?!\Z)", text)) else "\n"
    for header in accumulate(
        text.split(line_end)[:-1], lambda acc, line: acc + line_end + line
    ):
        stripped_header = header.lstrip("\r\n")
        if stripped_header and not re.match(open_quote_regex, stripped_header):
            return _FileLayout(header, line_end)
    return None


def _read_lines(
    spark: SparkSession, path: str, files: Sequence[str], line_end: str
) -> DataFrame:
    # The text format passes bytes through without decoding them.
    lines_df = spark.read.text(path, lineSep=line_end).filter(
        F.col("_metadata.file_path").isin(*files)
    )
    return lines_df.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )


def _describe_splits(lines_df: DataFrame, open_quote_regex: str) -> list[Row]:
    """Collect one small row per split, in file order, summarizing its quote state transitions.

    Some lines reset the state: they end in the same state whether or not they start inside quotes. ``settled`` is
    true if the last such line ends inside quotes. ``flips`` counts the subsequent lines that toggle the state.
    """
    line_id = F.col("line")
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    quote_flags = {
        "opens": F.col("value").rlike(open_quote_regex),
        "stays": F.concat(F.lit('"'), "value").rlike(open_quote_regex),
    }
    reset_line_id = F.when(opens_quote == stays_quoted, line_id)
    splits_df = (
        lines_df.withColumns(quote_flags)
        .groupBy("_file", "_split")
        .agg(
            F.min(line_id).alias("first_line"),
            F.max(line_id).alias("last_line"),
            F.min(F.when(~stays_quoted, line_id + 1)).alias("after_closing"),
            F.max_by(opens_quote, reset_line_id).alias("settled"),
            F.coalesce(F.max(reset_line_id), F.lit(-1)).alias("settled_at"),
            F.collect_list(F.when(opens_quote & ~stays_quoted, line_id)).alias("flips"),
        )
    )
    n_toggles = F.size(
        F.filter("flips", lambda toggle_line_id: toggle_line_id > F.col("settled_at"))
    )
    return sorted(splits_df.withColumn("flips", n_toggles).collect())


def _compute_chunk_boundaries(
    splits: Sequence[Row], layout: _FileLayout, first_chunk_id: int
) -> list[_ChunkBoundary]:
    boundaries = []
    for file, file_splits in groupby(splits, lambda split: split["_file"]):
        file_boundaries = []
        in_quotes = False
        previous_chunk_id = None
        for chunk_id, split in enumerate(file_splits, first_chunk_id + len(boundaries)):
            first_line = split.after_closing if in_quotes else split.first_line
            if not file_boundaries:
                first_line += layout.header.count(layout.line_end) + 1
            file_boundaries.append(
                _ChunkBoundary(
                    file, split["_split"], first_line, chunk_id, previous_chunk_id
                )
            )
            previous_chunk_id = previous_chunk_id if first_line is None else chunk_id
            in_quotes = (in_quotes if split.settled is None else split.settled) ^ (
                split.flips % 2 == 1
            )
        if not in_quotes:
            boundaries += [
                *file_boundaries[:-1],
                file_boundaries[-1]._replace(last_line_of_file=split.last_line),
            ]
    return boundaries


def _write_chunks(
    lines_df: DataFrame,
    boundaries: Sequence[_ChunkBoundary],
    layout: _FileLayout,
    folder: str,
) -> None:
    boundaries_df = create_literal_table(
        lines_df.sparkSession, boundaries, _CHUNK_BOUNDARY_SCHEMA
    )
    chunk_id = F.when(F.col("line") >= F.col("first_line"), F.col("_piece")).otherwise(
        F.col("earlier")
    )
    assigned_df = lines_df.join(
        F.broadcast(boundaries_df), ["_file", "_split"]
    ).withColumn("_piece", chunk_id)
    headers_df = boundaries_df.select(
        "_piece",
        F.lit(-1),
        F.lit(-1),
        F.lit(layout.header.encode("latin-1")).cast("string"),
    )
    # At EOF, Spark lets a bare LF terminate any field. To preserve parsing behavior, strip trailing LFs from the
    # source file and append an empty line to each chunk so that its last field is not at EOF.
    trimmed = F.regexp_replace(
        F.decode(F.col("value").cast("binary"), "ISO-8859-1"), r"\n+\z", ""
    )
    last_line_value = F.when(
        F.col("line") == F.col("last_line_of_file"),
        F.encode(trimmed, "ISO-8859-1").cast("string"),
    )
    trailers_df = boundaries_df.select(
        "_piece", F.lit(sys.maxsize), F.lit(0), F.lit("")
    )
    (
        assigned_df.filter(F.isnotnull("_piece"))
        .select(
            "_piece",
            "_split",
            "line",
            F.coalesce(last_line_value, "value").alias("value"),
        )
        .union(headers_df)
        .union(trailers_df)
        .repartitionById(len(boundaries), "_piece")
        .sortWithinPartitions("_piece", "_split", "line")
        .select("_piece", "value")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("_piece")
        .text(folder, compression="snappy", lineSep=layout.line_end)
    )
