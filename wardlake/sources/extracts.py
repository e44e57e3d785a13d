"""Read Latin-1 source extracts from delimited, dBASE and ZIP files into a common layout."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.sentinels import NULL_TOKENS, null_if_in
from wardlake.sources.archives import TEXT_EXTENSIONS, read_entries
from wardlake.sources.dbase import parse_dbase
from wardlake.sources.delimited import Records, parse_delimited
from wardlake.sources.files import (
    Block,
    FileReader,
    ScanResult,
    has_extension,
    read_files,
    split_corrupt_files,
)
from wardlake.sources.folders import materialize
from wardlake.sources.layouts import Layout, resolve_field_positions


def read_delimited(files: DataFrame, layout: Layout) -> DataFrame:
    """Read comma-separated .csv and pipe-separated .txt files, resolving columns from each file's header.

    Returns ``file_id``, ``record_no`` and the layout's columns as untrimmed strings. Missing fields,
    empty fields and null tokens become null.
    """

    def parse_file(name: str, content: bytes) -> Iterator[Block]:
        return _read_delimited_blocks(layout, name, io.BytesIO(content))

    return _read_with_layout(
        files.filter(has_extension("csv", "txt")), layout, parse_file
    ).drop("problem")


def read_with_headers(files: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`read_delimited` records and the file count per ``column_name`` from a single scan."""

    def parse_file(name: str, content: bytes) -> Iterator[Block]:
        header, batches = parse_delimited(io.BytesIO(content), _infer_separator(name))
        yield {"header": sorted(set(header))}
        yield from _project_columns(layout, header, batches)

    combined_df = _read_with_layout(
        files.filter(has_extension("csv", "txt")),
        layout,
        parse_file,
        "header array<string>",
    )
    combined_df = materialize(combined_df.drop("problem"), "extracts")
    by_column_name = combined_df.select(
        F.explode("header").alias("column_name")
    ).groupBy("column_name")
    return combined_df.filter(F.isnull("header")).drop("header"), by_column_name.agg(
        F.count("*").alias("n_files")
    )


def read_extracts(
    files: DataFrame, layout: Layout, entry_extensions: Sequence[str] = TEXT_EXTENSIONS
) -> ScanResult:
    """Like :func:`read_delimited`, but also read dBASE tables and ZIP entries matching ``entry_extensions``.

    ``member_no`` is an entry's 1-based index in its archive, or 0 for standalone files. ``record_no``
    restarts for each entry.
    """

    def parse_file(name: str, content: bytes) -> Iterator[Block]:
        if name.lower().endswith(".zip"):
            return read_entries(
                content, partial(_read_delimited_blocks, layout), entry_extensions
            )
        if name.lower().endswith(".dbf"):
            return _project_columns(layout, *parse_dbase(content))
        return _read_delimited_blocks(layout, name, io.BytesIO(content))

    supported_files = files.filter(has_extension("csv", "txt", "dbf", "zip"))
    return split_corrupt_files(
        _read_with_layout(supported_files, layout, parse_file, "member_no int").fillna(
            {"member_no": 0}
        )
    )


def _read_with_layout(
    files: DataFrame, layout: Layout, reader: FileReader, *extra_columns: str
) -> DataFrame:
    raw_df = read_files(
        files,
        reader,
        [*extra_columns, "record_no bigint", *(f"{name} string" for name in layout)],
    )
    return raw_df.withColumns(
        {name: null_if_in(F.col(name), NULL_TOKENS) for name in layout}
    )


def _read_delimited_blocks(
    layout: Layout, name: str, stream: BinaryIO
) -> Iterator[Block]:
    return _project_columns(layout, *parse_delimited(stream, _infer_separator(name)))


def _project_columns(
    layout: Layout, header: Sequence[str], batches: Iterable[Records]
) -> Iterator[Block]:
    positions = resolve_field_positions(header, layout)
    for record_numbers, fields in batches:
        yield {"record_no": record_numbers} | {
            name: fields[position] for name, position in positions.items()
        }


def _infer_separator(name: str) -> str:
    return "|" if name.lower().endswith(".txt") else ","
