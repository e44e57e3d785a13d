"""Readers for folders of small CSV code lists, where the header and encoding vary by file.

A malformed file cannot fail the read: Latin-1 decodes any bytes, and invalid quoting is parsed leniently.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.sentinels import NULL_TOKENS, null_if_in
from wardlake.sources.delimited import detect_encoding, parse_delimited
from wardlake.sources.files import Block, read_files

# Lists of up to 20 entries are previewed in full; longer lists are truncated to the first 10.
_SHORT_LIST, _PREVIEW = 20, 10


def read_code_list_cells(files: DataFrame) -> DataFrame:
    """Read all code lists in long format, with one row per file, record and column."""
    columns = [
        "record_no bigint",
        "column_no int",
        "column_name string",
        "value string",
        "encoding string",
    ]
    cells = read_files(_filter_csv_files(files), _parse_cells, columns).drop("problem")
    return cells.withColumn("value", null_if_in(F.col("value"), NULL_TOKENS))


def read_code_list_entries(files: DataFrame) -> DataFrame:
    """Read the first two fields of every record as ``code`` and ``meaning``, regardless of header names."""
    columns = ["file_name string", "record_no bigint", "code string", "meaning string"]
    entries = read_files(files, _parse_entries, columns).drop("problem")
    return entries.withColumns(
        {name: null_if_in(F.col(name), NULL_TOKENS) for name in ("code", "meaning")}
    )


def summarize_code_lists(files: DataFrame) -> DataFrame:
    """Return each code list's encoding, columns and row count, with a preview of its first column."""
    columns = [
        "file_name string",
        "encoding string",
        "header array<string>",
        "n_rows bigint",
        "codes array<string>",
    ]
    preview_size = F.when(F.col("n_rows") > _SHORT_LIST, _PREVIEW).otherwise(
        _SHORT_LIST
    )
    preview = F.transform(
        F.slice("codes", 1, preview_size), lambda code: null_if_in(code, NULL_TOKENS)
    )
    return read_files(_filter_csv_files(files), _summarize_file, columns).select(
        "file_id",
        "file_name",
        "encoding",
        F.size("header").alias("n_columns"),
        F.array_join("header", "|").alias("column_names"),
        "n_rows",
        F.array_join(preview, "|", null_replacement="").alias("preview"),
    )


def _filter_csv_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("file_name").endswith(".csv"))


def _parse_cells(_name: str, content: bytes) -> Iterator[Block]:
    encoding = detect_encoding(content)
    header, batches = parse_delimited(io.BytesIO(content), ",", encoding)
    for record_numbers, fields in batches:
        for column_no, (name, values) in enumerate(zip(header, fields), 1):
            column_metadata = {
                "column_no": column_no,
                "column_name": name,
                "encoding": encoding,
            }
            yield column_metadata | {"record_no": record_numbers, "value": values}


def _parse_entries(name: str, content: bytes) -> Iterator[Block]:
    _, batches = parse_delimited(io.BytesIO(content), ",", detect_encoding(content))
    for record_numbers, fields in batches:
        yield {"file_name": name, "record_no": record_numbers} | dict(
            zip(("code", "meaning"), fields)
        )


def _summarize_file(name: str, content: bytes) -> Iterator[Block]:
    encoding = detect_encoding(content)
    header, batches = parse_delimited(io.BytesIO(content), ",", encoding)
    n_rows, codes = 0, []
    for record_numbers, fields in batches:
        n_rows += len(record_numbers)
        codes += fields[0][: _SHORT_LIST - len(codes)].to_pylist()
    yield {
        "file_name": name,
        "encoding": encoding,
        "header": header,
        "n_rows": n_rows,
        "codes": codes,
    }
