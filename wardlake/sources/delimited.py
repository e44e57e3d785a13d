"""Splitting one delimited file into columns, inside a task, with Arrow's CSV parser."""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple, TextIO

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv

BLOCK_SIZE = 1 << 21

_MAX_FIELD_SIZE = 2**31 - 1


class Records(NamedTuple):
    """Some records of a file: their ``numbers`` from 1, and a column of text per header field."""

    numbers: np.ndarray
    fields: list[pa.Array]


def skip_bom(stream: BinaryIO) -> io.BufferedReader:
    """The stream, positioned after a leading UTF-8 byte-order mark if it has one."""
    buffered = io.BufferedReader(stream)
    if buffered.peek(len(codecs.BOM_UTF8)).startswith(codecs.BOM_UTF8):
        buffered.read(len(codecs.BOM_UTF8))
    return buffered


def parse_delimited(
    stream: BinaryIO,
    separator: str,
    encoding: str = "latin-1",
    block_size: int = BLOCK_SIZE,
) -> tuple[list[str], Iterator[Records]]:
    """A file's header, and its other records block by block.

    Empty lines are skipped, short records are filled with nulls, and surplus fields are dropped.
    """
    csv.field_size_limit(_MAX_FIELD_SIZE)
    text = io.TextIOWrapper(skip_bom(stream), encoding, newline="")
    header = next(filter(None, csv.reader(text, delimiter=separator)), [])

    def records() -> Iterator[Records]:
        n_read = 0
        while block := _read_complete_records(text, block_size):
            fields = _parse_block(block, separator, len(header))
            yield Records(n_read + 1 + np.arange(len(fields[0])), fields)
            n_read += len(fields[0])

    return header, records()


def detect_encoding(content: bytes) -> str:
    """UTF-8 if the bytes allow it, cp1252 if they use its extra characters, else Latin-1.

    Latin-1 comes last because it accepts any bytes.
    """
    candidates = (
        ("utf-8", "cp1252") if re.search(rb"[\x80-\x9f]", content) else ("utf-8",)
    )
    for encoding in candidates:
        try:
            content.decode(encoding)
        except UnicodeDecodeError:
            continue
        return encoding
    return "latin-1"


def _read_complete_records(text: TextIO, size: int) -> str:
    """About ``size`` characters, up to a line end outside quotes."""
    parts = [text.read(size) + text.readline()]
    n_quotes = parts[0].count('"')
    while n_quotes % 2 and parts[-1]:
        parts.append(text.readline())
        n_quotes += parts[-1].count('"')
    return "".join(parts)


def _parse_block(block: str, separator: str, width: int) -> list[pa.Array]:
    """Only records with another number of fields than ``width`` are handed to Python."""
    ragged: dict[int, list[str | None]] = {}

    def set_aside(row: arrow_csv.InvalidRow) -> str:
        fields = next(
            csv.reader(io.StringIO(row.text, newline=""), delimiter=separator)
        )
        ragged[row.number - 1] = [*fields, *[None] * width][:width]
        return "skip"

    # The line end in front keeps Arrow from taking the first field's text for a byte-order mark.
    data = f"\n{block}".encode()
    names = list(map(str, range(width)))
    table = arrow_csv.read_csv(
        pa.BufferReader(data),
        arrow_csv.ReadOptions(
            column_names=names, use_threads=False, block_size=len(data) + 1
        ),
        arrow_csv.ParseOptions(
            delimiter=separator, newlines_in_values=True, invalid_row_handler=set_aside
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()), check_utf8=False
        ),
    )
    fields = [column.combine_chunks() for column in table.columns]
    if not ragged:
        return fields
    regular = np.delete(np.arange(len(table) + len(ragged)), list(ragged))
    order = pa.array(np.argsort(np.concatenate([regular, list(ragged)]), kind="stable"))
    others = (pa.array(values, pa.string()) for values in zip(*ragged.values()))
    return [pa.concat_arrays(both).take(order) for both in zip(fields, others)]
