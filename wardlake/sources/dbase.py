"""Splitting one dBASE III table into columns, inside a task."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.sources.delimited import BLOCK_SIZE, Records
from wardlake.sources.files import CorruptFileError

# The file starts with one 32-byte block about the table, followed by one per field.
_DESCRIPTOR_BYTES = 32
_TABLE_HEADER_FORMAT = "<4xIHH"  # records, header size, record size
_FIELD_DESCRIPTOR_FORMAT = "<11s5xB"  # name, width
_SUPPORTED_VERSIONS = (0x03, 0x83)  # without and with a memo file
_END_OF_FIELDS = 0x0D
_DELETED_FLAG = ord("*")


def parse_dbase(content: bytes) -> tuple[list[str], Iterator[Records]]:
    """The field names, and the live records with their place in the file, as Latin-1 text."""
    if len(content) < _DESCRIPTOR_BYTES or content[0] not in _SUPPORTED_VERSIONS:
        raise CorruptFileError("not a dBASE III table")
    count, header_size, record_size = struct.unpack_from(_TABLE_HEADER_FORMAT, content)
    if len(content) < header_size + count * record_size:
        raise CorruptFileError(f"cut off before the last of its {count} records")
    names, widths = _parse_field_descriptors(content, header_size)
    # A record starts with one character that marks it as deleted or not.
    edges = list(accumulate(widths, initial=1))
    if edges[-1] > record_size:
        raise CorruptFileError("its fields are wider than its records")

    table = np.frombuffer(content, np.uint8, count * record_size, header_size).reshape(
        count, record_size
    )
    live = np.flatnonzero(table[:, 0] != _DELETED_FLAG)
    records = (
        Records(
            rows + 1,
            [
                _decode_and_trim(table[rows, left:right])
                for left, right in pairwise(edges)
            ],
        )
        for rows in np.array_split(live, table.size // BLOCK_SIZE + 1)
    )
    return names, records


def _decode_and_trim(cells: np.ndarray) -> pa.Array:
    """Rows of Latin-1 bytes as text. In UTF-8, each byte from 128 on becomes two."""
    offsets = np.cumsum(
        np.append(0, cells.shape[1] + (cells >= 128).sum(axis=1)), dtype=np.int32
    )
    encoded = cells.tobytes().decode("latin-1").encode()
    text = pa.StringArray.from_buffers(
        len(cells), pa.py_buffer(offsets), pa.py_buffer(encoded)
    )
    return pc.ascii_trim(text, " ")


def _parse_field_descriptors(
    content: bytes, header_size: int
) -> tuple[list[str], list[int]]:
    names, widths = [], []
    for offset in range(_DESCRIPTOR_BYTES, header_size, _DESCRIPTOR_BYTES):
        if content[offset] == _END_OF_FIELDS:
            return names, widths
        if offset + _DESCRIPTOR_BYTES <= header_size:
            name, width = struct.unpack_from(_FIELD_DESCRIPTOR_FORMAT, content, offset)
            names.append(name.partition(b"\0")[0].decode("latin-1"))
            widths.append(width)
    raise CorruptFileError("its list of fields has no end")
