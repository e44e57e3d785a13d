"""ZIP archive readers. Entries are streamed, so a task never holds a whole decompressed entry in memory."""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlake.sources.delimited import skip_bom
from wardlake.sources.files import (
    Block,
    CorruptFileError,
    ScanResult,
    has_extension,
    read_files,
    split_corrupt_files,
)

CHUNK_BYTES = 1 << 20
TEXT_EXTENSIONS = (".csv", ".txt")

# Exceptions that zipfile raises for malformed archives, corrupt data, encryption and unsupported compression.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_archive_lines(files: DataFrame) -> ScanResult:
    """Read every .csv and .txt entry in the .zip files as Latin-1 lines, ignoring CSV quoting."""
    columns = ["member_no int", "member string", "line_no bigint", "line string"]
    zip_files = files.filter(has_extension("zip"))
    return split_corrupt_files(
        read_files(
            zip_files,
            lambda _, content: read_entries(content, _read_entry_lines),
            columns,
        )
    )


def open_archive(content: bytes) -> zipfile.ZipFile:
    """Open an archive and verify every entry's checksum up front so that later reads cannot fail."""
    with _translate_archive_errors():
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in archive.infolist():
            _verify_checksum(archive, entry)
    return archive


def read_entries(
    content: bytes,
    reader: Callable[[str, BinaryIO], Iterable[Block]],
    extensions: Sequence[str] = TEXT_EXTENSIONS,
) -> Iterator[Block]:
    """Apply ``reader`` to each entry matching ``extensions``, adding its 1-based index as ``member_no``.

    Every entry is decompressed and checksummed in a single pass, so corruption may be detected after
    rows have already been yielded.
    """
    with _translate_archive_errors(), zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member_no, entry in enumerate(archive.infolist(), 1):
            if not entry.orig_filename.lower().endswith(tuple(extensions)):
                _verify_checksum(archive, entry)
                continue
            with archive.open(entry) as stream:
                for block in reader(entry.orig_filename, stream):
                    yield {"member_no": member_no, **block}


@contextmanager
def _translate_archive_errors() -> Iterator[None]:
    try:
        yield
    except _ARCHIVE_ERRORS as error:
        raise CorruptFileError(f"not a readable ZIP archive ({error})") from error


def _verify_checksum(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> None:
    with archive.open(entry) as stream:
        while stream.read(CHUNK_BYTES):
            pass


def _read_entry_lines(path: str, stream: BinaryIO) -> Iterator[Block]:
    stream, n_read = skip_bom(stream), 0
    while chunk := stream.read(CHUNK_BYTES) + stream.readline():
        text = (
            (chunk.removesuffix(b"\n") + b"\n")
            .replace(b"\r\n", b"\n")[:-1]
            .decode("latin-1")
        )
        lines = pc.split_pattern(pa.array([text]), "\n").flatten()
        yield {
            "member": path,
            "line_no": n_read + 1 + np.arange(len(lines)),
            "line": lines,
        }
        n_read += len(lines)
