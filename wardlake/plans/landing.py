"""Land published files: discover links, fetch missing files, extract archives and maintain a manifest.

Tasks write directly to the shared folder. A file gets its final name only after it is fully written
and extracted, so a task retry or restart never treats a partial file as complete.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import shutil
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import filter_new_rows
from wardlake.sources.archives import CHUNK_BYTES, open_archive
from wardlake.sources.files import CorruptFileError, flat_map, filter_by_source
from wardlake.sources.folders import SharedPath, materialize
from wardlake.sources.links import get_published_files
from wardlake.sources.manifest import read_manifests, write_manifests

# Takes rows with a ``url`` and returns the successfully fetched ones with a ``content`` column added.
Fetcher = Callable[[DataFrame], DataFrame]

_MANIFEST_ENTRY_SCHEMA = "file string, url string, n_bytes bigint, sha256 string, n_extracted int, path string"
_MAX_FILENAME_BYTES = 255


def make_mirror_fetcher(files: DataFrame) -> Fetcher:
    """Create a fetcher that looks up each URL in ``files``, using the content with the highest ``file_id``."""
    mirrored_files = files.filter(
        F.col("url").isNotNull() & F.col("content").isNotNull()
    )
    latest_ids = mirrored_files.groupBy("url").agg(F.max("file_id").alias("file_id"))

    def fetch(requests: DataFrame) -> DataFrame:
        matched = requests.join(latest_ids, "url")
        return (
            mirrored_files.select("file_id", "content")
            .join(matched, "file_id")
            .drop("file_id")
        )

    return fetch


def land_files(
    pages: DataFrame,
    fetch: Fetcher,
    root: str,
    source: str,
    year: int | None = None,
    *,
    discover_only: bool = False,
) -> DataFrame:
    """Land the files linked from ``pages`` for a source and year in ``<root>/<source>/<year>``.

    Returns each ``file`` with its ``url``, ``status`` ('landed' or 'unavailable'), ``sha256`` and
    the number of entries extracted to ``<file>.unpacked``. Files already in the folder's manifest are
    skipped. The manifest also records each file's relative ``path``, which is a hash if the filename is
    invalid. With ``discover_only``, nothing is fetched and only filenames and URLs are returned.
    """
    links = get_published_files(filter_by_source(pages, source), year).select(
        "file", "url"
    )
    if discover_only:
        return links
    spark = pages.sparkSession
    folder = SharedPath(
        spark, f"{root}/{source}" + ("" if year is None else f"/{year}")
    ).uri
    links = materialize(links, "links")

    existing_entries = read_manifests(spark, f"{folder}/_manifest")
    fetched = fetch(filter_new_rows(links, existing_entries, ["file"])).select(
        "file", "url", "content"
    )
    entries = flat_map(
        fetched, partial(_land_file, folder), _MANIFEST_ENTRY_SCHEMA
    ).withColumn("source", F.lit(source))
    if existing_entries is not None:
        entries = entries.unionByName(existing_entries.select(*entries.columns))
    manifest = write_manifests(entries, f"{folder}/_manifest")

    return links.join(manifest.drop("url"), "file", "left").select(
        "file",
        "url",
        F.when(F.isnull("sha256"), "unavailable").otherwise("landed").alias("status"),
        "sha256",
        F.coalesce("n_extracted", F.lit(0)).alias("n_extracted"),
    )


def _land_file(folder: str, file: str, url: str, content: bytes) -> Iterator[tuple]:
    file_system, path = _resolve_filesystem(folder)
    target = f"{path}/{_sanitize_filename(file)}"
    target_exists = file_system.get_file_info(target).is_file
    if target_exists:
        with file_system.open_input_file(target) as existing_file:
            content = existing_file.read()
    n_extracted = 0
    if file.lower().endswith(".zip"):
        n_extracted = _extract_archive(
            file_system, content, f"{path}/{_sanitize_filename(f'{file}.unpacked')}"
        )
    if not target_exists:
        _write_via_temp_file(file_system, target, io.BytesIO(content))
    yield file, url, len(content), hashlib.sha256(
        content
    ).hexdigest(), n_extracted, _sanitize_filename(file)


def _extract_archive(
    file_system: arrow_fs.FileSystem, content: bytes, folder: str
) -> int:
    try:
        archive = open_archive(content)
    except CorruptFileError:
        return 0
    entries = [
        entry for entry in archive.infolist() if not entry.filename.endswith("/")
    ]
    paths = [
        "/".join(map(_sanitize_filename, entry.filename.split("/")))
        for entry in entries
    ]
    parent_dirs = {
        path[:i] for path in paths for i, char in enumerate(path) if char == "/"
    }
    for entry, path in zip(entries, paths):
        parent, name = posixpath.split(
            f"{folder}/{path}" + (".file" if path in parent_dirs else "")
        )
        with archive.open(entry) as stream:
            _write_via_temp_file(
                file_system, f"{parent}/{_sanitize_filename(name)}", stream
            )
    return len(entries)


def _write_via_temp_file(
    file_system: arrow_fs.FileSystem, path: str, stream: BinaryIO
) -> None:
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.partial"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path, compression=None) as output:
        shutil.copyfileobj(stream, output, CHUNK_BYTES)
    file_system.move(temp_path, path)


def _sanitize_filename(name: str) -> str:
    """Return ``name``, or its SHA-256 hash if it is invalid, is reserved or allows path traversal."""
    encoded = name.encode()
    if (
        name in ("", ".", "..", "_manifest")
        or "\0" in name
        or len(encoded) > _MAX_FILENAME_BYTES
    ):
        return hashlib.sha256(encoded).hexdigest()
    return name


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
