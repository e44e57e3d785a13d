"""A folder of Parquet tables with atomic multi-table commits.

A run writes its output to new subfolders and then publishes a snapshot: a small JSON file that lists
the folders of every table. Readers use only the latest snapshot, so they never see an incomplete or
failed run. Data is never overwritten or deleted. A store supports one writer at a time.
The cost of publishing does not grow with the number of versions.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.session import run_concurrently
from wardlake.sources.folders import SharedPath, create_scratch_folder
from wardlake.sources.tables import table_path, read_tables_by_name

# Maps each partition column to the SQL expression that derives it from the table's other columns.
Partitioning = Mapping[str, str]

# A snapshot lists up to about this many folders per table and references an earlier snapshot for the rest.
_PARTS_PER_LISTING = 32
_PART_COLUMN = "written"
# A snapshot records only its own run ID. Before it is superseded, a commit marker for that run is written here.
_COMMIT_MARKERS_DIR = "_published/runs"


class TableStore:
    """The published tables stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.begin().read(name)

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables by name, read from a single consistent snapshot."""
        snapshot = self.begin()
        return {name: snapshot.read(name) for name in snapshot.table_names()}

    def completed_runs(self) -> list[str]:
        """Return the IDs of the named runs that have been published, oldest first."""
        folder = f"{self.folder}/{_COMMIT_MARKERS_DIR}"
        names = (
            name
            for name in SharedPath(self.spark, folder).children()
            if name.endswith(".json")
        )
        commit_markers = sorted(
            json.loads(SharedPath(self.spark, f"{folder}/{name}").read_text())
            for name in names
        )
        return list(
            dict.fromkeys(
                [
                    *(run_id for *_, run_id in commit_markers),
                    *self._newest_listing()["runs"],
                ]
            )
        )

    def has_completed(self, run_id: str | None) -> bool:
        """Return whether ``run_id`` has been published. The cost does not grow with the number of runs."""
        return self._is_known(run_id, self._newest_listing())

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced tables and incomplete runs, safe to delete while the store is idle."""
        tables = self._newest_listing()["tables"]
        referenced_parts = {
            part
            for name, metadata in tables.items()
            for part in self._parts(name, metadata)
        }
        return [
            f"{self.folder}/{name}/{part}"
            for name in tables
            for part in SharedPath(self.spark, f"{self.folder}/{name}").children()
            if f"{name}/{part}" not in referenced_parts
        ]

    def begin(self, run_id: str | None = None) -> Run:
        """Start a run from the latest snapshot. Its changes become visible only on ``publish``."""
        return Run(self, self._newest_listing(), run_id)

    @contextmanager
    def run(self, run_id: str | None = None) -> Iterator[Run]:
        """Yield a run and publish it if the block exits without an exception."""
        run = self.begin(run_id)
        yield run
        run.publish()

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Atomically replace several tables and return the stored versions."""
        with self.run() as run:
            return run.replace_all(tables)

    def compact(self, name: str) -> None:
        """Rewrite a table fragmented by many small appends into a single folder."""
        with self.run() as run:
            run.compact(name)

    def adopt(self, folder: str, names: Sequence[str]) -> None:
        """Register a folder's ``<name>.parquet`` datasets as tables without copying or modifying them."""
        with self.run() as run:
            registrations = (
                partial(run.adopt, name, table_path(folder, name)) for name in names
            )
            run_concurrently(self.spark, *registrations)

    def _published(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/_published/{version:010d}.json")

    def _hint(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/_published/newest")

    def _receipt(self, run_id: str) -> SharedPath:
        return SharedPath(
            self.spark,
            f"{self.folder}/{_COMMIT_MARKERS_DIR}/{hashlib.sha256(run_id.encode()).hexdigest()}.json",
        )

    def _is_known(self, run_id: str | None, snapshot: dict) -> bool:
        return run_id is not None and (
            run_id in snapshot["runs"] or self._receipt(run_id).exists()
        )

    def _write_whole(self, target: SharedPath, content: dict | list) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_file = SharedPath(
            self.spark, f"{self.folder}/_published/{uuid.uuid4().hex}.draft"
        )
        temp_file.write_text(json.dumps(content))
        temp_file.rename_to(target.uri)

    def _newest_listing(self) -> dict:
        # The version hint is written after its snapshot, so it may be stale, partially written or missing.
        try:
            version = int(self._hint().read_text()) if self._hint().exists() else 0
        except (Py4JJavaError, ValueError):
            version = 0
        while self._published(version + 1).exists():
            version += 1
        if version == 0:
            return {"version": 0, "runs": [], "tables": {}}
        return json.loads(self._published(version).read_text())

    def _parts(self, name: str, metadata: dict) -> list[str]:
        parts = list(metadata["parts"])
        while "earlier" in metadata:
            metadata = json.loads(self._published(metadata["earlier"]).read_text())[
                "tables"
            ][name]
            parts += metadata["parts"]
        return parts


class Run:
    """A transaction on a store. Its changes are visible only to this object until they are published.

    ``streams`` tracks the progress of each stream writing to the store, and is published with the tables.
    """

    def __init__(self, store: TableStore, snapshot: dict, run_id: str | None):
        if store._is_known(run_id, snapshot):
            raise ValueError(f"Run {run_id!r} has already been published")
        self.spark = store.spark
        self.label = run_id or f"version {snapshot['version'] + 1}"
        self.streams: dict[str, dict] = snapshot.get("streams", {})
        self._store = store
        self._version = snapshot["version"] + 1
        self._runs = [] if run_id is None else [run_id]
        self._superseded_runs = snapshot["runs"]
        self._tables = snapshot["tables"]
        for metadata in self._tables.values():
            if len(metadata["parts"]) >= _PARTS_PER_LISTING:
                metadata.update(parts=[], earlier=snapshot["version"])

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise FileNotFoundError(f"{self._store.folder} has no table {name!r}")
        return self._scan(name, self._store._parts(name, self._tables[name]))

    def read_if_present(self, name: str) -> DataFrame | None:
        return self.read(name) if name in self._tables else None

    def adopt(self, name: str, location: str) -> None:
        """Register existing Parquet files, in place, as the table's entire contents."""
        schema = self.spark.read.parquet(location).schema
        self._tables[name] = {
            "schema": schema.jsonValue(),
            "parts": [SharedPath(self.spark, location).uri],
        }

    def replace(
        self, name: str, df: DataFrame, partition_by: Partitioning | None = None
    ) -> DataFrame:
        """Replace a table with ``df`` and return the stored version. ``df`` may read from that table."""
        return self._add(name, {}, df, partition_by)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        writes = (partial(self.replace, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def append(
        self, name: str, df: DataFrame, partition_by: Partitioning | None = None
    ) -> DataFrame:
        """Append rows to a table and return the newly stored rows.

        Schemas are merged, with nulls for columns missing from the old or new rows. A table keeps the
        first partitioning it is given; for rows written before that, partition columns are derived on read.
        """
        return self._add(name, self._tables.get(name, {}), df, partition_by)

    def is_fragmented(self, name: str) -> bool:
        """Return whether appends have spread a table across enough folders to slow down reads."""
        return "earlier" in self._tables.get(name, {})

    def compact(self, name: str) -> None:
        self.replace(name, self.read(name), self._tables[name].get("partition_by"))

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another run was published since this one began."""
        store = self._store
        for index, run_id in enumerate(self._superseded_runs):
            if not store._receipt(run_id).exists():
                store._write_whole(
                    store._receipt(run_id), [self._version - 1, index, run_id]
                )
        snapshot = {
            "version": self._version,
            "runs": self._runs,
            "streams": self.streams,
            "tables": self._tables,
        }
        store._write_whole(store._published(self._version), snapshot)
        store._hint().write_text(str(self._version))

    def _add(
        self,
        name: str,
        metadata: dict,
        df: DataFrame,
        partition_by: Partitioning | None,
    ) -> DataFrame:
        partition_by = metadata.get("partition_by") or dict(partition_by or {})
        df = _with_derived_columns(df, partition_by)
        schema = StructType.fromJson(metadata["schema"]) if metadata else StructType()
        for field in df.schema:
            if field.name not in schema.names:
                schema.add(field)
            elif field.simpleString() != schema[field.name].simpleString():
                raise TypeError(
                    f"{name} has {schema[field.name]}, but the new rows have {field}"
                )
        # Use Hive-style partition names so that the folders of all appends can be read in one scan.
        prefix = f"{_PART_COLUMN}=" if partition_by else ""
        part = f"{name}/{prefix}{self._version:010d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(
            f"{self._store.folder}/{part}", partitionBy=list(partition_by) or None
        )
        changes = {
            "schema": schema.jsonValue(),
            "parts": [*metadata.get("parts", []), part],
        }
        self._tables[name] = metadata | changes | {"partition_by": partition_by}
        return self._scan(name, [part])

    def _scan(self, name: str, parts: Sequence[str]) -> DataFrame:
        folder = self._store.folder
        metadata = self._tables[name]
        schema = StructType.fromJson(metadata["schema"])
        unpartitioned_paths = []
        partitioned_paths = []
        scans = []
        for part in parts:
            # External parts are full URIs; managed parts are relative so that the store can be moved.
            location = part if urlparse(part).scheme else f"{folder}/{part}"
            (
                partitioned_paths
                if part.startswith(f"{name}/{_PART_COLUMN}=")
                else unpartitioned_paths
            ).append(location)
        if unpartitioned_paths:
            df = self.spark.read.schema(schema).parquet(*unpartitioned_paths)
            scans.append(_with_derived_columns(df, metadata.get("partition_by", {})))
        if partitioned_paths:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", f"{folder}/{name}")
                .parquet(*partitioned_paths)
            )
            scans.append(df.select(*(f"`{column}`" for column in schema.names)))
        return reduce(DataFrame.unionByName, scans)


def _with_derived_columns(df: DataFrame, columns: Partitioning) -> DataFrame:
    return (
        df.withColumns({name: F.expr(sql) for name, sql in columns.items()})
        if columns
        else df
    )


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty store in scratch storage."""
    return TableStore(spark, create_scratch_folder(spark, "store"))


def create_working_copy(spark: SparkSession, folder: str, *names: str) -> TableStore:
    """Create a scratch store seeded with the named tables in ``folder``, leaving the originals unchanged."""
    store = create_scratch_store(spark)
    store.adopt(folder, names)
    return store


def open_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the tables of the store in ``folder``, falling back to plain ``<name>.parquet`` datasets."""
    files = [
        name
        for name in SharedPath(spark, folder).children()
        if name.endswith(".parquet")
    ]
    names = [name.removesuffix(".parquet") for name in files]
    tables = TableStore(spark, folder).tables() or read_tables_by_name(
        spark, folder, names
    )
    if not tables:
        raise FileNotFoundError(f"No tables in {folder}")
    return tables
