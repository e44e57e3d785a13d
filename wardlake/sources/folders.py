"""File utilities and scratch storage for any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Parquet files are split at row group boundaries. Small row groups let many tasks read the output of
# a single task, such as the rows of one large file, in parallel.
_ROWS_PER_GROUP = 100_000

# The attribute that `materialize` sets on a DataFrame to track its scratch folder.
_MATERIALIZED_FOLDER_ATTR = "_wardlake_folder"


class SharedPath:
    """A file or folder, resolved the way Spark's own readers resolve it."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    @property
    def uri(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` bytes from the start of the file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating missing parent folders."""
        stream = self._fs.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, location: str) -> None:
        """Rename this path to ``location``, which must not already exist."""
        target = SharedPath(self._spark, location)
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"Cannot rename {self.uri} to {target.uri}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is accessible to all executors and is deleted when the application exits."""
    folder = SharedPath(
        spark, f"{_scratch_root(spark)}/wardlake-{label}-{uuid.uuid4().hex}"
    )
    folder._fs.mkdirs(folder._path)
    folder._fs.deleteOnExit(folder._path)
    return folder.uri


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    The result survives executor loss, has no lineage, and gives the optimizer size statistics.
    """
    folder = create_scratch_folder(df.sparkSession, label)
    df.write.option("parquet.block.row.count.limit", _ROWS_PER_GROUP).parquet(
        f"{folder}/rows"
    )
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    setattr(materialized_df, _MATERIALIZED_FOLDER_ATTR, folder)
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    """Return whether this exact DataFrame instance was returned by :func:`materialize`."""
    return _MATERIALIZED_FOLDER_ATTR in vars(df)


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames from :func:`materialize` that will not be read again.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if location := vars(df).pop(_MATERIALIZED_FOLDER_ATTR, None):
            folder = SharedPath(df.sparkSession, location)
            folder._fs.delete(folder._path, True)


def _scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()
