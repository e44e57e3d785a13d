"""JSON manifests of landed files and their checksums.

Each write adds ``<folder>/<time>/folder=<source>/manifest.json``, and readers use the latest complete write.
A manifest is always a single document, ``{"timestamp", "source", "files": [...]}``. It has one entry per
line, so it can be written as a stream and read back in parallel without being loaded into memory.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.sources.folders import SharedPath, materialize

_COMPLETION_MARKER = "_complete"

# All possible entry fields. Fields that a job does not provide are omitted from the JSON.
_ENTRY_SCHEMA = (
    "file_id bigint, source string, file string, url string, n_bytes bigint, sha256 string, "
    "n_extracted int, path string"
)
_INDENT = "  "


def compute_checksums(files: DataFrame) -> DataFrame:
    """Return a manifest entry with the size and SHA-256 checksum of each file with non-null content."""
    return files.filter(F.col("content").isNotNull()).select(
        "file_id",
        "source",
        F.col("file_name").alias("file"),
        "url",
        F.length("content").cast("long").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def write_manifests(entries: DataFrame, folder: str) -> DataFrame:
    """Write one manifest per ``source`` in ``entries``, then read the entries back and return them."""
    spark = entries.sparkSession
    now = datetime.now(timezone.utc)
    location = f"{folder}/{now:%Y%m%dT%H%M%S%f}"
    entry = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("entry")
    lines = materialize(entries.select("source", entry), "entries")

    source_window = Window.partitionBy("source").orderBy("entry")
    metadata = F.to_json(F.struct(F.lit(now.isoformat()).alias("timestamp"), "source"))
    header = F.regexp_replace(metadata, r"\}\z", ',"files":[\n')
    prefix = F.when(F.lag("entry").over(source_window).isNull(), header).otherwise("")
    suffix = F.when(F.lead("entry").over(source_window).isNull(), "\n]}").otherwise(",")
    text = F.concat(prefix, F.lit(_INDENT), "entry", suffix).alias("value")
    lines.select(F.url_encode("source").alias("folder"), text).write.partitionBy(
        "folder"
    ).text(location)

    for partition in (
        name
        for name in SharedPath(spark, location).children()
        if name.startswith("folder=")
    ):
        (part_file,) = SharedPath(spark, f"{location}/{partition}").children()
        SharedPath(spark, f"{location}/{partition}/{part_file}").rename_to(
            f"{location}/{partition}/manifest.json"
        )
    SharedPath(spark, f"{location}/{_COMPLETION_MARKER}").write_text("")
    return read_manifests(spark, folder)


def read_manifests(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the entries of the latest complete manifests in a folder, or None if there are none."""
    for name in reversed(SharedPath(spark, folder).children()):
        if SharedPath(spark, f"{folder}/{name}/{_COMPLETION_MARKER}").exists():
            lines = spark.read.text(f"{folder}/{name}", recursiveFileLookup=True)
            entry = F.from_json(F.btrim("value", F.lit(" ,")), _ENTRY_SCHEMA).alias(
                "entry"
            )
            return (
                lines.filter(F.col("value").startswith(_INDENT))
                .select(entry)
                .select("entry.*")
            )
    return None
