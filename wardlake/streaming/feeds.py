"""Read incoming files as a stream and publish each micro-batch exactly once."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake.operators.partitioning import (
    get_shuffle_partitions,
    get_max_partition_bytes,
)
from wardlake.schema import FACILITY_COLUMNS, RAW_DISCHARGE_COLUMNS
from wardlake.session import clone_session
from wardlake.sources.folders import SharedPath
from wardlake.sources.store import Run, TableStore

DISCHARGE_FEED_SCHEMA = (
    "row_id bigint, batch_id bigint, received_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in RAW_DISCHARGE_COLUMNS)
)
FACILITY_FEED_SCHEMA = "row_id bigint, " + ", ".join(
    f"{name} string" for name in FACILITY_COLUMNS
)

# Bytes of Parquet input per task in a micro-batch. The rows are many times larger in memory.
BYTES_PER_TASK = 16 << 20


class CheckpointMismatch(RuntimeError):
    """Raised when a stream's checkpoint does not match the progress recorded in its store."""


def read_feed(
    spark: SparkSession,
    input_path: str,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_path`` or any of its subfolders.

    A stream cannot add shuffle partitions, so a backlog is processed in micro-batches of ``bytes_per_task``
    per partition, or of ``files_per_batch`` files if set. A batch always includes at least one file and
    is read in splits of at most ``bytes_per_task``.
    """
    # Each batch is split using the current config of the session that created the source, not the config the
    # stream started with, so the source needs a dedicated session.
    reader_session = clone_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(
                min(get_max_partition_bytes(spark), bytes_per_task)
            )
        },
    )
    reader = reader_session.readStream.schema(schema).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger", get_shuffle_partitions(spark) * bytes_per_task
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _rebind_to_session(reader.parquet(str(input_path)), spark)


def publish_batches(
    stream: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[Run, DataFrame], object],
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch to ``store`` as one run.

    The checkpoint is kept in the store under ``name``, so a restarted query resumes from it. Spark
    replays interrupted batches; the store records the last committed batch ID to make writes idempotent.
    If the checkpoint is lost or stale, the query fails rather than skip or duplicate rows; see
    :func:`reset_stream_checkpoint`. If ``every`` sets a trigger interval, such as '5 minutes', the query
    keeps running; otherwise it stops after processing all available data.
    """
    checkpoint = f"{store.folder}/_streams/{name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            SharedPath(store.spark, f"{checkpoint}/metadata").read_text()
        )["id"]
        run = store.begin()
        last_commit = run.streams.get(name, {"query_id": query_id, "batch_id": -1})
        if query_id != last_commit["query_id"] or batch_id < last_commit["batch_id"]:
            raise CheckpointMismatch(
                f"{checkpoint} did not lead to the store's batch {last_commit['batch_id']}. Restore it, or leave "
                "only new files in the inbox and call forget_stream"
            )
        if batch_id == last_commit["batch_id"]:
            # A replayed batch must still be computed, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
            return
        write_batch(run, batch_df)
        run.streams[name] = {"query_id": query_id, "batch_id": batch_id}
        run.publish()

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def reset_stream_checkpoint(store: TableStore, name: str) -> None:
    """Clear a stream's recorded progress so it can start from a new checkpoint, treating all input files as new.

    Running totals and deduplication state for stays are kept in the checkpoint, so those streams restart empty.
    """
    with store.run() as run:
        run.streams.pop(name, None)


def _rebind_to_session(stream: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a stream to ``spark`` so its queries reach that session's listeners and active stream list."""
    view = f"feed_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)
