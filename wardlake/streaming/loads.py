"""Streams that load discharges and facilities. No row is ever dropped for arriving late."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlake.operators.cleaning import (
    clean_discharges,
    clean_facilities,
    conform_discharges,
)
from wardlake.operators.constraints import (
    DROPPED,
    LOADED,
    filter_accepted,
    validate_facilities,
    validate_discharges,
    filter_rejected,
)
from wardlake.operators.dimensions import apply_facility_changes
from wardlake.plans import load_steps as steps
from wardlake.schema import STAY_KEY
from wardlake.session import cached, run_concurrently, session_settings
from wardlake.sources.store import Run, TableStore
from wardlake.streaming.feeds import publish_batches

UNLOADED_DISCHARGES_TABLE = "unloaded_discharges"
STAYS_TABLE = "stays"

_LINEAGE_COLUMNS = ("row_id", "batch_id")
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def load_facts(
    raw: DataFrame,
    store: TableStore,
    facilities: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid rows to the fact table, and all others with reasons to ``unloaded_discharges``.

    Facts keep their ``row_id`` and ``batch_id``. Rows are validated against ``facilities``, which
    defaults to a snapshot of the store's facility dimension at query start.
    """

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        with cached(batch_df) as cached_df:
            steps.extend_stored_dimensions(
                run, cached_df.filter(F.col("outcome") != DROPPED)
            )
            steps.append_facts(run, cached_df, keep=_LINEAGE_COLUMNS)
            steps.set_aside(
                run,
                UNLOADED_DISCHARGES_TABLE,
                cached_df.filter(F.col("outcome") != LOADED),
            )

    facilities_df = store.read(steps.FACILITIES) if facilities is None else facilities
    validated_df = validate_discharges(conform_discharges(raw), facilities_df)
    return publish_batches(validated_df, store, "facts", write_batch, every=every)


def get_row_load_outcomes(store: TableStore) -> DataFrame:
    """Return each row's load outcome from the fact and unloaded tables written by :func:`load_facts`."""
    tables = store.tables()
    streamed_df = tables[steps.FACT_TABLE].filter(F.col("row_id").isNotNull())
    loaded_df = streamed_df.select(*_LINEAGE_COLUMNS, F.lit(LOADED).alias("outcome"))
    return loaded_df.unionByName(
        tables[UNLOADED_DISCHARGES_TABLE].select(*_LINEAGE_COLUMNS, "outcome")
    )


def dedup_stays(
    raw: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each stay to the table ``stays`` when it is first seen, with one of its row ids.

    Duplicates can arrive months later, so state never expires and is kept on disk in RocksDB
    rather than on the heap.
    """
    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. All rows in a
    # micro-batch share one timestamp, so a stay is new if its min and max batch_time are equal.
    stays_df = (
        clean_discharges(raw)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*STAY_KEY)
        .agg(
            F.min("row_id").alias("row_id"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    with session_settings(raw.sparkSession, _ROCKSDB_STATE_CONFIG):
        return publish_batches(
            stays_df.filter("is_new").drop("is_new"),
            store,
            STAYS_TABLE,
            lambda run, new_stays_df: run.append(STAYS_TABLE, new_stays_df),
            output_mode="update",
            every=every,
        )


def upsert_facilities(
    raw: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert catalog rows into the facility dimension in ``row_id`` order, regardless of arrival order."""

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        merged_df = apply_facility_changes(
            run.read_if_present(steps.FACILITIES), filter_accepted(batch_df)
        )
        run_concurrently(
            run.spark,
            partial(run.replace, steps.FACILITIES, merged_df),
            partial(
                steps.set_aside,
                run,
                steps.REJECTED_FACILITIES,
                filter_rejected(batch_df),
            ),
        )

    validated_df = validate_facilities(clean_facilities(raw))
    return publish_batches(validated_df, store, "facilities", write_batch, every=every)
