"""Test that streaming jobs process a file backlog with bounded input per task and no data loss."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.deliveries import SAMPLE_FACILITIES, discharges, facilities
from tests.support import collect_sorted_rows
from wardlake.operators.cleaning import clean_facilities
from wardlake.plans import load_steps as steps
from wardlake.session import session_settings
from wardlake.streaming import loads, monitors
from wardlake.streaming.feeds import DISCHARGE_FEED_SCHEMA, read_feed


@pytest.fixture
def work_off(spark, store, tmp_path):
    """Return a function that runs a streaming job and returns the input row count per micro-batch.

    The backlog has four single-row files. Each micro-batch is sized for two tasks of one file each.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    records = discharges(
        spark, *({"edad": age} for age in ("40", "41", "42", "40"))
    ).toArrow()
    for index in range(len(records)):
        pq.write_table(records.slice(index, 1), input_dir / f"{index}.parquet")
    file_size = max(path.stat().st_size for path in input_dir.iterdir())

    def run_job(job):
        # With these settings alone, Spark would read each micro-batch in a single task.
        settings = {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.shuffle.partitions": "2",
        }
        with session_settings(spark, settings):
            query = job(
                read_feed(
                    spark,
                    str(input_dir),
                    DISCHARGE_FEED_SCHEMA,
                    bytes_per_task=file_size,
                ),
                store,
            )
            assert query.id in [
                active_query.id for active_query in spark.streams.active
            ]
            query.awaitTermination()
        return [progress.numInputRows for progress in query.recentProgress]

    return run_job


@pytest.fixture
def known_facilities(spark, store):
    with store.run() as run:
        steps.upsert_facilities(
            run, clean_facilities(facilities(spark, *SAMPLE_FACILITIES))
        )


def test_stays_are_deduplicated_across_micro_batches(store, work_off):
    assert work_off(loads.dedup_stays) == [2, 2]
    assert collect_sorted_rows(store.read("stays"), "edad_anios") == [
        (40,),
        (41,),
        (42,),
    ]


def test_fact_load_uses_small_splits_regardless_of_session_config(
    store, known_facilities, work_off
):
    work_off(loads.load_facts)
    assert collect_sorted_rows(store.read("fact_egresos"), "row_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert len(store.read("fact_egresos").inputFiles()) == 4


def test_monthly_totals_include_all_micro_batches_without_broadcast(
    store, known_facilities, work_off, no_broadcast
):
    assert work_off(monitors.track_monthly_alos) == [2, 2]
    assert collect_sorted_rows(store.read("monthly_alos")) == [
        (202312, "SSA", 4, 5.0, 0)
    ]


def test_daily_quality_includes_all_micro_batches(store, work_off):
    assert work_off(monitors.track_daily_quality) == [2, 2]
    assert collect_sorted_rows(store.read("daily_quality")) == [
        (date(2024, 1, 5), 4, 0, 0, 0, 0, True)
    ]
