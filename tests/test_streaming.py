import shutil
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.deliveries import (
    CLINIC,
    GENERAL,
    SAMPLE_FACILITIES,
    SAMPLE_DISCHARGES,
    discharges,
    facilities,
)
from tests.support import collect_sorted_rows
from wardlake.operators.cleaning import clean_discharges, clean_facilities
from wardlake.plans import load_steps as steps
from wardlake.sources.store import Run, TableStore
from wardlake.streaming import loads, monitors
from wardlake.streaming.feeds import (
    DISCHARGE_FEED_SCHEMA,
    FACILITY_FEED_SCHEMA,
    reset_stream_checkpoint,
    read_feed,
)


@pytest.fixture
def warehouse(spark, store):
    with store.run() as run:
        steps.upsert_facilities(
            run, clean_facilities(facilities(spark, *SAMPLE_FACILITIES))
        )
    return store


@pytest.fixture
def deliver(spark, warehouse, tmp_path, monkeypatch):
    """Return a function that appends rows to the input directory and runs a streaming job.

    Set ``crash`` to "before" or "after" to fail the job before or after it publishes, then restart it.
    """
    input_dir = str(tmp_path / "inbox")
    original_publish = Run.publish

    def append_and_run(job, df, crash=None):
        df.write.parquet(input_dir, mode="append")
        stream_df = read_feed(
            spark,
            input_dir,
            DISCHARGE_FEED_SCHEMA if "batch_id" in df.columns else FACILITY_FEED_SCHEMA,
        )

        def fail_publish(run):
            if crash == "after":
                original_publish(run)
            raise OSError("power cut")

        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(Run, "publish", fail_publish)
                job(stream_df, warehouse).awaitTermination()
        job(stream_df, warehouse).awaitTermination()

    return append_and_run


def test_rows_are_processed_exactly_once_across_restarts(spark, warehouse, deliver):
    with warehouse.run() as run:
        steps.infer_diagnoses(run, clean_discharges(discharges(spark)))
    deliver(loads.load_facts, discharges(spark, *SAMPLE_DISCHARGES), crash="before")
    deliver(
        loads.load_facts,
        discharges(spark, {"row_id": 5}, {"row_id": 6, "edad": "130"}),
        crash="after",
    )

    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(
            loads.get_row_load_outcomes(warehouse), "row_id", "outcome"
        )
    ]
    assert outcomes == [
        "loaded",
        "loaded",
        "dropped",
        "skipped",
        "loaded",
        "quarantined",
    ]
    assert collect_sorted_rows(
        warehouse.read("unloaded_discharges"), "row_id", "violations"
    ) == [
        (3, ["clues_usable"]),
        (4, ["fecha_ingreso_not_null"]),
        (6, ["chk_edad_valida"]),
    ]
    assert collect_sorted_rows(warehouse.read("dim_cie10"), "codigo_cie10") == [
        ("A09X",),
        ("J189",),
    ]


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(
    spark, warehouse, deliver, tmp_path
):
    deliver(loads.load_facts, discharges(spark, {}))
    shutil.copytree(
        warehouse.folder, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    copied_store = TableStore(spark, str(tmp_path / "copy"))
    input_dir = str(tmp_path / "later")
    discharges(spark, {"row_id": 2}).write.parquet(input_dir)
    stream_df = read_feed(spark, input_dir, DISCHARGE_FEED_SCHEMA)
    with pytest.raises(StreamingQueryException, match="CheckpointMismatch"):
        loads.load_facts(stream_df, copied_store).awaitTermination()

    reset_stream_checkpoint(copied_store, "facts")
    loads.load_facts(stream_df, copied_store).awaitTermination()
    assert collect_sorted_rows(copied_store.read("fact_egresos"), "row_id") == [
        (1,),
        (2,),
    ]


def test_deduplication_state_persists_across_restarts(spark, warehouse, deliver):
    null_diagnosis = {"diagnostico": None}
    older_patient = {"edad": "80"}
    late_arrival = {"received_at": datetime(2026, 1, 1), "fecha_ingreso": "25/12/2023"}
    deliver(
        loads.dedup_stays, discharges(spark, {}, {}, null_diagnosis), crash="before"
    )
    deliver(
        loads.dedup_stays,
        discharges(spark, {"row_id": 0}, older_patient | {"row_id": 4}),
        crash="after",
    )
    deliver(
        loads.dedup_stays,
        discharges(spark, null_diagnosis | late_arrival, older_patient | late_arrival),
    )
    assert collect_sorted_rows(warehouse.read("stays"), "row_id") == [(1,), (3,), (4,)]


def test_running_stream_processes_new_files(spark, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    discharges(spark, {}).write.parquet(input_dir)
    stream_df = read_feed(spark, input_dir, DISCHARGE_FEED_SCHEMA, files_per_batch=1)
    query = loads.dedup_stays(stream_df, store, every="100 milliseconds")
    try:
        discharges(spark, {}, {"edad": "80"}).write.parquet(input_dir, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(store.read("stays"), "edad_anios") == [(45,), (80,)]
    assert store.begin().streams == {"stays": {"query_id": query.id, "batch_id": 1}}
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_out_of_order_facility_upserts_apply_in_row_id_order(spark, warehouse, deliver):
    def make_change(row_id, key):
        return {
            "row_id": row_id,
            "clues_id": key,
            "nombre_unidad": f"N{row_id}",
            "institucion": f"I{row_id}",
        }

    deliver(
        loads.upsert_facilities,
        facilities(spark, make_change(20, "NEW"), make_change(21, GENERAL)),
    )
    deliver(
        loads.upsert_facilities,
        facilities(spark, make_change(30, "NEW"), make_change(31, None)),
        crash="after",
    )
    deliver(
        loads.upsert_facilities,
        facilities(spark, make_change(10, "NEW"), make_change(11, GENERAL)),
    )
    assert collect_sorted_rows(
        warehouse.read("dim_clues"), "clues_id", "nombre_unidad", "institucion"
    ) == [
        (GENERAL, "N21", "SSA"),
        (CLINIC, "HOSPITAL GENERAL DE PENON", "IMSS-BIENESTAR"),
        ("NEW", "N30", "I10"),
    ]
    assert collect_sorted_rows(warehouse.read("rejected_facilities"), "row_id") == [
        (31,)
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_late_arriving_row_updates_its_monthly_aggregate(
    spark, warehouse, deliver, request, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    future_discharge = {"clues": "NOWHERE", "fecha_egreso": "20260101"}
    deliver(monitors.track_monthly_alos, discharges(spark, {}, future_discharge))
    assert collect_sorted_rows(warehouse.read("monthly_alos"))[0] == (
        202312,
        "SSA",
        1,
        5.0,
        0,
    )
    deliver(
        monitors.track_monthly_alos,
        discharges(spark, {"dias_estancia": "20"}),
        crash="after",
    )
    assert collect_sorted_rows(warehouse.read("monthly_alos")) == [
        (202312, "SSA", 2, 12.5, 1),
        (202601, "Desconocido", 1, 5.0, 0),
    ]


def test_monitor_continues_after_failed_daily_quality_check(spark, warehouse, deliver):
    dropped_row = {"clues": None, "dias_estancia": "-1"}
    deliver(
        monitors.track_daily_quality,
        discharges(spark, {"dias_estancia": "-1"}, dropped_row),
        crash="before",
    )
    later_rows = [
        {"received_at": datetime(2024, 2, 28, 23, 59)},
        {"received_at": datetime(2024, 2, 29)},
    ]
    deliver(
        monitors.track_daily_quality,
        discharges(spark, {"fecha_ingreso": "2024-01-01"}, *later_rows),
    )
    assert collect_sorted_rows(warehouse.read("daily_quality")) == [
        (date(2024, 1, 5), 3, 1, 1, 1, 0, False),
        (date(2024, 2, 28), 1, 0, 0, 0, 0, True),
        (date(2024, 2, 29), 1, 0, 0, 0, 1, True),
    ]
