from dataclasses import replace
from datetime import date
from uuid import UUID

import pyarrow.parquet as pq
import pytest

from tests.deliveries import (
    CLINIC,
    GENERAL,
    SAMPLE_FACILITIES,
    SAMPLE_DISCHARGES,
    discharges,
    facilities,
    write_csv_delivery,
)
from tests.support import assert_matches_sql, physical_plan, collect_sorted_rows
from wardlake.operators import integrity, kpis
from wardlake.operators.cleaning import clean_discharges, clean_facilities
from wardlake.plans import load
from wardlake.plans import load_steps as steps
from wardlake.plans.ingest import ingest, read_delivery
from wardlake.queries import warehouse, warehouse_sql
from wardlake.schema import FACT_COLUMNS, SEX
from wardlake.session import session_settings
from wardlake.sources.tables import create_literal_table


def count_table_rows(store):
    return {name: df.count() for name, df in store.tables().items()}


@pytest.fixture
def loaded(spark, store):
    """Return a store seeded with both sample facilities and empty diagnosis and date dimensions."""
    with store.run() as run:
        steps.upsert_facilities(
            run, clean_facilities(facilities(spark, *SAMPLE_FACILITIES))
        )
        empty_df = clean_discharges(discharges(spark))
        steps.infer_diagnoses(run, empty_df)
        steps.add_dates(run, empty_df)
    return store


def test_later_file_takes_precedence_regardless_of_size_and_year_filter_prunes_partitions(
    spark, store, tmp_path
):
    invalid_row = {"edad": "130"}
    write_csv_delivery(tmp_path / "in", [{}], [{"nombre_unidad": "old"}])
    write_csv_delivery(
        tmp_path / "more",
        [{"fecha_egreso": "20240102"}, invalid_row],
        [{"nombre_unidad": "new"}] * 50,
    )
    for table in ("raw_discharges", "raw_facilities"):
        (tmp_path / "in" / table / "then.csv").write_bytes(
            (tmp_path / "more" / table / "part.csv").read_bytes()
        )
    load.run_full_etl(spark, str(tmp_path / "in"), store.folder, run_id="january")

    assert collect_sorted_rows(store.read("dim_clues"), "nombre_unidad") == [("NEW",)]
    (row,) = store.read("rejected_discharges").collect()
    assert (row.row_id, row.origin.file[-9:], row.origin.record_no, row.run_id) == (
        3,
        "/then.csv",
        2,
        "january",
    )
    facts_2024 = store.read("fact_egresos").filter("anio_egreso = 2024")
    assert collect_sorted_rows(facts_2024, "fecha_egreso_id") == [(20240102,)]
    assert "PartitionFilters: [isnotnull(anio_egreso" in physical_plan(facts_2024)


def test_only_files_larger_than_a_split_are_repartitioned(spark, tmp_path):
    for name, n_rows in (("raw_discharges", 1000), ("raw_facilities", 1)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_text(
            "\n".join(["row_id", *map(str, range(n_rows))])
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        tables = read_delivery(spark, str(tmp_path), spread=True)
    assert ["Exchange" in physical_plan(df) for df in tables.values()] == [True, False]


def test_fact_files_are_sorted_by_discharge_date(spark, loaded):
    date_keys = [20240309, 20231231, 20240101, 20231226, 20240205]
    load.load_increment(
        loaded,
        "first",
        discharges(spark, *({"fecha_egreso": str(key)} for key in date_keys)),
    )
    files = sorted(loaded.read("fact_egresos").inputFiles())
    stored_keys = [
        pq.ParquetFile(path.removeprefix("file://"))
        .read()["fecha_egreso_id"]
        .to_pylist()
        for path in files
    ]
    assert stored_keys == [sorted(date_keys)[:2], sorted(date_keys)[2:]]


def test_full_etl_produces_kpis_and_is_idempotent_per_run_id(spark, store, tmp_path):
    delivery = write_csv_delivery(tmp_path / "in")
    row_counts = load.run_full_etl(spark, delivery, store.folder)

    expected = {
        "stg_saeh": 3,
        "stg_clues": 2,
        "dim_sexo": 3,
        "dim_procedencia": 4,
        "dim_tipo_ingreso": 4,
        "dim_tipo_egreso": 7,
        "dim_motivo_egreso": 7,
        "dim_geografia": 2,
        "dim_cie10": 2,
        "dim_fecha": 2,
        "dim_clues": 2,
        "fact_egresos": 2,
        "rejected_facilities": 0,
        "rejected_discharges": 0,
    }
    assert collect_sorted_rows(row_counts) == sorted(
        (name, 0, n) for name, n in expected.items()
    )
    tables = store.tables()
    facts = tables["fact_egresos"]
    assert tuple(facts.columns) == (*FACT_COLUMNS, "anio_egreso")
    assert collect_sorted_rows(tables["dim_clues"])[0][:4] == (
        GENERAL,
        "HOSPITAL GENERAL DE PENON",
        "09",
        "015",
    )
    assert collect_sorted_rows(tables["dim_fecha"]) == [
        (20231225, date(2023, 12, 25), 2023, 12, "Mes 12", 25, 1, "Dia 1", 4, False),
        (20231230, date(2023, 12, 30), 2023, 12, "Mes 12", 30, 6, "Dia 6", 4, True),
    ]
    assert collect_sorted_rows(kpis.overall_kpis(facts)) == [
        (2, 6.0, 6.0, 5, 7, 1.41, 58.5, 45, 72, 1, 50.0)
    ]
    assert kpis.alos_by_institution(facts, tables["dim_clues"]).collect() == [
        ("IMSS-BIENESTAR", 1, 7.0, 72.0, 100.0),
        ("SSA", 1, 5.0, 45.0, 0.0),
    ]

    rerun_row_counts = load.run_full_etl(spark, delivery, store.folder, run_id="second")
    load.run_full_etl(spark, delivery, store.folder, run_id="second")
    assert collect_sorted_rows(rerun_row_counts.filter("filas != filas_antes")) == [
        ("fact_egresos", 2, 4)
    ]
    assert collect_sorted_rows(store.read("dim_clues")) == collect_sorted_rows(
        tables["dim_clues"]
    )
    assert collect_sorted_rows(
        integrity.find_duplicate_groups(store.read("fact_egresos")), "n_duplicados"
    ) == [(2,), (2,)]
    assert store.read("fact_egresos").select("id_egreso").distinct().count() == 4


def test_strict_load_commits_nothing_on_constraint_violation(spark, loaded):
    counts_before = count_table_rows(loaded)
    raw_df = discharges(spark, *SAMPLE_DISCHARGES, {"edad": "130"})
    with pytest.raises(load.ConstraintViolation, match="chk_edad_valida"):
        load.load_warehouse(
            loaded, raw_df, facilities(spark, {"clues_id": "NEW001"}), strict=True
        )
    assert count_table_rows(loaded) == counts_before


def test_rejected_rows_are_quarantined_once_with_all_violations(spark, store):
    raw_df = discharges(
        spark, {}, {"edad": "130", "clues": "NOWHERE", "diagnostico": None}
    )
    catalog = facilities(
        spark, {}, {"clues_id": "NOWHERE", "entidad_id": "123", "institucion": None}
    )
    load.load_warehouse(store, raw_df, catalog)
    assert collect_sorted_rows(
        store.read("rejected_discharges"), "row_id", "edad_anios", "violations"
    ) == [
        (2, 130, ["chk_edad_valida", "diagnostico_not_null", "fk_fact_egresos_clues"])
    ]
    assert collect_sorted_rows(
        store.read("rejected_facilities"), "row_id", "violations"
    ) == [(2, ["institucion_not_null", "entidad_id_length"])]
    assert store.read("fact_egresos").count() == 1


def test_facility_upsert_changes_only_updatable_columns(spark, loaded):
    updates = {
        "nombre_unidad": "Nuevo",
        "institucion": "Otra",
        "camas_sensibles": "1",
        "quirofanos": "1",
    }
    new_facility = {"clues_id": "N"}
    catalog = facilities(
        spark, {"nombre_unidad": "Viejo"}, updates, new_facility, updates | new_facility
    )
    with loaded.run() as run:
        merged_df = steps.upsert_facilities(run, clean_facilities(catalog))
    assert collect_sorted_rows(merged_df, "clues_id", *updates, "action") == [
        (GENERAL, "NUEVO", "SSA", 1, 6, "updated"),
        (CLINIC, "HOSPITAL GENERAL DE PENON", "IMSS-BIENESTAR", 120, 6, "kept"),
        ("N", "NUEVO", "OTRA", 1, 1, "inserted"),
    ]


def test_seeding_does_not_overwrite_existing_dimension_members(store):
    with store.run() as run:
        steps.seed_categories(run, [replace(SEX, labels=("HOMBRE",))])
        steps.seed_categories(run, [SEX])
    assert collect_sorted_rows(store.read("dim_sexo")) == [
        (1, "HOMBRE"),
        (2, "FEMENINO"),
        (9, "NO ESPECIFICADO"),
    ]


def test_enrich_diagnoses_is_idempotent(spark, loaded):
    load.load_increment(loaded, "one", discharges(spark, *SAMPLE_DISCHARGES))
    catalog = create_literal_table(
        spark,
        [(1, 2022, "J189", "Old", "G", "X"), (2, 2023, "J18.9", "New", None, "X")],
        "row_id bigint, edition int, codigo_cie10 string, descripcion string, grupo_cie10 string, "
        "capitulo_cie10 string",
    )
    for _ in range(2):
        with loaded.run() as run:
            steps.enrich_diagnoses(run, catalog)
        assert collect_sorted_rows(loaded.read("dim_cie10")) == [
            ("A09X", "Inferred/Desconocido", None, None, None),
            ("J189", "New", None, "X", 2023),
        ]


def test_incremental_load_recovers_from_interruption_and_skips_completed_runs(
    spark, loaded
):
    first_batch = discharges(spark, {}, {})
    second_batch = discharges(spark, {"diagnostico": "K31X"})
    assert load.load_increment(loaded, "first", first_batch)
    load.write_increment(loaded.begin("second"), second_batch)
    assert loaded.read("fact_egresos").count() == 2

    assert load.load_increment(loaded, "second", second_batch)
    assert not load.load_increment(loaded, "first", first_batch)
    assert loaded.completed_runs() == ["first", "second"]
    assert collect_sorted_rows(kpis.monthly_totals(loaded.read("fact_egresos"))) == [
        (202312, 3, 3, 15)
    ]
    assert collect_sorted_rows(loaded.read("dim_cie10"), "codigo_cie10") == [
        ("A09X",),
        ("K31X",),
    ]


def test_aborted_batch_writes_only_its_violations(spark, loaded):
    aborted_batch_row = {"batch_id": 2, "diagnostico": "K31X"}
    raw_df = discharges(
        spark, *SAMPLE_DISCHARGES, aborted_batch_row, aborted_batch_row | {"sexo": "7"}
    )
    batch_statuses = load.load_atomic_batches(loaded, raw_df)
    assert collect_sorted_rows(batch_statuses) == [
        (1, 4, 3, 0, "loaded", 2),
        (2, 2, 2, 1, "aborted", 0),
    ]
    assert collect_sorted_rows(loaded.read("aborted_batches")) == [
        (2, "fk_fact_egresos_sexo", 1)
    ]
    assert loaded.read("fact_egresos").count() == 2
    assert collect_sorted_rows(loaded.read("dim_cie10"), "codigo_cie10") == [
        ("A09X",),
        ("J189",),
    ]


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_append_facts_returns_valid_rows_with_unique_ids(spark, request, tables):
    folder = request.getfixturevalue(tables)
    appended_df = warehouse.append_facts(spark, folder)
    assert_matches_sql(appended_df.drop("id_egreso"), warehouse_sql.NEW_FACTS, folder)
    ids = [fact_id for (fact_id,) in collect_sorted_rows(appended_df, "id_egreso")]
    assert ids and sorted({str(UUID(fact_id)) for fact_id in ids}) == ids


def test_ingest_overwrites_existing_tables(spark, store, tmp_path):
    ingest(spark, write_csv_delivery(tmp_path / "first"), store.folder)
    report = ingest(
        spark,
        write_csv_delivery(tmp_path / "second", [{"edad": "N/A"}, {}]),
        store.folder,
    )
    assert count_table_rows(store) == {"raw_discharges": 2, "raw_facilities": 2}
    assert collect_sorted_rows(report.filter("column_name = 'edad'")) == [
        ("raw_discharges", "edad", 2, 1, 2, "latin-1")
    ]


def test_ingest_raises_on_missing_input(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_discharges"):
        ingest(spark, str(tmp_path), store.folder)
    assert store.tables() == {}


def test_incremental_load_appends_facts_first_to_avoid_recomputation(
    spark, loaded, monkeypatch
):
    events = []

    def spy_on_step(name):
        step = getattr(steps, name)

        def run_step(*args):
            events.append(f"begin {name}")
            step(*args)
            events.append(f"end {name}")

        return run_step

    for name in ("append_facts", "quarantine_discharges", "extend_stored_dimensions"):
        monkeypatch.setattr(steps, name, spy_on_step(name))
    load.load_increment(loaded, "first", discharges(spark, {}, {"edad": "130"}))
    assert events[:2] == ["begin append_facts", "end append_facts"]
    assert [
        loaded.read(name).count()
        for name in ("fact_egresos", "rejected_discharges", "dim_cie10")
    ] == [1, 1, 1]
