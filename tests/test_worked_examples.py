"""Query tests against a small synthetic warehouse, with hand-computed expected results.

Expected values are hard-coded and do not depend on the library's constants.
"""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows
from wardlake.operators import kpis
from wardlake.plans.report import write_report
from wardlake.queries import analytics, cleaning, matching, modeling, quality
from wardlake.sources.store import TableStore
from wardlake.sources.tables import read_tables_by_name

NORTH, SOUTH, WEST = "NORTH1", "SOUTH2", "WEST03"
_SITE = {"municipio_id": "001", "estado_operacion": "ACTIVO"}

# Table name -> (constant column values, remaining column names, *rows).
TABLES = {
    "fact_egresos": (
        {"fecha_ingreso_id": 20210101, "edad_anios": 30},
        "id_egreso clues_establecimiento_id diagnostico_principal_cie10 fecha_egreso_id sexo_id "
        "dias_estancia esta_complicado",
        ("f1", NORTH, "D500", 20210105, 2, 2, True),
        ("f2", NORTH, "D500", 20210105, 2, 4, None),
        ("f3", SOUTH, "H60.1", 20210105, 1, 6, False),
        ("f4", WEST, "D48X", 20220105, 1, 9, True),
        ("f5", "GONE00", "H590", 20220105, 10, 1, False),
    ),
    "dim_clues": (
        _SITE,
        "clues_id nombre_unidad entidad_id institucion camas_sensibles quirofanos total_medicos",
        (NORTH, "ROBLE ALTO", "01", "SSA", 10, 1, 5),
        (SOUTH, "PINO VERDE", "01", "IMSS", 30, 1, 2),
        (WEST, "LAGO AZUL", "02", "SSA", 20, 1, None),
    ),
    "dim_cie10": (
        {},
        "codigo_cie10 grupo_cie10",
        ("D500", "Anemias"),
        ("H60.1", "Oido"),
        ("D48X", None),
    ),
    "dim_geografia": (
        {},
        "entidad_id municipio_id region_ssa",
        ("01", "001", "Centro"),
    ),
    "diagnosis_catalog": (
        {},
        "row_id edition codigo_cie10 descripcion",
        (1, 2022, "D500", "Anemia ferropénica"),
        (2, 2022, "H601", "Celulitis oído externo"),
        (3, 2023, "D50.0", "ANEMIA FERROPENICA"),
        (4, 2023, "H60.3", "Celulitis oído externo"),
        (5, 2023, "U07.1", "Virus identificado"),
        (6, 2024, "H603", "Celulitis oído externo"),
        (7, 2024, "U071", "Virus identificado"),
        (8, 2024, "Z000", "Examen general"),
    ),
    "raw_facilities": (
        _SITE | {"entidad_id": "01"},
        "row_id clues_id nombre_unidad institucion latitud",
        (1, " north1", "Roble Alto", "SSA", "19.5"),
        (2, "FRESH4", "Pino Verde", "IMSS", "19,5"),
        (3, "FRESH5", "Lago Azul", "PEMEX", None),
        (4, "FRESH6", "Monte Seco", "SSA", "-3"),
    ),
    "reported_facilities": (
        {"entidad_id": "01"},
        "row_id clues_id nombre_unidad institucion",
        (1, "TYPO01", "Pino Verde", "SSA"),
        (2, " typo01", "Pino Verde", "IMSS"),
        (3, "TYPO02", "Nada Igual", "SSA"),
    ),
    "raw_resources": (
        {},
        "clues anio camas_censables medicos enfermeras",
        ("north1", "2021", "4", "0", "3"),
        (NORTH, "2021", "8", None, "x"),
        (NORTH, "2023.0", "5", None, "1"),
        (NORTH, "2023", "3", None, "2"),
        (NORTH, None, "99", "99", "99"),
    ),
    "raw_discharges": (
        {
            "batch_id": 1,
            "received_at": datetime(2024, 1, 9),
            "fecha_ingreso": "20240101",
            "diagnostico": "D500",
        },
        "row_id clues fecha_egreso sexo edad dias_estancia",
        (1, NORTH, "20240102", "1", "0", ".5"),
        (2, NORTH, "20240102", "9", "40", "NE"),
        (3, SOUTH, "20240102", "2", "999", "3"),
        (4, "typo01", "20240102", "2", "40", "0"),
        (5, "TYPO02", "20240102", "2", "40", None),
        (6, NORTH, None, "1", "40", "1"),
    ),
    "raw_unit_discharges": (
        {},
        "row_id extract_id edad tipo_edad",
        (1, 1, "730", "03"),
        (2, 2, "30", "3.0"),
        (3, 2, "6 meses", "3"),
        (4, 2, "18", "2"),
        (5, 2, "30", "9"),
        (6, 3, "30", "3"),
    ),
    "code_list_files": (
        {},
        "file_id extract_id file_name content",
        (1, 1, "CATTIPOEDAD.csv", b"ID,UNIDAD\n3,Meses\n"),
        (2, 1, "cattipoedad.CSV", "ID,UNIDAD\n3,Edad en días\n".encode("latin-1")),
        (3, 2, "CATTIPOEDAD.csv", b"ID,UNIDAD\n2,M\n3,A\n9,Se ignora\n"),
        (4, 3, "CATVEZ.csv", b"ID,VEZ\n3,A\n"),
    ),
}


@pytest.fixture(scope="module")
def folder(sample_folder, tmp_path_factory):
    target = tmp_path_factory.mktemp("by-hand")
    for name, (constants, columns, *rows) in TABLES.items():
        records = [
            constants | dict(zip(columns.split(), row, strict=True)) for row in rows
        ]
        schema = pq.read_schema(f"{sample_folder}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), target / f"{name}.parquet"
        )
    return str(target)


@pytest.fixture
def ask(spark, folder):
    return lambda query, *columns: collect_sorted_rows(query(spark, folder), *columns)


def test_chapters_use_code_ranges_instead_of_first_letter(ask):
    assert ask(analytics.alos_by_chapter) == [
        ("II", 1, 1, 9),
        ("III", 2, 1, 3),
        ("VII", 1, 1, 1),
        ("VIII", 1, 1, 6),
    ]


def test_edition_matching_handles_dots_accents_and_new_codes(ask):
    assert ask(
        matching.match_diagnosis_editions,
        "row_id",
        "master_edition",
        "match_row_id",
        "estatus",
    ) == [
        (3, 2022, 1, "Exacto"),
        (4, 2022, 2, "Encontrado"),
        (5, 2022, None, "No Encontrado"),
        (6, 2023, 4, "Exacto"),
        (7, 2023, 5, "Exacto"),
        (8, 2023, None, "No Encontrado"),
    ]


def test_recodes_historical_facts_matched_in_new_edition(ask):
    assert ask(matching.recode_fact_history)[1:] == [
        ("f2", "D500", "D50.0", "Exacto"),
        ("f3", "H60.1", "H60.3", "Encontrado"),
        ("f4", "D48X", None, "No Encontrado"),
        ("f5", "H590", None, "No Encontrado"),
    ]


def test_lineage_returns_earliest_code_and_fact_count(ask):
    assert ask(matching.diagnosis_code_lineage) == [
        (6, "H603", 2, 2022, "H601", 2, 1),
        (7, "U071", 5, 2023, "U07.1", 1, 0),
        (8, "Z000", 8, 2024, "Z000", 0, 0),
    ]


def test_repairs_facility_key_from_highest_scoring_report(ask):
    assert ask(matching.repair_facility_keys) == [
        ("TYPO01", 1, 2, 2, "FRESH4", 100),
        ("TYPO02", 1, 1, None, None, None),
    ]


def test_matches_facility_with_changed_key(ask):
    assert ask(matching.match_custom) == [
        (1, NORTH, 100, "Exacto"),
        (2, SOUTH, 100, "Encontrado"),
        (3, WEST, 100 - 40, "Encontrado"),
        (4, "", 0, "No Encontrado"),
    ]


def test_one_hot_indices_are_ordered_by_group_sex_and_institution(ask):
    assert ask(modeling.stay_features)[1:] == [
        ("f2", 4, 30, 2, "Anemias", "SSA", 10, 5, 0, 4, 8, 9),
        ("f3", 6, 30, 1, "Oido", "IMSS", 30, 2, 2, 3, 7, 9),
        ("f4", 9, 30, 1, "Desconocido", "SSA", 20, 0, 1, 3, 8, 9),
        ("f5", 1, 30, 10, "Desconocido", "Desconocido", 0, 0, 1, 5, 6, 9),
    ]


def test_dashboard_rollup_levels(ask):
    rows = ask(analytics.dashboard_measures)
    assert rows[:5] == [
        (2021, 0, "*", "*", "*", 3, 2, 4, 100 / 3),
        (2021, 1, "Centro", "*", "*", 3, 2, 4, 100 / 3),
        (2021, 2, "Centro", "01", "*", 3, 2, 4, 100 / 3),
        (2021, 3, "Centro", "01", "IMSS", 1, 1, 6, 0),
        (2021, 3, "Centro", "01", "SSA", 2, 1, 3, 50),
    ]
    assert (
        rows[6] == (2022, 1, "Desconocido", "*", "*", 2, 2, 5, 50) and len(rows) == 11
    )


def test_case_mix_uses_diagnosis_mean_as_expected_stay(spark, folder):
    facts = spark.read.parquet(f"{folder}/fact_egresos.parquet").replace(
        {"H60.1": "D500", WEST: SOUTH}
    )
    assert collect_sorted_rows(kpis.case_mix_adjusted_stay(facts)) == [
        ("GONE00", 1, 1, 1, 1),
        (NORTH, 2, 3, 4, 6 / 8),
        (SOUTH, 2, 7.5, 6.5, 15 / 13),
    ]


def test_resource_correlation_uses_mean_stay_per_facility(ask):
    # Mean stays are 3, 6 and 9 days. Their correlation with 10, 30 and 20 beds is 30 / sqrt(18 * 200).
    actual = {
        name: (n, value) for name, n, value in ask(analytics.resource_stay_correlation)
    }
    assert actual["camas_sensibles"] == (3, pytest.approx(0.5)) and actual[
        "total_medicos"
    ] == (2, pytest.approx(-1))
    assert actual["quirofanos"] == (3, None) and actual["consultorios"] == (0, None)


def test_coverage_counts_reported_zero_as_complete(ask):
    assert ask(quality.coverage_by_state_year) == [
        ("01", 2024, 3, 1, 100 / 3, True),
        ("Desconocido", 2024, 2, 1, 50, False),
    ]


def test_enriches_facilities_with_max_counts_from_latest_census(ask):
    columns = (
        "row_id",
        "clues_id",
        "latitud",
        "anio",
        "camas_censables",
        "medicos",
        "enfermeras",
    )
    actual = ask(cleaning.enrich_facilities, *columns)
    assert actual[:2] == [
        (1, NORTH, 19.5, 2023, 5, None, 2),
        (2, "FRESH4", None, None, None, None, None),
    ]


def test_flags_short_and_unknown_stays_separately(ask):
    assert ask(cleaning.flag_short_stay) == [
        (1, 0, True, False),
        (2, 0, False, True),
        (3, 3, False, False),
        (4, 0, True, False),
        (5, 0, False, True),
    ]


def test_workload_ratios_require_positive_denominator_from_same_year(ask):
    assert ask(analytics.capacity_workload)[1:4] == [
        (NORTH, 2021, True, 8, 0, 3, 2, 6, 3, 0.25, None, 2),
        (NORTH, 2023, True, 5, None, 2, 0, 0, None, 0, None, 0),
        (SOUTH, 2021, False, None, None, None, 1, 6, 6, None, None, None),
    ]


def test_decodes_age_units_with_per_extract_code_list(ask):
    assert ask(
        cleaning.decode_age_units, "row_id", "unidad_edad", "edad_decimal", "edad_anios"
    ) == [
        (1, "days", 2, 2),
        (2, "years", 30, 30),
        (3, "months", 0.5, 0),
        (4, "months", 1.5, 1),
        (5, None, None, None),
        (6, None, None, None),
    ]


def test_report_scans_facts_at_most_five_times_and_matches_queries(
    spark, awkward_folder, tmp_path
):
    tables = read_tables_by_name(spark, awkward_folder, analytics.STORED_TABLES)
    facts = tables["fact_egresos"]
    rows_read = spark.sparkContext.accumulator(0)
    counting_predicate = (
        F.udf(lambda: rows_read.add(1), "boolean").asNondeterministic()().isNull()
    )
    write_report(
        tables | {"fact_egresos": facts.filter(counting_predicate)}, str(tmp_path)
    )
    assert 0 < rows_read.value <= 5 * facts.count()

    sections = TableStore(spark, str(tmp_path)).tables()
    assert len(sections) == 13
    for name in sections.keys() - {"inventory", "summary"}:
        query = getattr(analytics, name, None) or getattr(quality, name)
        assert_same_rows(
            sections[name].collect(), query(spark, awkward_folder).collect()
        )
