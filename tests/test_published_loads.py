"""Tests for loading published extracts, code lists and diagnosis archives. All files are synthetic."""

import re
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import plain_readers as plain
from tests.deliveries import GENERAL, discharges, facilities
from tests.made_up_files import make_dbf, make_file_table, make_zip
from tests.support import connect_duckdb, physical_plan, collect_sorted_rows
from wardlake.operators.cleaning import clean_facilities
from wardlake.plans import catalogs, new_stays
from wardlake.plans import load_steps as steps
from wardlake.queries import sql_forms, warehouse, warehouse_sql
from wardlake.sources.layouts import DIAGNOSIS_CATALOG, DISCHARGES
from wardlake.sources.tables import create_literal_table


@pytest.fixture
def known(spark, store):
    with store.run() as run:
        steps.upsert_facilities(run, clean_facilities(facilities(spark, {})))
    return store


def make_extract(*records):
    lines = (
        f"{GENERAL},{code},20190301,20190304,{age},{days}\n"
        for code, age, days in records
    )
    return ("CLUES,AFECPRIN,FECINGR,FECEGR,EDAD,DIASEST\n" + "".join(lines)).encode()


def test_load_extracts_deduplicates_stays_by_lowest_lineage_key(spark, known):
    widths = {"CLUES": 11, "CAUSA": 4, "FECINGR": 8, "FECEGR": 8, "DIASEST": 2}
    files = [
        (
            "a.zip",
            make_zip(
                ("note.pdf", b""),
                (
                    "x.csv",
                    make_extract(("A01", 130, 1), ("B02", 30, 2), ("B02", 30, 3)),
                ),
            ),
        ),
        ("b.csv", make_extract(("b02", 30, 4), ("C03", 40, -5), ("C03", 40, 6))),
        ("c.dbf", make_dbf(widths, [(GENERAL, "D04", "20010101", "20010108", "7")])),
        ("d.zip", b"cut off"),
    ]
    inserted_df = new_stays.load_extracts(known, make_file_table(spark, *files))
    assert collect_sorted_rows(
        inserted_df, *new_stays.LINEAGE_COLUMNS, "dias_estancia"
    ) == [(1, 2, 2, 2), (2, 0, 3, 6), (3, 0, 1, 7)]
    assert collect_sorted_rows(
        known.read("rejected_discharges"), *new_stays.LINEAGE_COLUMNS, "violations"
    ) == [(1, 2, 1, ["chk_edad_valida"]), (2, 0, 2, ["chk_dias_estancia_valida"])]
    counts = [
        known.read(name).count()
        for name in ("damaged_files", "dim_cie10", "dim_fecha", "dim_sexo")
    ]
    assert counts == [1, 4, 4, 3]

    rerun_df = new_stays.load_extracts(
        known,
        make_file_table(spark, *((f"copy-{name}", data) for name, data in files[::-1])),
    )
    assert (
        rerun_df.isEmpty()
        and known.read("fact_egresos").select("id_egreso").distinct().count() == 3
    )


def read_reference_records(name, content, layout, extensions=(".csv", ".txt")):
    """Return (member number, record number, *fields) for each record in a dBase, ZIP or delimited file."""
    if name.lower().endswith(".dbf"):
        return [(0, *row) for row in plain.read_dbase_rows(content, layout)]
    entries = (
        enumerate(plain.read_zip_entries(content), 1)
        if name.lower().endswith(".zip")
        else [(0, (name, content))]
    )
    return [
        (member_no, *row)
        for member_no, (path, data) in entries
        if path.lower().endswith(extensions)
        for row in plain.read_delimited_rows(path, data, layout)
    ]


def fetch_landed_files(connection, source):
    query = "SELECT file_id, file_name, content FROM landed_files WHERE source = ? AND content IS NOT NULL"
    return connection.execute(
        f"{query} ORDER BY landed_at DESC, file_id DESC", [source]
    ).fetchall()


def test_sample_extract_facts_match_reference_readers_and_sql(spark, sample_folder):
    with connect_duckdb(sample_folder) as connection:
        files = fetch_landed_files(connection, "egresos")
        records = sorted(
            (file_id, *row)
            for file_id, *file in files
            for row in read_reference_records(*file, DISCHARGES)
        )
        connection.register(
            "records",
            pd.DataFrame(
                records, columns=[*new_stays.LINEAGE_COLUMNS, *DISCHARGES]
            ).reset_index(),
        )
        connection.execute(
            f"""
            CREATE OR REPLACE VIEW raw_facilities AS FROM '{sample_folder}/raw_facilities.parquet' LIMIT 0;
            CREATE OR REPLACE VIEW raw_discharges AS
            SELECT index AS row_id, NULL::TEXT AS horas_estancia, NULL::TEXT AS complicacion, * FROM records"""
        )
        expected = connection.sql(
            f"""
            FROM ({warehouse_sql.NEW_FACTS}) ANTI JOIN fact_egresos USING ({sql_forms.STAY_KEY_SQL})
            QUALIFY row_id = min(row_id) OVER (PARTITION BY {sql_forms.STAY_KEY_SQL}) ORDER BY row_id"""
        ).fetchall()
    actual = collect_sorted_rows(
        warehouse.load_published_extracts(spark, sample_folder).drop("id_egreso")
    )
    assert actual and actual == [
        (*records[row_id][:3], *values) for row_id, *values in expected
    ]


def test_redelivered_stays_with_new_ids_are_not_reloaded(spark, known):
    rows = [
        {"dias_estancia": "-1"},
        {},
        {"batch_id": 2, "dias_estancia": "9"},
        {"batch_id": 3, "clues": None},
    ]
    first_stats_df = new_stays.load_new_stays(known, discharges(spark, *rows))
    assert collect_sorted_rows(first_stats_df) == [
        (1, 2, 1, 0, 0, 1, 5),
        (2, 1, 1, 0, 1, 0, 0),
        (3, 1, 0, 0, 0, 0, 0),
    ]
    second_stats_df = new_stays.load_new_stays(
        known, discharges(spark, {"row_id": 7}, {"row_id": 8}, {"edad": "46"})
    )
    assert collect_sorted_rows(second_stats_df) == [(1, 3, 3, 2, 0, 1, 5)]
    assert collect_sorted_rows(known.read("fact_egresos"), "edad_anios") == [
        (45,),
        (46,),
    ]


def test_load_code_lists_is_insert_only(spark, store):
    files_df = make_file_table(
        spark,
        ("CATSEXO.csv", b"A,B\n1,Hombre\n2,femenino\n3,Viejo\n"),
        (
            "catsexo.CSV",
            f"X,Y\n03.0,\xa0Intersexual\n3,Otro\nTotal,4\n5,NA\n6,{'x' * 51}\n".encode(
                "latin-1"
            ),
        ),
        ("CATTIPOSERV.csv", "X,Y\n4,Corta estancia €\n".encode()),
        ("CATTIPOSERV.csv", b"ONLY\n5,surplus\n"),
        ("CATVEZ.csv", b"X,Y\n7,ignored\n"),
        ("CATSEXO.csv", None),
    )
    members_df = catalogs.load_code_lists(store, files_df)
    assert members_df.count() == 27 and collect_sorted_rows(
        members_df.filter("n_files > 0")
    ) == [
        ("dim_sexo", 1, "MASCULINO", None, 1, 1),
        ("dim_sexo", 2, "FEMENINO", None, 1, 0),
        ("dim_sexo", 3, "INTERSEXUAL", 2, 2, 2),
        ("dim_tipo_ingreso", 4, "CORTA ESTANCIA", 3, 1, 0),
    ]
    assert (
        catalogs.load_code_lists(store, files_df)
        .filter("file_id IS NOT NULL")
        .isEmpty()
    )
    assert store.read("dim_sexo").count() == 4
    assert collect_sorted_rows(
        store.read("rejected_codes"), "file_id", "record_no", "violations"
    ) == [
        (2, 3, ["codigo_integer"]),
        (2, 4, ["descripcion_not_empty"]),
        (2, 5, ["descripcion_length"]),
        (4, 1, ["descripcion_not_empty"]),
    ]


def test_sample_sex_code_lists_match_reference_reader(spark, sample_folder):
    with connect_duckdb(sample_folder) as connection:
        code_lists_sql = "SELECT file_id, content FROM code_list_files WHERE lower(file_name) = 'catsexo.csv'"
        records = [
            {
                "file_id": file_id,
                "number": record_no,
                "code": record[0],
                "meaning": plain.normalize_null(record[1]),
            }
            for file_id, content in connection.sql(code_lists_sql).fetchall()
            for _, header, file_records in [plain.read_code_list(content or b"")]
            for record_no, record in enumerate(file_records)
            if len(record[: len(header)]) > 1
        ]
        valid_codes_sql = f"""
            SELECT file_id, {sql_forms.integer("code")} AS codigo, trim({sql_forms.fold("meaning")}) AS wording
            FROM (SELECT unnest($1, recursive := true)), {sql_forms.ASCII_LOOKUP}
            WHERE codigo IS NOT NULL AND length(wording) BETWEEN 1 AND 50 ORDER BY file_id DESC, number"""
        valid_codes = connection.execute(valid_codes_sql, [records]).fetchall()
    members = {
        1: ("MASCULINO", None),
        2: ("FEMENINO", None),
        9: ("NO ESPECIFICADO", None),
    }
    source_files = defaultdict(set)
    conflicting_files = defaultdict(set)
    for file_id, code, description in valid_codes:
        source_files[code].add(file_id)
        if members.setdefault(code, (description, file_id))[0] != description:
            conflicting_files[code].add(file_id)
    actual_df = (
        warehouse.load_code_lists(spark, sample_folder)
        .filter("dimension = 'dim_sexo'")
        .drop("dimension")
    )
    expected = [
        (code, *member, len(source_files[code]), len(conflicting_files[code]))
        for code, member in members.items()
    ]
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_sample_diagnosis_dimension_matches_reference_merge(spark, sample_folder):
    def normalize_code(code):
        return re.sub("[^a-z0-9]", "", (code or "").lower())

    with connect_duckdb(sample_folder) as connection:
        archives = [
            file
            for file in fetch_landed_files(connection, "cie10")
            if file[1].lower().endswith(".zip")
        ]
        existing_rows = connection.sql("FROM dim_cie10").fetchall()
    latest_by_code = {}
    for file_id, *file in archives:
        for _, _, *fields in read_reference_records(*file, DIAGNOSIS_CATALOG, ".csv"):
            code, *attrs = ((value or "").strip() or None for value in fields)
            if (
                attrs[0]
                and 0 < len(normalize_code(code)) <= 10
                and all(len(attr or "") <= 250 for attr in attrs[1:])
            ):
                latest_by_code.setdefault(normalize_code(code), (attrs, file_id))
    existing_codes = {normalize_code(code) for code, *_ in existing_rows}
    expected = [
        (code.upper(), *attrs, "inserted", source_id)
        for code, (attrs, source_id) in latest_by_code.items()
        if code not in existing_codes
    ]
    for code, *existing_attrs in existing_rows:
        attrs, source_id = latest_by_code.get(
            normalize_code(code) if existing_attrs[0] == "Inferred/Desconocido" else "",
            (existing_attrs, None),
        )
        expected.append(
            (code, *attrs, "kept" if source_id is None else "filled", source_id)
        )
    assert latest_by_code and collect_sorted_rows(
        warehouse.load_diagnosis_catalog(spark, sample_folder)
    ) == sorted(expected)


def test_latest_catalog_fills_placeholders_and_inserts_new_codes(spark, store):
    placeholder = "Inferred/Desconocido"
    existing_rows = [
        ("A01.1", placeholder, None, None),
        ("A011", placeholder, "g", None),
        ("B02", "Known", None, None),
    ]
    schema = "codigo_cie10 string, descripcion string, grupo_cie10 string, capitulo_cie10 string"
    store.replace_all({"dim_cie10": create_literal_table(spark, existing_rows, schema)})
    header = b"Descripcion,CODIGO,CAPITULO\n"
    latest_csv = header + b" Late\xa0,a01.1,I\nNext,A011,\n"
    files_df = make_file_table(
        spark,
        (
            "late.ZIP",
            make_zip(("a.txt", header + b"Text,A011,\n"), ("b.CSV", latest_csv)),
        ),
        (
            "early.zip",
            make_zip(
                (
                    "a.csv",
                    header
                    + b"Early,A011,\nOther,B02,\nNew,c03.9, \n ,D04,\nDots,..,\n",
                )
            ),
        ),
        ("loose.csv", header + b"Loose,E05,\n"),
        ("cut.zip", b"PK"),
    ).withColumn("landed_at", F.timestamp_seconds(-F.col("file_id")))

    merged = collect_sorted_rows(catalogs.load_diagnosis_catalog(store, files_df))
    assert merged == [
        ("A01.1", "Late", None, "I", "filled", 1),
        ("A011", "Late", None, "I", "filled", 1),
        ("B02", "Known", None, None, "kept", None),
        ("C039", "New", None, None, "inserted", 2),
    ]
    assert set(
        collect_sorted_rows(catalogs.load_diagnosis_catalog(store, files_df), "action")
    ) == {("kept",)}
    assert collect_sorted_rows(store.read("dim_cie10")) == [row[:4] for row in merged]
    counts = [
        store.read(name).count()
        for name in ("published_diagnoses", "rejected_diagnoses", "damaged_files")
    ]
    assert counts == [5, 2, 1]


def test_only_existing_or_duplicate_stays_are_joined_back_without_sort_aggregate(
    spark, known, monkeypatch
):
    new_stays.load_new_stays(known, discharges(spark, {"edad": "1"}, {"edad": "9"}))
    materialized_dfs = {}
    materialize = new_stays.materialize
    monkeypatch.setattr(
        new_stays,
        "materialize",
        lambda df, label: materialize(materialized_dfs.setdefault(label, df), label),
    )
    stats_df = new_stays.load_new_stays(
        known, discharges(spark, *({"edad": age} for age in "12234"))
    )
    assert collect_sorted_rows(stats_df) == [(1, 5, 5, 1, 1, 3, 15)]
    assert "SortAggregate" not in physical_plan(materialized_dfs["stays"])
    assert collect_sorted_rows(materialized_dfs["stays"], "edad_anios") == [(1,), (2,)]
