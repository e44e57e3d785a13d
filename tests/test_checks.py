from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, physical_plan, collect_sorted_rows
from wardlake.operators.checks import (
    CodeLengthCheck,
    ColumnCountCheck,
    NullRateCheck,
    EmptyRowsCheck,
    ForeignKeyCheck,
    NumericRangeCheck,
    PrimaryKeyCheck,
    run_checks,
)
from wardlake.operators.validation_log import ValidationLog, summarize_findings
from wardlake.plans.validation import validate_folder
from wardlake.queries import quality, quality_sql
from wardlake.sources.parquet import read_parquet_or_log
from wardlake.sources.tables import create_literal_table, read_table


@pytest.fixture(scope="module")
def findings(spark):
    rows = [
        (1, "a", "5", 1.0),
        (2, "a", "x", float("nan")),
        (3, None, "-1", None),
        (4, None, None, None),
        (5, "c", "200", 9.0),
    ]
    tables = {
        "t": create_literal_table(
            spark, rows, "row_id int, key string, age string, size double"
        ),
        "parent": create_literal_table(spark, [("a",), ("a",), (None,)], "id string"),
        "ids": spark.range(12).toDF("row_id"),
        "nearly_full": spark.range(4000).select(F.nullif("id", F.lit(0)).alias("id")),
    }
    return lambda check, *metrics: collect_sorted_rows(
        run_checks(tables, [check]), "check_name", "status", *metrics
    )


def test_primary_key(findings):
    valid_result, invalid_result = (
        findings(PrimaryKeyCheck("t", [column]), "n_bad")
        for column in ("row_id", "key")
    )
    assert valid_result == [("pk_sin_nulos", "OK", 0), ("pk_unicidad", "OK", 0)]
    assert invalid_result == [("pk_sin_nulos", "FAIL", 2), ("pk_unicidad", "FAIL", 4)]
    assert findings(PrimaryKeyCheck("t", ["key", "absent"]), "n_bad") == [
        ("pk_columnas_existen", "FAIL", None)
    ]


def test_foreign_key_orphans_and_nulls(findings):
    assert findings(
        ForeignKeyCheck("t", "key", "parent", "id"), "n_bad", "sample", "null_pct"
    ) == [
        ("fk_key->id", "FAIL", 1, "c", None),
        ("fk_key_nulos", "WARN", 2, None, 40.0),
    ]
    lenient_check = ForeignKeyCheck(
        "t", "key", "parent", "id", accepted_orphans=1, null_threshold=40
    )
    assert findings(lenient_check) == [("fk_key->id", "WARN"), ("fk_key_nulos", "INFO")]
    passing_check = ForeignKeyCheck("t", "row_id", "ids", "row_id")
    assert findings(passing_check, "sample") == [("fk_row_id->row_id", "OK", None)]
    assert findings(ForeignKeyCheck("t", "key", "parent", "absent"), "n_bad") == [
        ("fk_key->absent", "FAIL", None)
    ]


def test_foreign_key_samples_five_lowest_orphan_keys(findings):
    result = findings(
        ForeignKeyCheck("ids", "row_id", "t", "row_id"), "n_bad", "sample"
    )
    assert result == [("fk_row_id->row_id", "FAIL", 7, "0|6|7|8|9")]


@pytest.mark.parametrize(
    ("table", "column", "tolerance", "expected"),
    [
        ("t", "row_id", 0, ("OK", 0.0)),
        ("t", "age", 20, ("WARN", 20.0)),
        ("t", "age", 19.9, ("FAIL", 20.0)),
        ("t", "absent", 5, ("WARN", None)),
        ("nearly_full", "id", 0, ("WARN", 0.0)),
    ],
)
def test_null_rate(findings, table, column, tolerance, expected):
    check = NullRateCheck(table, column, "why", tolerance)
    assert findings(check, "null_pct") == [(f"nulos_{column}", *expected)]


def test_numeric_range(findings):
    metrics = "n_numbers", "n_below", "n_above"
    assert findings(NumericRangeCheck("t", "age", 0, 120), *metrics) == [
        ("rango_age", "WARN", 3, 1, 1)
    ]
    assert findings(NumericRangeCheck("t", "size", 1, 9), *metrics) == [
        ("rango_size", "OK", 2, 0, 0)
    ]
    assert (
        findings(NumericRangeCheck("t", "key", 0))
        == findings(NumericRangeCheck("t", "absent", 0))
        == []
    )


def test_column_count_and_empty_rows(findings):
    assert findings(ColumnCountCheck("t", 0)) == [("conteo_columnas", "WARN")]
    assert (
        findings(ColumnCountCheck("t", 1))
        == findings(ColumnCountCheck("t", 30))
        == [("conteo_columnas", "OK")]
    )
    assert findings(EmptyRowsCheck("t"), "n_found") == [("filas_vacias", "FAIL", 1)]
    assert findings(EmptyRowsCheck("t", audit_columns=()), "n_found") == [
        ("filas_vacias", "OK", 0)
    ]
    assert findings(EmptyRowsCheck("ids"), "n_found") == [
        ("filas_vacias", "WARN", None)
    ]


def test_code_length(findings):
    assert findings(CodeLengthCheck("t", "age", 2), "n_bad") == [
        ("longitud_age", "FAIL", 2)
    ]
    assert findings(CodeLengthCheck("t", "key", 1), "n_bad") == [
        ("longitud_key", "OK", 0)
    ]
    assert findings(CodeLengthCheck("t", "absent", 1), "n_bad") == [
        ("longitud_absent", "FAIL", None)
    ]


def test_row_checks_share_one_scan(spark, sample_folder):
    tables = {"t": read_table(spark, sample_folder, "raw_discharges")}
    checks = [
        NullRateCheck("t", "clues", "why"),
        NumericRangeCheck("t", "edad", 0),
        EmptyRowsCheck("t"),
    ]
    assert physical_plan(run_checks(tables, checks)).count("FileScan") == 1


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_report_assigns_sequence_numbers_to_all_findings(spark, request, tables):
    folder = request.getfixturevalue(tables)
    log = quality.validation_report(spark, folder)
    assert_matches_sql(
        log.drop("detail", "checked_at"), quality_sql.NUMBERED_FINDINGS, folder
    )
    assert all(
        row.detail and datetime.strptime(row.checked_at, "%Y-%m-%dT%H:%M:%S")
        for row in log.collect()
    )


def test_report_is_written_as_single_csv_with_bom(spark, tmp_path):
    path = tmp_path / "new" / "folder" / "report.csv"
    log = ValidationLog(spark)
    log.record("z", "first", "warn", 'año, "dos"\nlíneas').record(
        "a", "second", "OK", "-"
    )
    assert collect_sorted_rows(
        log.write_csv(str(path)), "seq", "check_name", "status", "detail"
    ) == [
        (1, "first", "WARN", 'año, "dos"\nlíneas'),
        (2, "second", "OK", "-"),
    ]
    assert path.read_bytes().startswith(b"\xef\xbb\xbfseq,table_name,")
    assert not log.has_failures()
    assert log.record("a", "third", "FAIL", "-").has_failures()


def test_empty_log_preserves_columns(spark, tmp_path):
    report_df = ValidationLog(spark).write_csv(str(tmp_path / "report.csv"))
    assert (tmp_path / "report.csv").read_text("utf-8-sig").strip() == ",".join(
        report_df.columns
    )
    assert collect_sorted_rows(
        summarize_findings(report_df), "status_order", "status", "n_checks"
    ) == [(1, "FAIL", 0), (2, "WARN", 0), (3, "INFO", 0), (4, "OK", 0)]


def test_unknown_statuses_are_rejected(spark):
    with pytest.raises(ValueError, match="MAYBE"):
        ValidationLog(spark).record("t", "c", "MAYBE", "-")
    schema = "table_name string, check_name string, status string, detail string"
    log = ValidationLog(spark).add(
        create_literal_table(spark, [("t", "c", "MAYBE", "-")], schema)
    )
    with pytest.raises(PySparkException, match="MAYBE"):
        log.to_frame().collect()


def test_missing_tables_do_not_block_other_checks(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "a.parquet"))
    checks = [
        ForeignKeyCheck("a", "id", "b", "id"),
        EmptyRowsCheck("a"),
        EmptyRowsCheck("b"),
    ]
    log = validate_folder(spark, str(tmp_path), str(tmp_path / "report.csv"), checks)
    assert collect_sorted_rows(log, "seq", "table_name", "check_name", "status") == [
        (1, "b", "existencia_archivo", "FAIL"),
        (2, "a", "filas_vacias", "OK"),
    ]


def test_parquet_read_errors_are_logged_instead_of_raised(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "good"))
    (tmp_path / "bad.parquet").write_bytes(b"not Parquet")
    log = ValidationLog(spark)
    assert read_parquet_or_log(spark, str(tmp_path / "good"), log).count() == 3
    assert read_parquet_or_log(spark, str(tmp_path / "bad.parquet"), log) is None
    assert read_parquet_or_log(spark, str(tmp_path / "absent"), log, "facts") is None
    assert collect_sorted_rows(
        log.to_frame(), "table_name", "check_name", "status"
    ) == [
        ("bad.parquet", "lectura_parquet", "FAIL"),
        ("facts", "existencia_archivo", "FAIL"),
    ]
