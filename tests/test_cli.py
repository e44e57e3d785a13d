import pytest

from tests.deliveries import discharges, write_csv_delivery
from tests.made_up_files import PIPE_EXTRACT, make_zip
from wardlake.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_ingest_to_sql_query(spark, run, tmp_path):
    delivery = write_csv_delivery(tmp_path / "in")
    warehouse = tmp_path / "warehouse"
    assert "latin-1" in run("ingest", delivery, tmp_path / "raw")
    assert "valid_records" in run("clean", tmp_path / "raw", tmp_path / "staging")
    assert "dim_fecha" in run("load", delivery, warehouse, "--strict", "--single-line")
    for _ in range(2):
        run("load-increment", tmp_path / "raw", warehouse, "january")
    discharges(spark, {"edad": "90"}).write.parquet(str(tmp_path / "inbox"))
    run("stream", "facts", tmp_path / "inbox", warehouse, "--files-per-batch", 1)

    query = "SELECT count(*) FROM fact_egresos WHERE edad_anios > :age"
    assert (
        run("sql", warehouse, query, "--parameters", '{"age": 50}', "--count") == "3\n"
    )


def test_commands_run_on_existing_tables(spark, run, awkward_folder, tmp_path):
    warehouse = tmp_path / "warehouse"
    run("adopt", awkward_folder, warehouse, "fact_egresos", "dim_clues", "dim_cie10")
    assert "aborted" in run("load-batches", awkward_folder, warehouse)
    assert "hay_duplicados" in run("report", warehouse, tmp_path / "report")
    run("train", warehouse, tmp_path / "model", "--test-from", 20220101)
    run("score", awkward_folder, warehouse, tmp_path / "model", tmp_path / "scores")
    assert not spark.read.parquet(str(tmp_path / "scores")).isEmpty()

    facility_paths = (
        f"{awkward_folder}/{name}_facilities.parquet" for name in ("raw", "reported")
    )
    assert "Encontrado" in run(
        "match", "facilities", *facility_paths, tmp_path / "matches"
    )


def test_sql_output_is_not_truncated(spark, run, awkward_folder, tmp_path):
    run(
        "sql",
        awkward_folder,
        "SELECT id FROM range(1000)",
        "--output",
        tmp_path / "rows",
    )
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 1000


def test_published_files_are_loaded_into_warehouse(run, awkward_folder, tmp_path):
    warehouse = tmp_path / "warehouse"
    published = tmp_path / "published"
    published.mkdir()
    (published / "catsexo.csv").write_text("ID,NAME\n3,Intersexual\n")
    (published / "codes.zip").write_bytes(
        make_zip(("list.csv", b"CODIGO,DESCRIPCION\nB01.9,Varicela\n"))
    )
    (published / "2019.csv").write_text(
        "CLUES,CAUSA,FECINGR,FECEGR\nAAAAA1,B019,20190301,20190304\n"
    )
    run("adopt", awkward_folder, warehouse, "dim_clues")
    assert "INTERSEXUAL" in run("load-codes", published, warehouse)
    assert "inserted" in run("load-diagnoses", published, warehouse)
    run("load-extracts", published, warehouse)
    join_query = "SELECT descripcion FROM fact_egresos JOIN dim_cie10 ON codigo_cie10 = diagnostico_principal_cie10"
    assert "Varicela" in run("sql", warehouse, join_query)


def test_land_profile_and_backfill_commands(run, awkward_folder, tmp_path):
    assert "landed" in run("land", awkward_folder, tmp_path, "egresos", "--year", 2023)
    extracts = tmp_path / "egresos" / "2023"
    assert (extracts / "a_2023.TXT").read_bytes() == PIPE_EXTRACT
    assert "implicit_nulls" in run("profile", extracts, tmp_path / "profile")
    assert "|2023|2      |2 " in run("backfill", extracts, tmp_path / "history")


def test_failed_validation_writes_report_then_exits_with_error(
    run, awkward_folder, tmp_path
):
    with pytest.raises(SystemExit, match="Validation failed"):
        run("validate", awkward_folder, tmp_path / "report.csv")
    assert (tmp_path / "report.csv").is_file()
