"""Test that large CSV files are parsed in parallel and yield the same rows as a single-task read."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from wardlake.plans.ingest import ingest, read_delivery
from wardlake.session import session_settings
from wardlake.sources.csv_folders import read_text_table
from wardlake.sources.store import TableStore

SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "2k"}
# Synthetic notes. The long multiline value spans several splits, and its lines resemble CSV records.
NOTES = ['Peñón, "sur"\n1,ala\\ ', "x" * 20] * 300 + ["7,sala\n" * 1_000, "fin"]


def write_delivery(folder):
    records = (
        f'{row_id},"' + note.replace('"', '""') + '"'
        for row_id, note in enumerate(NOTES)
    )
    csv_by_table = {
        "raw_discharges": "\n".join(["row_id,nota", *records]),
        "raw_facilities": "row_id,nota\n1,a\n",
    }
    for name, text in csv_by_table.items():
        (folder / name).mkdir(parents=True)
        (folder / name / "a.csv").write_bytes(text.encode("latin-1"))
    return str(folder)


def test_large_file_is_split_across_partitions(spark, tmp_path):
    with session_settings(spark, SMALL_SPLITS):
        df = read_delivery(spark, write_delivery(tmp_path), spread=True)[
            "raw_discharges"
        ]
        rows = collect_sorted_rows(df.withColumn("task", F.spark_partition_id()))
    assert [row[:2] for row in rows] == list(enumerate(NOTES))
    partition_ids = [partition_id for *_, partition_id in rows]
    assert max(map(partition_ids.count, partition_ids)) < 80


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_splitting_malformed_files_preserves_values_and_row_ids(
    spark, tmp_path, line_end
):
    # Synthetic, deliberately malformed CSV: stray quotes, empty lines, records with missing or extra fields.
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        " ",
        "a",
        "ñ",
        "\xe2",
        "\\",
        "\n",
        "\r",
        line_end,
    ]
    rng = random.Random(3)
    folder = tmp_path / "estado=sur"
    folder.mkdir()
    for name, n_fragments in (
        ("a 1.csv", 12_000),
        ("b.csv", 100),
        ("c.csv", 6_000),
        ("d.csv.gz", 12_000),
    ):
        body = "".join(rng.choices(fragments, k=n_fragments))
        content = f'\xef\xbb\xbfaño,"b,c",d{line_end}{body}x",fiñ\n'.encode("latin-1")
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    unsplit_df = read_text_table(spark, str(tmp_path), numbered=True)
    with session_settings(spark, SMALL_SPLITS):
        split_df = read_text_table(spark, str(tmp_path), numbered=True)
        assert len(read_text_table(spark, str(tmp_path)).inputFiles()) >= 15
    assert split_df.dtypes == unsplit_df.dtypes
    assert (
        split_df.orderBy("row_id").collect() == unsplit_df.orderBy("row_id").collect()
    )


def test_large_file_with_mismatched_header_is_rejected(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(f"row_id,{name}\n" + "1,x\n" * 2_000)
    with session_settings(spark, SMALL_SPLITS), pytest.raises(
        Exception, match="header does not conform"
    ):
        read_text_table(spark, str(tmp_path)).collect()


def test_large_file_is_ingested_in_parallel(spark, tmp_path):
    with session_settings(spark, SMALL_SPLITS):
        report = ingest(spark, write_delivery(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(report)[0] == (
        "raw_discharges",
        "nota",
        len(NOTES),
        0,
        sum(map(len, NOTES)),
        "latin-1",
    )
    stored_df = TableStore(spark, str(tmp_path / "out")).read("raw_discharges")
    assert collect_sorted_rows(stored_df) == list(enumerate(NOTES))
    assert len(stored_df.inputFiles()) >= 9
