"""Edge case tests for the file readers. The corrupt files and malicious file names are synthetic."""

import csv
import io
import json
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from tests.made_up_files import (
    COMMA_EXTRACT,
    DBASE_EXTRACT,
    UTF8_BOM,
    PIPE_EXTRACT,
    make_file_table,
    make_page_table,
    make_parquet,
    make_zip,
)
from tests.support import physical_plan, collect_sorted_rows
from wardlake.plans.backfill import backfill_history
from wardlake.plans.extract_profile import profile_extracts
from wardlake.plans.landing import make_mirror_fetcher, land_files
from wardlake.sources.archives import read_archive_lines
from wardlake.sources.code_lists import read_code_list_cells
from wardlake.sources.csv_folders import read_text_table
from wardlake.sources.delimited import detect_encoding, parse_delimited
from wardlake.sources.extracts import read_delimited, read_extracts
from wardlake.sources.files import read_folder
from wardlake.sources.links import download_links
from wardlake.sources.manifest import compute_checksums, read_manifests, write_manifests
from wardlake.sources.parquet import check_parquet_files

LAYOUT = {"key": ("CLUES", "CVE_CLUES"), "days": ("DIASEST",)}


def test_latin1_csv_round_trip_preserves_text(spark, tmp_path):
    values = [
        "007",
        " padded\t",
        "Peña, S.A.",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "\n",
        " ",
        "#note",
        "\x85\xa0",
        "nul\0",
    ]
    with open(tmp_path / "a.csv", "w", encoding="latin-1", newline="") as file:
        rows = [
            ("value", "row_id"),
            *((value, i) for i, value in enumerate([*values, "", "N/A"])),
        ]
        csv.writer(file, lineterminator="\n").writerows(rows)
    df = read_text_table(spark, str(tmp_path))
    assert collect_sorted_rows(df, "row_id", "value") == list(
        enumerate([*values, None, None])
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_bom_is_stripped_from_first_column_name(spark, tmp_path, multiline):
    (tmp_path / "a.txt").write_bytes(UTF8_BOM + b"CLUES|EDAD\r\nPE\xd1A|09\r\n")
    df = read_text_table(
        spark, str(tmp_path / "a.txt"), separator="|", multiline=multiline
    )
    assert collect_sorted_rows(df, "CLUES", "EDAD") == [("PEÑA", "09")]


def test_header_mismatch_between_files_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_text_table(spark, str(tmp_path)).collect()


def test_preferred_header_alias_is_used_even_when_field_is_empty(spark):
    content = b'cve_clues, Clues ,CLUES\nlater,,repeat\n""\nx,' + b"y" * 200_000
    df = read_delimited(
        make_file_table(spark, ("a.CSV", content), ("a.xlsx", content)), LAYOUT
    )
    assert collect_sorted_rows(df) == [
        (1, 1, None, None),
        (1, 2, None, None),
        (1, 3, "y" * 200_000, None),
    ]


def test_reads_file_spanning_multiple_batches(spark):
    df = read_delimited(
        make_file_table(spark, ("a.csv", b"CLUES\n" + b"k\n" * 25_000)), LAYOUT
    )
    assert collect_sorted_rows(df, "record_no") == [(n,) for n in range(1, 25_001)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.text('a,"\r\n\\ñ', max_size=20), max_size=4), max_size=12),
    st.integers(1, 400),
)
def test_ragged_rows_keep_record_numbers_across_blocks(records, block_size):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["x", "y"], *records])
    _, blocks = parse_delimited(
        io.BytesIO(buffer.getvalue().encode("latin-1")), ",", block_size=block_size
    )
    actual = [
        row
        for record_nos, fields in blocks
        for row in zip(record_nos, *(field.to_pylist() for field in fields))
    ]
    assert actual == [
        (record_no, *[*record, None][:2])
        for record_no, record in enumerate(filter(None, records), 1)
    ]


def test_reports_corrupt_files_and_reads_valid_files(spark):
    uncompressed_zip = make_zip(
        ("ok.csv", COMMA_EXTRACT),
        ("seal.bin", b"0123456789"),
        method=zipfile.ZIP_STORED,
    )
    corrupt_files = [
        ("cut.dbf", DBASE_EXTRACT[:-3]),
        ("text.dbf", COMMA_EXTRACT),
        ("endless.dbf", DBASE_EXTRACT.replace(b"\r", b"x")),
        ("checksum.zip", uncompressed_zip.replace(b"0123456789", b"9876543210")),
        ("empty.zip", b""),
    ]
    scan = read_extracts(
        make_file_table(spark, ("good.dbf", DBASE_EXTRACT), *corrupt_files), LAYOUT
    )
    assert collect_sorted_rows(scan.rows) == [
        (1, 0, 1, "AAAAA1", "004"),
        (1, 0, 3, "PEÑA12", "2"),
    ]
    assert [error.split(":")[0] for _, error in collect_sorted_rows(scan.damaged)] == [
        name for name, _ in corrupt_files
    ]


def test_archive_entries_are_numbered_by_position(spark):
    first = ("año.TXT", UTF8_BOM + b"a\r\r\n\n\xf1")
    second = ("año.TXT", b"b\n")
    archive = make_zip(("dir/", b""), first, ("mark.csv", UTF8_BOM), second)
    assert collect_sorted_rows(
        read_archive_lines(make_file_table(spark, ("a.ZIP", archive))).rows.drop(
            "file_id"
        )
    ) == [
        (2, "año.TXT", 1, "a\r"),
        (2, "año.TXT", 2, ""),
        (2, "año.TXT", 3, "ñ"),
        (4, "año.TXT", 1, "b"),
    ]


@pytest.mark.parametrize(
    ("content", "encoding"),
    [
        (b"", "utf-8"),
        ("Ó–".encode(), "utf-8"),
        (b"\xd1\x96 \xf1", "cp1252"),
        (b"\x96\x81", "latin-1"),
        (UTF8_BOM + b"\xf1", "latin-1"),
    ],
)
def test_encoding_detection(content, encoding):
    assert detect_encoding(content) == encoding


def test_corrupt_code_list_does_not_block_other_files(spark):
    binary_content = bytes(range(256)) * 3 + b'"\r\0'
    cells_df = read_code_list_cells(
        make_file_table(
            spark, ("junk.csv", binary_content), ("good.csv", "AÑO\n01".encode())
        )
    )
    assert collect_sorted_rows(cells_df)[-1] == (2, 1, 1, "AÑO", "01", "utf-8")


def test_parquet_check_fails_on_corrupt_pages_with_valid_footer(spark):
    valid_parquet = make_parquet(a=list(range(1000)), b=[{"x": 1, "y": 2}] * 1000)
    files_df = make_file_table(
        spark,
        ("good", valid_parquet),
        ("pages", valid_parquet[:4] + b"\xff" * 60 + valid_parquet[64:]),
        ("gone", None),
    )
    assert collect_sorted_rows(
        check_parquet_files(files_df),
        "file_id",
        "check_name",
        "status",
        "n_rows",
        "n_columns",
    ) == [
        (1, "lectura_parquet", "OK", 1000, 2),
        (2, "lectura_parquet", "FAIL", None, None),
        (3, "existencia_archivo", "FAIL", None, None),
    ]


def test_links_are_extracted_only_from_anchor_elements(spark):
    html = """
        <!-- <a href="comment.zip"> --><script>'<a href="script.zip">'</script ><area href="area.zip">
        <img alt="<a href='attribute.zip'>"><abbr href="abbr.zip"><a data-href="data.zip" hreflang=x.zip>
        <a title="it's > href='title.zip'" HREF = ' /one.ZIP '>it's</a> 1 < 2 <a href=one.ZIP>
        <a\nhref="http://y.example/two.csv?a=1&amp;amp;b=2&copy=3"><a href="a&ntilde;o&#95;&#x33;&period;txt">
        <a href="page.zip.html"><a href="sheet.csv#top"><a href><a href="HTTP://z.example/four.rar"/>
    """
    links_df = download_links(make_page_table(spark, ("egresos", html)))
    assert [url for _, url in collect_sorted_rows(links_df, "link_no", "url")] == [
        "http://x.example/one.ZIP",
        "http://y.example/two.csv?a=1&amp;b=2&copy=3",
        "http://x.example/año_3.txt",
        "http://x.example/HTTP://z.example/four.rar",
    ]
    assert "Python" not in physical_plan(links_df) and "Exchange" not in physical_plan(
        links_df
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("a&hyphen;&ccaron;&numero;", "a‐č№"),
        ("a&#150;&#x1F600;&#000000000241b", "a–😀ñb"),
        ("a&#1114112;&amp;&#xD800;&#99999999999999999999;&bogus;", "a�&��&bogus;"),
        ("&ntilde_&ntildeo&&#;", "ñ_&ntildeo&&#;"),
    ],
)
def test_character_references_are_decoded_independently(spark, written, meant):
    links_df = download_links(
        make_page_table(
            spark, ("egresos", f'<svg><title/></svg><a href="{written}.zip">')
        )
    )
    assert collect_sorted_rows(links_df, "url") == [(f"http://x.example/{meant}.zip",)]


def test_large_html_is_parsed_without_truncation(spark):
    html = f"<!--{'x' * 500_000}--><a {'b=1 ' * 50_000} href='last.zip'>"
    links_df = download_links(make_page_table(spark, ("egresos", html)))
    assert collect_sorted_rows(links_df, "url") == [("http://x.example/last.zip",)]


@pytest.mark.parametrize("n_files", [9_000, 12_000])
def test_writes_one_json_manifest_per_source_regardless_of_file_count(
    spark, tmp_path, n_files
):
    files_df = make_file_table(
        spark, *((f"año{n}.csv", b"%d" % n) for n in range(n_files))
    )
    entries_df = compute_checksums(
        files_df.union(make_file_table(spark, ('line\n"break"},', b""), source="clues"))
    )
    assert read_manifests(spark, str(tmp_path)) is None
    assert collect_sorted_rows(
        write_manifests(entries_df, str(tmp_path)), *entries_df.columns
    ) == collect_sorted_rows(entries_df)
    manifests = [
        json.loads(path.read_bytes()) for path in sorted(tmp_path.glob("*/*/*.json"))
    ]
    assert [list(manifest) for manifest in manifests] == [
        ["timestamp", "source", "files"]
    ] * 2
    assert [(manifest["source"], len(manifest["files"])) for manifest in manifests] == [
        ("clues", 1),
        ("egresos", n_files),
    ]


def test_manifest_paths_resolve_for_long_file_names(spark, tmp_path):
    files = {
        "a" * length + ".zip": make_zip(("x.csv", b"%d" % length))
        for length in (226, 251, 300)
    }
    pages_df = make_page_table(
        spark, ("egresos", "".join(f"<a href='{name}'>" for name in files))
    )
    land_files(
        pages_df,
        make_mirror_fetcher(make_file_table(spark, *files.items())),
        str(tmp_path),
        "egresos",
    )
    paths = dict(
        collect_sorted_rows(
            read_manifests(spark, str(tmp_path / "egresos" / "_manifest")),
            "file",
            "path",
        )
    )
    assert {
        name: (tmp_path / "egresos" / path).read_bytes() for name, path in paths.items()
    } == files
    assert [paths[name] == name for name in files] == [True, True, False]


def test_landing_prevents_path_traversal_and_is_resumable(spark, tmp_path):
    archive = make_zip(
        ("dir/", b""), ("dir/a.csv", b"a"), ("../../escape.txt", b"b"), ("dir", b"c")
    )
    names = ["a_2023.zip", "b_2023.csv", "c_12023.csv"]
    pages_df = make_page_table(
        spark, ("egresos", "".join(f"<a href='{name}'>" for name in names))
    )
    folder = tmp_path / "egresos" / "2023"

    def run_landing(*files, **options):
        fetch = make_mirror_fetcher(make_file_table(spark, *files))
        return land_files(pages_df, fetch, str(tmp_path), "egresos", 2023, **options)

    assert collect_sorted_rows(run_landing(discover_only=True), "file") == [
        ("a_2023.zip",),
        ("b_2023.csv",),
    ]
    assert not folder.exists()

    first_rows = collect_sorted_rows(
        run_landing(("a_2023.zip", archive)), "file", "status", "n_extracted"
    )
    assert first_rows == [("a_2023.zip", "landed", 3), ("b_2023.csv", "unavailable", 0)]
    assert (folder / "a_2023.zip.unpacked" / "dir" / "a.csv").read_bytes() == b"a"
    assert [path.is_relative_to(folder) for path in tmp_path.rglob("escape.txt")] == [
        True
    ]

    resumed_df = run_landing(("a_2023.zip", b"changed"), ("b_2023.csv", b"new"))
    resumed_rows = collect_sorted_rows(resumed_df, "file", "status", "n_extracted")
    assert resumed_rows == [("a_2023.zip", "landed", 3), ("b_2023.csv", "landed", 0)]
    assert (folder / "a_2023.zip").read_bytes() == archive
    assert read_manifests(spark, str(folder / "_manifest")).count() == 2


def test_backfill_from_folder_is_idempotent(spark, store, tmp_path):
    extracts_dir = tmp_path / "extracts"
    extracts_dir.mkdir()
    archive = make_zip(("a.txt", PIPE_EXTRACT), ("codes.csv", b"ID,NAME\n1,x\n"))
    contents = {
        "a.zip": archive,
        "b.csv": COMMA_EXTRACT,
        "c.dbf": DBASE_EXTRACT,
        "d.zip": b"?",
    }
    for name, content in contents.items():
        (extracts_dir / name).write_bytes(content)
    for _ in range(2):
        yearly_stats_df = backfill_history(
            read_folder(spark, str(extracts_dir), "egresos"), store
        )
        assert collect_sorted_rows(yearly_stats_df) == [
            (2001, 1, 1, 1, 4.0),
            (2019, 1, 2, 2, 1.5),
            (2023, 1, 1, 1, 3.0),
        ]
    assert store.read("damaged_files").count() == 1
    assert all("anio=" in path for path in store.read("discharge_history").inputFiles())


def test_profile_extracts_writes_columns_and_date_samples(spark, store):
    profile_extracts(make_file_table(spark, ("a.txt", PIPE_EXTRACT)), store)
    assert ("CLUES", 1) in collect_sorted_rows(store.read("extract_columns"))
    assert collect_sorted_rows(
        store.read("extract_dates"), "column_name", "sample_no", "value"
    ) == [("egreso", 1, "2023-01-05"), ("egreso", 2, "x"), ("ingre", 1, "2023-01-02")]
