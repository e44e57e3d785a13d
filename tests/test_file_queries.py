"""Compare the file queries with single-machine reference readers that scan every file."""

import hashlib
import io
import re
import statistics
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import plain_readers as plain
from tests.support import assert_same_rows
from wardlake.queries import files
from wardlake.queries.cleaning_sql import CLEAN_DISCHARGES
from wardlake.queries.sql_forms import STAY_KEY_SQL
from wardlake.sources import layouts


@pytest.fixture(
    scope="module", params=["sample_folder", "awkward_folder", "empty_folder"]
)
def folder(request):
    return request.getfixturevalue(request.param)


def read_landed_files(folder, source=None, endings=""):
    """Return (file_id, file_name, content) for each matching file with non-null content."""
    return [
        (file["file_id"], file["file_name"], file["content"])
        for file in pq.read_table(f"{folder}/landed_files.parquet").to_pylist()
        if source in (None, file["source"])
        and file["content"] is not None
        and file["file_name"].lower().endswith(endings)
    ]


def expected_delimited_rows(folder, source, endings, layout):
    landed_files = read_landed_files(folder, source, endings)
    return [
        (i, *row)
        for i, name, content in landed_files
        for row in plain.read_delimited_rows(name, content, layout)
    ]


def expected_dbase_rows(folder):
    landed_files = read_landed_files(folder, "egresos", ".dbf")
    return [
        (i, *row)
        for i, _, content in landed_files
        for row in plain.read_dbase_rows(content, layouts.DISCHARGES)
    ]


def expected_links(folder):
    pages = (
        pq.read_table(f"{folder}/portal_pages.parquet").sort_by("page_id").to_pylist()
    )
    return [
        (page["page_id"], link_no, url, page["source"])
        for page in pages
        for link_no, url in enumerate(
            plain.extract_page_links(page["html"], page["base_url"]), 1
        )
    ]


def file_name(url, source):
    defaults = {"egresos": "archivo_dgis", "clues": "clues.xlsx", "cie10": "cie10.zip"}
    return url.rpartition("/")[2].partition("?")[0] or defaults[source]


@pytest.mark.parametrize(
    ("query", "source", "endings", "layout"),
    [
        (files.scan_latin1_csv, "clues", ".csv", layouts.FACILITY_CATALOG),
        (files.scan_pipe_bom, "egresos", ".txt", layouts.PIPE_EXTRACT),
        (files.resolve_layout, "egresos", (".csv", ".txt"), layouts.DISCHARGES),
    ],
)
def test_delimited_files(spark, folder, query, source, endings, layout):
    assert_same_rows(
        query(spark, folder).collect(),
        expected_delimited_rows(folder, source, endings, layout),
    )


def test_dbase_tables(spark, folder):
    assert_same_rows(
        files.scan_dbf_extracts(spark, folder).collect(), expected_dbase_rows(folder)
    )


def test_zip_member_lines(spark, folder):
    expected = [
        (i, member_no, member, line_no, line.removesuffix("\n").removesuffix("\r"))
        for i, _, archive in read_landed_files(folder, endings=".zip")
        for member_no, (member, content) in enumerate(
            plain.read_zip_entries(archive), 1
        )
        if member.lower().endswith((".csv", ".txt"))
        for line_no, line in enumerate(
            re.findall(".*\n|.+", plain.strip_bom(content).decode("latin-1")), 1
        )
    ]
    assert_same_rows(files.scan_zip_members(spark, folder).collect(), expected)


def test_code_lists(spark, folder):
    cells, summaries = [], []
    for i, name, content in read_landed_files(folder, "catalogos"):
        if name.endswith(".csv"):
            encoding, header, records = plain.read_code_list(content)
            preview = [
                plain.normalize_null(r[0]) or ""
                for r in (records if len(records) <= 20 else records[:10])
            ]
            summaries.append(
                (
                    i,
                    name,
                    encoding,
                    len(header),
                    "|".join(header),
                    len(records),
                    "|".join(preview),
                )
            )
            for record_no, record in enumerate(records, 1):
                fields = enumerate(zip(header, record + [""] * len(header)), 1)
                cells += [
                    (i, record_no, pos, column, plain.normalize_null(v), encoding)
                    for pos, (column, v) in fields
                ]
    assert_same_rows(files.extract_dimension_catalogs(spark, folder).collect(), cells)
    assert_same_rows(files.scan_catalog_folder(spark, folder).collect(), summaries)


def test_parquet_validation_results(spark, folder):
    def validate_parquet(content):
        if content is None:
            return "existencia_archivo", "FAIL", None, None
        try:
            return "lectura_parquet", "OK", *pq.read_table(io.BytesIO(content)).shape
        except (pa.ArrowException, OSError):
            return "lectura_parquet", "FAIL", None, None

    exports = pq.read_table(
        f"{folder}/landed_files.parquet", filters=[("source", "=", "exports")]
    )
    expected = [
        (f["file_id"], f["file_name"], *validate_parquet(f["content"]))
        for f in exports.to_pylist()
    ]
    assert_same_rows(files.scan_parquet_guarded(spark, folder).collect(), expected)


def test_links_and_pending_files(spark, folder):
    links = expected_links(folder)
    assert_same_rows(
        files.extract_download_links(spark, folder).collect(),
        [link[:3] for link in links],
    )
    links_2023 = [link[:3] for link in links if "2023" in re.findall("[0-9]+", link[2])]
    assert_same_rows(files.filter_links_by_year(spark, folder).collect(), links_2023)

    candidates = {}
    for page_id, link_no, url, source in links:
        if source == "egresos" or (source in ("clues", "cie10") and link_no == 1):
            candidates.setdefault((source, file_name(url, source)), (url, page_id))
    landed = {
        (source, file[1])
        for source in ("egresos", "clues", "cie10")
        for file in read_landed_files(folder, source)
    }
    expected = [key + link for key, link in candidates.items() if key not in landed]
    assert_same_rows(files.pending_files(spark, folder).collect(), expected)


def test_land_source_files_for_one_year(spark, folder):
    landed_files = (
        pq.read_table(f"{folder}/landed_files.parquet").sort_by("file_id").to_pylist()
    )
    content_by_url = {
        file["url"]: file["content"]
        for file in landed_files
        if file["content"] is not None
    }
    urls = {
        file_name(url, source): url
        for _, _, url, source in reversed(expected_links(folder))
        if source == "egresos" and "2023" in re.findall("[0-9]+", url)
    }

    def expected_result(name, url):
        if url not in content_by_url:
            return "unavailable", None, 0
        entries = (
            plain.read_zip_entries(content_by_url[url])
            if name.lower().endswith(".zip")
            else []
        )
        return (
            "landed",
            hashlib.sha256(content_by_url[url]).hexdigest(),
            sum(path[-1] != "/" for path, _ in entries),
        )

    expected = [(name, url, *expected_result(name, url)) for name, url in urls.items()]
    assert_same_rows(files.land_source_files(spark, folder).collect(), expected)


def test_extract_profile(spark, folder):
    rows = expected_delimited_rows(folder, "egresos", ".txt", layouts.PIPE_EXTRACT)
    columns = {
        name: [row[pos] for row in rows]
        for pos, name in enumerate(layouts.PIPE_EXTRACT, 2)
    }

    def percent(count):
        return 100 * count / len(rows) if rows else None

    expected = [("shape", "*", "rows", len(rows))]
    for name, limit in {
        "afecprin": 15,
        "entidad": 10,
        "sexo": None,
        "motegre": None,
    }.items():
        top_values = Counter(sorted(filter(None, columns[name]))).most_common(limit)
        expected += [("top", name, value, count) for value, count in top_values]
    number_pattern = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)(e\d+)?\s*")
    days = [
        float(value)
        for value in columns["dias_esta"]
        if number_pattern.fullmatch(value or "")
    ]
    aggregations = {"mean": statistics.fmean, "median": statistics.median, "max": max}
    stay_metrics = {
        metric: aggregate(days) if days else None
        for metric, aggregate in aggregations.items()
    }
    stay_metrics |= {"zeros": days.count(0), "zeros_pct": percent(days.count(0))}
    expected += [("stay", "dias_esta", *item) for item in stay_metrics.items()]
    for name in "clues afecprin egreso sexo edad motegre proced diag_ini".split():
        sentinel_count = sum(
            value in ("-1", "8888", "88", "9", "99", "NE") for value in columns[name]
        )
        null_metrics = {
            "count": sentinel_count,
            "pct": percent(sentinel_count),
            "nulls": columns[name].count(None),
        }
        expected += [("implicit_nulls", name, *item) for item in null_metrics.items()]
    for name in "clues afecprin sexo entidad motegre proced tipserv".split():
        expected.append(("distinct", name, "count", len(set(columns[name]) - {None})))
    assert_same_rows(files.profile_extract(spark, folder).collect(), expected)


def test_history_backfill_by_year(spark, folder):
    records = expected_delimited_rows(
        folder, "egresos", (".csv", ".txt"), layouts.DISCHARGES
    ) + expected_dbase_rows(folder)
    records += [
        (i, *row)
        for i, _, archive in read_landed_files(folder, "egresos", ".zip")
        for name, content in plain.read_zip_entries(archive)
        if name.lower().endswith((".csv", ".txt"))
        for row in plain.read_delimited_rows(name, content, layouts.DISCHARGES)
    ]
    string_columns = [*layouts.DISCHARGES, "horas_estancia", "complicacion"]
    schema = pa.schema(
        [("row_id", pa.int64()), *((name, pa.string()) for name in string_columns)]
    )
    raw_rows = [
        dict(zip(schema.names, (file_id, *values))) for file_id, _, *values in records
    ]
    connection = duckdb.connect().register(
        "raw_discharges", pa.Table.from_pylist(raw_rows, schema)
    )
    statement = f"""
        SELECT year(fecha_egreso), count(DISTINCT row_id), count(*), count(DISTINCT ({STAY_KEY_SQL})),
               avg(dias_estancia)
        FROM ({CLEAN_DISCHARGES}) GROUP BY 1"""
    assert_same_rows(
        files.history_backfill(spark, folder).collect(),
        connection.sql(statement).fetchall(),
    )
