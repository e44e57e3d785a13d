from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import connect_duckdb, physical_plan, collect_sorted_rows
from wardlake.operators import charts, occupancy, profiling
from wardlake.plans.report import write_report
from wardlake.plans.sql import run_count, run_sql
from wardlake.queries import analytics, quality
from wardlake.schema import FACILITY_KEY
from wardlake.sources.tables import create_literal_table, read_tables_by_name


def test_histogram_of_constant_column_is_centered_on_its_value(spark):
    bins = collect_sorted_rows(
        charts.histogram(spark.range(3).select(F.lit(40).alias("age")), "age")
    )
    assert (len(bins), bins[0][1], bins[-1][2]) == (20, 39.5, 40.5)
    assert [row for row in bins if row[3]] == [(11, 40.0, 40.05, 3, 40.0)]


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    df = create_literal_table(
        spark, [("a", days) for days in (0, 0, 0, 100)], "name string, days int"
    )
    assert collect_sorted_rows(charts.box_stats(df, "days", "name")) == [
        ("a", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1)
    ]


def test_occupancy_splits_bed_days_across_months(spark):
    stays = [
        ("A", 20240130, 20240301),
        ("A", 20240210, 20240212),
        ("A", 20240505, 20240505),
    ]
    facts = create_literal_table(
        spark,
        stays,
        f"{FACILITY_KEY} string, fecha_ingreso_id int, fecha_egreso_id int",
    )
    facilities = create_literal_table(
        spark,
        [("A", "09", 1)],
        "clues_id string, entidad_id string, camas_sensibles int",
    )
    assert collect_sorted_rows(occupancy.occupancy_trend(facts, facilities)) == [
        ("09", 202401, 2, 1, 2 / 31),
        ("09", 202402, 31, 1, 31 / 29),
    ]
    peak = occupancy.peak_census(facts, facilities)
    assert collect_sorted_rows(
        peak, "peak_census", "days_occupied", "days_over_capacity"
    ) == [(2, 31, 2)]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (analytics.alos_by_institution, "alos"),
        (analytics.alos_by_diagnosis, "alos"),
        (quality.duplicate_groups, "n_duplicados"),
    ],
)
def test_rankings_are_sorted_descending(spark, sample_folder, query, column):
    values = [row[column] for row in query(spark, sample_folder).collect()]
    assert values == sorted(values, reverse=True)


def test_inventory_is_sorted(spark, sample_folder):
    inventory = analytics.warehouse_inventory(spark, sample_folder).collect()
    assert inventory == sorted(inventory)


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder", "empty_folder"])
def test_approx_quantile_rank_error_is_within_one_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    statement = f"""SELECT {FACILITY_KEY}, list(horas_estancia ORDER BY horas_estancia) FROM fact_egresos
        WHERE horas_estancia IS NOT NULL GROUP BY 1"""
    hours_by_facility = dict(connect_duckdb(folder).sql(statement).fetchall())
    estimates = collect_sorted_rows(analytics.approx_stay_quantiles(spark, folder))
    assert [row[:2] for row in estimates] == [
        (key, p) for key in sorted(hours_by_facility) for p in (50, 90, 95)
    ]
    for key, percentile, n, estimate in estimates:
        assert n == len(hours_by_facility[key]) and estimate in hours_by_facility[key]
        assert (
            100 * bisect_right(hours_by_facility[key], estimate) >= (percentile - 1) * n
        )
        assert (
            100 * bisect_left(hours_by_facility[key], estimate) <= (percentile + 1) * n
        )


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder", "empty_folder"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    statement = """
        SELECT period, unnest(['clues', 'diagnostico', 'stay']), count(*),
               unnest([count(DISTINCT clues), count(DISTINCT diagnostico),
                       count(DISTINCT [clues, diagnostico, fecha_ingreso, edad, sexo])])
        FROM (SELECT *, unnest([year(received_at)::TEXT, 'all']) AS period FROM raw_discharges)
        GROUP BY period"""
    exact_counts = sorted(connect_duckdb(folder).sql(statement).fetchall())
    estimates = collect_sorted_rows(quality.approx_distinct_counts(spark, folder))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact_counts], rel=0.05, abs=2
    )


def test_approx_distinct_counts_distinguish_null_positions(spark):
    df = create_literal_table(
        spark, [("x", None, None), (None, "x", None)], "a string, b string, c string"
    )
    estimates = profiling.approx_distinct_counts(
        df, F.lit(2023), {"pair": ["a", "b"], "none": ["c"]}
    )
    assert collect_sorted_rows(
        estimates.filter("period = 'all'"), "item", "estimate"
    ) == [("none", 0), ("pair", 2)]


def test_bound_parameters_prevent_sql_injection(spark):
    tables = {
        "names": create_literal_table(
            spark, [("a",), ("' OR 'x' = 'x",)], "name string"
        )
    }
    statement = "WITH hits AS (SELECT *, '{a}' AS note FROM names WHERE name = :name) SELECT * FROM hits;"
    assert collect_sorted_rows(
        run_sql(spark, tables, statement, {"name": "' OR 'x' = 'x"})
    ) == [("' OR 'x' = 'x", "{a}")]
    assert not spark.catalog.tableExists("names")


def test_run_sql_preserves_order_by(spark):
    ordered_df = run_sql(
        spark,
        {"numbers": spark.range(50)},
        "SELECT id FROM numbers ORDER BY id DESC -- last",
    )
    assert [row.id for row in ordered_df.collect()] == list(reversed(range(50)))


@pytest.mark.parametrize(
    ("select", "expected"), [("count(*) + 2", 2), ("sum(id)", 0), ("id", 0)]
)
def test_run_count_returns_zero_for_null_or_empty_result(spark, select, expected):
    statement = f"SELECT {select} FROM numbers WHERE id > :floor"
    assert (
        run_count(spark, {"numbers": spark.range(5)}, statement, {"floor": 9})
        == expected
    )


def test_period_filter_is_pushed_down(spark, sample_folder, capsys):
    analytics.warehouse_sql(spark, sample_folder).explain("formatted")
    assert "GreaterThanOrEqual(fecha_egreso_id,20210101)" in capsys.readouterr().out


def test_star_view_does_not_shuffle_facts_for_small_dimensions(spark, sample_folder):
    assert "hashpartitioning" not in physical_plan(
        analytics.star_view(spark, sample_folder)
    )


def test_report_writes_all_sections(spark, awkward_folder, store):
    write_report(
        read_tables_by_name(spark, awkward_folder, analytics.STORED_TABLES),
        store.folder,
    )
    sections = store.tables()
    assert {
        "inventory",
        "kpi_overall",
        "age_histogram",
        "orphan_counts",
        "summary",
    } < set(sections)
    assert not any(df.isEmpty() for df in sections.values())
