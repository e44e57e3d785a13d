"""Helpers for building small tables and comparing results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from wardlake.sources.tables import create_literal_table

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def apply(spark, column_fn, values, data_type="string"):
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_literal_table(
        spark, enumerate(values), f"position int, value {data_type}"
    ).repartition(1)
    return [
        result
        for _, result in sorted(
            df.select("position", column_fn(F.col("value"))).collect()
        )
    ]


def connect_duckdb(folder):
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual = sort_rows(map(tuple, actual))
    expected = sort_rows(map(tuple, expected))
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, statement, folder):
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement)
        spark_types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df.collect(), expected.fetchall())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
