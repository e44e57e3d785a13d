"""Run ad hoc SQL queries against the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query that references ``tables`` by name and uses ``:name`` parameter markers.

    Parameters are bound as values, never interpolated into the SQL. The tables are exposed as CTEs
    scoped to the query, so existing session views are unaffected.
    """
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{table{i}}})" for i, name in enumerate(tables)
    )
    table_bindings = {f"table{i}": table for i, table in enumerate(tables.values())}
    query = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} (\n{query}\n)", args=dict(parameters or {}), **table_bindings
    )


def run_count(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> int:
    """Return the first value of the query result as an integer, or 0 if it is null or there are no rows."""
    row = run_sql(spark, tables, statement, parameters).first()
    return 0 if row is None or row[0] is None else int(row[0])
