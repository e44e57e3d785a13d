"""Additive fact table aggregates that can be rolled up, so many reports can share a few scans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import union_all
from wardlake.operators.profiling import value_counts
from wardlake.session import run_concurrently
from wardlake.sources.folders import materialize


class PrecomputedTotals:
    """Materialized :func:`aggregate_totals` for a few groupings, used in place of the fact table.

    A metric can use them if a single grouping contains all of its group-by columns.
    """

    def __init__(self, facts: DataFrame, groupings: Sequence[Sequence[str]]):
        writes = (
            partial(materialize, aggregate_totals(facts, *keys), "totals")
            for keys in groupings
        )
        self._tables = run_concurrently(facts.sparkSession, *writes)

    def covering(self, keys: Sequence[str]) -> DataFrame:
        for table in self._tables:
            if set(keys) <= set(table.columns):
                return table
        raise KeyError(f"No stored totals are grouped by all of {keys}")


FactSource = DataFrame | PrecomputedTotals


def aggregate_totals(facts: FactSource, *keys: str) -> DataFrame:
    """Aggregate facts by ``keys`` into counts (``n``, ``complicated``) and sums (``days``, ``years_of_age``)."""
    measures = {
        "n": F.count("*"),
        "days": F.sum("dias_estancia"),
        "years_of_age": F.sum("edad_anios"),
        "complicated": F.count_if("esta_complicado"),
    }
    if isinstance(facts, PrecomputedTotals):
        facts = facts.covering(keys)
        measures = {name: F.sum(name) for name in measures}
        measures |= {
            name: F.coalesce(measures[name], F.lit(0)) for name in ("n", "complicated")
        }
    return facts.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def count_frequencies(facts: FactSource, columns: Sequence[str]) -> DataFrame:
    """Return the fact count ``n`` for each ``value`` of each ``column_name``."""
    if isinstance(facts, DataFrame):
        return value_counts(facts, columns)
    return union_all(
        aggregate_totals(facts, name).select(
            F.lit(name).alias("column_name"), F.col(name).alias("value"), "n"
        )
        for name in columns
    )


def count_by_condition(
    facts: FactSource, conditions: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Return the count ``n`` of facts matching each condition ``name``.

    Each condition is a ``(column, predicate)`` pair whose predicate reads only that column.
    """
    if isinstance(facts, DataFrame):
        counts = (
            F.count_if(predicate).alias(name)
            for name, (_, predicate) in conditions.items()
        )
        return facts.agg(*counts).unpivot([], None, "name", "n")
    n = F.coalesce(F.sum("n"), F.lit(0)).alias("n")
    return union_all(
        facts.covering([column]).filter(predicate).agg(F.lit(name).alias("name"), n)
        for name, (column, predicate) in conditions.items()
    )
