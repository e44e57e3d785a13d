"""Individual steps of a warehouse load.

Each step writes to an unpublished run, so all of a run's changes become visible atomically. Dimension
steps are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators import dimensions, enrichment
from wardlake.operators.constraints import (
    LOADED,
    QUARANTINED,
    filter_accepted,
    validate_facilities,
    filter_rejected,
    filter_by_outcome,
)
from wardlake.operators.facts import build_facts
from wardlake.operators.joins import filter_new_rows, union_all
from wardlake.schema import CATEGORIES, FACILITY_COLUMNS, MUNICIPALITY_KEY, Category
from wardlake.session import run_concurrently
from wardlake.sources.store import Run

FACT_TABLE = "fact_egresos"
FACILITIES = "dim_clues"
DIAGNOSES = "dim_cie10"
GEOGRAPHY = "dim_geografia"
DATES = "dim_fecha"
REJECTED_FACILITIES = "rejected_facilities"
REJECTED_DISCHARGES = "rejected_discharges"

DISCHARGE_YEAR = "anio_egreso"


def add_members(
    run: Run, dimension: str, members: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append and return the members missing from a dimension. Existing members are unchanged."""
    if run.is_fragmented(dimension):
        run.compact(dimension)
    return run.append(
        dimension, filter_new_rows(members, run.read_if_present(dimension), key)
    )


def seed_categories(run: Run, categories: Sequence[Category] = CATEGORIES) -> None:
    """Seed the category dimensions with any missing predefined members."""

    def seed_category(category: Category) -> None:
        members = dimensions.build_category_dimension(run.spark, category)
        add_members(run, category.table, members, [category.key])

    run_concurrently(
        run.spark, *(partial(seed_category, category) for category in categories)
    )


def read_category_members(run: Run) -> DataFrame:
    """Read the members of all category dimensions as ``dimension``, ``codigo`` and ``descripcion``."""
    return union_all(
        run.read(category.table)
        .select(F.lit(category.table), "*")
        .toDF("dimension", "codigo", "descripcion")
        for category in CATEGORIES
    )


def infer_geography(run: Run, clean_facilities: DataFrame) -> DataFrame:
    """Add a placeholder for each new municipality referenced by a valid facility row."""
    valid_facilities = filter_accepted(validate_facilities(clean_facilities))
    return add_members(
        run,
        GEOGRAPHY,
        dimensions.build_placeholder_municipalities(valid_facilities),
        MUNICIPALITY_KEY,
    )


def infer_diagnoses(run: Run, clean_discharges: DataFrame) -> DataFrame:
    """Add a placeholder for each new diagnosis code."""
    placeholders = dimensions.build_placeholder_diagnoses(clean_discharges)
    return add_members(run, DIAGNOSES, placeholders, ["codigo_cie10"])


def add_dates(run: Run, clean_discharges: DataFrame) -> DataFrame:
    """Add new dates to the date dimension, backfilling from existing facts when it is first created."""
    date_sources = [clean_discharges]
    if DATES not in run.table_names() and FACT_TABLE in run.table_names():
        date_sources.append(run.read(FACT_TABLE))
    return add_members(
        run, DATES, dimensions.build_observed_dates(*date_sources), ["fecha_id"]
    )


def extend_stored_dimensions(run: Run, clean_discharges: DataFrame) -> None:
    """Add members for new facts to the diagnosis and date dimensions, if those tables exist."""
    steps = {DIAGNOSES: infer_diagnoses, DATES: add_dates}
    applicable_steps = [
        step for name, step in steps.items() if name in run.table_names()
    ]
    run_concurrently(
        run.spark, *(partial(step, run, clean_discharges) for step in applicable_steps)
    )


def upsert_facilities(run: Run, clean_facilities: DataFrame) -> DataFrame:
    """Upsert valid catalog rows into the facility dimension and quarantine invalid ones.

    Returns the merged dimension with each facility's ``action``.
    """
    validated = validate_facilities(clean_facilities)
    merged = dimensions.upsert_facilities(
        run.read_if_present(FACILITIES), filter_accepted(validated)
    )
    run_concurrently(
        run.spark,
        partial(run.replace, FACILITIES, merged.select(*FACILITY_COLUMNS)),
        partial(set_aside, run, REJECTED_FACILITIES, filter_rejected(validated)),
    )
    return merged


def enrich_diagnoses(run: Run, catalog: DataFrame) -> DataFrame:
    """Fill the diagnosis dimension's placeholders from the official catalog."""
    return run.replace(
        DIAGNOSES, enrichment.enrich_diagnoses(run.read(DIAGNOSES), catalog)
    )


def set_aside(run: Run, table: str, rows: DataFrame) -> DataFrame:
    """Append rows that were not loaded to a separate table, tagged with the current ``run_id``."""
    return run.append(table, rows.withColumn("run_id", F.lit(run.label)))


def quarantine_discharges(run: Run, judged: DataFrame) -> DataFrame:
    """Quarantine rows that violate a constraint, keeping their values and ``violations``."""
    return set_aside(
        run, REJECTED_DISCHARGES, filter_by_outcome(judged, QUARANTINED).drop("outcome")
    )


def append_facts(run: Run, judged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Append the loadable rows to the fact table and return them as stored.

    The table is partitioned by ``anio_egreso`` and its files are sorted by discharge date, so date range
    queries can prune partitions by year and skip most of the remaining row groups.
    """
    year_expr = "int(fecha_egreso_id div 10000)"
    facts = build_facts(filter_by_outcome(judged, LOADED), keep).sortWithinPartitions(
        F.expr(year_expr), "fecha_egreso_id"
    )
    return run.append(FACT_TABLE, facts, {DISCHARGE_YEAR: year_expr}).drop(
        DISCHARGE_YEAR
    )
