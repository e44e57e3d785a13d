"""Full, incremental and batch warehouse loads. Loads are atomic: a failed load changes nothing."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.cleaning import clean_discharges, conform_discharges
from wardlake.operators.constraints import (
    DROPPED,
    LOADED,
    QUARANTINED,
    validate_facilities,
    validate_discharges,
    filter_by_outcome,
)
from wardlake.operators.joins import lookup_join, union_all
from wardlake.operators.profiling import get_table_sizes
from wardlake.plans import load_steps as steps
from wardlake.plans.clean import StagedTables, log_discharge_rules, write_staging_tables
from wardlake.plans.ingest import read_delivery
from wardlake.schema import CATEGORIES, Category
from wardlake.session import cached, run_concurrently
from wardlake.sources.folders import materialize
from wardlake.sources.store import Run, TableStore

log = logging.getLogger(__name__)

ABORTED_BATCHES_TABLE = "aborted_batches"


class ConstraintViolation(ValueError):
    """Raised when a strict load finds rows that violate warehouse constraints."""


def run_full_etl(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    *,
    run_id: str | None = None,
    strict: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Load a folder of Latin-1 files into the star schema; see :func:`load_warehouse`.

    Large files are first split on record boundaries, since they may contain quoted line breaks. With
    ``multiline=False`` they are read in place using regular input splits.
    """
    delivery = read_delivery(spark, input_folder, multiline=multiline, spread=multiline)
    store = TableStore(spark, warehouse_folder)
    return load_warehouse(store, **delivery, run_id=run_id, strict=strict)


def load_warehouse(
    store: TableStore,
    raw_discharges: DataFrame,
    raw_facilities: DataFrame,
    *,
    run_id: str | None = None,
    strict: bool = False,
    categories: Sequence[Category] = CATEGORIES,
) -> DataFrame:
    """Clean and stage a delivery, populate all nine dimensions and append its facts.

    Rows that violate a constraint are quarantined, or abort the load if ``strict`` is set. Existing rows
    are not revalidated. Loading a delivery twice duplicates its facts unless both loads use the same
    ``run_id``. Returns each table's row count before (``filas_antes``) and after (``filas``) the load.
    """
    tables_before = store.tables()
    if not store.has_completed(run_id):
        with store.run(run_id) as run:
            _merge_staged(
                run,
                write_staging_tables(run, raw_discharges, raw_facilities),
                strict,
                categories,
            )
    return _compare_row_counts(tables_before, store.tables())


def load_increment(
    store: TableStore,
    run_id: str,
    raw_discharges: DataFrame,
    facilities: DataFrame | None = None,
) -> bool:
    """Load new deliveries exactly once, using ``run_id`` as the idempotency key.

    Retry an interrupted load with the same id. Returns False without writing if the run has already
    completed. ``facilities`` defaults to the store's facility dimension.
    """
    if store.has_completed(run_id):
        log.info("Run %s is already complete", run_id)
        return False
    with store.run(run_id) as run:
        write_increment(run, raw_discharges, facilities)
    return True


def write_increment(
    run: Run, raw_discharges: DataFrame, facilities: DataFrame | None = None
) -> None:
    """Write an increment's facts, quarantined rows and new dimension members without publishing the run."""
    known_facilities = run.read(steps.FACILITIES) if facilities is None else facilities
    with cached(
        validate_discharges(clean_discharges(raw_discharges), known_facilities)
    ) as validated:
        # Write the facts first to populate the cache; concurrent readers would tie up cores waiting for it.
        steps.append_facts(run, validated)
        remaining_writes = steps.quarantine_discharges, steps.extend_stored_dimensions
        run_concurrently(
            run.spark, *(partial(write, run, validated) for write in remaining_writes)
        )


def load_atomic_batches(
    store: TableStore, raw_discharges: DataFrame, facilities: DataFrame | None = None
) -> DataFrame:
    """Load each ``batch_id`` atomically, aborting the batch if any of its rows violates a constraint.

    All batches are validated in a single pass. The ``aborted_batches`` table records which
    constraints each aborted batch violated. Returns one row per batch with its status and counts.
    """
    with store.run() as run:
        known_facilities = (
            run.read(steps.FACILITIES) if facilities is None else facilities
        )
        validated = materialize(
            validate_discharges(conform_discharges(raw_discharges), known_facilities),
            "judged",
        )
        batch_summary = _summarize_batch_outcomes(validated)
        valid_batch_ids = batch_summary.filter(F.col("n_violating") == 0).select(
            "batch_id"
        )
        accepted = lookup_join(
            filter_by_outcome(validated, LOADED),
            valid_batch_ids,
            ["batch_id"],
            "row_id",
            "inner",
        )
        violation_counts = _count_violations(
            filter_by_outcome(validated, QUARANTINED), "batch_id"
        )
        run_concurrently(
            run.spark,
            partial(steps.append_facts, run, accepted),
            partial(steps.extend_stored_dimensions, run, accepted),
            partial(run.append, ABORTED_BATCHES_TABLE, violation_counts),
        )
    return batch_summary


def _merge_staged(
    run: Run, staged: StagedTables, strict: bool, categories: Sequence[Category]
) -> None:
    def load_facilities_then_facts() -> None:
        steps.upsert_facilities(run, staged.facilities)
        validated = validate_discharges(
            staged.discharges, run.read(steps.FACILITIES), categories
        )
        if strict:
            _raise_on_violations(
                validate_facilities(staged.facilities),
                filter_by_outcome(validated, QUARANTINED),
            )
        _write_facts_and_quarantine(run, validated)

    run_concurrently(
        run.spark,
        load_facilities_then_facts,
        partial(log_discharge_rules, staged),
        partial(steps.seed_categories, run, categories),
        partial(steps.infer_geography, run, staged.facilities),
        partial(steps.infer_diagnoses, run, staged.discharges),
        partial(steps.add_dates, run, staged.discharges),
    )


def _write_facts_and_quarantine(run: Run, validated: DataFrame) -> None:
    writes = steps.append_facts, steps.quarantine_discharges
    run_concurrently(run.spark, *(partial(write, run, validated) for write in writes))


def _summarize_batch_outcomes(validated: DataFrame) -> DataFrame:
    outcome = F.col("outcome")
    n_violating = F.count_if(outcome == QUARANTINED)
    return validated.groupBy("batch_id").agg(
        F.count("*").alias("n_raw"),
        F.count_if(outcome != DROPPED).alias("n_staged"),
        n_violating.alias("n_violating"),
        F.when(n_violating > 0, "aborted").otherwise("loaded").alias("status"),
        F.when(n_violating > 0, 0)
        .otherwise(F.count_if(outcome == LOADED))
        .alias("n_appended"),
    )


def _count_violations(validated: DataFrame, *group_columns: str) -> DataFrame:
    violations = validated.select(
        *group_columns, F.explode("violations").alias("constraint_name")
    )
    return violations.groupBy(*group_columns, "constraint_name").agg(
        F.count("*").alias("n_rows")
    )


def _raise_on_violations(*validated_dfs: DataFrame) -> None:
    counts = _count_violations(
        union_all(df.select("violations") for df in validated_dfs)
    )
    if violation_counts := dict(counts.collect()):
        raise ConstraintViolation(
            f"Nothing was loaded; rows per broken constraint: {violation_counts}"
        )


def _compare_row_counts(
    before: dict[str, DataFrame], after: dict[str, DataFrame]
) -> DataFrame:
    counts = get_table_sizes(after).withColumn("filas_antes", F.lit(0).cast("long"))
    if before:
        previous_counts = get_table_sizes(before).withColumnRenamed(
            "filas", "filas_antes"
        )
        counts = counts.unionByName(previous_counts, allowMissingColumns=True)
    return counts.groupBy("tabla").agg(
        *(F.sum(name).alias(name) for name in ("filas_antes", "filas"))
    )
