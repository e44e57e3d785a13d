"""Deduplicating loads that append only new stays, so any input can safely be redelivered."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.cleaning import clean_discharges, conform_discharges
from wardlake.operators.constraints import (
    DROPPED,
    LOADED,
    validate_discharges,
    filter_by_outcome,
)
from wardlake.plans import load_steps as steps
from wardlake.schema import STAY_KEY
from wardlake.session import run_concurrently
from wardlake.sources import layouts
from wardlake.sources.extracts import read_extracts
from wardlake.sources.files import report_corrupt_files
from wardlake.sources.folders import materialize, release_materialized
from wardlake.sources.store import TableStore

# Outcomes for valid but duplicate rows: the stay is already in the warehouse, or appears in an earlier row.
STORED, REPEATED = "stored", "repeated"

LINEAGE_COLUMNS = ("file_id", "member_no", "record_no")


def load_new_stays(
    store: TableStore, raw_discharges: DataFrame, facilities: DataFrame | None = None
) -> DataFrame:
    """Append the first valid row of each new stay and return reconciliation counts per ``batch_id``.

    Of a batch's ``n_raw`` rows, ``n_valid`` pass all constraints; each of those is counted in
    ``n_stored``, ``n_repeated`` or ``n_appended``. ``n_appended`` and ``total_dias`` are computed from
    the written facts. ``facilities`` defaults to the store's facility dimension.
    """
    with store.run() as run:
        known_facilities = (
            run.read(steps.FACILITIES) if facilities is None else facilities
        )
        validated = materialize(
            validate_discharges(conform_discharges(raw_discharges), known_facilities),
            "judged",
        )
        valid_df = flag_duplicate_stays(
            filter_by_outcome(validated, LOADED),
            run.read_if_present(steps.FACT_TABLE),
            ["row_id"],
        )
        appended, *_ = run_concurrently(
            run.spark,
            partial(steps.append_facts, run, valid_df, keep=["batch_id"]),
            partial(steps.quarantine_discharges, run, validated),
            partial(
                steps.extend_stored_dimensions,
                run,
                validated.filter(F.col("outcome") != DROPPED),
            ),
        )
    duplicate_aggs = (
        F.count_if(F.col("outcome") == name).alias(f"n_{name}")
        for name in (STORED, REPEATED)
    )
    appended_aggs = F.count("*").alias("n_appended"), F.sum("dias_estancia").alias(
        "total_dias"
    )
    batch_summary = (
        validated.groupBy("batch_id")
        .agg(F.count("*").alias("n_raw"))
        .join(
            valid_df.groupBy("batch_id").agg(
                F.count("*").alias("n_valid"), *duplicate_aggs
            ),
            "batch_id",
            "left",
        )
        .join(appended.groupBy("batch_id").agg(*appended_aggs), "batch_id", "left")
    )
    return batch_summary.fillna(0, batch_summary.columns[1:])


def load_extracts(store: TableStore, extracts: DataFrame) -> DataFrame:
    """Atomically load published extracts of any layout and packaging into the star schema.

    ``extracts`` is a table of files, and the facility dimension must already exist. Corrupt files are
    listed in ``damaged_files``. Facts and quarantined rows keep their ``LINEAGE_COLUMNS``. For each new
    stay, the first valid record ordered by those columns is loaded. Returns the new facts as stored.
    """
    with store.run() as run:
        records = report_corrupt_files(read_extracts(extracts, layouts.DISCHARGES), run)
        # Materialize immediately so the generated row ids are stable in all later steps.
        cleaned = materialize(
            clean_discharges(records).withColumn(
                "row_id", F.monotonically_increasing_id()
            ),
            "clean",
        )
        validated = validate_discharges(cleaned, run.read(steps.FACILITIES))

        def append_new_stays() -> DataFrame:
            valid_df = flag_duplicate_stays(
                filter_by_outcome(validated, LOADED),
                run.read_if_present(steps.FACT_TABLE),
                LINEAGE_COLUMNS,
            )
            return steps.append_facts(run, valid_df, keep=LINEAGE_COLUMNS)

        appended, *_ = run_concurrently(
            run.spark,
            append_new_stays,
            partial(steps.quarantine_discharges, run, validated),
            partial(steps.seed_categories, run),
            partial(steps.infer_diagnoses, run, cleaned),
            partial(steps.add_dates, run, cleaned),
        )
    release_materialized(cleaned)
    return appended


def flag_duplicate_stays(
    valid_df: DataFrame, facts: DataFrame | None, order: Sequence[str]
) -> DataFrame:
    """Flag duplicates in ``outcome``; only the first row of each new stay, by ``order``, remains 'loaded'."""
    # Avoid a struct where possible: its min needs a sort aggregate, while a number's uses a hash aggregate.
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    duplicates = materialize(_find_duplicate_stays(valid_df, facts, sort_key), "stays")
    outcome = (
        F.when(F.col("_stored"), STORED)
        .when(F.isnull("_stored") | sort_key.eqNullSafe(F.col("_first")), LOADED)
        .otherwise(REPEATED)
    )
    # Use a hash as the leading join key so the sort compares numbers instead of repetitive facility keys.
    # Adaptive query execution handles skew from stays with very many rows.
    stay_hash = F.xxhash64(
        *(F.col(name).cast(valid_df.schema[name].dataType) for name in STAY_KEY)
    )
    hashed_rows, hashed_duplicates = (
        df.withColumn("_stay", stay_hash) for df in (valid_df, duplicates)
    )
    flagged = hashed_rows.join(
        hashed_duplicates, ["_stay", *STAY_KEY], "left"
    ).withColumn("outcome", outcome)
    return flagged.drop("_stay", "_first", "_stored")


def _find_duplicate_stays(
    valid_df: DataFrame, facts: DataFrame | None, sort_key: Column
) -> DataFrame:
    """Return incoming stays that are ``_stored`` or have multiple rows, with their lowest sort key as ``_first``."""
    occurrences = valid_df.select(
        *STAY_KEY, sort_key.alias("_place"), F.lit(False).alias("_is_fact")
    )
    if facts is not None:
        # Shuffle only the facts that match an incoming admission date. Cleaned dates span under 600 years,
        # which bounds the broadcast size.
        admission_dates = F.broadcast(
            materialize(valid_df.select("fecha_ingreso_id").distinct(), "days")
        )
        existing = facts.join(admission_dates, "fecha_ingreso_id", "left_semi").select(
            *STAY_KEY, F.lit(True).alias("_is_fact")
        )
        occurrences = occurrences.unionByName(existing, allowMissingColumns=True)
    n_incoming = F.count_if(~F.col("_is_fact"))
    stays = occurrences.groupBy(*STAY_KEY).agg(
        # Null sort keys are ordered first.
        F.when(F.count("_place") == n_incoming, F.min("_place")).alias("_first"),
        F.max("_is_fact").alias("_stored"),
        n_incoming.alias("_lines"),
    )
    return stays.filter(
        F.col("_lines") > F.when(F.col("_stored"), 0).otherwise(1)
    ).drop("_lines")
