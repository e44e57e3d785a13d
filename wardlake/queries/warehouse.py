"""Individual steps for loading incoming batches into a working copy of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators import dimensions, kpis
from wardlake.operators.constraints import (
    filter_accepted,
    violates_any_rule,
    validate_facilities,
    fact_value_rules,
    has_both_dates,
    validate_discharges,
)
from wardlake.operators.facts import extract_source_row_id
from wardlake.operators.joins import union_all
from wardlake.operators.profiling import value_counts
from wardlake.plans import catalogs, new_stays
from wardlake.plans import load_steps as steps
from wardlake.plans.load import load_atomic_batches
from wardlake.queries.analytics import STORED_TABLES
from wardlake.queries.cleaning import clean_discharges, clean_facilities, raw_discharges
from wardlake.schema import CATEGORIES, FACT_COLUMNS
from wardlake.sources.files import filter_by_source
from wardlake.sources.folders import materialize
from wardlake.sources.store import create_scratch_store, create_working_copy
from wardlake.sources.tables import read_table


def get_known_facility_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys the facility dimension would contain after upserting the incoming catalog."""
    incoming_df = filter_accepted(validate_facilities(clean_facilities(spark, folder)))
    existing_df = read_table(spark, folder, steps.FACILITIES)
    return (
        existing_df.select("clues_id").union(incoming_df.select("clues_id")).distinct()
    )


def seed_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the five category dimensions and count the existing fact rows that reference each member."""
    with create_scratch_store(spark).run() as run:
        steps.seed_categories(run)
    members_df = steps.read_category_members(run)
    codes_df = read_table(spark, folder, steps.FACT_TABLE).select(
        *(F.col(category.key).alias(category.table) for category in CATEGORIES)
    )
    counts_df = value_counts(codes_df, codes_df.columns).toDF(
        "dimension", "codigo", "n_egresos"
    )
    return members_df.join(counts_df, ["dimension", "codigo"], "left").fillna(
        {"n_egresos": 0}
    )


def infer_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return the geography dimension with inferred members for the incoming catalog's unknown municipalities."""
    with create_working_copy(spark, folder, steps.GEOGRAPHY).run() as run:
        existing_df = run.read(steps.GEOGRAPHY)
        return _union_with_inferred_flag(
            existing_df, steps.infer_geography(run, clean_facilities(spark, folder))
        )


def infer_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the diagnosis dimension with inferred members for unknown codes in the incoming discharges."""
    with create_working_copy(spark, folder, steps.DIAGNOSES).run() as run:
        existing_df = run.read(steps.DIAGNOSES)
        return _union_with_inferred_flag(
            existing_df, steps.infer_diagnoses(run, clean_discharges(spark, folder))
        )


def build_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from the admission and discharge dates of existing and incoming stays."""
    with create_working_copy(spark, folder, steps.FACT_TABLE).run() as run:
        return steps.add_dates(run, clean_discharges(spark, folder))


def upsert_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming catalog and return the facility dimension with each row's merge action."""
    with create_working_copy(spark, folder, steps.FACILITIES).run() as run:
        return steps.upsert_facilities(run, clean_facilities(spark, folder))


def enrich_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the diagnosis dimension with inferred members backfilled from the official catalog."""
    with create_working_copy(spark, folder, steps.DIAGNOSES).run() as run:
        return steps.enrich_diagnoses(
            run, read_table(spark, folder, "diagnosis_catalog")
        )


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine discharges that violate fact table constraints and return one row per violation."""
    with create_scratch_store(spark).run() as run:
        rejected_df = steps.quarantine_discharges(
            run, _read_validated_discharges(spark, folder)
        )
    return rejected_df.select(
        "row_id", F.explode("violations").alias("constraint_name")
    )


def enforce_facility_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per facility dimension constraint violation in the incoming catalog."""
    validated_df = validate_facilities(clean_facilities(spark, folder))
    return validated_df.select(
        "row_id", F.explode("violations").alias("constraint_name")
    )


def append_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Append valid discharges to the fact table and return the new rows with their source row IDs."""
    with create_working_copy(spark, folder, steps.FACT_TABLE).run() as run:
        appended_df = steps.append_facts(run, _read_validated_discharges(spark, folder))
    return appended_df.select(
        extract_source_row_id(F.col("id_egreso")).alias("row_id"), "*"
    )


def load_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Load only batches with no constraint violations and return each batch's load status."""
    store = create_working_copy(spark, folder, steps.FACT_TABLE)
    return load_atomic_batches(
        store, raw_discharges(spark, folder), get_known_facility_keys(spark, folder)
    )


def load_new_stays(
    spark: SparkSession, folder: str, first_until: str = "2024-07-01"
) -> DataFrame:
    """Run two overlapping incremental loads and return load statistics per run and batch.

    The first run loads rows received before ``first_until`` and the second loads all rows.
    Each stay is inserted only once.
    """
    store = create_working_copy(spark, folder, steps.FACT_TABLE)
    raw_df = raw_discharges(spark, folder)
    facility_keys_df = materialize(get_known_facility_keys(spark, folder), "facilities")
    input_dfs = (
        raw_df.filter(F.col("received_at") < F.lit(first_until).cast("timestamp_ntz")),
        raw_df,
    )
    return union_all(
        new_stays.load_new_stays(store, input_df, facility_keys_df).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        for run_no, input_df in enumerate(input_dfs, 1)
    )


def load_published_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load new stays from the downloaded extracts for all years and return them with lineage columns."""
    extracts_df = filter_by_source(read_table(spark, folder, "landed_files"), "egresos")
    appended_df = new_stays.load_extracts(
        create_working_copy(spark, folder, *STORED_TABLES), extracts_df
    )
    return appended_df.select(*new_stays.LINEAGE_COLUMNS, *FACT_COLUMNS)


def load_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Load the code lists into the category dimensions and return the members reconciled against the lists."""
    return catalogs.load_code_lists(
        create_scratch_store(spark), read_table(spark, folder, "code_list_files")
    )


def load_diagnosis_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the downloaded archives and return the diagnosis dimension with each row's merge action."""
    archives_df = filter_by_source(read_table(spark, folder, "landed_files"), "cie10")
    return catalogs.load_diagnosis_catalog(
        create_working_copy(spark, folder, steps.DIAGNOSES), archives_df
    )


def raw_to_alos(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average length of stay by institution for incoming discharges that pass load validation."""
    catalog_df = filter_accepted(validate_facilities(clean_facilities(spark, folder)))
    facilities_df = dimensions.upsert_facilities(
        read_table(spark, folder, steps.FACILITIES), catalog_df
    )
    valid_df = clean_discharges(spark, folder).filter(
        has_both_dates() & ~violates_any_rule(fact_value_rules())
    )
    # The KPI's own join drops unknown facilities after aggregating by facility.
    return kpis.alos_by_institution(valid_df, facilities_df)


def _read_validated_discharges(spark: SparkSession, folder: str) -> DataFrame:
    return validate_discharges(
        clean_discharges(spark, folder), get_known_facility_keys(spark, folder)
    )


def _union_with_inferred_flag(
    existing_df: DataFrame, inferred_df: DataFrame
) -> DataFrame:
    flagged_existing_df = existing_df.withColumn("inferred", F.lit(False))
    return flagged_existing_df.unionByName(
        inferred_df.withColumn("inferred", F.lit(True))
    )
