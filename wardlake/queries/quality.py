"""Data quality checks and profiling for the raw and warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators import integrity, profiling
from wardlake.operators.checks import Check
from wardlake.operators.cleaning import DATE_COLUMNS, clean_discharges
from wardlake.operators.validation_log import summarize_findings
from wardlake.plans import validation
from wardlake.plans.load_steps import DIAGNOSES, FACILITIES, FACT_TABLE
from wardlake.queries.cleaning import raw_discharges
from wardlake.schema import RAW_DISCHARGE_COLUMNS
from wardlake.sources.folders import create_scratch_folder
from wardlake.sources.tables import read_table, read_tables, read_tables_by_name


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Check the declared primary keys for nulls and duplicates."""
    return _run_validation_checks(spark, folder, validation.PRIMARY_KEY_CHECKS, "n_bad")


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Check that foreign key values exist in their parent tables, reporting nulls separately."""
    return _run_validation_checks(
        spark, folder, validation.FOREIGN_KEY_CHECKS, "n_bad", "sample", "null_pct"
    )


def check_critical_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Check the null rate of each critical column against its threshold."""
    return _run_validation_checks(
        spark, folder, validation.NULL_RATE_CHECKS, "n_bad", "null_pct"
    )


def check_numeric_range(spark: SparkSession, folder: str) -> DataFrame:
    """Check numeric and string columns for out-of-range numbers."""
    return _run_validation_checks(
        spark,
        folder,
        validation.NUMERIC_RANGE_CHECKS,
        "n_numbers",
        "n_below",
        "n_above",
    )


def check_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Check for rows whose business columns are all null and for tables with too many columns."""
    return _run_validation_checks(
        spark, folder, validation.TABLE_SHAPE_CHECKS, "n_found"
    )


def check_code_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Check state and municipality codes for missing leading zeros, before and after cleaning."""
    return _run_validation_checks(spark, folder, validation.CODE_LENGTH_CHECKS, "n_bad")


def check_discharge_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check the cleaned discharges for null keys, negative lengths of stay and inverted dates."""
    return integrity.check_discharge_rules(
        clean_discharges(raw_discharges(spark, folder))
    )


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full validation suite, write the CSV report and return the log read back from it."""
    tables = read_tables_by_name(spark, folder, validation.get_input_tables())
    return validation.validate(
        tables, f"{create_scratch_folder(spark, 'validation')}/report.csv"
    )


def validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Count all validation findings by status and flag whether any check failed."""
    return summarize_findings(
        validation.findings(
            read_tables_by_name(spark, folder, validation.get_input_tables())
        )
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in the fact table's main columns."""
    return integrity.profile_nulls(read_table(spark, folder, FACT_TABLE))


def orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows with no matching facility, diagnosis, admission date or sex."""
    return integrity.orphan_counts(
        *read_tables(spark, folder, FACT_TABLE, FACILITIES, DIAGNOSES)
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find suspected duplicate stays in the fact table."""
    return integrity.find_duplicate_groups(read_table(spark, folder, FACT_TABLE))


def coverage_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the completeness of incoming records by state and year."""
    cleaned_df = clean_discharges(raw_discharges(spark, folder), unknown_measure=None)
    return integrity.coverage_by_state_year(
        cleaned_df, read_table(spark, folder, FACILITIES)
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact profile statistics for each string column of the raw discharges."""
    return profiling.profile_columns(
        read_table(spark, folder, "raw_discharges"), RAW_DISCHARGE_COLUMNS
    )


def top_values(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Return the most frequent values in each string column of the raw discharges."""
    counts_df = profiling.value_counts(
        read_table(spark, folder, "raw_discharges"), RAW_DISCHARGE_COLUMNS
    )
    return profiling.top_values(counts_df, limit)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the first five values of both date columns per batch to show its date formats."""
    raw_df = read_table(spark, folder, "raw_discharges")
    return profiling.sample_first_values(
        raw_df, DATE_COLUMNS, order=["row_id"], by=["batch_id"]
    )


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of facility keys, diagnoses and stays, by year received and overall."""
    column_groups = {
        "clues": ["clues"],
        "diagnostico": ["diagnostico"],
        "stay": ["clues", "diagnostico", "fecha_ingreso", "edad", "sexo"],
    }
    raw_df = read_table(spark, folder, "raw_discharges")
    return profiling.approx_distinct_counts(
        raw_df, F.year("received_at"), column_groups
    )


def _run_validation_checks(
    spark: SparkSession, folder: str, checks: Sequence[Check], *figures: str
) -> DataFrame:
    tables = read_tables_by_name(spark, folder, validation.get_input_tables(checks))
    return validation.findings(tables, checks).select(
        "table_name", "check_name", "status", *figures
    )
