"""Clean the raw string-typed tables and write the two staging tables."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.cleaning import clean_discharges, clean_facilities
from wardlake.operators.integrity import (
    check_discharge_rules,
    discharge_violation_conditions,
)
from wardlake.sources.store import Run, TableStore

log = logging.getLogger(__name__)

STAGED_DISCHARGES = "stg_saeh"
STAGED_FACILITIES = "stg_clues"


class StagedTables(NamedTuple):
    """The cleaned discharge and facility tables, as written to staging."""

    discharges: DataFrame
    facilities: DataFrame


def write_staging_tables(
    run: Run, raw_discharges: DataFrame, raw_facilities: DataFrame
) -> StagedTables:
    """Clean both inputs and overwrite the staging tables."""
    cleaned = {
        STAGED_DISCHARGES: clean_discharges(raw_discharges),
        STAGED_FACILITIES: clean_facilities(raw_facilities),
    }
    return StagedTables(*run.replace_all(cleaned).values())


def log_discharge_rules(staged: StagedTables) -> None:
    """Check the discharge rules and log the result. A failed check only logs a warning."""
    result = check_discharge_rules(staged.discharges).first()
    level = logging.INFO if result["passed"] else logging.WARNING
    log.log(level, "Discharge rules: %s", result.asDict())


def run_cleaning(
    raw_discharges: DataFrame, raw_facilities: DataFrame, store: TableStore
) -> DataFrame:
    """Publish both staging tables and return one row of metrics and discharge rule results."""
    with store.run() as run:
        staged = write_staging_tables(run, raw_discharges, raw_facilities)
    n_raw = raw_discharges.agg(F.count("*")).scalar()
    n_facilities = staged.facilities.agg(F.count("*")).scalar()
    return check_discharge_rules(staged.discharges).select(
        "valid_records",
        (n_raw - F.col("valid_records")).alias("invalid_records_dropped"),
        "mean_length_of_stay",
        n_facilities.alias("facility_records"),
        *discharge_violation_conditions(),
        "passed",
    )
