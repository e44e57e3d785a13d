"""The standard suite of data-quality checks over the raw and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.checks import (
    Check,
    CodeLengthCheck,
    ColumnCountCheck,
    NullRateCheck,
    EmptyRowsCheck,
    ForeignKeyCheck,
    NumericRangeCheck,
    PrimaryKeyCheck,
    get_required_tables,
    run_checks,
)
from wardlake.operators.cleaning import clean_facilities
from wardlake.operators.constraints import MAX_AGE
from wardlake.operators.validation_log import ValidationLog
from wardlake.plans.clean import STAGED_FACILITIES
from wardlake.schema import DIAGNOSIS_KEY, FACILITY_KEY
from wardlake.sources.parquet import read_parquet_or_log
from wardlake.sources.store import TableStore
from wardlake.sources.tables import table_path

PRIMARY_KEY_CHECKS = (
    PrimaryKeyCheck(
        "raw_discharges", ("clues", "diagnostico", "fecha_ingreso", "edad", "sexo")
    ),
    PrimaryKeyCheck("raw_facilities", ("clues_id",)),
    PrimaryKeyCheck("raw_resources", ("clues", "anio")),
    PrimaryKeyCheck("fact_egresos", ("id_egreso",)),
    PrimaryKeyCheck("reported_facilities", ("clues_id", "municipio_id")),
)

FOREIGN_KEY_CHECKS = (
    ForeignKeyCheck("fact_egresos", FACILITY_KEY, "dim_clues", "clues_id"),
    ForeignKeyCheck("fact_egresos", DIAGNOSIS_KEY, "dim_cie10", "codigo_cie10"),
    ForeignKeyCheck("raw_discharges", "clues", "raw_facilities", "clues_id"),
    ForeignKeyCheck("raw_resources", "clues_id", "dim_clues", "clues_id"),
    ForeignKeyCheck(
        "reported_facilities",
        "entidad_id",
        "dim_geografia",
        "entidad_id",
        accepted_orphans=100,
        null_threshold=0.5,
    ),
)

NULL_RATE_CHECKS = (
    NullRateCheck("raw_discharges", "clues", "such lines are dropped"),
    NullRateCheck("raw_discharges", "fecha_egreso", "such lines are dropped"),
    NullRateCheck(
        "raw_discharges", "diagnostico", "the fact table requires it", tolerance=0
    ),
    NullRateCheck("raw_discharges", "horas_estancia", "unknown hours are stored as 0"),
    NullRateCheck("raw_discharges", "entidad_id", "it gives the patient's state"),
    NullRateCheck("fact_egresos", "dias_estancia", "the average stay depends on it"),
    NullRateCheck(
        "fact_egresos", "horas_estancia", "percentiles depend on it", tolerance=10
    ),
    NullRateCheck("fact_egresos", "costo_estimado", "cost figures depend on it"),
)

NUMERIC_RANGE_CHECKS = (
    NumericRangeCheck("raw_discharges", "edad", 0, MAX_AGE),
    NumericRangeCheck("raw_discharges", "dias_estancia", low=0),
    NumericRangeCheck("raw_discharges", "horas_estancia", high=365 * 24),
    NumericRangeCheck("raw_discharges", "costo_estimado", low=0),
    NumericRangeCheck("raw_facilities", "latitud", -90, 90),
    NumericRangeCheck("raw_facilities", "institucion", low=0),
    NumericRangeCheck("fact_egresos", "edad_anios", 0, MAX_AGE),
)

_EXPECTED_COLUMN_COUNTS = {
    "raw_discharges": 13,
    "raw_facilities": 15,
    "raw_resources": 4,
    "fact_egresos": 16,
}
TABLE_SHAPE_CHECKS = (
    *(
        ColumnCountCheck(table, expected)
        for table, expected in _EXPECTED_COLUMN_COUNTS.items()
    ),
    *(EmptyRowsCheck(table) for table in _EXPECTED_COLUMN_COUNTS),
)

CODE_LENGTH_CHECKS = (
    CodeLengthCheck("raw_facilities", "entidad_id", 2),
    CodeLengthCheck("raw_facilities", "municipio_id", 3),
    CodeLengthCheck(STAGED_FACILITIES, "entidad_id", 2, trim=False),
    CodeLengthCheck(STAGED_FACILITIES, "municipio_id", 3, trim=False),
)

STANDARD_SUITE = (
    *PRIMARY_KEY_CHECKS,
    *FOREIGN_KEY_CHECKS,
    *NULL_RATE_CHECKS,
    *NUMERIC_RANGE_CHECKS,
    *TABLE_SHAPE_CHECKS,
    *CODE_LENGTH_CHECKS,
)


def get_input_tables(checks: Sequence[Check] = STANDARD_SUITE) -> list[str]:
    """Return the input table names for :func:`findings`, which derives the staged catalog from the raw one."""
    names = (
        "raw_facilities" if name == STAGED_FACILITIES else name
        for name in get_required_tables(checks)
    )
    return list(dict.fromkeys(names))


def findings(
    tables: Mapping[str, DataFrame], checks: Sequence[Check] = STANDARD_SUITE
) -> DataFrame:
    """Run checks on the given tables, deriving the staged facility catalog if it is required but missing."""
    if (
        STAGED_FACILITIES in get_required_tables(checks)
        and STAGED_FACILITIES not in tables
    ):
        tables = {
            **tables,
            STAGED_FACILITIES: clean_facilities(tables["raw_facilities"]),
        }
    return run_checks(tables, checks)


def validate(
    tables: Mapping[str, DataFrame],
    report_path: str,
    checks: Sequence[Check] = STANDARD_SUITE,
) -> DataFrame:
    """Run all checks regardless of failures, write the CSV report, and return the validation log."""
    results = findings(tables, checks)
    return ValidationLog(results.sparkSession).add(results).write_csv(report_path)


def validate_folder(
    spark: SparkSession,
    folder: str,
    report_path: str,
    checks: Sequence[Check] = STANDARD_SUITE,
) -> DataFrame:
    """Validate a table store or a folder of ``<table>.parquet`` files, as in :func:`validate`.

    Each missing or unreadable table is logged as a separate FAIL, and the other tables are still checked.
    """
    log = ValidationLog(spark)
    tables = TableStore(spark, folder).tables()
    for name in get_input_tables(checks):
        if name not in tables:
            tables[name] = read_parquet_or_log(
                spark, table_path(folder, name), log, name
            )
    readable_tables = {name: df for name, df in tables.items() if df is not None}
    if runnable_checks := [
        check
        for check in checks
        if readable_tables.keys() >= set(get_input_tables([check]))
    ]:
        log.add(findings(readable_tables, runnable_checks))
    return log.write_csv(report_path)
