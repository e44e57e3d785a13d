"""Ordered log of validation findings, with a CSV report and a pass/fail summary."""

from __future__ import annotations

import csv
import io
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.checks import FAIL, STATUSES
from wardlake.operators.joins import union_all
from wardlake.sources.folders import SharedPath
from wardlake.sources.tables import create_literal_table

LOG_SCHEMA = "seq int, table_name string, check_name string, status string, detail string, checked_at string"
_FINDING_SCHEMA = "table_name string, check_name string, status string, detail string"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


class ValidationLog:
    """Collects validation findings. Holds one or two rows per check, regardless of table size."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parts: list[DataFrame] = []

    def record(self, table: str, check: str, status: str, detail: str) -> ValidationLog:
        """Record a single finding. ``status`` is case-insensitive and must be one of ``STATUSES``."""
        if status.upper() not in STATUSES:
            raise ValueError(f"Unknown status {status!r}; use one of {STATUSES}")
        return self.add(
            create_literal_table(
                self._spark, [(table, check, status, detail)], _FINDING_SCHEMA
            )
        )

    def add(self, findings: DataFrame) -> ValidationLog:
        """Append the result of ``run_checks``. An unknown status raises when the log is evaluated."""
        status = F.upper("status")
        status_error = F.raise_error(
            F.concat_ws(" ", F.lit("Unknown status"), "status")
        )
        self._parts.append(
            findings.select(
                F.lit(len(self._parts)).alias("part"),
                (F.col("section") if "section" in findings.columns else F.lit(0)).alias(
                    "section"
                ),
                "table_name",
                "check_name",
                F.when(status.isin(*STATUSES), status)
                .otherwise(status_error)
                .alias("status"),
                "detail",
                F.lit(datetime.now().isoformat(timespec="seconds")).alias("checked_at"),
            )
        )
        return self

    def to_frame(self) -> DataFrame:
        """Return the findings, numbered by insertion order, then by section, table and check."""
        if not self._parts:
            return create_literal_table(self._spark, [], LOG_SCHEMA)
        return (
            union_all(self._parts)
            .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("findings"))
            .select(F.posexplode("findings"))
            .select((F.col("pos") + 1).alias("seq"), "col.*")
            .drop("part", "section")
        )

    def write_csv(self, path: str) -> DataFrame:
        """Write the log to a single CSV file with a header, then read it back and return it.

        The file starts with a byte-order mark so that spreadsheet applications detect UTF-8.
        """
        log_df = self.to_frame()
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(
            [log_df.columns, *log_df.collect()]
        )
        SharedPath(self._spark, path).write_text(_BYTE_ORDER_MARK + buffer.getvalue())
        return read_validation_log(self._spark, path)

    def has_failures(self) -> bool:
        """Return whether any finding has status FAIL."""
        return summarize_findings(self.to_frame()).first()["has_failures"]


def read_validation_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a validation log from a CSV report."""
    return spark.read.csv(
        str(path), schema=LOG_SCHEMA, header=True, multiLine=True, escape='"'
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Count findings by status, most severe first. Only a FAIL sets ``has_failures``."""
    counts = {status: F.count_if(F.col("status") == status) for status in STATUSES}
    rows = (
        F.struct(
            F.lit(status).alias("status"),
            F.lit(order).alias("status_order"),
            counts[status].alias("n_checks"),
            (counts[FAIL] > 0).alias("has_failures"),
        )
        for order, status in enumerate(STATUSES, 1)
    )
    return findings.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
