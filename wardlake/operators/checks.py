"""Reusable data-quality checks.

A suite is a list of checks that reference tables by name. :func:`run_checks` returns their findings
as one DataFrame, and evaluates all row-level checks on a table in a single scan.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.numbers import rounded_percentage, to_number
from wardlake.functions.text import strip
from wardlake.operators.joins import union_all

FAIL, WARN, INFO, OK = STATUSES = ("FAIL", "WARN", "INFO", "OK")

# Ingestion metadata (where and when a row was loaded), as opposed to business data.
AUDIT_COLUMNS = (
    "row_id",
    "batch_id",
    "received_at",
    "fecha_creacion",
    "fecha_actualizacion",
    "__fecha_procesado",
    "__fuente",
    "_source_file",
    "_report_date",
    "_file_date",
)

# Metric columns of a finding and their types. Metrics that a check doesn't compute are null.
METRIC_TYPES = {
    "n_bad": "bigint",
    "null_pct": "double",
    "sample": "string",
    "n_numbers": "bigint",
    "n_below": "bigint",
    "n_above": "bigint",
    "n_found": "bigint",
}

_FINDING_BASE_SCHEMA = (
    "section int, table_name string, check_name string, status string, detail string"
)
_FINDING_TYPE = (
    f"struct<{_FINDING_BASE_SCHEMA}, "
    + ", ".join(f"{name} {dtype}" for name, dtype in METRIC_TYPES.items())
    + ">"
)
_ORPHAN_SAMPLE_SIZE = 5


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a check on one table. ``section`` is the report section for its findings."""

    section: ClassVar[int]
    table: str

    def _finding(
        self, name: str, status: Column | str, detail: Column | str, **metrics: Any
    ) -> Column:
        values = [
            self.section,
            self.table,
            name,
            status,
            detail,
            *map(metrics.get, METRIC_TYPES),
        ]
        return F.struct(*map(F.lit, values)).cast(_FINDING_TYPE)


class RowCheck(Check):
    """A check that only counts rows, so it can share a table scan with other checks."""

    @abstractmethod
    def finding(self, df: DataFrame) -> Column:
        """Return an aggregate over ``df`` that yields the finding, or null if there is nothing to report."""


class KeyCheck(Check):
    """A check that groups the table by a key."""

    @abstractmethod
    def findings(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return this check's findings in the output schema of :func:`run_checks`."""


@dataclass(frozen=True)
class PrimaryKeyCheck(KeyCheck):
    """Check that ``columns`` contain no nulls and form a unique key."""

    section = 1
    columns: Sequence[str]

    def findings(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        df = tables[self.table]
        key_label = ", ".join(self.columns)
        if missing := [name for name in self.columns if name not in df.columns]:
            detail = f"key columns not found: {', '.join(missing)}"
            return _evaluate(
                df.limit(0), [self._finding("pk_columnas_existen", FAIL, detail)]
            )

        def build_finding(name: str, is_invalid: Column, description: str) -> Column:
            n = F.coalesce(F.sum(F.when(is_invalid, F.col("_rows"))), F.lit(0))
            return self._finding(
                name,
                _fail_if_any(n),
                _concat_message(n, f" rows {description} ({key_label})"),
                n_bad=n,
            )

        has_null = reduce(or_, map(F.isnull, self.columns))
        return _evaluate(
            df.groupBy(*self.columns).agg(F.count("*").alias("_rows")),
            [
                build_finding("pk_sin_nulos", has_null, "have a null in the key"),
                build_finding("pk_unicidad", F.col("_rows") > 1, "share their key"),
            ],
        )


@dataclass(frozen=True)
class ForeignKeyCheck(KeyCheck):
    """Check that every value of ``column`` exists in the parent table.

    Up to ``accepted_orphans`` distinct orphan keys give WARN instead of FAIL. Nulls are reported separately
    as WARN, or as INFO at or above ``null_threshold`` percent, where the column is considered optional.
    """

    section = 2
    column: str
    parent: str
    parent_column: str
    accepted_orphans: int = 0
    null_threshold: float = 50.0

    def findings(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        df = tables[self.table]
        parent_df = tables[self.parent]
        name = f"fk_{self.column}->{self.parent_column}"
        for table, column in (
            (self.table, self.column),
            (self.parent, self.parent_column),
        ):
            if column not in tables[table].columns:
                detail = f"{table} has no column {column}"
                return _evaluate(df.limit(0), [self._finding(name, FAIL, detail)])

        # Reduce both sides to distinct keys first, so hot keys don't skew the join.
        key_counts = df.groupBy(F.col(self.column).alias("key")).count()
        parent_keys = parent_df.select(
            F.col(self.parent_column).alias("key")
        ).distinct()
        joined_df = key_counts.join(
            parent_keys.withColumn("known", F.lit(True)), "key", "left"
        )
        is_orphan = ~F.coalesce("known", F.isnull("key"))
        # The sample reads the same rows and columns as the counts, so Spark scans the table once.
        sample_df = (
            joined_df.filter(is_orphan)
            .orderBy("key", "count")
            .limit(_ORPHAN_SAMPLE_SIZE)
        )
        sample = sample_df.agg(
            F.array_join(F.sort_array(F.collect_list("key")), "|")
        ).scalar()

        n = F.count_if(is_orphan)
        status = (
            F.when(n == 0, OK).when(n <= self.accepted_orphans, WARN).otherwise(FAIL)
        )
        detail = _concat_message(
            n, " of ", F.count("key"), f" distinct values are not in {self.parent}"
        )
        orphan_finding = self._finding(
            name, status, detail, n_bad=n, sample=F.when(n > 0, sample)
        )
        return _evaluate(joined_df, [orphan_finding, self._null_finding()])

    def _null_finding(self) -> Column:
        n = F.sum(F.when(F.isnull("key"), F.col("count")))
        null_pct = rounded_percentage(n, F.sum("count"))
        status = F.when(null_pct >= self.null_threshold, INFO).otherwise(WARN)
        detail = _concat_message(n, " nulls (", null_pct, "%)")
        finding = self._finding(
            f"fk_{self.column}_nulos", status, detail, n_bad=n, null_pct=null_pct
        )
        return F.when(null_pct > 0, finding)


@dataclass(frozen=True)
class NullRateCheck(RowCheck):
    """Warn if ``column`` has nulls, and fail if the null rate exceeds ``tolerance`` percent."""

    section = 3
    column: str
    reason: str
    tolerance: float = 5.0

    def finding(self, df: DataFrame) -> Column:
        name = f"nulos_{self.column}"
        if self.column not in df.columns:
            return self._finding(
                name, WARN, f"{self.table} has no column {self.column}"
            )
        n = F.count_if(F.isnull(self.column))
        null_pct = F.coalesce(rounded_percentage(n, F.count("*")), F.lit(0.0))
        status = (
            F.when(n == 0, OK).when(null_pct <= self.tolerance, WARN).otherwise(FAIL)
        )
        detail = _concat_message(
            n, " nulls (", null_pct, f"%, tolerance {self.tolerance:g}%); {self.reason}"
        )
        return self._finding(name, status, detail, n_bad=n, null_pct=null_pct)


@dataclass(frozen=True)
class NumericRangeCheck(RowCheck):
    """Warn on values outside inclusive bounds. Emits no finding if the column is missing or has no numbers."""

    section = 4
    column: str
    low: float = float("-inf")
    high: float = float("inf")

    def finding(self, df: DataFrame) -> Column:
        dtype = dict(df.dtypes).get(self.column)
        if dtype is None:
            number = F.lit(None).cast("double")
        elif dtype == "string":
            number = to_number(F.col(self.column))
        else:
            number = F.nanvl(F.col(self.column).cast("double"), F.lit(None))
        n = F.count(number)
        n_below = F.count_if(number < self.low)
        n_above = F.count_if(number > self.high)
        status = F.when(n_below + n_above > 0, WARN).otherwise(OK)
        detail = _concat_message(
            n,
            " numbers, ",
            n_below,
            f" below {self.low:g}, ",
            n_above,
            f" above {self.high:g}",
        )
        metrics = {"n_numbers": n, "n_below": n_below, "n_above": n_above}
        finding = self._finding(f"rango_{self.column}", status, detail, **metrics)
        return F.when(n > 0, finding)


@dataclass(frozen=True)
class ColumnCountCheck(RowCheck):
    """Warn if the column count exceeds ``expected`` by more than ``tolerance``, e.g. after a faulty join."""

    section = 5
    expected: int
    tolerance: int = 3

    def finding(self, df: DataFrame) -> Column:
        n = len(df.columns)
        status = WARN if n > self.expected + self.tolerance else OK
        detail = f"{n} columns, {self.expected} expected"
        return self._finding("conteo_columnas", status, detail, n_found=n)


@dataclass(frozen=True)
class EmptyRowsCheck(RowCheck):
    """Check that every row has a non-null value in at least one non-audit column."""

    section = 5
    audit_columns: Collection[str] = AUDIT_COLUMNS

    def finding(self, df: DataFrame) -> Column:
        business_columns = [
            F.col(f"`{name}`") for name in df.columns if name not in self.audit_columns
        ]
        if not business_columns:
            return self._finding(
                "filas_vacias", WARN, "the table has only audit columns"
            )
        n = F.count_if(reduce(and_, map(F.isnull, business_columns)))
        detail = _concat_message(n, " rows hold no business value")
        return self._finding("filas_vacias", _fail_if_any(n), detail, n_found=n)


@dataclass(frozen=True)
class CodeLengthCheck(RowCheck):
    """Check that no code is shorter than ``length``, which would suggest lost leading zeros."""

    section = 6
    column: str
    length: int
    trim: bool = True

    def finding(self, df: DataFrame) -> Column:
        name = f"longitud_{self.column}"
        if self.column not in df.columns:
            return self._finding(
                name, FAIL, f"{self.table} has no column {self.column}"
            )
        code = strip(F.col(self.column)) if self.trim else F.col(self.column)
        n = F.count_if(F.length(code) < self.length)
        detail = _concat_message(n, f" codes have under {self.length} characters")
        return self._finding(name, _fail_if_any(n), detail, n_bad=n)


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per finding: section, table_name, check_name, status, detail and the ``METRIC_TYPES`` columns."""
    if not checks:
        raise ValueError("There are no checks to run")
    row_checks = defaultdict(list)
    results = []
    for check in checks:
        if isinstance(check, RowCheck):
            row_checks[check.table].append(check.finding(tables[check.table]))
        else:
            results.append(check.findings(tables))
    results += [
        _evaluate(tables[name], findings) for name, findings in row_checks.items()
    ]
    return union_all(results)


def get_required_tables(checks: Sequence[Check]) -> list[str]:
    """Return the names of the tables that a suite reads."""
    parents = [check.parent for check in checks if isinstance(check, ForeignKeyCheck)]
    return list(dict.fromkeys([check.table for check in checks] + parents))


def _evaluate(df: DataFrame, findings: Sequence[Column]) -> DataFrame:
    aggregated_df = df.agg(F.array(*findings).alias("findings"))
    return aggregated_df.select(F.inline("findings")).filter(
        F.col("status").isNotNull()
    )


def _fail_if_any(n: Column) -> Column:
    return F.when(n > 0, FAIL).otherwise(OK)


def _concat_message(*parts: Column | str) -> Column:
    return F.concat(*map(F.lit, parts))
