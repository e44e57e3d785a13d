"""Profile the pipe-delimited yearly extracts before loading."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.codes import decode
from wardlake.functions.numbers import percentage
from wardlake.operators.joins import union_all
from wardlake.operators.profiling import (
    sample_first_values,
    profile_from_counts,
    top_values,
    value_counts,
)
from wardlake.sources import layouts
from wardlake.sources.extracts import read_with_headers
from wardlake.sources.files import has_extension
from wardlake.sources.folders import materialize
from wardlake.sources.store import TableStore

_DATE_COLUMNS = ("ingre", "egreso")
_TOP_VALUE_LIMITS = {"afecprin": 15, "entidad": 10}
_FULL_DISTRIBUTION_COLUMNS = ("sexo", "motegre")
_SENTINEL_COLUMNS = (
    "clues",
    "afecprin",
    "egreso",
    "sexo",
    "edad",
    "motegre",
    "proced",
    "diag_ini",
)
_CODE_COLUMNS = ("clues", "afecprin", "sexo", "entidad", "motegre", "proced", "tipserv")


def profile_extracts(files: DataFrame, store: TableStore) -> DataFrame:
    """Profile the .txt files in ``files``, write three tables, and return ``extract_profile``.

    ``extract_profile`` has a ``value`` per ``section``, ``column_name`` and ``item``.
    ``extract_columns`` lists the header names found, and ``extract_dates`` holds the first five values of
    both date columns.
    """
    df, headers = read_with_headers(
        files.filter(has_extension("txt")), layouts.PIPE_EXTRACT
    )
    tables = store.replace_all(
        {
            "extract_profile": _build_profile(df),
            "extract_columns": headers,
            "extract_dates": sample_first_values(
                df, _DATE_COLUMNS, order=["file_id", "record_no"]
            ),
        }
    )
    return tables["extract_profile"]


def _build_profile(df: DataFrame) -> DataFrame:
    columns = sorted({"dias_esta", *_SENTINEL_COLUMNS, *_CODE_COLUMNS})
    counts = materialize(value_counts(df, columns), "counts")
    n_rows = F.lit(df.count()).cast("long")

    stay_metrics = {
        "mean": F.col("mean"),
        "median": F.col("median"),
        "max": F.col("max_value"),
        "zeros": F.col("n_zeros"),
        "zeros_pct": percentage(F.col("n_zeros"), n_rows),
    }
    sentinel_metrics = {
        "count": F.col("n_sentinel"),
        "pct": percentage(F.col("n_sentinel"), n_rows),
        "nulls": F.col("n_null"),
    }
    entries = [
        *_metric_structs("stay", ["dias_esta"], stay_metrics),
        *_metric_structs("implicit_nulls", _SENTINEL_COLUMNS, sentinel_metrics),
        *_metric_structs("distinct", _CODE_COLUMNS, {"count": F.col("n_distinct")}),
    ]
    column_metrics = profile_from_counts(counts, columns).select(
        F.inline(F.array_compact(F.array(*entries)))
    )

    column_name = F.col("column_name")
    ranked_values = top_values(
        counts.filter(column_name.isin(*_TOP_VALUE_LIMITS)),
        max(_TOP_VALUE_LIMITS.values()),
    )
    frequency_dfs = [
        ranked_values.filter(
            F.col("rank") <= decode(column_name, _TOP_VALUE_LIMITS)
        ).drop("rank"),
        counts.filter(
            column_name.isin(*_FULL_DISTRIBUTION_COLUMNS) & F.col("value").isNotNull()
        ),
    ]
    top_counts = union_all(frequency_dfs).select(
        *_profile_entry_columns("top", column_name, F.col("value"), F.col("n"))
    )
    shape = df.agg(
        *_profile_entry_columns("shape", F.lit("*"), F.lit("rows"), F.count("*"))
    )
    return union_all([shape, top_counts, column_metrics])


def _profile_entry_columns(
    section: str, column_name: Column, item: Column, value: Column
) -> list[Column]:
    return [
        F.lit(section).alias("section"),
        column_name.alias("column_name"),
        item.alias("item"),
        value.cast("double").alias("value"),
    ]


def _metric_structs(
    section: str, columns: Sequence[str], metrics: Mapping[str, Column]
) -> list[Column]:
    column_name = F.col("column_name")
    return [
        F.when(
            column_name.isin(*columns),
            F.struct(*_profile_entry_columns(section, column_name, F.lit(item), value)),
        )
        for item, value in metrics.items()
    ]
