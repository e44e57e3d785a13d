"""Sentinel strings for missing values. Each pipeline stage has its own list."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers that spreadsheets and databases write in text exports.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The source system's codes for 'not specified'.
NOT_SPECIFIED_CODES = ("9", "99", "999", "NE", "SE")

# Per-column 'not specified' codes, so that an age or length of stay of 9 is preserved.
NOT_SPECIFIED_BY_COLUMN = {
    "sexo": ("9", "NE"),
    "procedencia": ("9", "NE"),
    "tipo_ingreso": ("9", "NE"),
    "tipo_egreso": ("9", "NE"),
    "motivo_egreso": ("9", "NE"),
    "edad": ("NE", "999"),
    "dias_estancia": ("", "NE"),
}

# Values counted as null sentinels during profiling.
NULL_SENTINELS = ("NULL", "-1", "8888", "88", "9", "99", "NE", "")


def null_if_in(text: Column, sentinels: Collection[str]) -> Column:
    """Replace exact, case-sensitive matches of ``sentinels`` with null."""
    return F.when(~text.isin(*sentinels), text)
