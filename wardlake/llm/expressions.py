"""Column expression helpers for operators implemented with built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested Python lists and dicts to a single literal of SQL type ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def find_matches(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of a regex."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def merge_adjacent_spans(starts: Column, ends: Column) -> Column:
    """Sort non-overlapping spans, merging adjacent ones and dropping empty ones."""
    return F.zip_with(
        F.sort_array(F.array_except(starts, ends)),
        F.sort_array(F.array_except(ends, starts)),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the intervals of ``[0, length)`` not covered by ``spans``, which must not overlap."""
    return merge_adjacent_spans(
        F.array_append(spans["end"], F.lit(0)), F.array_append(spans["start"], length)
    )


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
