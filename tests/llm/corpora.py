"""Builders for small test corpora. All texts, ids and labels are synthetic."""

import random
from itertools import product

from wardlake.sources.tables import create_literal_table

VOCABULARY = [
    "".join(parts) for parts in product("ba ke ñi lo mu sa té vi zo".split(), repeat=3)
]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "text_hash",
    "words",
    "spans",
    "size",
    "copies",
    "bucket",
    "count",
    "start",
    "block",
    "tie",
    "label",
    "kept",
    "digest",
    "position",
    "kind",
    "a.b",
    "back`tick",
]


def prose(seed, n_words):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def make_documents(spark, rows, extra_schema=""):
    """Create a DataFrame from ``(doc_id, text, ...)`` tuples, or from texts with ids assigned from 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_literal_table(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).coalesce(2)


def with_conflicting_columns(docs, *extra_columns):
    names = [name.replace("`", "``") for name in (*CONFLICTING_COLUMNS, *extra_columns)]
    return docs.selectExpr(
        "*", *(f"map('clash', {i}) AS `{name}`" for i, name in enumerate(names))
    )


def make_labels(spark, rows):
    return create_literal_table(spark, rows, "doc_id bigint, label int")
