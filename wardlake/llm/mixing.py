"""Mix sources to target weights using systematic sampling.

Documents in a source are assigned consecutive intervals with length equal to their expected copy count.
The intervals are shifted by one random offset, and a document is emitted once per integer in its interval.
Documents are sorted by size, so a source's sampled word count differs from its target by less than the
size of its longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    stored,
    uniform,
    text_or_empty,
)
from wardlake.llm.expressions import WORD_PATTERN, typed_literal
from wardlake.operators.joins import lookup_join

# Weights keyed by source name, or a sequence assigned round-robin to sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A document's ``size`` is its word count. A total of ``budget`` times the corpus word count is allocated
    across ``source`` values by weight. Each ``target`` is capped at ``max_copies`` times its
    ``source_size``, and the excess is redistributed to the other sources by weight. Results are
    deterministic, with ties in size broken by a seeded hash.

    Returns one row per distinct ``doc_id``, ``text_hash`` and ``source``. Duplicate rows all count toward
    ``source_size`` and get the same copy count. Null is a valid source or id. Sources missing from a
    ``weights`` mapping have weight 0. Null and empty texts have size 0, and long texts are counted in full.
    A source with no words gets no copies, and empty input returns no rows. Other columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_copies) < 0:
        raise ValueError(
            "Give some weights, and no negative weight, budget or number of copies"
        )
    sizes = stored(
        docs.select(
            "doc_id",
            F.xxhash64(text_or_empty()).alias("text_hash"),
            # Wrap the source in a struct so that joins are null-safe and nulls sort last.
            F.struct(F.isnull("source").alias("missing"), "source").alias("pool"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        ),
        "sizes",
    )
    sources = _with_weights(
        sizes.groupBy("pool").agg(F.sum("size").alias("source_size")), weights
    )
    targets = _with_targets(stored(sources, "sources"), budget, max_copies)

    sort_keys = ["size", F.xxhash64(F.lit(seed), *DOCUMENT_KEY), *DOCUMENT_KEY]
    ranked = lookup_join(
        _with_group_position(sizes.distinct(), F.col("pool"), sort_keys),
        targets,
        ["pool"],
        "doc_id",
    )
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # The integer part of the expected count is always emitted, so only accumulate the fractional part.
    fraction = expected_copies % 1
    offset = uniform(F.col("pool"), seed)
    start_floor, end_floor = (
        F.floor(fraction * (F.col("position") + step) + offset) for step in (0, 1)
    )
    copies = F.least(
        F.floor(expected_copies) + end_floor - start_floor, F.ceil(expected_copies)
    ).cast("int")
    return ranked.select(
        *DOCUMENT_KEY,
        "pool.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from :func:`plan_mix`, keeping all columns."""
    selected = plan.filter("copies > 0").select(*DOCUMENT_KEY, "source", "copies")
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        join_results(docs, selected, "inner", "source")
        .select("row", copy_index)
        .select("row.*")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_by_name = {
            name: weight for name, weight in weights.items() if name is not None
        }
        source_weight = F.try_element_at(
            typed_literal(weights_by_name, "map<string,double>"), F.col("pool.source")
        )
        weight = F.when(F.col("pool.missing"), float(weights.get(None, 0))).otherwise(
            source_weight
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    cyclic_weight = typed_literal(list(weights), "array<double>")[
        (F.col("position") % len(weights)).cast("int")
    ]
    return (
        _with_group_position(sources, F.lit(True), ["pool"])
        .withColumn("weight", cyclic_weight)
        .drop("position")
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    capacity = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= capacity
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(F.col("weight") * level, capacity)
            )
        level = next_level


def _with_group_position(
    df: DataFrame, group_key: Column, sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group without moving a whole group to one partition.

    Rows are numbered within sorted range partitions, then offset by the group's row count in earlier ones.
    """
    partitioned = df.withColumn("group", group_key).repartitionByRange(
        "group", *sort_keys
    )
    id_columns = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    indexed = stored(
        partitioned.sortWithinPartitions("group", *sort_keys).withColumns(id_columns),
        "ranges",
    )
    range_stats = indexed.groupBy("group", "range").agg(
        F.count("*").alias("n_rows"), F.min("serial").alias("first")
    )
    n_preceding = F.sum("n_rows").over(
        Window.partitionBy("group").orderBy("range")
    ) - F.col("n_rows")
    offsets = range_stats.select(
        "group", "range", (n_preceding - F.col("first")).alias("shift")
    )
    with_offsets = lookup_join(indexed, offsets, ["group", "range"], "serial")
    return with_offsets.select(
        *df.columns, (F.col("serial") + F.col("shift")).alias("position")
    )
