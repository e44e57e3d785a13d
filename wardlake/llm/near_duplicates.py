"""Near-duplicate document clustering with locality-sensitive hashing (LSH) over SetSketch registers.

1. Sketch every text and deduplicate exact copies, keeping the lowest id.
2. Bucket texts by each band of registers. Prune texts with too many corpus-unique shingles to reach the
   threshold, which empties the buckets created by boilerplate.
3. Compare each text with the most central text of its buckets (the pivot), in small blocks. This merges
   most of a large cluster of near-duplicates at linear cost.
4. Exhaustively resolve buckets that still contain several groups: compare texts outside the largest group
   with that group and with each other, in block pairs of bounded size. Candidates are never capped.
5. Compute the connected components of the resulting edges.

Within a block pair, the joint likelihood of the registers filters and ranks candidates, and the full
shingle sets verify them. Each task emits only the edges that merge two groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm import setsketch
from wardlake.llm.arrays import (
    iter_block_slices,
    run_start_mask,
    mix64,
    ragged_indices,
    split_words,
)
from wardlake.llm.documents import columns_except, row_hash, stored, text_or_empty
from wardlake.operators.components import connected_components
from wardlake.operators.joins import first_per_key
from wardlake.sources.folders import release_materialized

_MEMBER_COLUMNS = ("doc_id", "n_shingles")
# A text's load is its shingle count plus a fixed overhead, which bounds memory and comparisons per block pair.
_TEXT_LOAD = 500
_PARTY_LOAD = 40_000
_BLOCK_LOAD = 400_000
# A true match exceeds this log-likelihood ratio with a probability of about 1e-8.
_MAX_LOG_LIKELIHOOD_RATIO = 18.0


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: two texts match if their shingles' Jaccard similarity is at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is a
    single shingle. LSH misses a pair exactly at the threshold with a probability below ``miss_rate``,
    and more similar pairs far less often. There are no false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_registers: int = 384
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word"
            )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the lowest id in the connected component, and that document is marked ``kept``.
    The threshold is inclusive. Null or blank texts have no shingles and match nothing; long texts are
    not truncated. Rows with the same id are treated as one document, with the edges of all its texts.
    Rows with a null id are kept and get a null component. Empty input returns no rows. Other columns
    are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
        text_or_empty().cast("binary").alias("text"),
    )
    sketches = stored(_compute_sketches(texts, config), "sketches")
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical = eligible.groupBy("digest", "n_shingles", "registers").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical = stored(canonical, "originals")
    exact_matches = eligible.join(
        canonical.select("digest", F.col("doc_id").alias("other")), "digest"
    )

    edges = exact_matches.select("doc_id", "other").union(
        _find_similarity_edges(canonical, texts, config)
    )
    roots = connected_components(edges).toDF("doc_id", "root")
    release_materialized(canonical)
    component = F.coalesce("root", "doc_id")
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept``, deduplicated by id and text.

    ``groups`` must be the result of :func:`find_near_duplicates` for the same rows. Texts are sorted by
    id only if a kept id occurs more than once.
    """
    duplicates = stored(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1"),
        "duplicates",
    )
    retained_docs = docs.join(
        duplicates.filter("NOT kept").select("doc_id"), "doc_id", "left_anti"
    )
    if duplicates.filter("kept").isEmpty():
        return retained_docs.select(*columns_except(docs))
    keyed_rows = retained_docs.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
        row_hash(docs).alias("tie"),
        F.struct(*columns_except(docs)).alias("row"),
    )
    return first_per_key(keyed_rows, ["doc_id", "text_hash"], ["tie"]).select("row.*")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    @F.arrow_udf("n_shingles long, registers binary")
    def sketch_batch(batch: pa.Array) -> pa.Array:
        sizes, registers = [], []
        for block in iter_block_slices(batch):
            shingles, counts = _shingle_hashes(
                batch[block].to_pylist(), config.shingle_words
            )
            sizes += counts.tolist()
            registers += map(
                bytes, setsketch.registers_of(shingles, counts, config.n_registers)
            )
        columns = [pa.array(sizes, pa.int64()), pa.array(registers, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "registers"])

    return texts.withColumn("sketch", sketch_batch("text")).select(
        "doc_id", "digest", "sketch.*"
    )


def _shingle_hashes(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text."""
    words = split_words(texts)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_indices, offsets = ragged_indices(counts)
    # Zero-pad each text so that a short one yields a single shingle that does not run into the next text.
    padded = np.insert(words.hashes, np.repeat(np.cumsum(words.counts), width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])
    hashes = hashes[
        (np.cumsum(words.counts + width) - words.counts - width)[text_indices] + offsets
    ]
    for segment in np.split(hashes, np.cumsum(counts)):
        segment.sort()
    distinct_mask = run_start_mask(text_indices, hashes)
    return hashes[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(texts)
    )


def _find_similarity_edges(
    canonical: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect all distinct texts that share a bucket and meet the threshold.

    DataFrames are materialized before joins on a bucket or group, so that adaptive query execution
    can split skewed partitions.
    """
    members = _shared_buckets(canonical, config)
    centrality = members.groupBy("doc_id").agg(F.sum("bucket_size").alias("standing"))
    profiles = canonical.join(centrality, "doc_id").join(texts, ["doc_id", "digest"])
    profiles = profiles.dropDuplicates(["doc_id", "digest"]).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    profiles = stored(profiles.drop("digest"), "profiles")

    singletons = stored(
        _with_shared_counts(profiles, config).withColumn("group", F.col("doc_id")),
        "groups",
    )
    initial_edges = stored(
        _compare_blocks(
            _plan_best_pivot_comparisons(
                _find_bucket_candidates(members, singletons, config)
            ),
            profiles,
            config,
        ),
        "links",
    )

    merged = singletons.join(initial_edges, "group", "left").withColumn(
        "group", F.coalesce("other", "group")
    )
    groups = stored(merged.drop("other", "standing"), "groups")
    group_sizes = stored(
        groups.groupBy("group").agg(F.count("*").alias("standing")), "group-sizes"
    )
    assignments = _plan_all_pivot_comparisons(
        _find_bucket_candidates(members, groups.join(group_sizes, "group"), config)
    )
    remaining_edges = stored(_compare_blocks(assignments, profiles, config), "links")
    release_materialized(members, profiles, singletons, groups, group_sizes)
    return initial_edges.union(remaining_edges)


def _shared_buckets(canonical: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``bucket_size`` for LSH buckets with more than one text."""
    band_width = setsketch.choose_band_width(
        config.threshold, config.n_registers, config.miss_rate
    )
    band_starts = F.sequence(
        F.lit(1), F.lit(config.n_registers - band_width + 1), F.lit(band_width)
    )
    bucket = F.xxhash64("first", F.substring("registers", F.col("first"), band_width))
    bands = canonical.withColumn("first", F.explode(band_starts)).select(
        "doc_id", bucket.alias("bucket")
    )
    bucket_sizes = bands.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    return stored(
        bands.join(stored(bucket_sizes.filter("bucket_size > 1"), "buckets"), "bucket"),
        "members",
    )


def _with_shared_counts(profiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Count the shingles that also occur in another text (``n_shared``) and drop texts that cannot match."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch["text"])
        ):
            hashes, counts = _shingle_hashes(
                chunk["text"].to_pylist(), config.shingle_words
            )
            row_ids = np.repeat(chunk["serial"].to_numpy(), counts)
            yield pa.record_batch({"serial": row_ids, "shingle": hashes.view(np.int64)})

    unshared_counts = (
        profiles.select("serial", "text")
        .mapInArrow(explode_shingles, "serial long, shingle long")
        .groupBy("shingle")
        .agg(F.min("serial").alias("serial"), F.count("*").alias("n_holders"))
        .filter("n_holders = 1")
        .groupBy("serial")
        .count()
    )
    n_shared = F.col("n_shingles") - F.coalesce("count", F.lit(0))
    with_counts = profiles.join(unshared_counts, "serial", "left").withColumn(
        "n_shared", n_shared
    )
    return with_counts.filter(_can_reach_threshold(config, F.lit(0))).select(
        *_MEMBER_COLUMNS, "n_shared", "standing"
    )


def _can_reach_threshold(config: SimilarityConfig, min_other_size: Column) -> Column:
    """Check whether a text could meet the threshold if another contained all its ``n_shared`` shingles."""
    n_shared = F.col("n_shared")
    union_size = F.col("n_shingles") + F.greatest(min_other_size - n_shared, F.lit(0))
    return n_shared >= union_size * (config.threshold - 1e-9)


def _find_bucket_candidates(
    members: DataFrame, groups: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return candidates in multi-group buckets; ``best`` is the pivot, the group with the highest ``standing``."""
    grouped_members = stored(
        members.select("bucket", "doc_id").join(groups, "doc_id"), "seated"
    )
    bucket_stats = grouped_members.groupBy("bucket").agg(
        F.max(F.struct("standing", F.col("group").alias("host"))).alias("best"),
        F.min("n_shingles").alias("smallest"),
        (F.min("group") < F.max("group")).alias("mixed"),
    )
    candidates = grouped_members.join(
        stored(bucket_stats.filter("mixed"), "hosts"), "bucket"
    )
    return candidates.filter(_can_reach_threshold(config, F.col("smallest")))


def _assign_blocks(assignments: DataFrame, block_load: int) -> DataFrame:
    """Hash the texts of each pivot (``host``) into ``n_blocks``; the first ``n_outside`` hold non-pivot groups."""
    assignments = stored(assignments, "seats")
    is_outside = F.col("group") != F.col("host")

    def count_blocks(condition: Column, name: str) -> Column:
        load = F.sum(F.when(condition, F.col("n_shingles") + _TEXT_LOAD).otherwise(0))
        return F.ceil(load / block_load).cast("int").alias(name)

    counts = assignments.groupBy("host").agg(
        count_blocks(is_outside, "n_outside"), count_blocks(~is_outside, "n_inside")
    )
    id_hash = F.hash("doc_id")
    n_outside = F.col("n_outside")
    n_inside = F.col("n_inside")
    block = F.when(is_outside, F.pmod(id_hash, n_outside)).otherwise(
        n_outside + F.pmod(id_hash, n_inside)
    )
    with_counts = assignments.join(
        stored(counts.filter(n_outside > 0), "blocks"), "host"
    )
    return with_counts.withColumns(
        {"block": block, "n_blocks": n_outside + n_inside, "outside": is_outside}
    )


def _plan_best_pivot_comparisons(candidates: DataFrame) -> DataFrame:
    """Assign each text to its best pivot only, and replicate the pivot to each block of its candidates."""
    pivot = F.col("host")
    best_pivots = candidates.groupBy(*_MEMBER_COLUMNS, "group").agg(
        F.max("best")["host"].alias("host")
    )
    pivot_row = F.struct(
        pivot,
        pivot.alias("doc_id"),
        F.lit(0).cast("long").alias("n_shingles"),
        pivot.alias("group"),
    )
    pair_rows = F.inline(F.array(F.struct(pivot, *_MEMBER_COLUMNS, "group"), pivot_row))
    assignments = _assign_blocks(
        best_pivots.filter("group != host").select(pair_rows).distinct(), _PARTY_LOAD
    )
    block_ids = F.when(F.col("outside"), F.array("block")).otherwise(
        F.sequence(F.lit(0), F.col("n_outside") - 1)
    )
    return assignments.withColumn("left", F.explode(block_ids)).withColumns(
        {"right": F.col("left"), "block": F.col("left")}
    )


def _plan_all_pivot_comparisons(candidates: DataFrame) -> DataFrame:
    """Assign each text to all its pivots and, per pivot, pair each non-pivot block with every block."""
    assignments = _assign_blocks(
        candidates.select("best.host", *_MEMBER_COLUMNS, "group").distinct(),
        _BLOCK_LOAD,
    )
    n_pairs = F.when(F.col("outside"), F.col("n_blocks")).otherwise(F.col("n_outside"))
    return assignments.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_pairs - 1))
    ).withColumns(
        {"left": F.least("block", "partner"), "right": F.greatest("block", "partner")}
    )


def _compare_blocks(
    assignments: DataFrame, profiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each ``left``/``right`` block pair and return a (``group``, ``other``) edge per merged group."""

    def compare_block_pair(table: pa.Table) -> pa.Table:
        # Sort the pivot first so that groups merged with it get its id in every block.
        table = table.sort_by(
            [("outside", "ascending"), ("doc_id", "ascending"), ("text", "ascending")]
        )
        groups = table["group"].to_numpy()
        pairs = zip(
            groups.tolist(), groups[_cluster_similar_rows(table, config)].tolist()
        )
        merges = {group: other for group, other in pairs if group != other}
        return pa.table(
            [pa.array(ids, pa.int64()) for ids in (list(merges), merges.values())],
            ["group", "other"],
        )

    assignments = assignments.select(
        "host", "left", "right", "block", "outside", "doc_id", "group"
    )
    with_profiles = assignments.join(profiles.drop("standing", "serial"), "doc_id")
    return with_profiles.groupBy("host", "left", "right").applyInArrow(
        compare_block_pair, "group long, other long"
    )


def _cluster_similar_rows(table: pa.Table, config: SimilarityConfig) -> np.ndarray:
    """Cluster the rows of a block pair and return, for each row, the index of its cluster's first row."""
    sizes = table["n_shingles"].to_numpy()
    block_ids = table["block"].to_numpy()
    registers = np.frombuffer(
        b"".join(table["registers"].to_pylist()), np.uint8
    ).reshape(len(table), -1)
    _, first_indices, inverse = np.unique(
        table["group"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = first_indices[inverse]
    numerator, denominator = Fraction(str(config.threshold)).as_integer_ratio()

    @cache
    def get_shingles(row: int) -> set[bytes]:
        words = table["text"][row].as_py().lower().split()
        width = min(config.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[shift:] for shift in range(width)))))

    def meets_threshold(left: set[bytes], right: set[bytes]) -> bool:
        intersection_size = len(left & right)
        return intersection_size * denominator >= numerator * (
            len(left) + len(right) - intersection_size
        )

    is_pending = block_ids == table["right"][0].as_py()
    for row in np.flatnonzero(block_ids == table["left"][0].as_py()).tolist():
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (roots != roots[row]))
        if not len(candidates):
            continue
        similarities, log_likelihood_ratios = setsketch.estimate_jaccard(
            registers[row],
            sizes[row],
            registers[candidates],
            sizes[candidates],
            config.threshold,
        )
        is_plausible = log_likelihood_ratios <= _MAX_LOG_LIKELIHOOD_RATIO
        for candidate in candidates[is_plausible][
            np.argsort(-similarities[is_plausible])
        ].tolist():
            if roots[candidate] != roots[row] and meets_threshold(
                get_shingles(row), get_shingles(candidate)
            ):
                min_root, max_root = sorted((roots[row], roots[candidate]))
                roots[roots == max_root] = min_root
    return roots
