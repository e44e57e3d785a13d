"""Exact cosine similarity search between two term-weight tables, without an all-pairs comparison.

A plain join on shared terms is quadratic, because words such as 'general' occur in a fixed fraction
of all documents. Three pruning rules reduce that join without losing results. Each considers a pair's
*rarest* shared term, since all other shared terms are in that term's tail in both documents. (A
term's tail is the term itself plus all more frequent terms in the document.)

1. The pair's cosine is at most the product of the two tail norms. Given a cosine threshold, a
   frequent term joins only the documents in which its tail norm is large enough. This is the prefix
   filter of Bayardo et al. (2007) with the L2 bound of Anastasiu and Karypis (2014).
2. For such a pair, master documents with the same tail differ only in their norm, so only the
   ``k`` with the highest weight for the term can be among any query's ``k`` nearest neighbors.
3. The ``k``-th best cosine of any candidate set is a lower bound for the ``k`` nearest neighbors.
   A first pass over a few top candidates per term gives each query a tight bound.

The remaining pairs still grow faster than either table, so they are not shuffled. Instead, the weights
are attached to the join inputs once per term, and each pair is scored and usually filtered out in the
task that generates it.

Results are rows of (``scope``, ``doc_id``, ``master_doc_id``, ``cosine``). Cosines are rounded to
9 decimal places so that floating-point noise does not break ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.joins import lookup_join, top_n_per_key, union_all
from wardlake.operators.partitioning import spread
from wardlake.sources.folders import materialize

_QUERY_KEY = ["scope", "doc_id"]
_TERM_KEY = ["scope", "term"]
_PAIR_KEY = [*_QUERY_KEY, "master_doc_id"]

# Cosines that differ by more than this cannot round to the same value.
_ROUNDING_TOLERANCE = 2e-9

# A term's documents are bucketed by tail norm, with one band per 32 documents and at most 16 bands.
_DOCUMENTS_PER_BAND, _MAX_BANDS = 32, 16

# Copying a document's weights to each of its terms is quadratic in its length. Above this many terms,
# the weights are looked up per pair instead.
_MAX_CARRIED_TERMS = 64

_QUERY_BYTES_PER_TASK = 50_000


def rank_postings(master_weights: DataFrame, k: int) -> DataFrame:
    """Build postings from the master weights for ``k``-nearest-neighbor search.

    Adds ``shortfall``: how far a weight is below the ``k``-th highest for the same term and tail. Among
    rows with the same term, tail and weight, only the ``k`` lowest ids are kept, since they win ties.
    """
    tail_keys = [*_TERM_KEY, "tail_key"]
    columns = [*_TERM_KEY, "doc_id", "doc_freq", "weight", "tail_length"]
    rare_postings = master_weights.filter(F.col("doc_freq") <= k)
    common_postings = master_weights.filter(F.col("doc_freq") > k)
    kth_best = top_n_per_key(common_postings, tail_keys, [F.desc("weight")], k).filter(
        F.col("rank") == k
    )
    cutoffs = materialize(
        kth_best.select(*tail_keys, F.col("weight").alias("cutoff")), "cutoffs"
    )
    pruned = top_n_per_key(common_postings, [*tail_keys, "weight"], ["doc_id"], k)
    shortfall = F.coalesce(F.col("cutoff") - F.col("weight"), F.lit(0.0))
    ranked = lookup_join(pruned, cutoffs, tail_keys, "doc_id").select(
        *columns, shortfall.alias("shortfall")
    )
    return ranked.unionByName(
        rare_postings.select(*columns, F.lit(0.0).alias("shortfall"))
    )


def as_vectors(master_weights: DataFrame) -> DataFrame:
    """Aggregate the master weights into one sparse ``vector`` map per ``master_doc_id``."""
    vector = F.map_from_entries(F.collect_list(F.struct(_term_hash(), "weight")))
    return master_weights.groupBy("scope", F.col("doc_id").alias("master_doc_id")).agg(
        vector.alias("vector")
    )


def find_similar_pairs(
    queries: DataFrame, master_weights: DataFrame, vectors: DataFrame, floor: float
) -> DataFrame:
    """Return all document pairs whose cosine is positive and at least ``floor``."""
    return _deduplicate_pairs(
        _score_pairs_above_threshold(
            _repartition_by_query(queries), master_weights, vectors, floor
        )
    )


def find_nearest_neighbors(
    queries: DataFrame,
    vectors: DataFrame,
    postings: DataFrame,
    k: int,
    floor: float = 0.0,
) -> DataFrame:
    """Return each query's top ``k`` master documents by positive cosine, breaking ties by lowest id.

    ``vectors`` and ``postings`` come from :func:`as_vectors` and :func:`rank_postings`. A positive
    ``floor`` excludes pairs with a lower cosine, which makes the first pass unnecessary.
    """
    # Keep postings below the k-th highest weight if they could still tie after rounding.
    min_weight = queries.agg(F.min("weight")).first()[0] or 1.0
    eligible_postings = postings.filter(
        F.col("shortfall") <= _ROUNDING_TOLERANCE / min_weight
    )
    queries = _repartition_by_query(queries)
    if floor > 0:
        scored = _top_k_per_term(
            _score_pairs_above_threshold(queries, eligible_postings, vectors, floor), k
        )
    else:
        first_pass = materialize(
            _find_initial_candidates(queries, vectors, eligible_postings, k),
            "first-pass",
        )
        thresholds = first_pass.filter(F.col("rank") == k).select(
            *_QUERY_KEY, F.col("cosine").alias("floor")
        )
        # The first pass already covered every posting of terms with doc_freq <= k.
        is_common = F.col("doc_freq") > k
        probes = (
            _add_tail_weights(queries)
            .filter(is_common)
            .join(thresholds, _QUERY_KEY, "left")
            .fillna({"floor": 0.0})
        )
        second_pass = _score_pairs(
            probes, eligible_postings.filter(is_common), queries, vectors
        )
        scored = _top_k_per_term(second_pass, k).unionByName(first_pass.drop("rank"))
    return _top_k_per_query(
        _deduplicate_pairs(scored.repartition(*_QUERY_KEY)), k
    ).drop("rank")


def _repartition_by_query(queries: DataFrame) -> DataFrame:
    # As long as the master can be broadcast, all downstream steps reuse this partitioning.
    return spread(queries, *_QUERY_KEY, bytes_per_task=_QUERY_BYTES_PER_TASK)


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(scored, _QUERY_KEY, [F.desc("cosine"), "master_doc_id"], k)


def _top_k_per_term(scored: DataFrame, k: int) -> DataFrame:
    # The limit applies before the shuffle, regardless of how many pairs meet the threshold.
    return top_n_per_key(
        scored, [*_QUERY_KEY, "term"], [F.desc("cosine"), "master_doc_id"], k
    ).select(*_PAIR_KEY, "cosine")


def _deduplicate_pairs(scored: DataFrame) -> DataFrame:
    return scored.groupBy(*_PAIR_KEY).agg(F.max("cosine").alias("cosine"))


def _find_initial_candidates(
    queries: DataFrame, vectors: DataFrame, postings: DataFrame, k: int
) -> DataFrame:
    top_postings = top_n_per_key(postings, _TERM_KEY, [F.desc("weight"), "doc_id"], k)
    top_documents = top_postings.select(
        *_TERM_KEY, F.col("doc_id").alias("master_doc_id")
    )
    pairs = lookup_join(queries, top_documents, _TERM_KEY, "doc_id", "inner").select(
        *_PAIR_KEY
    )
    return _top_k_per_query(_cosines(pairs, queries, vectors), k)


def _add_tail_weights(queries: DataFrame) -> DataFrame:
    """Add each term's ``tail`` weights, or null if the tail exceeds ``_MAX_CARRIED_TERMS``."""
    doc_window = Window.partitionBy(*_QUERY_KEY).orderBy(
        F.desc("doc_freq"), F.desc("term")
    )
    tail_weights = F.collect_list("entry").over(
        doc_window.rowsBetween(1 - _MAX_CARRIED_TERMS, Window.currentRow)
    )
    is_complete = F.row_number().over(doc_window) <= _MAX_CARRIED_TERMS
    entries = queries.withColumn("entry", F.struct(_term_hash(), "weight"))
    return entries.withColumn("tail", F.when(is_complete, tail_weights)).drop("entry")


def _score_pairs_above_threshold(
    queries: DataFrame, postings: DataFrame, vectors: DataFrame, floor: float
) -> DataFrame:
    """Run :func:`_score_pairs` with the same cosine threshold for all queries."""
    probes = _add_tail_weights(queries).withColumn("floor", F.lit(float(floor)))
    return _score_pairs(
        probes,
        postings.filter(F.col("tail_length") >= floor - _ROUNDING_TOLERANCE),
        queries,
        vectors,
    )


def _score_pairs(
    probes: DataFrame, postings: DataFrame, queries: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Score pairs per shared ``term`` and keep the rows that meet their query's ``floor``.

    ``cosine`` is exact for a pair's rarest shared term and may be an underestimate for other terms.
    """
    min_tail_norm = F.greatest(
        F.col("floor") - _ROUNDING_TOLERANCE, F.lit(0.0)
    ) / F.col("tail_length")
    query_terms = probes.select(
        *_QUERY_KEY, "term", "doc_freq", "tail", "floor", min_tail_norm.alias("needed")
    )
    query_terms = materialize(query_terms.filter(F.col("needed") <= 1), "probes")
    master_terms = postings.select(
        *_TERM_KEY,
        _tail_norm_bucket(F.col("tail_length")).alias("band"),
        F.col("doc_id").alias("master_doc_id"),
        "tail_length",
    )
    small_vectors = vectors.filter(F.size("vector") <= _MAX_CARRIED_TERMS)
    master_terms = materialize(
        master_terms.join(small_vectors, ["scope", "master_doc_id"], "left"), "offers"
    )
    bands = F.sequence(
        _tail_norm_bucket(F.col("needed")), _tail_norm_bucket(F.lit(1.0))
    )
    pairs = lookup_join(
        query_terms.withColumn("band", F.explode(bands)),
        master_terms,
        [*_TERM_KEY, "band"],
        "doc_id",
        "inner",
    )
    pairs = pairs.filter(F.col("tail_length") >= F.col("needed"))

    def add_product(acc: Column, entry: Column) -> Column:
        return acc + F.coalesce(
            _scaled_weight_product(entry["term_hash"], entry["weight"]), F.lit(0)
        )

    cosine = _round_cosine(F.aggregate("tail", F.lit(0).cast("long"), add_product))
    scored = pairs.withColumn("cosine", cosine).filter(
        F.col("cosine") >= F.greatest("floor", F.lit(1e-9))
    )
    scored = scored.select(*_PAIR_KEY, "term", "cosine")
    join_sides = {"tail": query_terms, "vector": master_terms}
    unscored = [
        pairs.filter(F.isnull(name))
        for name, side in join_sides.items()
        if side.filter(F.isnull(name)).count()
    ]
    if not unscored:
        return scored
    oversized_pairs = materialize(
        union_all(df.select(*_PAIR_KEY, "floor") for df in unscored).distinct(), "pairs"
    )
    fallback_scores = _cosines(oversized_pairs, queries, vectors).filter(
        F.col("cosine") >= F.col("floor")
    )
    return scored.unionByName(fallback_scores.drop("floor"), allowMissingColumns=True)


def _tail_norm_bucket(tail_norm: Column) -> Column:
    n_bands = F.least(
        F.floor(F.col("doc_freq") / _DOCUMENTS_PER_BAND), F.lit(_MAX_BANDS)
    )
    return F.floor(tail_norm * n_bands)


def _term_hash() -> Column:
    # Map lookups are linear scans, which are much faster with 64-bit hash keys than with strings.
    return F.xxhash64("term").alias("term_hash")


def _term_bitmask(term_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), term_hash.bitwiseAND(63).cast("int")
    )


def _scaled_weight_product(term_hash: Column, weight: Column) -> Column:
    # Scale products to integers so that their sum does not depend on summation order.
    return (weight * F.try_element_at("vector", term_hash) * 1e18).cast("long")


def _round_cosine(scaled_dot_product: Column) -> Column:
    return F.floor(scaled_dot_product / 1e9 + 0.5) / 1e9


def _cosines(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each distinct pair's cosine as the dot product of its query and master vectors.

    Master vectors are first pruned with a 64-bit Bloom filter: each query term sets one bit, and a
    master term whose bit is unset cannot be in the query.
    """
    term_bits = queries.groupBy(*_QUERY_KEY).agg(
        F.bit_or(_term_bitmask(_term_hash())).alias("term_bits")
    )
    pruned_vector = F.map_filter(
        "vector",
        lambda term_hash, _: _term_bitmask(term_hash).bitwiseAND(F.col("term_bits"))
        != 0,
    )
    # Sort while the rows are still narrow, so the join with the query terms need not sort them.
    sorted_pairs = (
        pairs.join(term_bits, _QUERY_KEY).distinct().sortWithinPartitions(*_QUERY_KEY)
    )
    return (
        lookup_join(
            sorted_pairs,
            vectors,
            ["scope", "master_doc_id"],
            "doc_id",
            "inner",
            costly=True,
        )
        .withColumn("vector", pruned_vector)
        .join(queries.select(*_QUERY_KEY, _term_hash(), "weight"), _QUERY_KEY)
        .groupBy(*pairs.columns)
        .agg(
            _round_cosine(
                F.sum(_scaled_weight_product(F.col("term_hash"), F.col("weight")))
            ).alias("cosine")
        )
        .filter(F.col("cosine") > 0)
    )
