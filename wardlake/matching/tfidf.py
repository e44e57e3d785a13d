"""DataFrame-based TF-IDF over word n-grams.

Every table has a ``scope`` column. Each scope has its own vocabulary and documents are only compared
within a scope, so several catalogs can be indexed in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.joins import lookup_join
from wardlake.operators.partitioning import spread

_DOCUMENT_BYTES_PER_TASK = 100_000


def terms(document: Column, term_lengths: tuple[int, int]) -> Column:
    """Extract a document's word n-grams, including duplicates.

    Single-character words are dropped first, so 'tipo 2 sur' yields the term 'tipo sur'.
    """
    words = F.array_join(F.regexp_extract_all(document, F.lit(r"(?U)\w\w+"), 0), " ")
    min_n, max_n = term_lengths
    # The lookahead captures an n-gram at each word without consuming the following words.
    patterns = (rf"(?=(\S++(?: \S++){{{n - 1}}}))\S++" for n in range(min_n, max_n + 1))
    return F.concat(
        *(F.regexp_extract_all(words, F.lit(rf"(?<!\S){p}"), 1) for p in patterns)
    )


def fit_vocabulary(master: DataFrame, term_lengths: tuple[int, int]) -> DataFrame:
    """Compute each term's ``doc_freq`` and smoothed ``idf`` over the ``document`` values in its scope."""
    distinct_terms = F.array_distinct(terms(F.col("document"), term_lengths))
    doc_freqs = (
        master.select("scope", F.explode(distinct_terms).alias("term"))
        .groupBy("scope", "term")
        .agg(F.count("*").alias("doc_freq"))
    )
    doc_counts = master.groupBy("scope").agg(F.count("*").alias("n_documents"))
    idf = F.log((F.col("n_documents") + 1) / (F.col("doc_freq") + 1)) + 1
    term_stats = lookup_join(doc_freqs, doc_counts, ["scope"], "term", "inner")
    return term_stats.select("scope", "term", "doc_freq", idf.alias("idf"))


def compute_term_weights(
    documents: DataFrame, vocabulary: DataFrame, term_lengths: tuple[int, int]
) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for (``scope``, ``doc_id``, ``document``) rows.

    Returns one row per document and in-vocabulary term. Besides ``term_count`` and ``weight``, each
    row describes the term's *tail*: the term itself plus all terms in the document with a higher
    document frequency. ``tail_length`` is the L2 norm of that part of the vector, and ``tail_key``
    is equal for tails with the same terms and counts.
    """
    term_counts = (
        spread(documents, "scope", "doc_id", bytes_per_task=_DOCUMENT_BYTES_PER_TASK)
        .withColumn("term", F.explode(terms(F.col("document"), term_lengths)))
        .groupBy("scope", "doc_id", "term")
        .agg(F.count("*").cast("int").alias("term_count"))
    )
    doc_window = Window.partitionBy("scope", "doc_id").orderBy(
        F.desc("doc_freq"), F.desc("term")
    )
    tail_window = doc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    raw_weight = F.col("term_count") * F.col("idf")
    tail_norm_sq = F.sum(raw_weight * raw_weight).over(tail_window)
    norm_sq = F.sum(raw_weight * raw_weight).over(full_window)
    tail_hash = F.bit_xor(F.xxhash64("term", "term_count")).over(tail_window)
    return lookup_join(
        term_counts, vocabulary, ["scope", "term"], "doc_id", "inner"
    ).select(
        "scope",
        "doc_id",
        "term",
        "term_count",
        "doc_freq",
        (raw_weight / F.sqrt(norm_sq)).alias("weight"),
        F.sqrt(tail_norm_sq / norm_sq).alias("tail_length"),
        F.struct(tail_hash.alias("hash"), tail_norm_sq.alias("mass")).alias("tail_key"),
    )
