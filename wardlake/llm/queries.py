"""Corpus operators with their production settings, exposed as ``query(spark, folder)`` functions.

The folder contains the ``documents``, partial ``labels`` and ``benchmark`` tables. Each query returns one
row per document, with digests in place of texts, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.decontamination import find_contamination
from wardlake.llm.documents import text_or_empty
from wardlake.llm.licenses import fit_licenses
from wardlake.llm.mixing import plan_mix
from wardlake.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from wardlake.llm.pii import find_personal_data
from wardlake.llm.pii_kinds import KINDS
from wardlake.llm.quality import fit_quality
from wardlake.llm.repeated_spans import remove_repeated_spans
from wardlake.llm.sharding import shuffle_into_shards
from wardlake.llm.toxicity import fit_toxicity
from wardlake.sources.tables import read_table

N_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3


def training_labels(spark: SparkSession, folder: str, label_column: str) -> DataFrame:
    """Return ``doc_id`` and ``label``, excluding the 25% of documents held out for testing."""
    return (
        read_table(spark, folder, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col(label_column).alias("label"))
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text after the shuffle."""
    return shuffle_into_shards(read_table(spark, folder, "documents"), N_SHARDS).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-grams shared with the benchmark, and summarise the matched items."""
    findings = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return findings.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus."""
    plan = plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's confirmed licence families, strictest terms and highest notice probability."""
    docs = read_table(spark, folder, "documents")
    notices = F.col("notices")
    return (
        fit_licenses(docs)
        .scan(docs)
        .select(
            "doc_id",
            F.array_join("licenses", ",").alias("licenses"),
            "terms",
            F.size(notices).cast("long").alias("n_notices"),
            F.size(F.array_remove(notices["confirmed"], False))
            .cast("long")
            .alias("n_confirmed"),
            F.array_max(notices["probability"]).alias("top_probability"),
            F.to_json(notices).alias("notices"),
        )
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing duplicate spans of at least 200 bytes."""
    return remove_repeated_spans(
        read_table(spark, folder, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is prose suitable for training."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, training_labels(spark, folder, "quality"))
    return _predictions(model.score(docs), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, training_labels(spark, folder, "toxic"))
    return _predictions(model.score(docs), TOXICITY_THRESHOLD)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of those marked ``certain``."""
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_kind(name: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == name))
            .cast("long")
            .alias(f"n_{name}")
        )

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_kind(kind.name) for kind in KINDS if kind.certain),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard threshold of 0.85, and whether it is kept."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(threshold=0.85)
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
