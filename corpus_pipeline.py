"""Pipeline that converts raw documents into shuffled training shards.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <shards>

``<tables>`` contains ``documents``, ``labels`` and ``benchmark``. Each stage reads the previous stage's
Parquet output, so losing an executor requires recomputing at most part of one stage.

All stages process texts of any length without truncation, pass extra columns through regardless of their
names or null values, and return empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardlake.llm.decontamination import drop_contaminated, find_contamination
from wardlake.llm.documents import stored
from wardlake.llm.mixing import apply_mix, plan_mix
from wardlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wardlake.llm.queries import (
    N_SHARDS,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    training_labels,
)
from wardlake.llm.sharding import shuffle_into_shards, write_shards
from wardlake.llm.toxicity import fit_toxicity
from wardlake.session import build_session
from wardlake.sources.folders import release_materialized
from wardlake.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Null text is scored as empty, duplicate rows are kept or dropped together, and the threshold is inclusive.
    """
    model = fit_toxicity(docs, training_labels(spark, sf_dir, "toxic"))
    return model.drop_toxic(docs, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with a null id, or null or blank text, never match other rows. Repeated rows are deduplicated.
    """
    return drop_near_duplicates(docs, find_near_duplicates(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Each row is evaluated on its own text, even with null or duplicate ids. Null and empty texts are kept.
    """
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most three copies) to match the target source weights.

    Copies keep their id. Null is a separate source, null text counts as zero words, and duplicate rows share
    one sampling decision. Ties in document size are broken by a hash, so reruns are deterministic.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle documents uniformly into shards with equal row counts, adding ``shard`` and ``slot`` columns.

    Every row gets its own slot, including duplicate rows and rows with null or empty values.
    """
    return shuffle_into_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. The result is available until the application ends."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = stored(stage(spark, docs, sf_dir), name)
        release_materialized(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("shards", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("wardlake-corpus"), args.tables), args.shards)


if __name__ == "__main__":
    main()
