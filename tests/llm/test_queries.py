"""Test the predefined queries on the sample tables against brute-force results and held-out labels."""

import zlib

import pyarrow.parquet as pq
import pytest

from tests.llm import plain
from tests.support import collect_sorted_rows
from wardlake.llm import queries
from wardlake.sources.tables import read_table


def read_pairs(folder, table):
    return sorted(
        zip(
            *(
                column.to_pylist()
                for column in pq.read_table(f"{folder}/{table}.parquet").columns[:2]
            )
        )
    )


@pytest.fixture(scope="module")
def docs(sample_folder):
    return read_pairs(sample_folder, "documents")


def test_shard_assignments(spark, sample_folder, docs):
    actual = collect_sorted_rows(
        queries.shard_assignments(spark, sample_folder),
        "doc_id",
        "size",
        "text_crc32",
        "law",
    )
    assert actual == [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for i, text in docs
    ]


def test_benchmark_overlap(spark, sample_folder, docs):
    expected = list(plain.contamination(docs, read_pairs(sample_folder, "benchmark")))
    assert (
        collect_sorted_rows(queries.benchmark_overlap(spark, sample_folder)) == expected
    )
    assert any(row[-1] for row in expected)


def test_source_mix(spark, sample_folder, docs):
    mix = queries.source_mix(spark, sample_folder).toPandas().sort_values("doc_id")
    assert mix["size"].tolist() == [len(text.encode().split()) for _, text in docs]
    by_source = mix.groupby("source")
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max()
    ).all()


def test_license_scan(spark, sample_folder, docs):
    license_by_marker = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU General": "GPL",
        "MIT License": "MIT",
        "All rights": "Proprietary",
    }
    expected = [
        (
            i,
            ",".join(
                name for marker, name in license_by_marker.items() if marker in text
            ),
        )
        for i, text in docs
    ]
    assert (
        collect_sorted_rows(
            queries.license_scan(spark, sample_folder), "doc_id", "licenses"
        )
        == expected
    )


def test_repeated_passages(spark, sample_folder, docs):
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_folder)) == [
        (i, size, size - len(deduped_bytes), len(spans), plain.sha256(deduped_bytes))
        for i, size, spans, deduped_bytes in plain.without_repeats(docs)
    ]


@pytest.mark.parametrize(
    ("query", "label", "least_f1"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.75),
    ],
)
def test_held_out_f1_meets_threshold(
    spark, sample_folder, docs, query, label, least_f1
):
    scores = query(spark, sample_folder).toPandas()
    assert sorted(zip(scores.doc_id, scores.held_out)) == [
        (i, zlib.crc32(b"%d" % i) % 4 == 2) for i, _ in docs
    ]
    test_set = scores[scores.held_out].merge(
        read_table(spark, sample_folder, "labels").toPandas()
    )
    assert (
        2
        * (test_set.predicted * test_set[label]).sum()
        / (test_set.predicted + test_set[label]).sum()
        >= least_f1
    )
    train_ids = {
        doc_id
        for doc_id, _ in collect_sorted_rows(
            queries.training_labels(spark, sample_folder, label)
        )
    }
    assert train_ids and train_ids.isdisjoint(test_set.doc_id)


def test_personal_data(spark, sample_folder, docs):
    actual = collect_sorted_rows(queries.personal_data(spark, sample_folder))
    for (_, text), (_, *counts, digest, actual_spans) in zip(docs, actual, strict=True):
        spans = [":".join(map(str, span)) for span in plain.find_certain_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == plain.sha256(",".join(spans)) and actual_spans.startswith(
            ",".join(spans)
        )


def test_near_duplicate_groups(spark, sample_folder, docs):
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, sample_folder)
    ) == plain.near_duplicates(docs, 85)
