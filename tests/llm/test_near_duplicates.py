import random

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpora import make_documents, prose, with_conflicting_columns
from tests.support import physical_plan, collect_sorted_rows
from wardlake.llm import near_duplicates, setsketch
from wardlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from wardlake.sources.tables import create_literal_table

ELEMENTS = np.random.default_rng(0).integers(0, 2**63, 4000).astype(np.uint64)


def compute_registers(*sets):
    return setsketch.registers_of(
        np.concatenate(sets), np.array(list(map(len, sets))), 1024
    )


def test_merged_registers_match_union_registers():
    first, second, union = compute_registers(
        ELEMENTS[:3], ELEMENTS[2:900], ELEMENTS[:900]
    )
    assert np.array_equal(setsketch.merge(first, second), union)
    assert np.array_equal(
        compute_registers(ELEMENTS[:3], ELEMENTS[:0]), [first, np.zeros(1024)]
    )


def test_likelihood_estimates_jaccard_and_rejects_only_dissimilar_sets():
    candidates = [
        ELEMENTS[:1000],
        ELEMENTS[:850],
        ELEMENTS[250:1250],
        ELEMENTS[:4000],
        ELEMENTS[2000:3000],
    ]
    query_registers, *candidate_registers = compute_registers(
        ELEMENTS[:1000], *candidates
    )
    estimate, evidence = setsketch.estimate_jaccard(
        query_registers,
        1000,
        np.array(candidate_registers),
        np.array(list(map(len, candidates))),
        0.85,
    )
    assert estimate == pytest.approx([1, 0.85, 0.6, 0.25, 0], abs=0.04)
    assert evidence[:2].max() < 5 and evidence[2:].min() > 50


def test_large_loosely_connected_cluster_matches_all_pairs_comparison(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_PARTY_LOAD", 5000)
    monkeypatch.setattr(near_duplicates, "_BLOCK_LOAD", 15_000)
    rng = random.Random(1)

    def replace_random_words(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = str(rng.random())
        return " ".join(words)

    texts = [
        replace_random_words(prose("hub", 150), rng.randrange(5)) for _ in range(200)
    ] + [prose("chain", 100)]
    for _ in range(25):
        texts.append(replace_random_words(texts[-1], 1))
    texts += [f"{prose('boilerplate', 60)} {prose(i, 12)}" for i in range(60)]
    rng.shuffle(texts)
    clusters = find_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(0.85)
    )
    assert collect_sorted_rows(clusters) == plain.near_duplicates(
        list(enumerate(texts)), 85
    )


def test_handles_edge_case_rows(spark):
    long_text = prose("long", 100_000)
    words = prose("tie", 24).split()
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                (None, "a b"),
                (1, None),
                (2, ""),
                (3, ""),
                (4, " \n"),
                (5, "A\tb"),
                (6, "a  B"),
                (7, "É"),
                (8, "é"),
                (9, long_text),
                (10, f"{long_text} more"),
                (11, "twice"),
                (11, "twice"),
                (12, " ".join(words)),
                (13, " ".join(words[:20])),
                (14, " ".join(words[5:])),
            ],
        )
    )
    clusters = find_near_duplicates(docs)
    assert collect_sorted_rows(clusters, "doc_id", "n_shingles", "component_id") == [
        (None, 1, None),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 0, 4),
        (5, 1, 5),
        (6, 1, 5),
        (7, 1, 7),
        (8, 1, 8),
        (9, 99_996, 9),
        (10, 99_997, 9),
        (11, 1, 11),
        (11, 1, 11),
        (12, 20, 12),
        (13, 16, 12),
        (14, 15, 14),
    ]
    deduplicated = drop_near_duplicates(docs, clusters)
    assert deduplicated.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        11,
        12,
        14,
    ]


def test_deduplicates_without_shuffling_text_when_ids_are_unique(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["same", "same", None]).select("text", "doc_id")
    )
    clusters = create_literal_table(
        spark, [(0, True), (1, False), (2, True)], "doc_id bigint, kept boolean"
    )
    deduplicated = drop_near_duplicates(docs, clusters)
    assert (
        deduplicated.dtypes == docs.dtypes
        and "hashpartitioning" not in physical_plan(deduplicated)
    )
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (0, "same"),
        (2, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
