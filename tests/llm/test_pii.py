"""Tests for PII detection and redaction. All addresses, numbers, names and keys are synthetic."""

import random

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpora import make_documents, prose, with_conflicting_columns
from tests.support import sort_rows, physical_plan, collect_sorted_rows
from wardlake.llm.pii import (
    estimate_reliability,
    find_candidates,
    find_personal_data,
    redact,
)


def certain(findings):
    return sort_rows(
        (row.doc_id, [span[:3] for span in row.spans if span.certain])
        for row in findings.collect()
    )


def test_certain_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@.+- ()_é😀\n",
        "a@b.c",
        "1.",
        "1.2.3.4",
        "255",
        "256",
        "0",
        "4111 1111-1111 1111",
        "+1 (555) 555",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(25)))) for i in range(1500)
    ]
    rows += [
        (None, "a@b.c"),
        (1, "x y@z.org"),
        (1, "x y@z.org"),
        (2, None),
        (3, "a@b.c_d@e.f " * 3000),
    ]
    findings = find_personal_data(with_conflicting_columns(make_documents(spark, rows)))
    assert certain(findings) == sort_rows(
        (doc_id, plain.find_certain_spans(text)) for doc_id, text in rows
    )


def test_scans_long_character_runs_without_truncation(spark):
    runs = [
        "7" * 300_000,
        "1 " * 150_000,
        "x" * 300_000,
        "a@" + "b." * 149_998 + "cc",
        "+1" + "(" * 299_998,
    ]
    actual = certain(
        find_personal_data(make_documents(spark, [f"{run}, 8.8.8.8" for run in runs]))
    )
    assert [spans[-1] for _, spans in actual] == [("ip", 300_002, 300_009)] * 5
    assert actual[3][1][0] == ("email", 0, 300_000)


def test_classifier_adds_spans_supported_by_labeling_functions(spark):
    key = "0a1b2c3d" * 4
    expected = {
        "call (415) 555-0132 today": ["local_phone"],
        "invoice 415-555-0132": [],
        "SSN: 219-09-9999": ["national_id"],
        "part 7219-09-99991": [],
        f'api_key = "{key}"': ["secret"],
        f"commit {key}": [],
        "ask Dr. Quillfeather or Mary Quillfeather": ["name", "name"],
        "on James Street": [],
        prose(0, 300).title(): [],
    }
    findings = find_personal_data(make_documents(spark, list(expected)))
    assert (
        dict(
            zip(
                expected,
                (
                    kinds
                    for _, kinds in collect_sorted_rows(
                        findings, "doc_id", "spans.kind"
                    )
                ),
            )
        )
        == expected
    )


def test_estimates_reliability_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.7)
    assert estimate_reliability(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_redacts_overlapping_spans_once(spark):
    texts = ["é a@10.0.0.1, +52 55 5555 0100!", "nothing", None]
    docs = with_conflicting_columns(make_documents(spark, [*texts, (0, texts[0])]))
    redacted = redact(docs, find_personal_data(docs))
    assert redacted.dtypes == docs.dtypes
    assert collect_sorted_rows(redacted, "doc_id", "text") == [
        (0, "é <email>, <phone>!")
    ] * 2 + [(1, "nothing"), (2, None)]


def test_handles_empty_input_and_finds_candidates_without_python_udfs(spark):
    assert find_personal_data(make_documents(spark, [])).isEmpty()
    assert "Python" not in physical_plan(
        find_candidates(make_documents(spark, ["text"]))
    )
