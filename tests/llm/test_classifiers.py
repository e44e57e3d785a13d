"""Tests for the quality and toxicity classifiers. The low-quality and toxic texts are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents,
    make_labels,
    prose,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_sorted_rows
from wardlake.llm.quality import fit_quality, compute_text_statistics
from wardlake.llm.toxicity import fit_toxicity

INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def junk(seed):
    words = prose(seed, 40 + seed % 50).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 60][seed % 3]


def insulting(seed, insults=INSULTS):
    return " ".join(
        [prose(seed, 40 + seed % 50), *random.Random(seed).choices(insults, k=3)]
    )


def clean(seed):
    return prose(seed, 40 + seed % 50)


def make_training_set(spark, negative, positive):
    texts = [(positive if i % 2 else negative)(i) for i in range(120)]
    edge_case_labels = [(None, 1), (120, None), (121, 7), (999, 1), (1, 1)]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, None, "", (None, "no id")])
    )
    return docs, make_labels(spark, [(i, i % 2) for i in range(120)] + edge_case_labels)


@pytest.mark.parametrize(
    ("fit", "negative", "positive"),
    [(fit_quality, junk, clean), (fit_toxicity, clean, insulting)],
)
def test_scores_unseen_and_edge_case_texts(spark, fit, negative, positive):
    model = fit(*make_training_set(spark, negative, positive))
    unseen_rows = [(i, (positive if i % 2 else negative)(i)) for i in range(1000, 1060)]
    edge_case_rows = [
        (None, None),
        (1, ""),
        (2, prose(0, 200_000)),
        (3, "🙂\0İ"),
        (3, "🙂\0İ"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, edge_case_rows + unseen_rows), "score"
    )
    scored = model.score(docs)
    scores = [score for _, score in collect_sorted_rows(scored, "doc_id", "score")]

    assert scored.columns == docs.columns and "Exchange" not in physical_plan(scored)
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[3] == scores[4]
    )
    assert [round(score) for score in scores[5:]] == [0, 1] * 30
    assert model.score(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_falls_back_to_priors_when_a_class_is_missing(spark, fit):
    docs = make_documents(spark, [clean(i) for i in range(8)])
    untrained_model = fit(make_documents(spark, []), make_labels(spark, []))
    assert set(collect_sorted_rows(untrained_model.score(docs), "score")) == {(0.5,)}
    single_class_model = fit(docs, make_labels(spark, [(i, 1) for i in range(8)]))
    assert collect_sorted_rows(single_class_model.score(docs), "score")[0][0] > 0.85


def test_quality_scores_match_regularized_gaussian_posterior(spark):
    texts = [clean(i) + "." * (i % 2 + i % 3) for i in range(100)]
    docs = make_documents(spark, texts)
    classes = np.arange(100) % 2
    model = fit_quality(
        docs, make_labels(spark, enumerate(classes.tolist())), pooling=0.3, ridge=0.2
    )

    features = compute_text_statistics([text.encode() for text in texts])
    class_covs = [np.cov(features[classes == label].T, ddof=0) for label in (0, 1)]
    densities = []
    for label in (0, 1):
        covariance = 0.8 * (
            0.7 * class_covs[label] + 0.15 * sum(class_covs)
        ) + 0.2 * np.diag(features.var(axis=0) + 1e-6)
        centred = features - features[classes == label].mean(axis=0)
        distances = np.sum(centred @ np.linalg.inv(covariance) * centred, axis=1)
        densities.append(np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance)))
    scores = [
        score for _, score in collect_sorted_rows(model.score(docs), "doc_id", "score")
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)


def test_computes_statistics_for_short_text():
    ratios = np.array([1 / 12, 1 / 12, 1 / 12, 1 / 12, 1 / 12, 1 / 5, 2 / 5, 2 / 5])
    expected = [*np.arcsin(np.sqrt(ratios)), np.log(6), np.log(1 + 8 / 5)]
    assert compute_text_statistics([b"", b"A a b7.\na #c"])[1] == pytest.approx(
        expected
    )


def test_toxicity_filter_detects_unseen_misspellings(spark):
    model = fit_toxicity(
        *make_training_set(spark, clean, insulting), max_examples=80, max_bytes=30_000
    )
    misspelt_texts = [
        insulting(i, ["blokhead", "NINCOMPOOOP", "scoundrell!"])
        for i in range(500, 510)
    ]
    toxic_suffix_text = prose(0, 50_000) + " blockhead" * 20
    docs = with_conflicting_columns(
        make_documents(spark, [clean(600), None, *misspelt_texts, toxic_suffix_text]),
        "score",
    )
    filtered = model.drop_toxic(docs, 0.3)
    assert filtered.dtypes == docs.dtypes and collect_sorted_rows(
        filtered, "doc_id"
    ) == [(0,), (1,)]
