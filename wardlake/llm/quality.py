"""Document quality classification with regularised quadratic discriminant analysis of text statistics.

Each class is a Gaussian over transformed statistics. Its covariance is shrunk towards the pooled one and
towards a diagonal (Friedman, "Regularized Discriminant Analysis", 1989). Spark aggregates the moments
over all labelled documents, and scoring takes a single pass without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import (
    iter_block_slices,
    run_start_mask,
    segment_sums,
    split_words,
)
from wardlake.llm.documents import text_or_empty
from wardlake.llm.learning import sigmoid

_PUNCTUATION = ".,"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    "".join(sorted(set(string.punctuation) - set(_PUNCTUATION))),
    "\n",
)
# One ratio per byte class, plus five word-level statistics.
N_STATISTICS = len(_BYTE_CLASSES) + 5


@dataclass(frozen=True)
class Gaussian:
    """A class's Gaussian density, with the inverse Cholesky factor of its covariance precomputed."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        whitened = (statistics - self.mean) @ self.inverse_factor.T
        return self.log_scale - np.sum(whitened**2, axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    junk: Gaussian
    prose: Gaussian

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the full text has label 1.

        All rows are preserved, and identical texts get the same score. Null is treated as empty text.
        Empty and very long texts are scored like any other. Empty input returns no rows.
        """

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            statistics = _compute_batch_statistics(texts)
            return pa.array(
                sigmoid(
                    self.prose.log_density(statistics)
                    - self.junk.log_density(statistics)
                )
            )

        return docs.withColumn(
            "score", predict_probability(text_or_empty().cast("binary"))
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, *, pooling: float = 0.1, ridge: float = 0.05
) -> QualityModel:
    """Fit a quality model on all documents with a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    ``pooling`` is the shrinkage weight of the pooled covariance, and ``ridge`` that of the overall
    variances. Null ids and labels are ignored, and duplicate documents count each time. If a class has
    no examples, it uses the other's density, so only the priors differ; with no examples at all, every
    score is 0.5. Other columns are ignored.
    """
    if not (0 <= pooling <= 1 and 0 < ridge <= 1):
        raise ValueError("pooling must be in [0, 1] and ridge in (0, 1]")
    moments = _class_moments(docs, labels)
    counts = moments[:, 0, 0]
    overall_stats = _mean_and_covariance(moments.sum(axis=0))
    class_stats = [
        _mean_and_covariance(class_moments) if counts.all() else overall_stats
        for class_moments in moments
    ]
    priors = (counts + 1) / (counts.sum() + 2)
    pooled = sum(
        prior * covariance for prior, (_, covariance) in zip(priors, class_stats)
    )
    diagonal = np.diag(np.diag(overall_stats[1]) + 1e-6)

    def shrink(covariance: np.ndarray) -> np.ndarray:
        return (1 - ridge) * (
            (1 - pooling) * covariance + pooling * pooled
        ) + ridge * diagonal

    return QualityModel(
        *(
            Gaussian.of(mean, shrink(cov), prior)
            for prior, (mean, cov) in zip(priors, class_stats)
        )
    )


def compute_text_statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row per text: byte class ratios, word repetition ratios, word count and mean word length.

    Ratios are arcsine-transformed and sizes are log-transformed to stabilise their variances.
    """
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    ratios = [
        histograms[:, list(byte_class.encode())].sum(axis=1) / n_bytes
        for byte_class in _BYTE_CLASSES
    ]

    words = split_words(texts)
    n_words = np.maximum(words.counts, 1)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    consecutive_repeats = segment_sums(
        ~run_start_mask(text_indices, words.hashes), words.counts
    )
    sorted_hashes = np.concatenate(
        [
            np.sort(segment)
            for segment in np.split(words.hashes, np.cumsum(words.counts))
        ]
    )
    run_starts = np.flatnonzero(run_start_mask(text_indices, sorted_hashes))
    repeats = np.diff(run_starts, append=len(sorted_hashes)) - 1
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, text_indices[run_starts], repeats)
    total_repeats = np.bincount(text_indices[run_starts], repeats, minlength=len(texts))
    ratios += [
        count / n_words for count in (consecutive_repeats, total_repeats, max_repeats)
    ]

    sizes = [words.counts, segment_sums(words.lengths, words.counts) / n_words]
    return np.column_stack([*np.arcsin(np.sqrt(ratios)), *np.log1p(sizes)])


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [
            compute_text_statistics(texts[block].to_pylist())
            for block in iter_block_slices(texts)
        ]
    )


def _class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer products of ``(1, *statistics)`` separately for labels 0 and 1."""

    @F.arrow_udf("binary")
    def pack_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _compute_batch_statistics(texts)], pa.binary()
        )

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics = np.frombuffer(
                b"".join(batch["statistics"].to_pylist())
            ).reshape(-1, N_STATISTICS)
            rows, label = np.insert(statistics, 0, 1, axis=1), batch["label"].to_numpy()
            sums = np.ravel(
                [rows[label == value].T @ rows[label == value] for value in (0, 1)]
            )
            yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    valid_labels = (
        labels.filter("label IN (0, 1)")
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
    )
    examples = docs.select(
        "doc_id", pack_statistics(text_or_empty().cast("binary")).alias("statistics")
    ).join(valid_labels, "doc_id")
    sums = (
        examples.mapInArrow(compute_batch_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
    for cell, value in sums.collect():
        moments.flat[cell] = value
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
