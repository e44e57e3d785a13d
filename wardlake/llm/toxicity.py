"""A toxicity classifier based on averaged subword embeddings.

Each text is represented as a bag of its words' character n-grams, including word boundaries. The n-gram
embeddings are averaged and fed to a linear softmax layer, and both are trained jointly (Joulin et al., "Bag
of Tricks for Efficient Text Classification", 2017). An unseen misspelling still shares most n-grams with
the original word. Training uses a bounded sample; scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import iter_block_slices, segment_sums, ragged_indices
from wardlake.llm.documents import (
    bounded_sample,
    columns_except,
    stored,
    uniform,
    text_or_empty,
)
from wardlake.llm.learning import cross_entropy, sigmoid, minimize
from wardlake.operators.joins import union_all

_SHORTEST, _LONGEST = 3, 6
_BUCKET_BITS = 21
_MULTIPLIER = np.uint32(0x9E3779B1)
# Code points at or above this limit, such as ideographs and emoji, are all treated as letters.
_LETTER_TABLE_LIMIT = 0x3040
# Minimum G-test statistic between an n-gram and the label for the n-gram to get an embedding.
_MIN_ASSOCIATION = 8.0
# Every bag is padded with this many zero vectors, so that one word cannot dominate a short text's score.
_PADDING = 100
# Each n-gram has a tiny relative frequency, so embeddings are scaled up relative to the softmax weights.
_SCALE = 100.0


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with ``embeddings`` for the hashed n-grams in ``buckets``; all others map to the zero vector."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame, *, passage_chars: int = 2000) -> DataFrame:
        """Add or replace the ``score`` column with the probability, from 0 to 1, that the text is toxic.

        Each text is split evenly into passages of at most ``passage_chars`` and gets the maximum passage
        score, so that toxic content is not diluted in long texts. Rows are otherwise unchanged, and
        identical texts get the same score. Null or empty texts have no n-grams and are scored by the bias
        alone. Empty input returns no rows.
        """

        @F.arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Averaging and the output layer are both linear, so each embedding is projected only once.
            bucket_logits = np.zeros(1 << _BUCKET_BITS, np.float32)
            bucket_logits[self.buckets] = self.embeddings @ (
                self.weights[:, 1] - self.weights[:, 0]
            )
            letter_table = _build_letter_table()
            for texts in batches:
                text_blocks = (
                    texts[block].to_pylist() for block in iter_block_slices(texts)
                )
                logits = [
                    _max_passage_means(
                        text_block, passage_chars, letter_table, bucket_logits
                    )
                    for text_block in text_blocks
                ]
                yield pa.array(
                    sigmoid(np.concatenate(logits) + self.bias[1] - self.bias[0])
                )

        return docs.withColumn("score", predict_proba(text_or_empty()))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        scored = self.score(
            docs.select("text", F.struct(*columns_except(docs)).alias("row"))
        )
        return scored.filter(F.col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8000,
    max_bytes: int = 40 << 20,
    n_vectors: int = 4096,
    n_dimensions: int = 8,
    penalty: float = 0.1,
    seed: int = 0,
) -> ToxicityModel:
    """Train a classifier on the documents with a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    The training sample has at most ``max_examples`` whole texts, half per class, and ``max_bytes`` in total.
    It is reweighted to the true class proportions. The ``n_vectors`` n-grams most associated with the label
    get an embedding. Null IDs and labels are skipped, and examples are deduplicated. With a single class,
    every score is close to that class's label; with no examples, it is 0.5. Other columns are ignored.
    """
    texts, classes, class_sizes = _sample_training_data(
        docs, labels, max_examples, max_bytes, seed
    )
    letter_table = _build_letter_table()
    # Compute the bags twice, because caching them would take ten times the memory of the texts.
    buckets, log_ratios = _select_predictive_buckets(
        (_bag_of_ngrams(text, letter_table) for text in texts), classes, n_vectors
    )
    features = _SparseFeatureMatrix(
        (_bag_of_ngrams(text, letter_table) for text in texts), buckets
    )

    class_priors = class_sizes / max(class_sizes.sum(), 1)
    targets = (
        np.eye(2)[classes]
        * class_priors
        * len(texts)
        / np.maximum(np.bincount(classes, minlength=2), 1)
    )
    embeddings, weights, bias = _train(
        features, log_ratios, targets, n_dimensions, penalty, seed
    )
    return ToxicityModel(buckets, embeddings, weights, bias)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the sampled texts, their labels, and the total number of labelled documents per class."""
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
    )
    valid_labels = stored(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    class_sizes = list(
        valid_labels.agg(
            *(F.count_if(F.col("label") == label) for label in (0, 1))
        ).first()
    )
    sampled_labels = union_all(
        bounded_sample(
            valid_labels.filter(F.col("label") == label), size, max_examples // 2, seed
        )
        for label, size in enumerate(class_sizes)
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = (
        examples.select("text", "label")
        .distinct()
        .withColumn("draw", uniform(F.col("text"), seed))
    )
    examples = stored(examples, "examples")

    sizes = (
        examples.select("draw", F.octet_length("text").alias("size"))
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    draw_cutoff = (
        sizes["draw"]
        .to_numpy()[np.cumsum(sizes["size"].to_numpy()) <= max_bytes]
        .max(initial=-1)
    )
    sample = examples.filter(F.col("draw") <= draw_cutoff).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    return sample["text"].to_pylist(), sample["label"].to_numpy(), np.array(class_sizes)


def _build_letter_table() -> np.ndarray:
    return np.array(
        [
            *(chr(code_point).isalnum() for code_point in range(_LETTER_TABLE_LIMIT)),
            True,
        ]
    )


def _ngrams(
    text: str, letter_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the positions and hash buckets of the n-grams with no interior word boundary."""
    code_points = np.frombuffer(
        f" {text}{' ' * _LONGEST}".encode("utf-32-le"), np.uint32
    )
    is_letter = letter_table.take(code_points, mode="clip")
    code_points = code_points * is_letter + np.uint32(1)
    n_starts = len(text) + 1
    hashes = code_points[:n_starts] * _MULTIPLIER
    within_word = np.ones(n_starts, bool)
    for offset in range(1, _LONGEST):
        hashes = (hashes + code_points[offset : offset + n_starts]) * _MULTIPLIER
        if offset + 1 >= _SHORTEST:
            positions = np.flatnonzero(within_word)
            yield positions, hashes[positions] >> np.uint32(32 - _BUCKET_BITS)
        within_word &= is_letter[offset : offset + n_starts]


def _bag_of_ngrams(
    text: str, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-gram buckets and their relative frequencies in the padded bag."""
    ngrams = np.concatenate(
        [buckets for _, buckets in _ngrams(text.lower(), letter_table)]
    )
    buckets, counts = np.unique(ngrams, return_counts=True)
    return buckets, (counts / (len(ngrams) + _PADDING)).astype(np.float32)


def _max_passage_means(
    texts: Sequence[str],
    passage_chars: int,
    letter_table: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Average ``values`` over the n-grams that start in each passage and return the maximum per text."""
    lowercased = [text.lower() for text in texts]
    lengths = np.array([len(text) + 1 for text in lowercased])
    n_passages = -(-lengths // passage_chars)
    text_idx, passage_idx = ragged_indices(n_passages)
    ends = (np.cumsum(lengths) - lengths)[text_idx] + lengths[text_idx] * (
        passage_idx + 1
    ) // n_passages[text_idx]
    totals = np.zeros(len(ends))
    sizes = np.full(len(ends), _PADDING)
    for positions, buckets in _ngrams(" ".join(lowercased), letter_table):
        counts = np.diff(np.searchsorted(positions, ends), prepend=0)
        totals += segment_sums(values.take(buckets), counts)
        sizes += counts
    return np.maximum.reduceat(totals / sizes, np.flatnonzero(passage_idx == 0))


def _select_predictive_buckets(
    bags: Iterable[tuple[np.ndarray, np.ndarray]],
    classes: np.ndarray,
    max_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most overrepresented in toxic texts by G-test, and their smoothed log ratios."""
    doc_freqs = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    exposure = np.ones((2, 1))
    for (buckets, _), label in zip(bags, classes):
        doc_freqs[label, buckets] += 1
        exposure[label] += len(buckets)
    buckets = np.flatnonzero(doc_freqs[1] > 1)
    observed = doc_freqs[:, buckets].astype(np.float64)
    exposure /= exposure.sum()
    g_statistic = 2 * np.sum(
        observed
        * np.log(np.maximum(observed, 1e-9) / (exposure * observed.sum(axis=0))),
        axis=0,
    )
    clean_log_freq, toxic_log_freq = np.log(observed / exposure + 2)
    predictive = np.flatnonzero(
        (g_statistic >= _MIN_ASSOCIATION) & (toxic_log_freq > clean_log_freq)
    )
    selected = predictive[
        np.argsort(-g_statistic[predictive], kind="stable")[:max_features]
    ]
    return buckets[selected], (toxic_log_freq - clean_log_freq)[selected]


class _SparseFeatureMatrix:
    """Sparse matrix of relative n-gram frequencies, with a row per text and a column per selected bucket."""

    def __init__(
        self, bags: Iterable[tuple[np.ndarray, np.ndarray]], buckets: np.ndarray
    ):
        column_idx = np.full(1 << _BUCKET_BITS, -1, np.int32)
        column_idx[buckets] = np.arange(len(buckets))
        rows = [
            (column_idx[bag[in_vocab]], freqs[in_vocab])
            for bag, freqs in bags
            for in_vocab in [column_idx[bag] >= 0]
        ]
        self._n_columns = len(buckets)
        self._counts = np.array([len(columns) for columns, _ in rows], np.int64)
        self._columns = np.concatenate(
            [column_idx[:0], *(columns for columns, _ in rows)]
        )
        self._shares = np.concatenate(
            [np.zeros(0, np.float32), *(freqs for _, freqs in rows)]
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        sums = [
            segment_sums(values[self._columns] * self._shares, self._counts)
            for values in bucket_values.T
        ]
        return np.column_stack(sums)

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        weighted = (
            np.repeat(values, self._counts) * self._shares for values in text_values.T
        )
        return np.column_stack(
            [np.bincount(self._columns, values, self._n_columns) for values in weighted]
        )


def _train(
    features: _SparseFeatureMatrix,
    log_ratios: np.ndarray,
    targets: np.ndarray,
    n_dimensions: int,
    penalty: float,
    seed: int,
) -> list[np.ndarray]:
    """Jointly fit the embeddings, softmax weights and bias. More predictive n-grams are regularized less."""
    scale = _SCALE * log_ratios[:, None] ** 2

    def objective(
        embeddings: np.ndarray, weights: np.ndarray, bias: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        loss, logit_grads = cross_entropy(
            features.average(scale * embeddings @ weights) + bias, targets
        )
        bucket_grads = scale * features.spread(logit_grads)
        parameters = (embeddings, weights, bias)
        gradients = (
            bucket_grads @ weights.T,
            embeddings.T @ bucket_grads,
            logit_grads.sum(axis=0),
        )
        return (
            loss + penalty / 2 * sum(np.sum(param**2) for param in parameters),
            [
                gradient + penalty * param
                for gradient, param in zip(gradients, parameters)
            ],
        )

    weights = np.random.default_rng(seed).normal(size=(n_dimensions, 2)) / n_dimensions
    initial_params = [np.zeros((len(log_ratios), n_dimensions)), weights, np.zeros(2)]
    embeddings, weights, bias = minimize(objective, initial_params, n_steps=100)
    return [scale * embeddings, weights, bias]
