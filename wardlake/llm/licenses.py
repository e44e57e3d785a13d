"""Detect licenses with a trained paragraph classifier and confirm them against templates.

A logistic regression over the unigrams and bigrams of known notices assigns each paragraph a license
family or the *unknown* class. Its temperature and the *unknown* bias are calibrated on held-out
examples. A prediction is confirmed if the paragraph contains most bigrams of one of the family's templates.

The model is small enough to inline in the query plan, so a scan is a single column expression of built-in
Spark functions, with no shuffle, join or Python UDF.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.documents import bounded_sample, text_or_empty
from wardlake.llm.expressions import typed_literal, let, find_matches
from wardlake.llm.learning import cross_entropy, fit_logistic, indicator_matrix
from wardlake.llm.license_notices import (
    FAMILIES,
    NOTICE_TEMPLATES,
    HARD_NEGATIVES,
    UNKNOWN_LICENSE_NAMES,
    TERMS,
    LicenseFamily,
)

LINE_BREAK = "\n"

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_BIAS_FEATURE = ""
_HOLDOUT_FRACTION = 0.2
# Smooth the held-out labels so that perfectly classified examples do not push calibration to extremes.
_LABEL_SMOOTHING = 0.01


@dataclass(frozen=True)
class LicenseModel:
    """Classifier with n-gram ``weights`` and ``bias`` per class (families, then *unknown*) and n-gram ``templates``."""

    families: Sequence[LicenseFamily]
    weights: Mapping[str, list[float]]
    bias: list[float]
    templates: list[list[list[str]]]

    def scan(
        self, docs: DataFrame, *, min_overlap: float = 0.8, separator: str = LINE_BREAK
    ) -> DataFrame:
        """Add or replace the ``notices``, ``licenses`` and ``terms`` columns.

        Text is split into paragraphs on the ``separator`` regex. ``notices`` lists those classified as a
        family, with the zero-based ``paragraph`` index, ``family``, ``terms``, ``probability``, the best
        template ``overlap`` and a ``confirmed`` flag, set if it reaches ``min_overlap``. ``licenses`` is
        the sorted list of confirmed families, and ``terms`` is the most restrictive of their terms, or
        ``unknown``. Each paragraph gets at most one family, with ties going to the one listed first.

        All rows are kept, including duplicates. Null and empty texts have no notices, long texts are not
        truncated, and empty input returns no rows.
        """
        vocabulary = sorted(ngram for ngram in self.weights if " " not in ngram)

        def detect(paragraph: Column, paragraph_index: Column) -> Column:
            def classify_words(words: Column) -> Column:
                # With no in-vocabulary words there are no features, and the bias alone predicts unknown.
                has_features = F.exists(words, lambda word: word.isin(vocabulary))
                return F.when(
                    has_features, self._classified(words, paragraph_index, min_overlap)
                )

            return let(_tokenize(paragraph), classify_words)

        scanned = docs.withColumn(
            "notices",
            F.array_compact(F.transform(F.split(text_or_empty(), separator), detect)),
        )
        confirmed = F.filter("notices", lambda notice: notice["confirmed"])
        strictest_terms = F.try_element_at(
            F.array_intersect(F.lit(list(TERMS)), confirmed["terms"]), F.lit(-1)
        )
        return scanned.withColumns(
            {
                "licenses": F.sort_array(F.array_distinct(confirmed["family"])),
                "terms": F.coalesce(strictest_terms, F.lit("unknown")),
            }
        )

    def _classified(
        self, words: Column, paragraph_index: Column, min_overlap: float
    ) -> Column:
        def best_overlap(family_index: Column, ngrams: Column) -> Column:
            templates = typed_literal(self.templates, "array<array<array<string>>>")[
                family_index
            ]
            return F.array_max(
                F.transform(
                    templates,
                    lambda t: F.size(F.array_intersect(t, ngrams)) / F.size(t),
                )
            )

        def predict(ngrams: Column, logits: Column) -> Column:
            max_logit = F.array_max(logits)
            sum_exp = F.aggregate(
                logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
            )
            family_index = (F.array_position(logits, max_logit) - 1).cast("int")
            notice = F.struct(
                paragraph_index.alias("paragraph"),
                typed_literal(
                    [family.label for family in self.families], "array<string>"
                )[family_index].alias("family"),
                typed_literal(
                    [family.terms for family in self.families], "array<string>"
                )[family_index].alias("terms"),
                (1 / sum_exp).alias("probability"),
                best_overlap(family_index, ngrams).alias("overlap"),
                (best_overlap(family_index, ngrams) >= min_overlap).alias("confirmed"),
            )
            return F.when(family_index < len(self.families), notice)

        return let(
            _ngrams(words),
            lambda ngrams: let(
                self._logits(ngrams), lambda logits: predict(ngrams, logits)
            ),
        )

    def _logits(self, ngrams: Column) -> Column:
        # Spark map lookups are linear scans, so hash the n-grams into many small buckets.
        buckets: list[dict[str, list[float]]] = [
            {} for _ in range(len(self.weights) + 1)
        ]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
        hash_table = typed_literal(buckets, "array<map<string,array<double>>>")

        def lookup_weights(ngram: Column) -> Column:
            return F.try_element_at(
                hash_table[(F.crc32(ngram.cast("binary")) % len(buckets)).cast("int")],
                ngram,
            )

        return F.aggregate(
            F.array_compact(F.transform(ngrams, lookup_weights)),
            typed_literal(self.bias, "array<double>"),
            lambda acc, weights: F.zip_with(
                acc, weights, lambda left, right: left + right
            ),
        )


def fit_licenses(
    docs: DataFrame,
    families: Sequence[LicenseFamily] = FAMILIES,
    *,
    max_background: int = 1000,
    seed: int = 0,
) -> LicenseModel:
    """Train the classifier on each family's notices, using negative examples and corpus text for *unknown*.

    One paragraph is sampled from each of at most ``max_background`` documents; paragraphs that contain a
    template are excluded. The corpus may be empty, and null ids and texts contribute nothing.
    """
    spark = docs.sparkSession
    phrases = [
        (label, text)
        for label, family in enumerate(families)
        for text in family.names + family.clauses
    ]
    templates: list[list[list[str]]] = [[] for _ in families]
    for (label, _), ngrams in zip(
        phrases, _collect_ngrams(spark, [text for _, text in phrases])
    ):
        templates[label].append([ngram for ngram in ngrams if " " in ngram] or ngrams)

    labels, texts = zip(*_generate_synthetic_examples(families))
    examples = _collect_ngrams(spark, texts)
    vocabulary = sorted(set().union(*examples))
    background = [
        terms
        for terms in _sample_background_ngrams(docs, vocabulary, max_background, seed)
        if not any(
            set(template) <= set(terms)
            for family_templates in templates
            for template in family_templates
        )
    ] + [[]] * len(NOTICE_TEMPLATES)
    # Notices can appear inside ordinary paragraphs, so also train on each example mixed with background text.
    rng = np.random.default_rng(seed)
    augmented = [
        terms + background[rng.integers(len(background))] for terms in examples
    ]

    features = indicator_matrix(
        [[_BIAS_FEATURE, *terms] for terms in examples + augmented + background],
        [_BIAS_FEATURE, *vocabulary],
    )
    targets = np.eye(len(families) + 1)[
        [*labels, *labels, *[len(families)] * len(background)]
    ]
    holdout_mask = rng.random(len(targets)) < _HOLDOUT_FRACTION
    weights = fit_logistic(features[~holdout_mask], targets[~holdout_mask], penalty=0.1)
    bias, *ngram_weights = (
        _calibrate_weights(weights, features[holdout_mask], targets[holdout_mask])
        .round(3)
        .tolist()
    )
    return LicenseModel(families, dict(zip(vocabulary, ngram_weights)), bias, templates)


def _tokenize(paragraph: Column) -> Column:
    return find_matches(
        F.replace(F.lower(paragraph), F.lit("licence"), F.lit("license")), _WORD_PATTERN
    )


def _ngrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda first, second: F.concat(first, F.lit(" "), second)
    )
    return F.array_union(words, F.array_compact(bigrams))


def _collect_ngrams(spark: SparkSession, texts: Sequence[str]) -> list[list[str]]:
    """Collect the n-grams of ``texts`` to the driver, using the same expression as inference."""
    ngrams = F.transform(
        typed_literal(texts, "array<string>"),
        lambda text: let(_tokenize(text), _ngrams),
    )
    return spark.range(1).select(ngrams.alias("ngrams")).first()[0]


def _generate_synthetic_examples(
    families: Sequence[LicenseFamily],
) -> list[tuple[int, str]]:
    classes = [(family.names, family.clauses) for family in families] + [
        (UNKNOWN_LICENSE_NAMES, HARD_NEGATIVES)
    ]
    return [
        (label, text)
        for label, (names, clauses) in enumerate(classes)
        for template in NOTICE_TEMPLATES
        for text in (*map(template.format, names), *clauses)
    ]


def _sample_background_ngrams(
    docs: DataFrame, vocabulary: Sequence[str], limit: int, seed: int
) -> list[list[str]]:
    """Return the in-vocabulary n-grams of one pseudorandom paragraph per sampled document."""
    sampled_ids = bounded_sample(docs.select("doc_id"), docs.count(), limit, seed)
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    paragraph = let(
        F.split(text_or_empty(), LINE_BREAK),
        lambda lines: lines[F.pmod(F.hash("doc_id"), F.size(lines))],
    )
    known_ngrams = F.array_intersect(
        let(_tokenize(paragraph), _ngrams), typed_literal(vocabulary, "array<string>")
    )
    ngrams_df = (
        sampled_docs.select("doc_id", known_ngrams.alias("terms"))
        .orderBy("doc_id", "terms")
        .limit(limit)
    )
    return [row.terms for row in ngrams_df.collect()]


def _calibrate_weights(
    weights: np.ndarray, features: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Grid-search the temperature and *unknown* bias on held-out examples and return the calibrated weights."""
    logits = features @ weights
    smoothed_targets = (
        targets * (1 - _LABEL_SMOOTHING) + _LABEL_SMOOTHING / targets.shape[1]
    )
    unknown_one_hot = np.eye(targets.shape[1])[-1]
    scale, bias_shift = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-2, 2, 17)),
        key=lambda params: cross_entropy(
            logits * params[0] + unknown_one_hot * params[1], smoothed_targets
        )[0],
    )
    return np.vstack(
        [weights[0] * scale + unknown_one_hot * bias_shift, weights[1:] * scale]
    )
