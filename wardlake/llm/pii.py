"""Detection of personally identifiable information (PII) with weak supervision.

Patterns generate candidate spans. Regex, gazetteer and context labelers each vote for or against a
candidate, or abstain. Expectation-maximisation estimates each labeler's reliability from their agreement
(Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016). The resulting soft labels train a
logistic span classifier, which also uses a span's kind and shape as features.

Texts are processed only by built-in Spark functions, and matched values never leave the scan. All features
are categorical, so fitting needs only the count of each combination: a bounded table that covers every
candidate in the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.documents import DOCUMENT_KEY, join_results, select_keyed_text, stored
from wardlake.llm.expressions import typed_literal, let, find_matches
from wardlake.llm.learning import fit_logistic, indicator_matrix, sigmoid
from wardlake.llm.pii_kinds import COUNTER_CUES, KINDS, PiiKind

LABELERS = ("format", "boundary", "gazetteer", "cue", "counter_cue")

_CONTEXT_CHARS = 32
# The prior assumes that a labeler is correct in 8 of 10 votes. This also breaks the symmetry between classes.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_SPAN_SCHEMA = (
    "struct<kind:string,start:int,end:int,certain:boolean,probability:double>"
)


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's estimated ``reliability``, and the span classifier's ``weights`` by feature."""

    reliability: Mapping[str, float]
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the probability that a row from :func:`find_candidates` is PII."""
        weights = typed_literal(self.weights, "map<string,double>")
        active_weights = F.array_compact(
            F.transform(_features(), lambda name: F.try_element_at(weights, name))
        )
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    active_weights, F.lit(0.0), lambda acc, weight: acc + weight
                )
            )
        )


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, *, threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and PII ``spans`` (sorted by kind, then start) for each input row.

    A span has a ``kind``, ``start`` and ``end`` (zero-based code points, end exclusive) and a ``probability``.
    It is included if the probability is at least ``threshold``, or if it is ``certain``: a well-formed email,
    IP address, card or international phone number. Spans of different kinds may overlap or coincide. If no
    ``model`` is given, one is fitted to ``docs``.

    Null or empty texts have no spans, and long texts are not truncated. Ids may be null or duplicated;
    duplicate rows get the same spans and count once in training. Empty input returns no rows. Other
    columns are ignored.
    """
    candidates = stored(find_candidates(docs), "candidates")
    scored = candidates.withColumn(
        "probability", (model or fit_span_model(candidates)).probability()
    )
    kind_rank = F.array_position(F.lit([kind.name for kind in KINDS]), F.col("kind"))
    ranked_span = F.struct(
        kind_rank,
        F.struct("kind", "start", "end", "certain", "probability").alias("span"),
    )
    spans_by_doc = (
        scored.filter(F.col("certain") | (F.col("probability") >= threshold))
        .groupBy(F.struct(*DOCUMENT_KEY).alias("key"))
        .agg(F.sort_array(F.collect_list(ranked_span))["span"].alias("spans"))
    )
    all_docs = (
        select_keyed_text(docs)
        .select(F.struct(*DOCUMENT_KEY).alias("key"))
        .join(spans_by_doc, "key", "left")
    )
    return all_docs.select(
        "key.*",
        F.coalesce("spans", F.array().cast(f"array<{_SPAN_SCHEMA}>")).alias("spans"),
    )


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with its kind in angle brackets.

    Overlapping spans are merged and use the first span's kind. All rows, other columns and null texts
    are preserved.
    """
    joined = join_results(
        docs,
        findings.filter("size(spans) > 0").dropDuplicates(list(DOCUMENT_KEY)),
        "left",
    )
    text = F.col("row.text")

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        updated_text = F.concat(
            acc["text"], preceding_text, F.lit("<"), span["kind"], F.lit(">")
        )
        return F.struct(
            F.when(span["start"] >= acc["end"], updated_text)
            .otherwise(acc["text"])
            .alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    redacted = F.aggregate(
        F.array_sort("spans", lambda left, right: left["start"] - right["start"]),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )
    return joined.select(
        F.col("row").withField("text", F.coalesce(redacted, text)).alias("row")
    ).select("row.*")


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return every PII pattern match with its offsets, its ``shape`` and the labelers' ``votes``."""
    all_matches = F.flatten(F.array_compact(F.array(*map(_find_kind_matches, KINDS))))
    candidates = (
        select_keyed_text(docs).select(*DOCUMENT_KEY, F.inline(all_matches)).distinct()
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("number"))
        .cast("int")
    )
    with_offsets = candidates.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("length")
    )
    return with_offsets.select(
        *DOCUMENT_KEY, "kind", "start", "end", "certain", "shape", "votes"
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Estimate labeler reliabilities and train the span classifier on the resulting soft labels."""
    combinations = candidates.groupBy(_features().alias("features"), "votes").agg(
        F.count("*").alias("n")
    )
    rows = sorted(combinations.collect())
    votes = np.array([row.votes for row in rows], float).reshape(-1, len(LABELERS))
    counts = np.array([row.n for row in rows], float)
    reliability = estimate_reliability(votes, counts)

    posterior = _posterior_probability(votes, reliability)
    feature_names = sorted({name for row in rows for name in row.features})
    # Log-scale the counts so that a rare kind is still fitted well alongside one with billions of candidates.
    targets = np.column_stack([1 - posterior, posterior]) * np.log1p(counts)[:, None]
    weights = fit_logistic(
        indicator_matrix([row.features for row in rows], feature_names),
        targets,
        penalty=0.02,
    )
    feature_weights = dict(zip(feature_names, (weights[:, 1] - weights[:, 0]).tolist()))
    return SpanModel(dict(zip(LABELERS, reliability.tolist())), feature_weights)


def estimate_reliability(
    votes: np.ndarray, counts: np.ndarray, n_steps: int = 200
) -> np.ndarray:
    """Estimate each labeler's accuracy with EM, from rows of votes (1, -1 or 0) and their counts."""
    # Ignore rows with a single vote, which carry no information about that labeler's accuracy.
    vote_weights = (votes != 0) * (counts * (np.count_nonzero(votes, axis=1) > 1))[
        :, None
    ]
    reliability = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(n_steps):
        posterior = _posterior_probability(votes, reliability)[:, None]
        expected_correct = np.sum(
            vote_weights * np.where(votes > 0, posterior, 1 - posterior), axis=0
        )
        reliability = np.clip(
            (expected_correct + _PRIOR_RIGHT)
            / (vote_weights.sum(axis=0) + _PRIOR_VOTES),
            0.5,
            0.99,
        )
    return reliability


def _posterior_probability(votes: np.ndarray, reliability: np.ndarray) -> np.ndarray:
    return sigmoid(votes @ np.log(reliability / (1 - reliability)))


def _features() -> Column:
    vote_features = (
        F.when(
            F.col("votes")[index] != 0,
            F.format_string(f"{name}%+d", F.col("votes")[index]),
        )
        for index, name in enumerate(LABELERS)
    )
    return F.array_compact(
        F.array("kind", F.concat_ws(":", "kind", "shape"), *vote_features)
    )


def _find_kind_matches(kind: PiiKind) -> Column:
    """Return a kind's matches in ``text``, or null. ``advance`` is the distance between consecutive match ends."""

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            before, after = gaps[index], gaps[index + 1]
            return F.struct(
                F.lit(kind.name).alias("kind"),
                index.alias("number"),
                (F.length(before) + F.length(value)).alias("advance"),
                F.length(value).alias("length"),
                (kind.well_formed(value) if kind.certain else F.lit(False)).alias(
                    "certain"
                ),
                _shape_class(value).alias("shape"),
                _labeler_votes(
                    kind,
                    value,
                    F.right(before, F.lit(_CONTEXT_CHARS)),
                    F.left(after, F.lit(2)),
                ).alias("votes"),
            )

        return F.transform(values, build_match)

    def add_context(values: Column) -> Column:
        # Splitting on the same pattern yields the text between matches.
        return F.when(
            F.size(values) > 0,
            let(
                F.split("text", kind.pattern), lambda gaps: build_matches(values, gaps)
            ),
        )

    return let(find_matches(F.col("text"), kind.pattern), add_context)


def _shape_class(value: Column) -> Column:
    """Assign one of 16 shape classes, based on the log2 length bucket and the presence of separators."""
    length_bucket = F.least(F.floor(F.log2(F.length(value))), F.lit(7))
    return F.concat(
        length_bucket.cast("string"),
        F.when(value.rlike(r"[\x20.-]"), "-parts").otherwise("-solid"),
    )


def _labeler_votes(
    kind: PiiKind, value: Column, before: Column, after: Column
) -> Column:
    """Return an array of votes in the order of ``LABELERS``."""

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(rf"(?iU)\b({cues})\b\W*(\w+\W+)?\z")

    is_partial_token = before.rlike(r"([\p{L}\p{N}]|[0-9][.-])\z") | after.rlike(
        r"^([\p{L}\p{N}]|[.-][0-9])"
    )
    return F.array(
        F.when(kind.well_formed(value), 1).otherwise(-1),
        F.when(is_partial_token, -1).otherwise(0),
        F.when(value.rlike(kind.placeholder), -1)
        .when(value.rlike(kind.known), 1)
        .otherwise(0),
        F.when(is_preceded_by(kind.cues), 1).otherwise(0),
        F.when(is_preceded_by(COUNTER_CUES), -1).otherwise(0),
    )
