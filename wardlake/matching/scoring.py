"""Score match candidates and derive a match status from the best score.

A score is 100 times the cosine similarity, minus penalties. Scores are stored as fixed-point integers
(units of 1e-7 points) so that floating-point error cannot reject a score exactly at the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.matching.specs import MatchSpec

EXACT = "Exacto"
FOUND = "Encontrado"
NOT_FOUND = "No Encontrado"

# In order: input key and label, matched key and label, score, match status and matched group.
REPORT_COLUMNS = (
    "clave_entrada",
    "descripcion_entrada",
    "clave_match",
    "descripcion_match",
    "puntaje_similitud",
    "estatus",
    "capitulo_grupo",
)

_SCORE_SCALE = 10**7


def has_number_conflict(left: Column, right: Column) -> Column:
    """Return whether each array contains a number missing from the other."""
    return (F.size(F.array_except(left, right)) > 0) & (
        F.size(F.array_except(right, left)) > 0
    )


def explode_candidates(df: DataFrame, spec: MatchSpec) -> DataFrame:
    """Explode ``shortlist`` into one row per candidate, with its penalties and score."""
    return df.select("id", F.inline(_score_shortlist(spec))).select(
        "id",
        (1 - F.col("precedence")).alias("candidate_rank"),
        F.col("match.id").alias("master_id"),
        "cosine",
        "group_penalty",
        "number_penalty",
        (F.col("units") / _SCORE_SCALE).alias("score"),
    )


def select_best_matches(df: DataFrame, spec: MatchSpec, min_score: float) -> DataFrame:
    """Select each row's ``exact`` match, falling back to the best candidate in its ``shortlist``.

    A candidate is eligible only if its score is positive and at least ``min_score``.
    """
    is_exact = F.col("exact").isNotNull()
    best = F.col("best")
    scaled_score = F.col("units")
    is_eligible = best["units"] >= max(1, round(min_score * _SCORE_SCALE))
    is_found = F.col("match").isNotNull() & (
        scaled_score >= round(spec.threshold * _SCORE_SCALE)
    )
    score_hundredths = F.floor(scaled_score / (_SCORE_SCALE // 100) + 0.5)

    def get_match_field(field: str) -> Column:
        return F.when(F.isnull("match"), "").otherwise(F.col("match")[field])

    return (
        df.withColumn("best", F.when(~is_exact, F.array_max(_score_shortlist(spec))))
        .withColumns(
            {
                "match": F.when(is_eligible, best["match"]).otherwise(F.col("exact")),
                "units": F.when(is_eligible, best["units"])
                .when(is_exact, 100 * _SCORE_SCALE)
                .otherwise(0),
            }
        )
        .select(
            "id",
            F.col("match.id").alias("master_id"),
            (scaled_score / _SCORE_SCALE).alias("score"),
            F.col("key").alias("clave_entrada"),
            F.col("label").alias("descripcion_entrada"),
            get_match_field("key").alias("clave_match"),
            get_match_field("label").alias("descripcion_match"),
            (score_hundredths / 100).alias("puntaje_similitud"),
            F.when(is_exact, EXACT)
            .when(is_found, FOUND)
            .otherwise(NOT_FOUND)
            .alias("estatus"),
            get_match_field("match_group").alias("capitulo_grupo"),
        )
    )


def _score_shortlist(spec: MatchSpec) -> Column:
    """Score ``shortlist`` as structs that compare by score, with ties favoring the earlier rank."""

    def score_candidate(candidate: Column, index: Column) -> Column:
        conflict_factor = spec.group_conflict(
            F.col("match_group"), candidate["match"]["match_group"]
        )
        group_penalty = conflict_factor * float(spec.group_penalty)
        number_penalty = F.when(
            candidate["clash"], float(spec.number_penalty)
        ).otherwise(0.0)
        score = candidate["cosine"] * 100 - group_penalty - number_penalty
        return F.struct(
            F.floor(score * _SCORE_SCALE + 0.5).alias("units"),
            (-index).alias("precedence"),
            candidate["match"].alias("match"),
            candidate["cosine"].alias("cosine"),
            group_penalty.alias("group_penalty"),
            number_penalty.alias("number_penalty"),
        )

    return F.transform("shortlist", score_candidate)
