"""Matching configuration and predefined specs for facilities and diagnoses."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.codes import icd10_chapter
from wardlake.functions.standard_forms import (
    standard_diagnosis,
    standard_facility_name,
    standard_text,
)
from wardlake.functions.text import alphanumeric, strip, zero_pad


def groups_differ(ours: Column, theirs: Column) -> Column:
    """Return a penalty factor of 1 if both groups are non-empty and differ, otherwise 0."""
    return F.when((ours != "") & (theirs != "") & (ours != theirs), 1.0).otherwise(0.0)


@dataclass(frozen=True)
class MatchSpec:
    """Matching rules for one entity type.

    Attributes:
        describe: Adds three string columns to a DataFrame: ``document`` for similarity search,
            ``exact_key`` for exact matching, and ``match_group``.
        key_column, label_column: Columns that identify a row in the match report.
        group_conflict: Returns the fraction of ``group_penalty`` (0 to 1) to apply for two groups.
        threshold: Minimum score, out of 100, for a candidate to count as a match.
        candidates: Number of nearest master rows to score.
        group_penalty: Points deducted for conflicting groups.
        number_penalty: Points deducted if each document contains a number missing from the other.
        term_lengths: Minimum and maximum n-gram size, in words.
    """

    describe: Callable[[DataFrame], DataFrame]
    key_column: str
    label_column: str
    group_conflict: Callable[[Column, Column], Column] = groups_differ
    threshold: float = 60
    candidates: int = 5
    group_penalty: float = 40
    number_penalty: float = 20
    term_lengths: tuple[int, int] = (1, 2)

    def __post_init__(self) -> None:
        if self.candidates < 1 or not 1 <= self.term_lengths[0] <= self.term_lengths[1]:
            raise ValueError(
                "candidates and term_lengths must be positive, the shorter length first"
            )
        if min(self.group_penalty, self.number_penalty) < 0:
            raise ValueError("Penalties cannot be negative")


def describe_facilities(facilities: DataFrame) -> DataFrame:
    """Add columns for matching facilities by ``name`` and type, grouped by institution and state."""
    state = zero_pad(strip(_column_or_empty(facilities, "entidad_id")), 2)
    normalized = facilities.withColumn(
        "name", standard_facility_name(F.col("nombre_unidad"))
    )
    return normalized.withColumns(
        {
            "document": _concat_with_spaces(
                F.col("name"), standard_text(_column_or_empty(facilities, "tipologia"))
            ),
            "exact_key": _concat_with_spaces(
                alphanumeric(F.col("clues_id")), F.col("name"), state
            ),
            "match_group": F.concat_ws(
                "_", standard_text(_column_or_empty(facilities, "institucion")), state
            ),
        }
    )


def describe_facility_sites(facilities: DataFrame) -> DataFrame:
    """Add columns for matching facilities by name and locality, which are stable across key changes."""
    text_columns = F.col("nombre_unidad"), _column_or_empty(facilities, "localidad")
    return facilities.withColumns(
        {
            "document": _concat_with_spaces(*map(standard_text, text_columns)),
            "exact_key": alphanumeric(F.col("clues_id")),
            "match_group": standard_text(_column_or_empty(facilities, "institucion")),
        }
    )


def describe_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Add columns for matching diagnoses by ``description`` and group title, grouped by ICD-10 chapter."""
    normalized = diagnoses.withColumn(
        "description", standard_diagnosis(F.col("descripcion"))
    )
    description = F.col("description")
    code = F.col("codigo_cie10")
    return normalized.withColumns(
        {
            "document": _concat_with_spaces(
                description, standard_text(_column_or_empty(diagnoses, "grupo_cie10"))
            ),
            "exact_key": _concat_with_spaces(alphanumeric(code), description),
            "match_group": icd10_chapter(code),
        }
    )


def institution_or_state_differs(ours: Column, theirs: Column) -> Column:
    """Return a penalty factor of 1 for an institution mismatch, else 0.5 for a state mismatch, else 0."""
    institutions = (F.substring_index(group, "_", 1) for group in (ours, theirs))
    input_state, master_state = (
        F.substr(group, F.instr(group, "_")) for group in (ours, theirs)
    )
    state_conflict = F.when(input_state != master_state, 0.5).otherwise(0.0)
    return F.greatest(groups_differ(*institutions), state_conflict)


def _column_or_empty(df: DataFrame, name: str) -> Column:
    return (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        if name in df.columns
        else F.lit("")
    )


def _concat_with_spaces(*parts: Column) -> Column:
    return F.trim(F.concat_ws(" ", *parts))


FACILITY_SPEC = MatchSpec(
    describe_facilities,
    key_column="clues_id",
    label_column="nombre_unidad",
    group_conflict=institution_or_state_differs,
    threshold=65,
    group_penalty=35,
)
FACILITY_SITE_SPEC = MatchSpec(describe_facility_sites, "clues_id", "nombre_unidad")
DIAGNOSIS_SPEC = MatchSpec(describe_diagnoses, "codigo_cie10", "descripcion")
