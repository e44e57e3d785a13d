"""Code lookups against small static mappings."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.text import normalize_facility_key

UNKNOWN_CHAPTER = "DESCONOCIDO"

# ICD-10 chapter by the first letter of the code. Chapters III and VIII share a letter with the
# preceding chapter and are mapped to that chapter.
CHAPTERS = {
    "A": "I",
    "B": "I",
    "C": "II",
    "D": "II",
    "E": "IV",
    "F": "V",
    "G": "VI",
    "H": "VII",
    "I": "IX",
    "J": "X",
    "K": "XI",
    "L": "XII",
    "M": "XIII",
    "N": "XIV",
    "O": "XV",
    "P": "XVI",
    "Q": "XVII",
    "R": "XVIII",
    "S": "XIX",
    "T": "XIX",
    "U": "XXII",
    "V": "XX",
    "W": "XX",
    "X": "XX",
    "Y": "XX",
    "Z": "XXI",
}

# Inclusive category range of each chapter, as defined by ICD-10.
CHAPTER_RANGES = {
    "I": ("A00", "B99"),
    "II": ("C00", "D48"),
    "III": ("D50", "D89"),
    "IV": ("E00", "E90"),
    "V": ("F00", "F99"),
    "VI": ("G00", "G99"),
    "VII": ("H00", "H59"),
    "VIII": ("H60", "H95"),
    "IX": ("I00", "I99"),
    "X": ("J00", "J99"),
    "XI": ("K00", "K93"),
    "XII": ("L00", "L99"),
    "XIII": ("M00", "M99"),
    "XIV": ("N00", "N99"),
    "XV": ("O00", "O99"),
    "XVI": ("P00", "P96"),
    "XVII": ("Q00", "Q99"),
    "XVIII": ("R00", "R99"),
    "XIX": ("S00", "T98"),
    "XX": ("V01", "Y98"),
    "XXI": ("Z00", "Z99"),
    "XXII": ("U00", "U99"),
}


def decode(code: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up a code in ``mapping``, returning null if it is not found."""
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.try_element_at(lookup_map, code)


def icd10_chapter(code: Column) -> Column:
    """Return the chapter by first letter, the only part that matching treats as reliable. Never null."""
    first_letter = F.substring(normalize_facility_key(code), 1, 1)
    return F.coalesce(decode(first_letter, CHAPTERS), F.lit(UNKNOWN_CHAPTER))


def official_chapter(code: Column) -> Column:
    """Return the chapter by category range, e.g. III for D50 and VIII for H60. Never null."""
    category = F.regexp_extract(normalize_facility_key(code), r"\A[A-Z][0-9]{2}", 0)
    chapters = (
        F.when(category.between(*bounds), name)
        for name, bounds in CHAPTER_RANGES.items()
    )
    return F.coalesce(*chapters, F.lit(UNKNOWN_CHAPTER))
