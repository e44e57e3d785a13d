"""Normalize names and descriptions for matching. Nulls become empty strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.text import to_ascii

# Common abbreviations for facility types.
ABBREVIATIONS = {
    "HG": "HOSPITAL GENERAL",
    "HE": "HOSPITAL ESPECIALIDAD",
    "CS": "CENTRO SALUD",
    "UMR": "UNIDAD MEDICINA RURAL",
    "UMAA": "UNIDAD MEDICINA ALTA ESPECIALIDAD",
    "MA": "MODULO ABASTO",
    "PS": "PUNTO SURTIDO",
    "CESSA": "CENTRO SALUD CON SERVICIOS AMPLIADOS",
    "HB": "HOSPITAL BASICO COMUNITARIO",
}

# Words that do not help distinguish facilities.
FACILITY_STOP_WORDS = (
    "a",
    "centro",
    "clinica",
    "clinico",
    "con",
    "de",
    "del",
    "e",
    "el",
    "en",
    "hospital",
    "imss",
    "instituto",
    "issste",
    "jurisdiccion",
    "la",
    "las",
    "los",
    "medica",
    "medico",
    "no",
    "para",
    "pemex",
    "por",
    "salud",
    "secretaria",
    "sedena",
    "servicios",
    "sin",
    "ssa",
    "un",
    "una",
    "unas",
    "unidad",
    "unos",
    "y",
)

# Qualifiers that do not help distinguish diagnoses.
VAGUE_QUALIFIERS = (
    "no especificado",
    "otro especificado",
    "otros",
    "otras",
    "no clasificado en otra parte",
    "ncoc",
    "yotp",
)

# Word delimiters; all other punctuation is removed.
_SEPARATORS = r"/\-_,;:.\s"


def standard_text(text: Column) -> Column:
    """Normalize text to lowercase, single-spaced ASCII words with abbreviations expanded.

    Abbreviations are expanded before punctuation is removed, so 'H.G.' becomes 'h g'. Symbols that
    decompose only into lowercase letters are removed, so 'Nº 5' becomes 'n 5'.
    """
    normalized = to_ascii(F.upper(F.coalesce(text, F.lit(""))))
    # Wrap all abbreviations in one regex pass, using markers that cannot occur in ASCII text.
    normalized = _replace_words(normalized, "|".join(ABBREVIATIONS), "«$0»")
    for abbreviation, expansion in ABBREVIATIONS.items():
        normalized = F.replace(normalized, F.lit(f"«{abbreviation}»"), F.lit(expansion))
    cleaned = F.lower(F.regexp_replace(normalized, f"[^A-Z0-9{_SEPARATORS}]+", ""))
    return F.trim(F.regexp_replace(cleaned, f"[{_SEPARATORS}]+", " "))


def standard_facility_name(name: Column) -> Column:
    """Normalize a facility name and remove stop words."""
    return _collapse_spaces(
        _replace_words(standard_text(name), "|".join(FACILITY_STOP_WORDS), "")
    )


def standard_diagnosis(description: Column) -> Column:
    """Normalize a diagnosis description and remove vague qualifiers."""
    # Removing a phrase leaves extra spaces, so the surrounding words cannot form a new match
    # and one pass over all qualifiers is enough.
    cleaned = _replace_words(
        standard_text(description), "|".join(VAGUE_QUALIFIERS), " "
    )
    return _collapse_spaces(cleaned)


def _replace_words(text: Column, pattern: str, replacement: str) -> Column:
    return F.regexp_replace(text, rf"\b(?:{pattern})\b", replacement)


def _collapse_spaces(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, " {2,}", " "))
