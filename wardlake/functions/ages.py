"""Parse ages with a unit suffix, such as '3 meses' or '12d'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.codes import decode
from wardlake.functions.numbers import to_number

UNITS_PER_YEAR = {
    "years": 1.0,
    "months": 12.0,
    "weeks": 365 / 7,
    "days": 365.0,
    "hours": 8760.0,
}

# Unit aliases used in the extracts, uppercased and without accents.
UNIT_ALIASES = {
    "years": ("A", "ANO", "ANOS", "ANIO", "ANIOS"),
    "months": ("M", "MES", "MESES"),
    "weeks": ("SEM", "SEMANA", "SEMANAS"),
    "days": ("D", "DIA", "DIAS"),
    "hours": ("H", "HR", "HRS", "HORA", "HORAS"),
}

_UNIT_BY_ALIAS = {
    alias: unit for unit, aliases in UNIT_ALIASES.items() for alias in aliases
}
_UNIT_PATTERN = r"(?<![A-Z])([A-Z]++)\.?\z"


def parse_age_amount(normalized_text: Column) -> Column:
    """Parse the number before the unit. A comma before one or two final digits is a decimal separator."""
    amount = F.regexp_replace(normalized_text, _UNIT_PATTERN, "")
    return to_number(F.regexp_replace(amount, r",(?=[0-9]{1,2}\s*\z)", "."))


def parse_age_unit(normalized_text: Column, default: Column) -> Column:
    """Parse the unit suffix, returning ``default`` if it is absent and null if it is unrecognized."""
    suffix = F.regexp_extract(normalized_text, _UNIT_PATTERN, 1)
    return F.when(suffix == "", default).otherwise(decode(suffix, _UNIT_BY_ALIAS))


def extract_unit_from_description(normalized_text: Column) -> Column:
    """Return the first unit in a description such as 'DIAS' or 'EDAD EN MESES (1 A 11)', or null."""
    # Single-letter aliases match only when they are the entire description.
    alias_pattern = "|".join(alias for alias in _UNIT_BY_ALIAS if len(alias) > 1)
    return decode(
        F.regexp_extract(
            normalized_text, rf"\b({alias_pattern})\b|\A[A-Z](?=\.?\z)", 0
        ),
        _UNIT_BY_ALIAS,
    )


def to_years(amount: Column, unit: Column) -> Column:
    """Convert an amount in one of the ``UNITS_PER_YEAR`` units to fractional years."""
    return amount / decode(unit, UNITS_PER_YEAR)
