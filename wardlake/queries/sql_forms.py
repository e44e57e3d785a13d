"""DuckDB expression builders for text, number and date handling, shared by the ``*_sql`` modules.

Only lookup constants are shared with the Spark code. The logic is implemented independently so
that parity tests between the two are meaningful.
"""

import unicodedata
from collections.abc import Callable

from wardlake.functions.codes import CHAPTERS
from wardlake.functions.standard_forms import ABBREVIATIONS


def _build_ascii_lookup(preprocess: Callable[[str], str]) -> str:
    """Build a single-row subquery whose ``forms`` column maps non-ASCII characters to ASCII equivalents."""
    characters = (chr(code_point) for code_point in range(0x80, 0x20000))
    ascii_map = {
        char: replacement
        for char in characters
        if (
            replacement := unicodedata.normalize("NFKD", preprocess(char))
            .encode("ascii", "ignore")
            .decode()
        )
    }
    keys, values = (
        "¦".join(items).replace("'", "''") for items in (ascii_map, ascii_map.values())
    )
    return f"(SELECT map(string_split('{keys}', '¦'), string_split('{values}', '¦')) AS forms)"


# Cross join ASCII_LOOKUP to use to_ascii() or fold(), and UPPER_ASCII_LOOKUP to use standardize_text().
ASCII_LOOKUP = _build_ascii_lookup(str)
UPPER_ASCII_LOOKUP = _build_ascii_lookup(str.upper)

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x{85}]+"

SEX_LABEL = """CASE sexo_id
    WHEN 1 THEN 'MASCULINO' WHEN 2 THEN 'FEMENINO' WHEN 9 THEN 'NO ESPECIFICADO' END"""
STAY_KEY_SQL = "clues_establecimiento_id, diagnostico_principal_cie10, fecha_ingreso_id, edad_anios, sexo_id"


def build_select_list(
    columns: str, transform: Callable[[str], str], suffix: str = ""
) -> str:
    """Build a SELECT list that applies ``transform`` to each of the whitespace-separated ``columns``."""
    return ", ".join(
        f"{transform(column)} AS {column}{suffix}" for column in columns.split()
    )


def strip(x: str) -> str:
    return (
        f"regexp_replace({x}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"
    )


def key(x: str) -> str:
    return f"upper(replace({strip(x)}, 'ß', 'SS'))"


def icd10_chapter(x: str) -> str:
    return f"coalesce((MAP {CHAPTERS})[left({key(x)}, 1)], 'DESCONOCIDO')"


def to_ascii(x: str, ascii_func: str = "") -> str:
    """Map non-ASCII characters through ``forms`` and apply the SQL function ``ascii_func`` to the rest."""
    return f"""CASE WHEN strlen({x}) = length({x}) THEN {ascii_func}({x})
    ELSE array_to_string(list_transform(
        regexp_extract_all({x}, '(?s).'),
        lambda c: if(strlen(c) = 1, {ascii_func}(c), coalesce(forms[c], ''))
    ), '') END"""


def fold(x: str) -> str:
    return f"upper({to_ascii(strip(x))})"


def normalize_alphanumeric(x: str) -> str:
    return f"regexp_replace(lower(coalesce({x}, '')), '[^a-z0-9]', '', 'g')"


def zero_pad(x: str, width: int) -> str:
    return f"repeat('0', {width} - length({x})) || {x}"


def collapse_whitespace(x: str) -> str:
    return rf"trim(regexp_replace({x}, '[ \t-\r]+', ' ', 'g'))"


def standardize_text(x: str) -> str:
    text = to_ascii(f"coalesce({x}, '')", "upper")
    for abbreviation, expansion in ABBREVIATIONS.items():
        text = rf"regexp_replace({text}, '\b{abbreviation}\b', '{expansion}', 'g')"
    text = f"regexp_replace({text}, '[/_,;:.-]', ' ', 'g')"
    return (
        "lower("
        + collapse_whitespace(rf"regexp_replace({text}, '[^A-Z0-9 \t-\r]', '', 'g')")
        + ")"
    )


def number(x: str) -> str:
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({strip(x)} AS DOUBLE)"
    return f"if(regexp_full_match({strip(x)}, '{number_pattern}') AND isfinite({value}), {value}, NULL)"


def integer(x: str, default: int | str = "NULL") -> str:
    return f"coalesce(try_cast(trunc({number(x)}) AS INTEGER), {default})"


def date(x: str) -> str:
    date_text = f"regexp_replace({strip(x)}, '[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$', '')"
    formats_by_pattern = {
        r"\d{4}-\d\d?-\d\d?": "['%Y-%m-%d']",
        r"\d\d?/\d\d?/\d{4}": "['%d/%m/%Y', '%m/%d/%Y']",
        r"\d\d?-\d\d?-\d{4}": "['%d-%m-%Y', '%m-%d-%Y']",
        r"\d{8}": "['%Y%m%d']",
    }
    when_clauses = " ".join(
        f"WHEN regexp_full_match({date_text}, '{pattern}') THEN try_strptime({date_text}, {formats})::DATE"
        for pattern, formats in formats_by_pattern.items()
    )
    return f"list_filter([CASE {when_clauses} END], lambda d: year(d) BETWEEN 1678 AND 2261)[1]"


def date_key(x: str) -> str:
    return f"coalesce(strftime({x}, '%Y%m%d')::INTEGER, 0)"


def parse_date_key(x: str) -> str:
    return f"if({x} BETWEEN 10000000 AND 99999999, try_strptime({x}::TEXT, '%Y%m%d')::DATE, NULL)"


def divide_half_up(numerator: str, denominator: str, decimals: int) -> str:
    scale = 10**decimals
    scaled_quotient = f"(2 * {scale} * abs({numerator})::HUGEINT + {denominator}) // nullif(2 * {denominator}, 0)"
    return f"(sign({numerator}) * ({scaled_quotient}))::DOUBLE / {scale}"


def percent_half_even(numerator: str, denominator: str) -> str:
    return (
        f"round_even(1000 * ({numerator})::DOUBLE / nullif({denominator}, 0), 0) / 10"
    )
