import math
import unicodedata
from datetime import date, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import apply
from wardlake.functions import codes, dates, numbers, standard_forms, text
from wardlake.sources.tables import create_literal_table


def assert_cases(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def nfkd_ascii(value):
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode()


def test_to_ascii_matches_unicodedata_for_assigned_characters(spark):
    assigned_chars = [
        c
        for c in map(chr, range(0x30000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    chunks = [
        "|".join(assigned_chars[i : i + 500])
        for i in range(0, len(assigned_chars), 500)
    ]
    assert apply(spark, text.to_ascii, chunks) == [
        nfkd_ascii(chunk) for chunk in chunks
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(st.sampled_from("aZ9 \t\n\xa0 \x85​ñßÁ½́~!")), min_size=100))
def test_fold_trims_then_decomposes_then_uppercases(spark, values):
    assert apply(spark, text.fold, values) == [
        nfkd_ascii(v.strip()).upper() for v in values
    ]
    assert apply(spark, text.strip, values) == [v.strip() for v in values]


def test_restore_code_zero_pads_without_truncating(spark):
    cases = {
        "9": "09",
        " 9.0 ": "09",
        "123": "123",
        "": "00",
        "1.0.0": "1.0",
        None: None,
    }
    assert_cases(spark, lambda c: text.restore_code(c, 2), cases)


def test_alphanumeric_removes_accented_letters(spark):
    assert_cases(
        spark, text.alphanumeric, {"A09.X": "a09x", "Peña 1": "pea1", None: ""}
    )


def test_extract_digit_runs_deduplicates_and_supports_arbitrary_length(spark):
    cases = {
        "09 y 9, 10, 00": ["0", "9", "10"],
        "x" + "7" * 30: ["7" * 30],
        "none": [],
        None: [],
    }
    assert_cases(
        spark, lambda c: text.sort_numerically(text.extract_digit_runs(c)), cases
    )


def test_standard_text(spark):
    cases = {
        "Infección, de vía: urinaria/superior": "infeccion de via urinaria superior",
        "hg-cs (UMR)": "hospital general centro salud unidad medicina rural",
        "H.G. hg_2 HG2": "h g hg 2 hg2",
        "Straße Nº 5": "strasse n 5",
        None: "",
    }
    assert_cases(spark, standard_forms.standard_text, cases)


def test_standard_facility_name_preserves_token_order_and_duplicates(spark):
    cases = {
        "HOSPITAL GENERAL DE MEXICO": "general mexico",
        "sur y sur": "sur sur",
        "CS": "",
    }
    assert_cases(spark, standard_forms.standard_facility_name, cases)


def test_standard_diagnosis(spark):
    cases = {
        "Diarrea no especificado (A09X)": "diarrea a09x",
        "Tumor otro especificado": "tumor",
        "Neumonía no especificada": "neumonia no especificada",
        "no otros clasificado en otra parte": "no clasificado en otra parte",
    }
    assert_cases(spark, standard_forms.standard_diagnosis, cases)


def test_icd10_chapter(spark):
    known = {
        "A09X": "I",
        "B20": "I",
        "C50": "II",
        " j18": "X",
        "O80": "XV",
        "U07": "XXII",
        "Z0": "XXI",
    }
    assert_cases(
        spark,
        codes.icd10_chapter,
        known | dict.fromkeys(["", " ", "1A", "Ñ", None], "DESCONOCIDO"),
    )


def test_to_integer_truncates_and_uses_default_for_invalid_input(spark):
    valid = {"1": 1, "007": 7, "4.7": 4, "-0.5": 0, "5.": 5, "1e2": 100, "\xa0+3\t": 3}
    valid["2147483647.9"] = 2**31 - 1
    invalid = [
        "nan",
        "inf",
        "3d",
        "1,200",
        "1e999",
        "2147483648",
        ".",
        "１",
        "1\n2",
        "",
        None,
    ]
    assert_cases(
        spark, lambda c: numbers.to_integer(c, -1), valid | dict.fromkeys(invalid, -1)
    )
    assert_cases(
        spark, lambda c: numbers.to_integer(c, folded=True), {"１２": 12, "x": None}
    )


def test_to_number_accepts_only_finite_values(spark):
    assert_cases(
        spark,
        numbers.to_number,
        {".5": 0.5, "12": 12.0, "1e300": 1e300, "1e999": None, "1f": None},
    )


def test_ratio_rounding_matches_exact_arithmetic(spark):
    pairs = [
        (total, count) for total in range(-210, 210) for count in (3, 8, 200, 2000)
    ]
    df = create_literal_table(spark, [*pairs, (1, 0)], "total bigint, count bigint")
    total, count = F.col("total"), F.col("count")
    result = df.select(
        numbers.rounded_ratio(total, count, 2), numbers.rounded_percentage(total, count)
    )

    def expected(total, count):
        rounded_magnitude = math.floor(
            abs(Fraction(total * 100, count)) + Fraction(1, 2)
        )
        return (
            math.copysign(rounded_magnitude, total) / 100,
            round(Fraction(total * 1000, count)) / 10,
        )

    assert result.collect() == [*(expected(*pair) for pair in pairs), (None, None)]


def test_parse_date_accepts_supported_formats(spark):
    date_strings = [
        "2023-01-15",
        "2023-1-15",
        "15/01/2023",
        "15-1-2023",
        "20230115",
        "01/15/2023",
    ]
    suffixes = ["", " 23:59", "T00:00:59", "\xa0"]
    values = [
        date_string + suffix for date_string in date_strings for suffix in suffixes
    ]
    assert set(apply(spark, dates.parse_date, values)) == {date(2023, 1, 15)}


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        "  /  /    ",
        "99/99/9999",
        "29/02/2023",
        "15/01/23",
        "1677-12-31",
        "2262-01-01",
        "2023-01-15 24:00",
        "2023-01-15x",
        "15/01-2023",
        "2023",
        "",
        None,
    ]
    assert set(apply(spark, dates.parse_date, texts)) == {None}


@pytest.mark.parametrize(
    ("day_first", "expected"), [(True, date(2023, 1, 5)), (False, date(2023, 5, 1))]
)
def test_day_first_resolves_ambiguous_dates(spark, day_first, expected):
    cases = {
        "05/01/2023": expected,
        "25/12/2023": date(2023, 12, 25),
        "12/25/2023": date(2023, 12, 25),
    }
    assert_cases(spark, lambda c: dates.parse_date(c, day_first=day_first), cases)


def test_parse_date_accepts_extra_formats(spark):
    cases = {" 2023.01.15": date(2023, 1, 15), "x": None}
    assert_cases(
        spark, lambda c: dates.parse_date(c, extra_formats=["yyyy.MM.dd"]), cases
    )


def test_date_keys_round_trip(spark):
    days = [date(2023, 12, 25) + timedelta(n) for n in range(80)] + [
        date(1000, 1, 1),
        date.max,
        None,
    ]
    assert (
        apply(spark, lambda c: dates.key_date(dates.date_key(c)), days, "date") == days
    )
    assert_cases(
        spark,
        dates.key_date,
        dict.fromkeys([0, 20230229, 20231301, 9991231, -20230101]),
        "int",
    )


@pytest.mark.parametrize(
    ("year", "length"), [(1900, 365), (2000, 366), (2023, 365), (2024, 366)]
)
def test_key_date_accepts_only_valid_calendar_dates(spark, year, length):
    parsed_dates = apply(
        spark, dates.key_date, range(year * 10_000, year * 10_000 + 1400), "int"
    )
    assert list(filter(None, parsed_dates)) == [
        date(year, 1, 1) + timedelta(n) for n in range(length)
    ]
