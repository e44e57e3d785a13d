"""Small edge-case tables. All values, including the malformed ones, are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.made_up_files import LANDED_FILES, PAGES

KEYS = ["AAAAA1"] * 8 + [
    "BBBBB2",
    " bbbbb2\t",
    "CCCCC3",
    "ccccc3\xa0",
    "DDDDD4",
    "EEEEE5",
    "ZZZZZ9",
    "ÁAAAA1",
    "AB-12",
    "ＡＡＡＡＡ１",
    "K" * 21,
    "S/C",
    "",
    " ",
    None,
]
DATES = ["2023-03-09", "2023-03-12", "10/03/2023", "20230401"] * 6 + [
    "2024-2-29",
    "2023-02-29",
    "9/3/2023",
    "03/25/2023",
    "25-03-2023",
    "3-25-2023",
    "13/13/2023",
    "00/03/2023",
    "31/04/2023",
    "9/3-2023",
    "2023/03/09",
    "09/03/23",
    "1677-12-31",
    "1678-01-01",
    "2261-12-31",
    "01/01/2262",
    "2023-03-09T23:59:59",
    "2023-3-9 00:00",
    "2023-03-09 24:00",
    "09/03/2023 10:30",
    "20230309T10:30:59",
    "2023-03-09 1:30",
    "2023-03-09  10:30",
    "202303091",
    " 2023-03-09\n",
    "２０２３-03-09",
    "  /  /    ",
    "99/99/9999",
    "",
    None,
]
NUMBERS = ["0", "1", "2", "3", "15", "40"] * 5 + [
    "007",
    "7.0",
    "4.7",
    "-0.5",
    ".5",
    "5.",
    "+41",
    "-3",
    "1e2",
    "1E-2",
    "1e999",
    "1e300",
    "999",
    " 999 ",
    "999.0",
    "121",
    "2147483647",
    "2147483647.9",
    "2147483648",
    "-2147483648",
    "１２",
    "½",
    "\xa012\t",
    "1,200",
    "3d",
    "0x1",
    "nan",
    "inf",
    "NE",
    "ne",
    "NULL",
    "8888",
    ".",
    "",
    " ",
    None,
]
CODES = ["1", "2"] * 25 + [
    "3",
    "6",
    "7",
    "9",
    "99",
    "9.0",
    " 1 ",
    "NE",
    "SE",
    "x",
    "",
    None,
]
DIAGNOSES = ["A09X", "J189", "J18.9", "E119"] * 3 + [
    "j189",
    " K31x ",
    "Ñ01",
    "0123456789",
    "0123456789X",
    "O80",
    "...",
    "",
    " ",
    None,
]
WORDS = (
    "HG CS H.G. hg_2 MA Mª Nº № de la San Peña Straße Łódź ﬁeld Ｎorte sur rural general 1 2 02 17 "
    '000 12345678901234567890123 otros ncoc no especificado (a) 🏥 a\\b "q" x,y \r\n \t \x85'
).split(" ")
INSTITUTIONS = ["SSA", "SSA", "ssa ", "IMSS-BIENESTAR", "Fundación", "", None]
STATES = ["09", "09", "9", "9.0", " 15 ", "15", "123", "1_5", "", None]
DATE_KEYS = [
    20200228,
    20200301,
    20201231,
    20210101,
    20210615,
    20211231,
    20220101,
    20220305,
] * 3 + [
    0,
    20210230,
    20211301,
    2021011,
    -20210101,
    120210101,
]


def build_tables():
    rng = random.Random(7)
    pick = rng.choice

    def random_ids(n):
        return rng.sample(
            [*range(-5, 3 * n), *range(2**40, 2**40 + n), 2**63 - 1, -(2**63)], n
        )

    def random_phrase():
        if rng.random() < 0.3:
            return pick(
                [
                    "HG San Peña",
                    "HG San Peña",
                    "CS rural 2",
                    "de la",
                    "sur " * 90,
                    "",
                    None,
                ]
            )
        return " ".join(rng.choices(WORDS, k=rng.randint(1, 6)))

    def random_key():
        return pick(KEYS) if rng.random() < 0.6 else f"NEW{rng.randrange(40):03d}"

    def random_category():
        return pick(
            ["Hospital General", "Rural Disperso", "urbano 02 núcleos", "", None]
        )

    def random_diagnosis():
        return (
            pick(DIAGNOSES)
            if rng.random() < 0.6
            else f"{pick('AJO')}{rng.randrange(12):02d}"
        )

    def random_timestamp():
        return datetime(2023, 3, 1, 23, 59, 59) + timedelta(
            days=pick([0, 1, 68, 69, 400, 488, 900])
        )

    def pick_many(values, n):
        return rng.choices(values, k=n)

    return {
        "raw_discharges": [
            (
                i,
                pick([1, 1, 2**33, rng.randrange(150)]),
                random_timestamp(),
                pick(KEYS),
                *pick_many(DATES, 2),
                pick(DIAGNOSES),
                pick(NUMBERS),
                *pick_many(CODES, 5),
                *pick_many(NUMBERS, 2),
                pick(CODES),
            )
            for i in random_ids(900)
        ]
        + [(10**6, 7, random_timestamp(), *[None] * 13)],
        "raw_facilities": [
            (
                i,
                random_key(),
                random_phrase(),
                pick(STATES),
                pick(["1", "015", "15.0", "1234", None]),
                random_phrase(),
                "J",
                pick(INSTITUTIONS),
                random_category(),
                pick(["Activo", "Activo", None]),
                *pick_many(NUMBERS, 8),
            )
            for i in random_ids(150)
        ],
        "raw_resources": [
            (
                pick(KEYS),
                pick(["2023", "2024", "2024.0", "x", None]),
                *pick_many(NUMBERS, 6),
            )
            for _ in range(60)
        ]
        * 2,
        "reported_facilities": [
            (
                i,
                random_key(),
                random_phrase(),
                pick(INSTITUTIONS),
                pick(STATES),
                random_category(),
            )
            for i in random_ids(150)
        ],
        "diagnosis_catalog": [
            (
                i,
                pick([2019, 2021, 2023, 2024, 2027, 2028]),
                random_diagnosis(),
                random_phrase(),
                random_category(),
                pick(["I", None]),
            )
            for i in random_ids(240)
        ],
        "reported_diagnoses": [
            (i, random_diagnosis(), random_phrase(), random_category())
            for i in random_ids(100)
        ],
        "portal_pages": [
            (i, source, "http://portal.example", random_timestamp(), html)
            for i, source, html in PAGES
        ],
        "landed_files": [
            (*file[:4], random_timestamp(), file[4]) for file in LANDED_FILES
        ],
        "fact_egresos": [
            (
                f"fact-{i}",
                pick(KEYS[:-1]),
                pick(DIAGNOSES[:-1]),
                *pick_many(DATE_KEYS, 2),
                *pick_many([1, 1, 2, 2, 9, 7, -1, 10], 5),
                pick([0, 0, 30, 45, 60, 120, -4]),
                pick([0, 1, 1, 2, 2, 3, 5, 400, -2]),
                pick([None, 0, 24, 49, 2**31 - 1]),
                pick([None, Decimal("12.50")]),
                pick([True, False, None]),
            )
            for i in range(400)
        ],
        "dim_clues": [
            (
                facility_key,
                random_phrase() or "X",
                pick(["09", "15", "33"]),
                pick(["001", "015"]),
                random_phrase(),
                None,
                pick(["SSA", "ssa", "Ñ", "😀", "￮", "Desconocido"]),
                random_category(),
                "ACTIVO",
                *pick_many([None, 0, 1, 3, 20, -5], 5),
                4,
            )
            for facility_key in [
                "AAAAA1",
                "aaaaa1",
                "BBBBB2",
                "CCCCC3",
                "DDDDD4",
                "NEW001",
                "OLD",
                "",
                "-",
            ]
        ],
        "dim_cie10": [
            (
                code,
                pick(["Inferred/Desconocido"] * 2 + ["Known"]),
                pick(["b", "B", "", None]),
                None,
            )
            for code in ["A09X", "J189", "J18.9", "O80", "A01", "J02", "...", ""]
        ],
        "dim_geografia": [
            ("09", "015", "Uno", "Dos", "Centro"),
            ("15", "001", "Tres", "Cuatro", None),
        ],
    }


def write(tables, schema_folder, output_folder):
    """Write each table as Parquet, using the schema of the same-named table in ``schema_folder``."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{schema_folder}/{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, f"{output_folder}/{name}.parquet")
    return str(output_folder)
