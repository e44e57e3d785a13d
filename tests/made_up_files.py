"""Source file builders, plus synthetic files and portal pages used as test data."""

import io
import struct
import warnings
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

from wardlake.sources.tables import create_literal_table

UTF8_BOM = b"\xef\xbb\xbf"


def make_zip(*entries, method=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w", method) as archive:
        warnings.simplefilter("ignore")
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_dbf(widths, records, deleted=()):
    sizes = (len(records), 33 + 32 * len(widths), 1 + sum(widths.values()))
    header = struct.pack("<B3xIHH20x", 3, *sizes)
    descriptors = b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", width)
        for name, width in widths.items()
    )
    body = "".join(
        ("*" if record_number in deleted else " ")
        + "".join(map(str.ljust, record, widths.values()))
        for record_number, record in enumerate(records, 1)
    )
    return header + descriptors + b"\r" + body.encode("latin-1") + b"\x1a"


def make_parquet(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def make_file_table(spark, *files, source="egresos"):
    """Build a DataFrame of files from (name, content) pairs, with IDs starting at 1."""
    rows = [
        (i, source, name, f"http://x.example/{name}", data)
        for i, (name, data) in enumerate(files, 1)
    ]
    return create_literal_table(
        spark,
        rows,
        "file_id bigint, source string, file_name string, url string, content binary",
    )


def make_page_table(spark, *pages):
    """Build a DataFrame of portal pages from (source, html) pairs, with IDs starting at 1."""
    rows = [
        (i, source, "http://x.example", html)
        for i, (source, html) in enumerate(pages, 1)
    ]
    return create_literal_table(
        spark, rows, "page_id bigint, source string, base_url string, html string"
    )


PIPE_EXTRACT = UTF8_BOM + (
    b"CLUES|egreso| INGRE |DIAS_ESTA|SEXO\r\nAAAAA1|2023-01-05|2023-01-02|3|9\r\n\r\nB|x\r\n"
)
COMMA_EXTRACT = b'CAUSA,CVE_CLUES,FECEGR,DIASEST\n"a,\n""b""",AAAAA1,20190304,1,surplus\nNA,BBBBB2,1/1/2019,2'
DBASE_EXTRACT = make_dbf(
    {"CLUES": 8, "FECEGR": 8, "DIASEST": 3},
    [("AAAAA1", "20010203", "004"), ("GONE01", "20010203", "1"), ("PEÑA12", "", " 2")],
    deleted={2},
)

# file_id, source, file_name, url, content
LANDED_FILES = [
    (1, "egresos", "a_2023.TXT", "http://portal.example/a_2023.TXT", PIPE_EXTRACT),
    (2, "egresos", "b.csv", None, COMMA_EXTRACT),
    (3, "egresos", "c.dbf", None, DBASE_EXTRACT),
    (4, "egresos", "cut.dbf", None, DBASE_EXTRACT[:-9]),
    (
        5,
        "egresos",
        "d_2023.zip",
        "http://portal.example/d_2023.zip",
        make_zip(("x/d.txt", PIPE_EXTRACT)),
    ),
    (6, "egresos", "cut.zip", None, make_zip(("d.txt", PIPE_EXTRACT))[:-5]),
    (7, "egresos", "missing.csv", "http://portal.example/missing.csv", None),
    (8, "clues", "empty.csv", None, b""),
    (9, "catalogos", "sexo.csv", None, "CLAVE,AÑO\n01,“sí”\n".encode("cp1252")),
    (2**40, "exports", "e.parquet", None, make_parquet(a=[1, 2])),
    (-1, "", "no source", "", b"\x00\xff"),
    (-2, "a/b=ñ", 'line\nbreak "quoted"', None, b"x"),
]

# page_id, source, html
PAGES = [
    (
        1,
        "egresos",
        '<a href="/a_2023.TXT">a</a><A HREF=d_2023.zip>d</A><a href="missing.csv">m</a>',
    ),
    (2, "clues", "<a href='/first.xlsx?a=1&amp;b=/'>1</a><a href='/second.xlsx'>2</a>"),
    (3, "cie10", None),
    (4, "catalogos", ""),
]
