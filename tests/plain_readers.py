"""Unoptimized in-memory file readers used as reference implementations for the Spark sources."""

import io
import re
import zipfile
from html.parser import HTMLParser

from wardlake.functions.sentinels import NULL_TOKENS


def strip_bom(content):
    return content.removeprefix(b"\xef\xbb\xbf")


def normalize_null(value):
    return None if value in NULL_TOKENS else value


def split_records(text, separator):
    """Parse delimited text into records character by character, handling quoted fields."""
    records, fields, field, in_quotes = [], [], "", False
    for char in text + "\n":
        if char == '"' and (not field or field[0] == '"'):
            in_quotes = not in_quotes
        if in_quotes or char not in (separator, "\n"):
            field += char
            continue
        fields.append(field.removesuffix("\r") if char == "\n" else field)
        field = ""
        if char == "\n":
            if fields != [""]:
                records.append(
                    [f[1:-1].replace('""', '"') if f[:1] == '"' else f for f in fields]
                )
            fields = []
    return records


def apply_layout(header, numbered_records, layout):
    column_names = [name.strip().upper() for name in header]
    for record_number, record in numbered_records:
        fields = dict(
            reversed(list(zip(column_names, record + [""] * len(column_names))))
        )
        alias_values = (
            [fields[a.upper()] for a in aliases if a.upper() in fields]
            for aliases in layout.values()
        )
        yield record_number, *(
            normalize_null(values[0]) if values else None for values in alias_values
        )


def read_delimited_rows(file_name, content, layout):
    separator = "|" if file_name.lower().endswith(".txt") else ","
    header, *records = split_records(
        strip_bom(content).decode("latin-1"), separator
    ) or [[]]
    return list(apply_layout(header, enumerate(records, 1), layout))


def read_dbase_rows(content, layout):
    n_records, header_size, record_size = (
        int.from_bytes(content[a:b], "little") for a, b in ((4, 8), (8, 10), (10, 12))
    )
    if content[:1] != b"\x03" or len(content) < max(
        33, header_size + n_records * record_size
    ):
        return []
    descriptors = [
        content[offset : offset + 32] for offset in range(32, header_size - 32, 32)
    ]
    header = [
        descriptor[:11].rstrip(b"\0").decode("latin-1") for descriptor in descriptors
    ]
    record_pattern = "(?s)(.)" + "".join(
        f"(.{{{descriptor[16]}}})" for descriptor in descriptors
    )
    records = enumerate(
        re.findall(record_pattern, content[header_size:].decode("latin-1"))[:n_records],
        1,
    )
    active_records = [
        (n, [value.strip(" ") for value in values])
        for n, (flag, *values) in records
        if flag != "*"
    ]
    return list(apply_layout(header, active_records, layout))


def read_zip_entries(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [(entry.filename, archive.read(entry)) for entry in archive.infolist()]
    except zipfile.BadZipFile:
        return []


def read_code_list(content):
    """Parse a CSV code list and return its detected encoding, header and records."""
    content = strip_bom(content)
    control_bytes = set(content) & set(range(0x80, 0xA0))
    if content.decode(errors="ignore").encode() == content:
        encoding = "utf-8"
    else:
        encoding = (
            "cp1252"
            if control_bytes and not control_bytes & set(b"\x81\x8d\x8f\x90\x9d")
            else "latin-1"
        )
    header, *records = split_records(content.decode(encoding), ",") or [[]]
    return encoding, header, records


def extract_page_links(html, base_url):
    hrefs = []

    class LinkParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a":
                hrefs.extend(
                    [(value or "").strip() for name, value in attrs if name == "href"][
                        :1
                    ]
                )

    LinkParser().feed(html or "")
    file_hrefs = [
        href
        for href in hrefs
        if re.fullmatch(r"(?is).*\.(zip|rar|xlsx|csv|txt)(\?.*)?", href)
    ]
    urls = [
        href if href[:4] == "http" else f"{base_url}/{href.removeprefix('/')}"
        for href in file_hrefs
    ]
    return sorted(set(urls), key=urls.index)
