"""Extract data file links from portal pages."""

from __future__ import annotations

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.codes import decode
from wardlake.functions.text import WHITE_SPACE
from wardlake.operators.joins import first_per_key

# Fallback file name for each source, used when a URL does not include one.
DEFAULT_FILE_NAMES = {
    "egresos": "archivo_dgis",
    "clues": "clues.xlsx",
    "cie10": "cie10.zip",
}

# Catalog pages list their latest edition first, so only discharge pages need all of their links.
_SOURCES_READ_IN_FULL = ("egresos",)

_DATA_FILE_PATTERN = r"(?i)\.(zip|rar|xlsx|csv|txt)(\?|\z)"

_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES_PATTERN = rf"(?:[^>=]++|=\s*+{_ATTRIBUTE_VALUE_PATTERN})*+"
# Matches every comment, raw-text element and start tag, so that their contents are not parsed as
# markup. A self-closing tag, such as <title/> in inline SVG, has no text. Group 2 captures the
# attributes of an anchor.
_MARKUP_PATTERN = (
    r"(?is)<!--(?:-?>|.*?(?:--!?>|\z))"
    r"|<(script|style|textarea|title)(?=[\s/>])(?![^>]*/>).*?(?:</\1(?=[\s/>])|\z)"
    rf"|<a(?=[\s/])({_ATTRIBUTES_PATTERN})>"
    rf"|<[a-z]{_ATTRIBUTES_PATTERN}"
)
_NON_HREF_ATTRIBUTE_PATTERN = (
    rf"(?!href(?:[\s/=]|\z))[^\s/=]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?+"
)
_FIRST_HREF_PATTERN = rf"(?is)\A(?:[\s/]++|{_NON_HREF_ATTRIBUTE_PATTERN})*+href\s*+=\s*+({_ATTRIBUTE_VALUE_PATTERN})"

# Matches a character reference. In an attribute, a name followed by '=' instead of ';' is not a reference.
_CHAR_REFERENCE_PATTERN = (
    r"\A&(#[0-9]++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z0-9]++(?:;|(?!=)))"
)
# HTML interprets numeric references in this range as cp1252 bytes.
_LEGACY_NUMERIC_REFERENCES = {
    code_point: unescape(f"&#{code_point};") for code_point in range(0x80, 0xA0)
}


def download_links(pages: DataFrame) -> DataFrame:
    """Extract each page's distinct data file links as an absolute ``url``, numbered by ``link_no``.

    Keeps all input columns except ``html`` and ``base_url``. Does not shuffle.
    """
    anchors = F.array_remove(
        F.regexp_extract_all("html", F.lit(_MARKUP_PATTERN), 2), ""
    )
    data_hrefs = F.filter(
        F.transform(anchors, _extract_href),
        lambda target: target.rlike(_DATA_FILE_PATTERN),
    )
    passthrough_columns = [
        name for name in pages.columns if name not in ("html", "base_url")
    ]
    return (
        pages.select(
            *passthrough_columns,
            F.array_distinct(F.transform(data_hrefs, _to_absolute_url)).alias("urls"),
        )
        .select(*passthrough_columns, F.posexplode("urls"))
        .select(
            *passthrough_columns,
            (F.col("pos") + 1).alias("link_no"),
            F.col("col").alias("url"),
        )
    )


def links_of_year(links: DataFrame, year: int) -> DataFrame:
    """Return the links whose URL contains ``year``, ignoring matches inside a longer number."""
    return links.filter(F.col("url").rlike(f"(?<![0-9]){year:d}(?![0-9])"))


def get_published_files(pages: DataFrame, year: int | None = None) -> DataFrame:
    """Return the published files, deduplicated by ``source`` and ``file``, keeping the first link to each."""
    links = download_links(pages.filter(F.col("source").isin(*DEFAULT_FILE_NAMES)))
    links = links.filter(
        F.col("source").isin(*_SOURCES_READ_IN_FULL) | (F.col("link_no") == 1)
    )
    if year is not None:
        links = links_of_year(links, year)
    basename = F.substring_index(F.substring_index("url", "/", -1), "?", 1)
    file_name = F.when(basename != "", basename).otherwise(
        decode(F.col("source"), DEFAULT_FILE_NAMES)
    )
    first_links = first_per_key(
        links.withColumn("file", file_name), ["source", "file"], ["page_id", "link_no"]
    )
    return first_links.select("source", "file", "url", "page_id")


def get_pending_files(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the published files whose content has not been landed yet."""
    landed_files = files.filter(F.col("content").isNotNull())
    landed_keys = landed_files.select(
        "source", F.col("file_name").alias("file")
    ).distinct()
    return get_published_files(pages).join(landed_keys, ["source", "file"], "left_anti")


def _extract_href(attributes: Column) -> Column:
    value = F.regexp_extract(attributes, _FIRST_HREF_PATTERN, 1)
    unquoted = F.regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")
    # Wrap the value in a one-element array so it is evaluated once, however often it is referenced.
    decoded = F.transform(F.array(unquoted), _unescape_html)[0]
    return F.btrim(decoded, F.lit(WHITE_SPACE))


def _unescape_html(text: Column) -> Column:
    """Decode each character reference independently, as HTML5 does. Unknown entities are left unchanged."""
    entities = F.from_json(F.lit(json.dumps(html5)), "map<string,string>")

    def decode_leading_reference(segment: Column) -> Column:
        reference = F.regexp_extract(segment, _CHAR_REFERENCE_PATTERN, 1)
        entity_value = F.try_element_at(entities, reference)
        character = F.when(
            reference.startswith("#"), _decode_numeric_reference(reference)
        ).otherwise(entity_value)
        return F.coalesce(
            F.concat(character, F.substr(segment, F.length(reference) + 2)), segment
        )

    decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), decode_leading_reference), ""
    )
    return F.when(text.rlike("&(?!amp;)"), decoded).otherwise(
        F.replace(text, F.lit("&amp;"), F.lit("&"))
    )


def _decode_numeric_reference(reference: Column) -> Column:
    """Decode a reference such as '#241;' or '#xF1;', returning U+FFFD for an invalid code point."""
    # A number with more than eight digits is out of range, and remains so when truncated to eight.
    digits = F.regexp_extract(reference, "#[xX]?0*([0-9A-Fa-f]{1,8})", 1)
    code_point = (
        F.when(reference.rlike("[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .cast("long")
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    utf32_bytes = F.unhex(
        F.lpad(F.hex(F.when(is_valid, code_point).otherwise(0xFFFD)), 8, "0")
    )
    return F.coalesce(
        decode(code_point.try_cast("int"), _LEGACY_NUMERIC_REFERENCES),
        F.decode(utf32_bytes, "UTF-32"),
    )


def _to_absolute_url(target: Column) -> Column:
    return (
        F.when(target.startswith("http"), target)
        .when(target.startswith("/"), F.concat("base_url", target))
        .otherwise(F.concat("base_url", F.lit("/"), target))
    )
