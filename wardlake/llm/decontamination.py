"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles. A document can contain the window only if it
contains all of them, so a single-shingle prefix is enough as the join key: the rarest one in the corpus.
Each match gives a candidate start position. Length and position filters prune out-of-bounds candidates,
and the rest are verified word for word.

The corpus is scanned twice with built-in Spark functions, once to count shingles and once to match them.
Neither texts nor shingles are shuffled. A benchmark too large to broadcast is split into blocks, with two
scans per block.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    select_keyed_text,
    stored,
    text_or_empty,
)
from wardlake.llm.expressions import merge_adjacent_spans, let, total_length
from wardlake.operators.joins import union_all

# A word is a run of ASCII letters, digits and non-ASCII characters. Everything else is a separator.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())

_SHINGLE_WORDS = 3
# Overhead per word or item id in a broadcast row, excluding its characters.
_BYTES_PER_ELEMENT = 24


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Measure each document's overlap with a benchmark of ``item_id`` and ``text`` rows.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter; A-Z are
    lowercased. Returns ``doc_id``, ``text_hash``, ``n_words``, the word ``spans`` covered by matching
    windows (zero-based, end exclusive), their total length ``n_hit``, the sorted matching ``item_ids``,
    and ``contaminated``, which is true if ``n_hit`` is positive and at least ``min_hit_percent`` percent
    of ``n_words``. About ``block_bytes`` of windows are broadcast at a time.

    Null and empty texts have no words: such documents are clean and such items match nothing. An empty
    benchmark also matches nothing. Texts are never truncated. Rows with the same id (including null) and
    text produce one result, and empty input returns no rows. An item with a null id counts toward
    ``n_hit`` but is omitted from ``item_ids``. Ties in shingle frequency do not affect the result. Other
    columns are ignored.
    """
    tokenized_docs = select_keyed_text(docs).select(
        *DOCUMENT_KEY, _tokenize().alias("words")
    )
    blocks = _split_into_blocks(
        stored(_build_benchmark_windows(benchmark, window_words), "windows"),
        block_bytes,
    )
    occurrences = union_all(
        stored(_find_occurrences(tokenized_docs, block), "occurrences")
        for block in blocks
    )
    hit_positions = F.array_distinct(
        F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
    )
    per_document = occurrences.groupBy(*DOCUMENT_KEY, "n_words").agg(
        let(
            hit_positions,
            lambda hits: merge_adjacent_spans(hits, F.transform(hits, lambda i: i + 1)),
        ).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    n_hit = F.col("n_hit")
    return per_document.withColumn("n_hit", total_length(F.col("spans"))).withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` not flagged by :func:`find_contamination`, unchanged."""
    contaminated_keys = stored(
        findings.filter("contaminated").select(*DOCUMENT_KEY), "contaminated"
    )
    return join_results(docs, contaminated_keys, "left_anti").select("row.*")


def _tokenize() -> Column:
    # Lowercase and replace separators with spaces in one pass. A regex character class is much slower.
    from_chars = string.ascii_uppercase + _SEPARATORS
    to_chars = string.ascii_lowercase + " " * len(_SEPARATORS)
    return F.array_remove(
        F.split(F.translate(text_or_empty(), from_chars, to_chars), " "), ""
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with the ``item_ids`` that contain it."""
    items = benchmark.select("item_id", _tokenize().alias("words")).filter(
        F.size("words") > 0
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        items.withColumn("first", F.explode(start_positions))
        .groupBy(F.slice("words", F.col("first"), window_words).alias("window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _split_into_blocks(windows: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    elements = F.concat("window", F.col("item_ids").cast("array<string>"))
    row_bytes = F.octet_length(F.concat_ws("", elements)) + _BYTES_PER_ELEMENT * F.size(
        elements
    )
    n_blocks = (windows.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes + 1
    for block_id in range(n_blocks):
        yield windows.filter(F.pmod(F.xxhash64("window"), F.lit(n_blocks)) == block_id)


def _shingle_hash(words: Column) -> Column:
    """Hash the ``width`` words starting at ``position``, or return null if too few remain."""
    position = F.col("position")
    width = F.col("width")
    tokens = (
        F.when(offset < width, F.get(words, position + offset))
        for offset in range(_SHINGLE_WORDS)
    )
    return F.when(position + width <= F.size(words), F.xxhash64(*tokens))


def _document_shingles(tokenized_docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode to one row per word and shingle width. Texts without words get a null ``position``."""
    return (
        tokenized_docs.select("*", F.explode(F.lit(list(widths))).alias("width"))
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .select(
            *DOCUMENT_KEY,
            "words",
            "position",
            _shingle_hash(F.col("words")).alias("shingle"),
        )
    )


def _prefixes(windows: DataFrame, corpus: DataFrame) -> DataFrame:
    """Find each window's ``rarest`` shingle and its ``offset``, dropping windows that cannot match."""
    shingles = windows.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.size("window") - F.col("width")))
    ).withColumn("shingle", _shingle_hash(F.col("window")))
    shingle_keys = F.broadcast(shingles.select("shingle").distinct())
    counts = (
        corpus.select("shingle")
        .join(shingle_keys, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "position"
    )
    rarest = (
        shingles.join(counts, "shingle", "left")
        .groupBy("window", "item_ids")
        .agg(F.min(sort_key).alias("first"))
    )
    return rarest.filter("first.count > 0").select(
        "window",
        "item_ids",
        F.col("first.shingle").alias("rarest"),
        F.col("first.position").alias("offset"),
    )


def _find_occurrences(tokenized_docs: DataFrame, block: DataFrame) -> DataFrame:
    """Find all occurrences of a block's windows. Unmatched documents get a row with null match columns."""
    windows = block.withColumn(
        "width", F.least(F.size("window"), F.lit(_SHINGLE_WORDS))
    )
    widths = sorted(windows.agg(F.collect_set("width")).first()[0]) or [_SHINGLE_WORDS]
    corpus = _document_shingles(tokenized_docs, widths)
    # Materialize first, or the broadcast would time out waiting for the corpus scan.
    prefixes = F.broadcast(stored(_prefixes(windows, corpus), "prefixes"))

    start = F.col("position") - F.col("offset")
    end = start + F.size("window")
    in_bounds = (start >= 0) & (end <= F.size("words"))
    is_exact_match = F.when(
        in_bounds, F.slice("words", start + 1, F.size("window")) == F.col("window")
    )
    return (
        corpus.join(
            prefixes, (F.col("shingle") == F.col("rarest")) & is_exact_match, "left"
        )
        .filter(F.isnotnull("rarest") | (F.coalesce("position", F.lit(0)) == 0))
        .select(
            *DOCUMENT_KEY,
            F.size("words").cast("long").alias("n_words"),
            start.alias("start"),
            end.alias("end"),
            "item_ids",
        )
    )
