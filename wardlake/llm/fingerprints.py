"""FracMinHash sketches: the shingle hashes of a text that fall below a fixed fraction of the hash range.

All texts use the same threshold, so sketch size grows with text length, the sketch of a union is the
union of the sketches, and containment of a short text in a very long one can be estimated (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022). Everything is implemented as
built-in Spark column expressions and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.expressions import let

DEFAULT_SCALE = 8


def sketch(
    text: Column, *, scale: int = DEFAULT_SCALE, shingle_words: int = 5
) -> Column:
    """Return a text's sorted, distinct shingle hashes in the lowest ``1 / scale`` of the hash range.

    Text is lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms
    one shingle. Null and empty texts have an empty sketch, and short texts may too. Long texts are not
    truncated. Identical texts have identical sketches, and duplicate shingles count once.
    """
    return F.sort_array(
        F.array_distinct(downsample_sketch(_shingle_hashes(text, shingle_words), scale))
    )


def fingerprint(
    text: Column, *, scale: int = DEFAULT_SCALE, shingle_words: int = 5
) -> Column:
    """Return a text's :func:`sketch`, falling back to its minimum hash if the sketch is empty.

    Without the fallback, short texts would share the empty sketch and appear identical. With fingerprints,
    :func:`jaccard_similarity` is unbiased at any length, and only null or blank texts have an empty one.
    Call :func:`downsample_sketch` with the same ``scale`` to recover the sketch for merging and containment.
    """

    def sample_hashes(hashes: Column) -> Column:
        threshold = F.greatest(F.array_min(hashes), F.lit(_max_hash_for_scale(scale)))
        return let(
            threshold,
            lambda max_hash: F.filter(hashes, lambda value: value <= max_hash),
        )

    return F.sort_array(
        F.array_distinct(let(_shingle_hashes(text, shingle_words), sample_hashes))
    )


def with_sketches(
    docs: DataFrame, *, scale: int = DEFAULT_SCALE, shingle_words: int = 5
) -> DataFrame:
    """Add or replace the ``sketch`` column. Keeps all rows, including duplicates; empty input stays empty."""
    return docs.withColumn(
        "sketch", sketch(F.col("text"), scale=scale, shingle_words=shingle_words)
    )


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to the one the same text would produce at a larger ``scale``."""
    return F.filter(hashes, lambda value: value <= _max_hash_for_scale(scale))


def merge(left: Column, right: Column) -> Column:
    """Merge two sketches of the same scale into the sketch of the union of their shingle sets."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles contained in ``reference``; null if ``query`` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts. Returns 1 for identical sketches, even empty ones."""
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(left, right)), union_size), F.lit(1.0)
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal values."""
    return F.lower(F.array_join(F.transform(hashes, lambda value: F.hex(value)), ","))


def _max_hash_for_scale(scale: int) -> int:
    if scale < 1:
        raise ValueError("scale must be at least 1")
    return 2**64 // scale - 2**63 - 1


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    normalized = F.lower(F.coalesce(text, F.lit("")))
    for whitespace in "\t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(whitespace), F.lit(" "))
    # Each iteration hashes pairs of adjacent or overlapping n-grams, up to doubling the n-gram width.
    ngrams = F.array_remove(F.split(normalized, " "), "")
    width = 1
    for _ in range(max((shingle_words - 1).bit_length(), 1)):
        offset = min(width, shingle_words - width)
        ngrams = _combine_hashes_at_offset(ngrams, offset)
        width = width + offset
    return let(
        ngrams,
        lambda hashes: F.slice(
            hashes, 1, F.greatest(F.size(hashes) - shingle_words + 1, F.lit(1))
        ),
    )


def _combine_hashes_at_offset(ngrams: Column, offset: int) -> Column:
    def hash_pairs(values: Column) -> Column:
        return F.zip_with(
            values,
            F.slice(values, offset + 1, F.size(values)),
            lambda x, y: F.xxhash64(x, y),
        )

    return let(ngrams, hash_pairs)
