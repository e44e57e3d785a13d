import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpora import make_documents, prose, with_conflicting_columns
from tests.support import sort_rows, physical_plan, collect_sorted_rows
from wardlake.llm.fingerprints import (
    downsample_sketch,
    containment,
    fingerprint,
    merge,
    jaccard_similarity,
    sketch,
    with_sketches,
)


def spark_hash(*values):
    """Reproduce Spark's xxhash64: hash each non-null value, using the previous hash as the seed."""
    state = 42
    for value in (value for value in values if value is not None):
        data = (
            value.encode()
            if isinstance(value, str)
            else value.to_bytes(8, "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(data, seed=state)
    return (state + 2**63) % 2**64 - 2**63


def shingle_hash(words):
    def hash_ngram(start, length):
        if start >= len(words) or length == 1:
            return dict(enumerate(words)).get(start)
        sub_length = {5: 4, 4: 2, 2: 1}[length]
        return spark_hash(
            hash_ngram(start, sub_length),
            hash_ngram(start + length - sub_length, sub_length),
        )

    return hash_ngram(0, 5)


def reference_sketch(text):
    return sorted(
        value
        for value in map(shingle_hash, plain.shingles(text))
        if value + 2**63 < 2**64 / 8
    )


def test_sketch_contains_all_hashes_below_threshold(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " \t"),
        (3, prose(0, 100_000)),
        (4, "La la\n" * 99),
        (4, "La la\n" * 99),
    ]
    rows += [(i, prose(i, i % 7)) for i in range(10, 90)]
    sketched = with_sketches(
        with_conflicting_columns(make_documents(spark, rows), "sketch")
    )
    assert collect_sorted_rows(sketched, "doc_id", "sketch") == sort_rows(
        (i, reference_sketch(text)) for i, text in rows
    )
    assert "Python" not in physical_plan(sketched) and "Exchange" not in physical_plan(
        sketched
    )
    assert with_sketches(make_documents(spark, [])).isEmpty()


def test_containment_detects_short_text_in_long_text(spark):
    quote = prose("quote", 1000)
    other_text = prose("rest", 1000)
    quote_sketch, combined_sketch, long_sketch, other_sketch = (
        sketch(F.lit(text))
        for text in (
            quote,
            f"{quote} {other_text}",
            f"{prose(1, 50_000)} {quote}",
            other_text,
        )
    )
    estimates = spark.range(1).select(
        containment(quote_sketch, long_sketch).alias("whole"),
        containment(combined_sketch, long_sketch).alias("half"),
        containment(other_sketch, long_sketch).alias("none"),
        jaccard_similarity(quote_sketch, long_sketch).alias("jaccard"),
        containment(combined_sketch, merge(long_sketch, other_sketch)).alias("merged"),
    )
    assert estimates.first() == pytest.approx((1, 0.5, 0, 0.02, 1), abs=0.07)


def test_downsampling_and_empty_sketches(spark):
    text = F.col("text")
    empty_sketch = sketch(F.lit(""))
    results = make_documents(spark, [prose(0, 2000)]).select(
        downsample_sketch(sketch(text, scale=1), 50) == sketch(text, scale=50),
        jaccard_similarity(empty_sketch, empty_sketch),
        jaccard_similarity(empty_sketch, sketch(text)),
        containment(empty_sketch, sketch(text)),
    )
    assert collect_sorted_rows(results) == [(True, 1.0, 0.0, None)]


def test_short_texts_have_distinct_fingerprints(spark):
    texts = [
        None,
        "",
        " ",
        prose("long", 5000),
        *(f"{i} {prose(i, i % 9)}" for i in range(100)),
    ]
    fingerprint_col = fingerprint(F.col("text"))
    actual = collect_sorted_rows(
        make_documents(spark, texts),
        "doc_id",
        fingerprint_col,
        downsample_sketch(fingerprint_col, 8),
    )
    for (_, hashes, downsampled), text in zip(actual, texts, strict=True):
        assert hashes == (
            reference_sketch(text)
            or sorted(map(shingle_hash, plain.shingles(text)))[:1]
        )
        assert downsampled == reference_sketch(text)
    assert len({tuple(hashes) for _, hashes, _ in actual[2:]}) == len(texts[2:])


def test_jaccard_estimate_is_unbiased_for_short_texts(spark):
    # Each pair shares two of its four shingles.
    docs = make_documents(spark, [prose(i, 6) for i in range(2000)])
    first, second = (
        fingerprint(F.concat("text", F.lit(suffix))) for suffix in (" one", " other")
    )
    assert docs.agg(F.avg(jaccard_similarity(first, second))).first()[
        0
    ] == pytest.approx(0.5, abs=0.04)
