import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import make_documents, prose, with_conflicting_columns
from tests.support import sort_rows, collect_sorted_rows
from wardlake.llm.repeated_spans import decode_kept_text, remove_repeated_spans
from wardlake.llm.suffix_sort import sort_suffixes


@given(st.text("ab\0", min_size=1, max_size=24), st.sampled_from([101, 2**31 - 1]))
def test_suffix_sort_is_exact_despite_hash_collisions(text, prime):
    starts = np.arange(len(text))
    data = np.frombuffer(text.encode(), np.uint8)
    suffix_array, lcp_array = sort_suffixes(
        data, starts, len(text) - starts, np.array([len(text)]), prime
    )
    expected = sorted(text[start:] for start in starts)
    assert [text[start:] for start in suffix_array] == expected
    assert lcp_array.tolist() == [
        len(commonprefix(pair)) for pair in zip(["", *expected], expected)
    ]


@pytest.mark.parametrize(("min_bytes", "max_bucket"), [(1, 1024), (13, 1024), (13, 2)])
def test_dense_random_repeats_match_brute_force(spark, min_bytes, max_bucket):
    rng = random.Random(min_bytes)
    rows = [
        (i, "".join(rng.choices("ab", k=rng.randrange(120)))) for i in range(60)
    ] + [(60, "z")]
    result_df = remove_repeated_spans(
        make_documents(spark, rows), min_bytes=min_bytes, max_bucket=max_bucket
    )
    assert collect_sorted_rows(result_df) == list(
        plain.without_repeats(rows, min_bytes)
    )


def test_edge_cases_and_frequent_passage_match_brute_force(spark, no_broadcast):
    long_text = prose("long", 45_000)
    frequent_text = prose("hot", 60).encode("ascii", "ignore").decode()
    rows = [
        (i, prose(i, 30) + frequent_text[: 190 + i % 20] + prose(-i, 30))
        for i in range(1, 90)
    ]
    rows += [
        (100, long_text),
        (101, long_text[114_000:118_000]),
        (102, long_text[-250:]),
        (103, "na " * 500),
        (104, "x" * 200),
    ]
    rows += [
        (105, None),
        (106, ""),
        (None, prose("a", 50)),
        (None, prose("b", 50)),
        (1, prose("c", 50)),
    ]
    rows += [(107, prose("twice", 50)), (108, "short"), (109, "é" * 101)] * 2
    result_df = remove_repeated_spans(
        with_conflicting_columns(make_documents(spark, rows)), max_bucket=8
    )
    assert collect_sorted_rows(result_df) == sort_rows(plain.without_repeats(rows))


def test_span_removal_can_split_multibyte_character(spark):
    result_df = remove_repeated_spans(
        make_documents(spark, ["1abcé", "2abcè"]), min_bytes=4
    )
    assert collect_sorted_rows(result_df, "kept", decode_kept_text()) == [
        (b"1\xa9", "1�"),
        (b"2\xa8", "2�"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).isEmpty()
