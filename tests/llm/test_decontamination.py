import random
import re

import pytest

from tests.llm import plain
from tests.llm.corpora import make_documents, prose, with_conflicting_columns
from tests.support import sort_rows, physical_plan, collect_sorted_rows
from wardlake.llm import decontamination
from wardlake.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_ITEM = prose("item", 16)


def make_benchmark(spark, rows):
    return with_conflicting_columns(make_documents(spark, rows).toDF("item_id", "text"))


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 5000], ids=["one block", "several blocks"]
)
def test_findings_match_brute_force_search(spark, block_bytes):
    rng = random.Random(0)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b", "É", "é", "7"]) + rng.choice(" \n,_")
            for _ in range(n_words)
        )

    items = [
        (i, random_text(n)) for i, n in enumerate([0, 2, 3, 4, 5, 6, 9, 12, 20, 30, 30])
    ]
    items += [(10, "Lone"), (11, items[8][1]), (None, "no id"), (12, None)]
    rows = [(i, random_text(rng.randrange(40))) for i in range(200)]
    rows += [
        (None, "lone"),
        (7, "it has NO id"),
        (200, None),
        (201, prose(0, 100_000) + " lone"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows + rows[:9]))

    findings = find_contamination(
        docs, make_benchmark(spark, items), window_words=5, block_bytes=block_bytes
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    actual = [
        (
            *counts,
            len(ids),
            plain.sha256(",".join(sorted(map(str, ids)))),
            is_contaminated,
        )
        for *counts, ids, is_contaminated in collect_sorted_rows(findings, *columns)
    ]
    assert sort_rows(actual) == sort_rows(plain.contamination(rows, items, 5))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    window = " ".join(BENCHMARK_ITEM.split()[1:14])
    texts = [
        f"{'x ' * 247}{window}",
        f"{'x ' * 248}{window}",
        window.rpartition(" ")[0],
        None,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, (None, BENCHMARK_ITEM), (2, BENCHMARK_ITEM)])
    )
    findings = find_contamination(docs, make_benchmark(spark, [BENCHMARK_ITEM]))
    assert collect_sorted_rows(findings.filter("doc_id = 0"), "spans") == [
        ([(247, 260)],)
    ]
    filtered = drop_contaminated(docs, findings)
    assert (
        filtered.dtypes == docs.dtypes
        and collect_sorted_rows(filtered, "doc_id", "text")
        == list(enumerate(texts))[1:]
    )


def test_handles_empty_benchmark_or_corpus(spark):
    findings = find_contamination(
        make_documents(spark, [BENCHMARK_ITEM]), make_benchmark(spark, [])
    )
    assert collect_sorted_rows(findings, "n_words", "n_hit", "contaminated") == [
        (16, 0, False)
    ]
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [BENCHMARK_ITEM])
    ).isEmpty()


def test_tokenizer_splits_on_all_separators_without_regex(spark):
    # Synthetic texts place each character at both ends, and between words both singly and doubled.
    characters = [
        *map(chr, range(256)),
        *"İΣ\N{KELVIN SIGN}\N{LINE SEPARATOR}\N{GRINNING FACE}",
    ]
    texts = ["", *(f"{c}Ab{c}9{c}{c}Z{c}" for c in characters)]
    words = (
        make_documents(spark, texts)
        .repartition(2)
        .select("doc_id", decontamination._tokenize().alias("words"))
    )
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode())
        for text in texts
    ]
    assert collect_sorted_rows(words, "doc_id", "words") == list(enumerate(expected))
    assert "regexp" not in physical_plan(words)
