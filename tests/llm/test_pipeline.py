"""End-to-end pipeline tests on a corpus seeded with known cases. The toxic texts are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import make_documents, prose, with_conflicting_columns
from tests.support import collect_sorted_rows
from tests.test_task_failures import fail_first_attempt
from wardlake.sources.folders import materialize
from wardlake.sources.tables import create_literal_table

BENCHMARK_ITEM = prose("item", 30)
CLEAN_DOCS = [(i, prose(i, 60), [None, "web", "books"][i % 3]) for i in range(60)]
EDGE_CASE_DOCS = [
    (60, None, None),
    (61, "", "web"),
    (None, "no id", "web"),
    (62, prose("long", 50_000), "web"),
]
TOXIC_DOCS = [
    (i, prose(i, 60) + " blockhead scoundrel", "web") for i in range(100, 130)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, CLEAN_DOCS[1][1], "web"),
    (201, CLEAN_DOCS[2][1] + " more", None),
]
CONTAMINATED_DOCS = [(300, f"{prose(300, 50)} {BENCHMARK_ITEM}", "books")]


def write_tables(spark, folder, rows):
    docs = with_conflicting_columns(make_documents(spark, rows, ", source string"))
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS]
    docs.write.parquet(f"{folder}/documents.parquet")
    create_literal_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_documents(spark, [BENCHMARK_ITEM]).toDF("item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return docs


def test_each_stage_removes_only_expected_rows_despite_task_failures(spark, tmp_path):
    docs = input_docs = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS + EDGE_CASE_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        flaky_docs = fail_first_attempt(docs.selectExpr("struct(*) AS packed")).select(
            "packed.*"
        )
        docs = materialize(stage(spark, flaky_docs, str(tmp_path)), name)
        outputs[name] = Counter(collect_sorted_rows(docs, "doc_id", "text", "source"))

    assert outputs["toxicity"] == Counter(
        CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert outputs["near_dedup"] == Counter(
        CLEAN_DOCS + EDGE_CASE_DOCS + CONTAMINATED_DOCS
    )
    assert outputs["decontamination"] == Counter(CLEAN_DOCS + EDGE_CASE_DOCS)
    assert {(source, n) for (_, _, source), n in outputs["mixing"].items()} == {
        ("books", 3),
        ("web", 1),
        (None, 3),
    }
    assert outputs["sharding"] == outputs["mixing"]
    shard_sizes = [
        count for _, count in collect_sorted_rows(docs.groupBy("shard").count())
    ]
    assert len(shard_sizes) == 8 and max(shard_sizes) - min(shard_sizes) <= 1


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    docs = write_tables(spark, tmp_path, [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard", "slot"] and result.isEmpty()
