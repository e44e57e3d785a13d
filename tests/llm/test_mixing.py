import random

import pytest

from tests.llm.corpora import make_documents, prose, with_conflicting_columns
from tests.support import sort_rows, collect_sorted_rows
from wardlake.llm.mixing import apply_mix, plan_mix


def make_documents_with_source(spark, rows):
    return make_documents(spark, rows, ", source string")


def test_each_source_is_within_one_document_of_target_size(spark, no_broadcast):
    rng = random.Random(0)
    sources = ["hot"] * 4 + ["Zeta", "ñ", None]
    docs = make_documents_with_source(
        spark,
        [
            (i, prose(i, int(rng.lognormvariate(3, 1))), rng.choice(sources))
            for i in range(2000)
        ],
    )
    plan = plan_mix(docs, (5, 2, 1)).fillna({"source": "none"}).toPandas()
    by_source = plan.assign(taken=plan["size"] * plan.copies).groupby("source")
    targets = by_source.target.first()

    assert len(plan) == 2000 and targets.sum() == pytest.approx(plan["size"].sum())
    assert (targets / targets["ñ"]).to_dict() == pytest.approx(
        {"Zeta": 5, "hot": 2, "ñ": 1, "none": 5}
    )
    assert ((by_source.taken.sum() - targets).abs() <= by_source["size"].max()).all()
    assert ((plan.copies - plan.target / plan.source_size).abs() < 1).all()
    repartitioned_plan = plan_mix(docs.repartition(7), (5, 2, 1))
    assert collect_sorted_rows(repartitioned_plan, "doc_id", "copies") == sorted(
        zip(plan.doc_id, plan.copies)
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 1, "b": 10, "c": 89, "unweighted": 20}
    docs = make_documents_with_source(
        spark,
        [(i, prose(i, size), source) for i, (source, size) in enumerate(sizes.items())],
    )
    plan = plan_mix(docs, {"a": 7, "b": 2, "c": 1, "absent": 4})
    assert collect_sorted_rows(plan, "source", "target") == [
        ("a", 3),
        ("b", 30),
        ("c", 87),
        ("unweighted", 0),
    ]
    assert collect_sorted_rows(plan.filter("source != 'c'"), "copies") == [
        (0,),
        (3,),
        (3,),
    ]


def test_edge_case_rows_are_emitted_unchanged(spark):
    null_source_rows = [
        (1, None, None),
        (None, "a b", None),
        (2, "a\tb", None),
        (2, "a\tb", None),
        (2, prose(0, 10**5), None),
    ]
    docs = with_conflicting_columns(
        make_documents_with_source(
            spark, [*null_source_rows, (3, " ", "blank"), (4, None, "blank")]
        )
    )
    plan = plan_mix(docs, [1], budget=2)
    assert set(collect_sorted_rows(plan, "source", "source_size")) == {
        (None, 100_006),
        ("blank", 0),
    }
    mixed = apply_mix(docs, plan)
    assert mixed.dtypes == docs.dtypes
    assert collect_sorted_rows(mixed, "doc_id", "text", "source") == sort_rows(
        null_source_rows * 2
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    docs = make_documents_with_source(spark, [])
    assert apply_mix(docs, plan_mix(docs, [1])).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        plan_mix(docs, [-1])
