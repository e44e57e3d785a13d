from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents, prose, with_conflicting_columns
from tests.support import sort_rows, physical_plan, collect_sorted_rows
from tests.test_task_failures import fail_first_attempt
from wardlake.llm.sharding import sample_slab_counts, shuffle_into_shards, write_shards
from wardlake.session import session_settings
from wardlake.sources.folders import materialize


@pytest.fixture(params=["computed", "in files"])
def given(request):
    """Return a function that passes a DataFrame through unchanged or materializes it to Parquet."""
    return lambda docs: (
        materialize(docs, "docs") if request.param == "in files" else docs
    )


def test_edge_case_rows_are_preserved_and_shard_sizes_are_exact(spark, given):
    rows = [
        (1, None),
        (2, ""),
        (None, None),
        (3, prose(0, 200_000)),
        *[(4, "again")] * 9,
        (4, "other"),
    ]
    docs = given(
        with_conflicting_columns(
            make_documents(spark, rows),
            "_metadata",
            "path",
            "file",
            "slab",
            "shard",
            "slot",
        )
    )
    sharded = shuffle_into_shards(docs, 4)
    assert sharded.columns == docs.columns
    actual = collect_sorted_rows(
        sharded, "shard", "slot", "doc_id", "text", "`a.b`.clash"
    )
    assert [row[:2] for row in actual] == [
        (shard, slot) for shard, n in enumerate([4, 4, 3, 3]) for slot in range(n)
    ]
    assert sort_rows(row[2:] for row in actual) == sort_rows((*row, 17) for row in rows)


@pytest.mark.parametrize("n_rows", [0, 2])
def test_trailing_shards_are_empty_with_fewer_rows_than_shards(spark, given, n_rows):
    sharded = shuffle_into_shards(given(make_documents(spark, ["x"] * n_rows)), 8)
    assert collect_sorted_rows(sharded, "shard", "slot") == [
        (shard, 0) for shard in range(n_rows)
    ]


def test_shuffle_is_randomized_by_seed_and_independent_of_partitioning_and_retries(
    spark,
):
    docs = spark.range(4000).toDF("doc_id")
    baseline = collect_sorted_rows(shuffle_into_shards(docs, 4))
    assert (
        collect_sorted_rows(
            shuffle_into_shards(fail_first_attempt(docs.repartition(5)), 4)
        )
        == baseline
    )
    assert collect_sorted_rows(shuffle_into_shards(docs, 4, seed=1)) != baseline
    assert np.abs(np.corrcoef(np.transpose(baseline)) - np.eye(3)).max() < 0.06


def test_parquet_shuffle_uses_one_exchange_and_is_independent_of_file_splits(
    spark, tmp_path
):
    def write_and_shuffle(n_files):
        folder = str(tmp_path / str(n_files))
        spark.range(0, 4000, 1, n_files).write.option(
            "parquet.block.row.count.limit", 150
        ).parquet(folder)
        return shuffle_into_shards(spark.read.parquet(folder), 3, block_rows=700)

    single_file_df = write_and_shuffle(1)
    assert physical_plan(single_file_df).count("Exchange") == 1
    baseline = collect_sorted_rows(single_file_df)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert collect_sorted_rows(write_and_shuffle(7)) == baseline
    expected_positions = [
        (shard, slot) for shard, n in enumerate([1334, 1333, 1333]) for slot in range(n)
    ]
    assert sorted(row[1:] for row in baseline) == expected_positions
    assert np.abs(np.corrcoef(np.transpose(baseline)) - np.eye(3)).max() < 0.06


def test_slots_are_contiguous_for_filtered_or_duplicate_input_files(spark, tmp_path):
    spark.range(0, 10, 1, 1).write.parquet(str(tmp_path / "docs"))
    (file,) = spark.read.parquet(str(tmp_path / "docs")).inputFiles()
    for docs in (
        spark.read.parquet(file).filter("id > 3"),
        spark.read.parquet(file, file),
    ):
        actual = collect_sorted_rows(shuffle_into_shards(docs, 1), "slot", "id")
        assert [slot for slot, _ in actual] == list(range(docs.count()))
        assert sort_rows(row[1:] for row in actual) == collect_sorted_rows(docs)


def test_duplicate_rows_are_distributed_evenly_across_partitions(spark, given):
    sharded = shuffle_into_shards(given(make_documents(spark, [(7, "again")] * 800)), 2)
    partition_sizes = Counter(
        partition
        for partition, _ in collect_sorted_rows(sharded, F.spark_partition_id(), "slot")
    )
    assert partition_sizes == dict.fromkeys(range(8), 100)


def test_slab_counts_sampled_per_block_match_marginals_for_a_trillion_documents():
    block_sizes = np.array([7 * 10**11, 0, 5, 3 * 10**11 - 5])
    slab_sizes = np.full(5, 2 * 10**11)
    matrix = np.array(
        [
            sample_slab_counts(block, block_sizes, slab_sizes, seed=3)
            for block in range(4)
        ]
    )
    assert matrix.min() >= 0
    assert (
        matrix.sum(axis=1).tolist() == block_sizes.tolist()
        and matrix.sum(axis=0).tolist() == slab_sizes.tolist()
    )


def test_slab_count_follows_hypergeometric_distribution():
    draws = Counter(
        sample_slab_counts(1, np.array([3, 4, 5]), np.array([5, 7]), seed)[0]
        for seed in range(4000)
    )
    for count in range(5):
        assert draws[count] / 4000 == pytest.approx(
            comb(5, count) * comb(7, 4 - count) / comb(12, 4), abs=0.025
        )


def test_write_shards_round_trip(spark, tmp_path):
    sharded = shuffle_into_shards(
        make_documents(spark, [prose(seed, 5) for seed in range(20)]), 2
    )
    write_shards(sharded, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *sharded.columns
    ) == collect_sorted_rows(sharded)
