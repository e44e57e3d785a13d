"""Test the generic operators used by the jobs: skew-safe joins, quantiles and connected components."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import physical_plan, collect_sorted_rows
from wardlake.operators.components import cluster_by_shared_keys, connected_components
from wardlake.operators.joins import lookup_join, top_n_per_key
from wardlake.operators.partitioning import repartition_if_small
from wardlake.operators.quantiles import quantile, add_cumulative_counts
from wardlake.session import run_concurrently, session_settings
from wardlake.sources.folders import materialize
from wardlake.sources.tables import create_literal_table


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows where a third share one hot key and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(30_000).select("id", key.cast("int").alias("key"))


@pytest.fixture
def names(spark):
    return spark.range(5_000).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )


def test_small_lookup_table_is_broadcast(skewed, names):
    plan = physical_plan(lookup_join(skewed, names, ["key"], "id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_compressible_lookup_table_is_not_broadcast(spark, skewed):
    def make_zero_keys(n_rows):
        return spark.range(n_rows).select((F.col("id") * 0).alias("key"))

    lookup_df = make_zero_keys(3000).join(make_zero_keys(1000), "key")
    assert "_salt" in physical_plan(lookup_join(skewed, lookup_df, ["key"], "id"))


def test_small_parquet_files_with_many_rows_are_not_broadcast(spark, skewed, tmp_path):
    spark.range(3_000_000).select((F.col("id") * 0).alias("key")).write.parquet(
        str(tmp_path / "zeros")
    )
    assert "_salt" in physical_plan(
        lookup_join(skewed, spark.read.parquet(str(tmp_path / "zeros")), ["key"], "id")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_regular_join(no_broadcast, skewed, names, how):
    duplicated_df = names.union(names)
    assert collect_sorted_rows(
        lookup_join(skewed, duplicated_df, ["key"], "id", how)
    ) == collect_sorted_rows(skewed.join(duplicated_df, "key", how))


def test_hot_keys_are_distributed_across_partitions(spark, no_broadcast, skewed, names):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(skewed, names, ["key"], "id").select(
            F.spark_partition_id(), "name"
        )
        partition_sizes = Counter(partition for partition, _ in joined_df.collect())
    assert max(partition_sizes.values()) < 10_000


def test_top_n_per_key_applies_partial_limit_before_shuffle(skewed):
    top_df = top_n_per_key(skewed, ["key"], ["id"], 2)
    assert "Partial" in physical_plan(top_df)
    assert collect_sorted_rows(top_df.filter("key = 7"), "id", "rank") == [
        (0, 1),
        (3, 2),
    ]


def test_only_medium_sized_tables_are_repartitioned(spark):
    plans = [
        physical_plan(repartition_if_small(spark.range(n), "id"))
        for n in (10, 150_000, 10**10)
    ]
    shuffled = ["Exchange" in plan for plan in plans]
    assert shuffled == [False, True, False]


def test_quantiles_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randint(-300, 300) for _ in range(500)]
        + [0.0, 5e-324],
        "dense": [1 + rng.randrange(300) / 1e6 for _ in range(1000)],
        "single": [3.0],
    }
    counts = [
        (name, v, n)
        for name, values in groups.items()
        for v, n in Counter(values).items()
    ]
    cumulative_df = add_cumulative_counts(
        create_literal_table(spark, counts, "name string, value double, n bigint"),
        "name",
    )
    probabilities = [0, 0.1, 0.25, 0.5, 0.75, 1]
    for name, *actual in (
        cumulative_df.groupBy("name").agg(*map(quantile, probabilities)).collect()
    ):
        assert actual == pytest.approx(
            np.quantile(groups[name], probabilities), rel=1e-12, abs=0
        )


def test_connected_components_of_long_chain_star_and_cycle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "wardlake.sources.folders._scratch_root", lambda _: str(tmp_path)
    )
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 700)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    edges_df = create_literal_table(
        spark, [*edges, (2000, 2000), (2001, None)], "a bigint, b bigint"
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 700), 999], 500
    )
    assert dict(connected_components(edges_df).collect()) == expected | {-1: -3, -2: -3}
    assert len(list(tmp_path.iterdir())) == 1


def test_clustering_is_transitive_and_ignores_null_keys(spark, no_broadcast):
    rows = [
        (1, "a", None),
        (2, "b", "x"),
        (3, "a", "x"),
        (4, None, None),
        (5, None, None),
        (6, "x", "a"),
    ]
    df = create_literal_table(spark, rows, "id bigint, key string, name string")
    clusters = cluster_by_shared_keys(df, ["key", "name"], "id")
    assert collect_sorted_rows(clusters) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_lookup_join_reuses_materialized_table(no_broadcast, skewed, names):
    materialized_df = materialize(names, "names")
    assert set(materialized_df.inputFiles()) <= set(
        lookup_join(skewed, materialized_df, ["key"], "id").inputFiles()
    )
