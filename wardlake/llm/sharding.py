"""Shuffle rows uniformly into shards of exact sizes, using a hypergeometric communication matrix.

Rows move from *blocks*, contiguous ranges of a Parquet table, to *slabs*, contiguous ranges of a shard.
The number of rows a uniform permutation sends from each block to each slab follows a multivariate
hypergeometric distribution. Sampling that matrix, permuting every block, exchanging the rows and permuting
every slab therefore gives a uniform permutation (Gustedt, "Efficient sampling of random permutations", 2008).

A row is identified by its file and row index, which are stable across task retries and input splits. As a
result, texts cross the network once, and only per-file row counts are collected to the driver. No task
holds a whole shard or the whole matrix, and no column value can create a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.documents import columns_except, row_hash, stored
from wardlake.operators.partitioning import get_shuffle_partitions


class _FileLayout(NamedTuple):
    """Each ``row`` with its ``file`` and ``index``, plus the ordered file path hashes and per-file row counts."""

    rows: DataFrame
    files: np.ndarray
    n_rows: np.ndarray


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, *, seed: int = 0, block_rows: int = 1 << 20
) -> DataFrame:
    """Assign each row a random ``shard`` from 0 to ``n_shards - 1`` and a gapless, zero-based ``slot`` in it.

    Shard sizes differ by at most one row, with the larger shards first. A table read directly from Parquet
    is shuffled from its source files, in file name order. Any other input is first materialized in hash
    order. The result depends on that order, ``seed``, ``block_rows`` and the number of shuffle
    partitions, but not on input partitioning or task retries.

    Every row is returned exactly once and unchanged, including rows with nulls or with empty or very long
    texts. Duplicate rows are placed independently. Empty input returns no rows, and with fewer rows than
    shards the last shards are empty. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1 or block_rows < 1:
        raise ValueError("n_shards and block_rows must be at least 1")
    layout = _get_file_layout(docs) or _get_file_layout(
        _materialize_in_hash_order(docs)
    )
    slabs_per_shard = -(-get_shuffle_partitions(docs.sparkSession) // n_shards)
    slab_sizes = np.array(
        [
            _split_evenly(size, slabs_per_shard)
            for size in _split_evenly(layout.n_rows.sum(), n_shards)
        ]
    )

    route = _assign_slab(layout.files, layout.n_rows, slab_sizes, block_rows, seed)
    routed = layout.rows.select("row", route.alias("route")).select("row", "route.*")
    slab_window = Window.partitionBy("slab").orderBy(
        F.xxhash64(F.lit(seed), "position"), "position"
    )
    return routed.repartitionById(slab_sizes.size, "slab").select(
        "row.*",
        F.floor(F.col("slab") / slabs_per_shard).cast("int").alias("shard"),
        (F.col("first_slot") + F.row_number().over(slab_window) - 1).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet files partitioned by ``shard``, each sorted by ``slot``. ``path`` must not exist."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_slab_counts(
    block: int, block_sizes: np.ndarray, slab_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that one block sends to each slab.

    Slab capacity is split recursively between the two halves of the block range, down to ``block``. Each
    split is seeded by its range, so tasks that sample different rows of the matrix stay consistent.
    """
    low = 0
    high = len(block_sizes)
    capacity = slab_sizes
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = _sample_hypergeometric(
            _make_rng(seed, low, high), capacity, block_sizes[low:middle].sum()
        )
        low, high, capacity = (
            (low, middle, left_counts)
            if block < middle
            else (middle, high, capacity - left_counts)
        )
    return capacity


def _make_rng(seed: int, start_block: int, end_block: int) -> np.random.Generator:
    return np.random.default_rng([seed % 2**64, start_block, end_block])


def _sample_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, n_draws: int
) -> np.ndarray:
    """Sample ``n_draws`` items without replacement and return the count per category.

    NumPy's own sampler is limited to a billion items. This takes a Bernoulli sample, then corrects the
    small surplus or shortfall with randomly chosen items. All items are treated alike, so the subset is
    uniform.
    """
    counts = rng.binomial(category_sizes, n_draws / max(category_sizes.sum(), 1))
    shortfall = n_draws - counts.sum()
    pool = category_sizes - counts if shortfall > 0 else counts
    item_idx = np.sort(
        rng.choice(pool.sum(), abs(shortfall), replace=False, shuffle=False)
    )
    categories = np.searchsorted(np.cumsum(pool), item_idx, "right")
    return counts + np.sign(shortfall) * np.bincount(
        categories, minlength=len(category_sizes)
    )


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _get_file_layout(docs: DataFrame) -> _FileLayout | None:
    """Return the file layout if ``docs`` is a Parquet scan that reads every row exactly once, else ``None``."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    metadata = docs.metadataColumn("_metadata")
    path = metadata["file_path"]
    row_index = metadata["row_index"]
    file_stats = (
        docs.groupBy(path.alias("path"))
        .agg(F.count("*").alias("n_rows"), F.max(row_index + 1).alias("n_places"))
        # Sort by length first, so that numbered files are in numeric order even without zero padding.
        .orderBy(F.length("path"), "path")
        .select(F.xxhash64("path"), "n_rows", "n_places")
        .toArrow()
    )
    file_hashes, row_counts, expected_counts = (
        column.to_numpy() for column in file_stats.columns
    )
    row = F.struct(*columns_except(docs, "shard", "slot"))
    indexed_df = docs.select(
        row.alias("row"), F.xxhash64(path).alias("file"), row_index.alias("index")
    )
    return (
        _FileLayout(indexed_df, file_hashes, row_counts)
        if np.array_equal(row_counts, expected_counts)
        else None
    )


def _materialize_in_hash_order(docs: DataFrame) -> DataFrame:
    hashed_df = docs.select(
        F.struct(*columns_except(docs)).alias("row"), row_hash(docs).alias("hash")
    )
    # Duplicate rows are interchangeable, so the partition ID can salt the sort key to split large groups.
    return stored(
        hashed_df.withColumn("part", F.spark_partition_id())
        .orderBy("hash", "part")
        .select("row.*"),
        "rows",
    )


def _assign_slab(
    file_hashes: np.ndarray,
    row_counts: np.ndarray,
    slab_sizes: np.ndarray,
    block_rows: int,
    seed: int,
) -> Column:
    """Return a struct of the row's input ``position``, its destination ``slab`` and that slab's ``first_slot``.

    ``slab_sizes`` has one row per shard.
    """
    hash_order = np.argsort(file_hashes)
    sorted_hashes = file_hashes[hash_order]
    file_offsets = (np.cumsum(row_counts) - row_counts)[hash_order]
    block_sizes = np.diff(
        np.arange(0, row_counts.sum(), block_rows), append=row_counts.sum()
    )
    first_slots = (np.cumsum(slab_sizes, axis=1) - slab_sizes).ravel()

    @F.arrow_udf("position long, slab int, first_slot long")
    def route_rows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=4)
        def get_destination_slabs(block: int) -> np.ndarray:
            # Permuting the destinations of a block's rows is equivalent to permuting the rows.
            counts = sample_slab_counts(block, block_sizes, slab_sizes.ravel(), seed)
            return _make_rng(seed, block, block + 1).permutation(
                np.arange(len(counts), dtype=np.int32).repeat(counts)
            )

        for file_hash, row_index in batches:
            positions = (
                file_offsets[np.searchsorted(sorted_hashes, file_hash.to_numpy())]
                + row_index.to_numpy()
            )
            blocks, offsets = np.divmod(positions, block_rows)
            slabs = np.empty(len(positions), np.int32)
            for block in np.unique(blocks).tolist():
                slabs[blocks == block] = get_destination_slabs(block)[
                    offsets[blocks == block]
                ]
            yield pa.StructArray.from_arrays(
                [positions, slabs, first_slots[slabs]],
                ["position", "slab", "first_slot"],
            )

    return route_rows("file", "index")
