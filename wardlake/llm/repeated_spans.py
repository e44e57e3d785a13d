"""Remove every span that occurs more than once in a corpus, using a sparse suffix array.

A *window* is a string of ``min_bytes`` bytes. Its *anchor* is its minimizer, the short substring with the
lowest hash, so equal windows have the same anchor at the same offset. Consecutive windows that share an
anchor form a *segment*. The search collects unique windows, since each has a single known location; all
others are duplicates. Even a passage found in a third of the corpus is thus only counted, never joined.

1. Count anchors by hash. The windows of an anchor that occurs once are unique.
2. Extract the remaining segments and deduplicate them, keeping an occurrence count.
3. Split skewed buckets by hashing progressively longer substrings of their windows.
4. Within each bucket, sort the suffixes that start at the anchors and the reversed prefixes that end
   there. Two windows are equal if the longest common extensions in both directions cover them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import (
    GOLDEN_GAMMA,
    iter_block_slices,
    run_start_mask,
    mix64,
    ragged_indices,
)
from wardlake.llm.documents import DOCUMENT_KEY, join_results, select_keyed_text, stored
from wardlake.llm.expressions import complement_spans, merge_adjacent_spans, let
from wardlake.llm.suffix_sort import sort_suffixes
from wardlake.operators.joins import union_all
from wardlake.sources.folders import release_materialized

_RUN_SCHEMA = "doc_id long, text_hash long, start int, end int"
_WINDOWS_PER_CHUNK = 1 << 17
_SEGMENTS_PER_SORT = 4096
_SPLIT_FACTOR = 6


def remove_repeated_spans(
    docs: DataFrame, *, min_bytes: int = 200, max_bucket: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are read as UTF-8. Matches may overlap or lie within one document, but never cross document
    boundaries, and all occurrences are removed. Returns one row per input row: ``doc_id``, ``n_bytes``,
    the maximal ``removed`` spans (zero-based, end exclusive) and the ``kept`` bytes. A span boundary may
    fall inside a multi-byte character. Buckets with more than ``max_bucket`` segments are split; this
    setting never changes the result.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are kept whole. Very long texts
    are searched in overlapping chunks. Duplicate rows match each other, and no copy is given preference.
    IDs may be null or duplicated. Empty input returns no rows. Other columns are ignored.
    """
    if min_bytes < 1 or max_bucket < 1:
        raise ValueError("min_bytes and max_bucket must be at least 1")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    anchor_runs = stored(
        _merge_runs_by_document(_find_unique_anchor_runs(docs, min_bytes)),
        "unique-windows",
    )
    chunks = _split_unresolved_chunks(_with_unique_runs(docs, anchor_runs), min_bytes)
    segments = chunks.mapInArrow(
        partial(_extract_segments, window=min_bytes),
        f"{_RUN_SCHEMA}, bucket long, anchor int, bytes binary, count long",
    )
    bucketed = (
        _split_skewed_buckets(segments, min_bytes, max_bucket)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    suffix_runs = bucketed.mapInArrow(
        partial(_find_unique_runs, window=min_bytes), _RUN_SCHEMA
    )
    unique_runs = stored(
        _merge_runs_by_document(
            anchor_runs.select(*DOCUMENT_KEY, F.inline("runs")).union(suffix_runs)
        ),
        "unique-windows",
    )
    release_materialized(anchor_runs)
    return _remove_repeated_bytes(_with_unique_runs(docs, unique_runs), min_bytes)


def decode_kept_text() -> Column:
    """Decode the ``kept`` bytes as UTF-8, replacing truncated characters with U+FFFD."""
    return F.make_valid_utf8(F.col("kept").cast("string"))


def _anchor_bytes(window: int) -> int:
    return -(-window // 4)


def _merge_runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*DOCUMENT_KEY).agg(
        merge_adjacent_spans(F.collect_list("start"), F.collect_list("end")).alias(
            "runs"
        )
    )


def _empty_runs() -> Column:
    return F.array().cast("array<struct<start:int,end:int>>")


def _with_unique_runs(docs: DataFrame, unique_runs: DataFrame) -> DataFrame:
    """Join each text to its ``runs``, the ranges of start positions of windows known to be unique."""
    joined = join_results(select_keyed_text(docs), unique_runs, "left")
    return joined.select("row.*", F.coalesce("runs", _empty_runs()).alias("runs"))


def _n_windows(window: int) -> Column:
    return F.greatest(F.octet_length("text") - window + 1, F.lit(0))


def _split_unresolved_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Split the windows outside ``runs`` into bounded chunks, each with its ``start`` and ``bytes``."""

    def split_span(data: Column, span: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            length = (
                F.least(span["end"] - start, F.lit(_WINDOWS_PER_CHUNK)) + window - 1
            )
            return F.struct(
                start.alias("start"),
                F.substring(data, start + 1, length).alias("bytes"),
            )

        return F.transform(
            F.sequence(span["start"], span["end"] - 1, F.lit(_WINDOWS_PER_CHUNK)),
            build_chunk,
        )

    unresolved_spans = complement_spans(F.col("runs"), _n_windows(window))
    return texts.select(
        *DOCUMENT_KEY, F.inline(F.flatten(_for_each_span(unresolved_spans, split_span)))
    )


def _for_each_span(spans: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to the bytes of ``text`` and each span. The bytes are copied once, not per span."""
    return let(
        F.col("text").cast("binary"),
        lambda data: F.transform(spans, lambda span: func(data, span)),
    )


def _find_unique_anchor_runs(docs: DataFrame, window: int) -> DataFrame:
    def extract_anchor_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (segments.rows for segments in _find_segments(batches, window))

    chunks = _split_unresolved_chunks(
        select_keyed_text(docs).withColumn("runs", _empty_runs()), window
    )
    return _count_by_key(
        chunks.mapInArrow(extract_anchor_runs, f"{_RUN_SCHEMA}, bucket long"),
        F.lit(1),
        "bucket",
    ).filter("count = 1")


def _count_by_key(df: DataFrame, count: Column, *key_cols: str) -> DataFrame:
    """Sum ``count`` per key. The location columns are only meaningful when the total is 1."""
    location_aggs = (
        F.min(name).alias(name) for name in (*DOCUMENT_KEY, "start", "end")
    )
    return df.groupBy(*key_cols).agg(*location_aggs, F.sum(count).alias("count"))


def _split_skewed_buckets(
    segments: DataFrame, window: int, max_bucket: int
) -> DataFrame:
    """Deduplicate segments and split oversized buckets, at worst down to one distinct window each."""
    finalized_dfs = []
    n_offsets = window - _anchor_bytes(window) + 1
    while True:
        segments = stored(
            _count_by_key(segments, F.col("count"), "bucket", "anchor", "bytes"),
            "pieces",
        )
        bucket_sizes = segments.groupBy("bucket").count()
        skewed_buckets = stored(
            bucket_sizes.filter(F.col("count") > max_bucket).select("bucket"),
            "large-buckets",
        )
        if n_offsets == 1 or skewed_buckets.isEmpty():
            return union_all([*finalized_dfs, segments])
        finalized_dfs.append(segments.join(skewed_buckets, "bucket", "left_anti"))
        n_offsets = -(-n_offsets // _SPLIT_FACTOR)
        segments = _split_by_anchor_offset(
            segments.join(skewed_buckets, "bucket", "left_semi"), window, n_offsets
        )


def _split_by_anchor_offset(
    segments: DataFrame, window: int, n_offsets: int
) -> DataFrame:
    """Split segments by the anchor's offset within each window, into bins of ``n_offsets`` offsets.

    The new bucket key hashes the bytes that every possible window in the bin covers, so equal windows
    stay in the same bucket.
    """
    anchor = F.col("anchor")
    min_offset = anchor - (F.length("bytes") - window)
    bin_starts = F.sequence(
        min_offset - min_offset % n_offsets, anchor, F.lit(n_offsets)
    )
    bin_start = F.col("low")
    start = F.greatest(anchor - (bin_start + n_offsets - 1), F.lit(0))
    end = anchor - F.greatest(bin_start, min_offset) + 1
    common_bytes = F.substring("bytes", anchor - bin_start + 1, window - n_offsets + 1)
    return segments.withColumn("low", F.explode(bin_starts)).select(
        *DOCUMENT_KEY,
        (F.col("start") + start).alias("start"),
        (F.col("start") + end).alias("end"),
        F.xxhash64("bucket", bin_start, common_bytes).alias("bucket"),
        (anchor - start).alias("anchor"),
        F.substring("bytes", start + 1, end - start + window - 1).alias("bytes"),
        "count",
    )


def _remove_repeated_bytes(texts: DataFrame, window: int) -> DataFrame:
    """Keep the bytes that are covered exclusively by unique windows."""
    n_bytes = F.octet_length("text")
    n_windows = _n_windows(window)

    def to_kept_span(run: Column) -> Column:
        start = F.when(run["start"] > 0, run["start"] + window - 1).otherwise(0)
        end = F.when(run["end"] < n_windows, run["end"]).otherwise(n_bytes)
        return F.struct(start.alias("start"), end.alias("end"))

    def extract_span(data: Column, span: Column) -> Column:
        return F.substring(data, span["start"] + 1, span["end"] - span["start"]).cast(
            "string"
        )

    kept_spans = F.filter(
        F.transform("runs", to_kept_span), lambda span: span["start"] < span["end"]
    )
    spans = F.when(n_windows > 0, kept_spans).otherwise(
        complement_spans(_empty_runs(), n_bytes)
    )
    return texts.withColumn("spans", spans).select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        complement_spans(F.col("spans"), n_bytes).alias("removed"),
        F.concat_ws("", _for_each_span(F.col("spans"), extract_span))
        .cast("binary")
        .alias("kept"),
    )


class _Segments(NamedTuple):
    """The segments of a batch of chunks: their ``rows``, and their bounds and anchor positions in ``data``."""

    rows: pa.RecordBatch
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def _find_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[_Segments]:
    for chunks in (
        batch[block] for batch in batches for block in iter_block_slices(batch["bytes"])
    ):
        data = b"".join(chunks["bytes"].to_pylist())
        lengths = pc.binary_length(chunks["bytes"]).to_numpy()
        hashes = _substring_hashes(np.frombuffer(data, np.uint8), _anchor_bytes(window))
        chunk_idx, window_offsets = ragged_indices(lengths - window + 1)
        positions = (np.cumsum(lengths) - lengths)[chunk_idx] + window_offsets
        anchors = _sliding_argmin(hashes, window - _anchor_bytes(window) + 1)[positions]

        run_starts = np.flatnonzero(run_start_mask(anchors))
        n_windows = np.diff(run_starts, append=len(anchors))
        source_rows, anchors, starts = (
            chunk_idx[run_starts],
            anchors[run_starts],
            positions[run_starts],
        )
        doc_offsets = (
            chunks["start"].to_numpy()[source_rows] + window_offsets[run_starts]
        )
        columns = {name: chunks[name].take(source_rows) for name in DOCUMENT_KEY} | {
            "start": doc_offsets.astype(np.int32),
            "end": (doc_offsets + n_windows).astype(np.int32),
            "bucket": hashes[anchors].view(np.int64),
        }
        yield _Segments(
            pa.record_batch(columns),
            data,
            starts,
            starts + n_windows + window - 1,
            anchors,
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position by repeatedly combining two shorter substring hashes."""
    hashes, hashed_length = data.astype(np.uint64), 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        multiplier = mix64(np.full(1, hashed_length, np.uint64)) | np.uint64(1)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        hashed_length = hashed_length + step
    return hashes * GOLDEN_GAMMA


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in every ``width`` consecutive hashes, by their upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    keys = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return (keys & index_mask).view(np.int64)


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield segments with their bytes, combining duplicates map-side because periodic text produces many."""
    for segments in _find_segments(batches, window):
        first_row_by_bytes: dict[bytes, int] = {}
        bounds = enumerate(zip(segments.starts.tolist(), segments.ends.tolist()))
        counts = np.bincount(
            [
                first_row_by_bytes.setdefault(segments.data[start:end], row)
                for row, (start, end) in bounds
            ]
        )
        distinct_rows = np.flatnonzero(counts)
        yield (
            segments.rows.take(distinct_rows)
            .append_column(
                "anchor",
                pa.array(
                    (segments.anchors - segments.starts)[distinct_rows], pa.int32()
                ),
            )
            .append_column("bytes", pa.array(list(first_row_by_bytes), pa.binary()))
            .append_column("count", pa.array(counts[distinct_rows]))
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by bucket into small tables, never splitting a bucket across tables."""
    pending: Sequence[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), _SEGMENTS_PER_SORT):
            table = pa.Table.from_batches(
                [*pending, batch.slice(offset, _SEGMENTS_PER_SORT)]
            )
            buckets = table["bucket"].to_numpy()
            if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
                yield table.slice(0, last_bucket_start)
            pending = table.slice(last_bucket_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_unique_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for segments in _rebatch_by_bucket(batches):
        anchors = segments["anchor"].to_numpy()
        lengths = pc.binary_length(segments["bytes"]).to_numpy()
        segment_idx, window_offsets = ragged_indices(lengths - window + 1)
        is_repeated = _repeated_offset_mask(segments, anchors, lengths, window)[
            anchors[segment_idx] - window_offsets, segment_idx
        ]
        unique_idx = np.flatnonzero(
            ~is_repeated & (segments["count"].to_numpy() == 1)[segment_idx]
        )

        run_starts = np.flatnonzero(
            run_start_mask(
                segment_idx[unique_idx], unique_idx - np.arange(len(unique_idx))
            )
        )
        source_rows = segment_idx[unique_idx[run_starts]]
        start = (
            segments["start"].to_numpy()[source_rows]
            + window_offsets[unique_idx[run_starts]]
        )
        end = start + np.diff(run_starts, append=len(unique_idx))
        columns = {name: segments[name].take(source_rows) for name in DOCUMENT_KEY}
        yield from pa.table(
            columns | {"start": start.astype(np.int32), "end": end.astype(np.int32)}
        ).to_batches()


def _repeated_offset_mask(
    segments: pa.Table, anchors: np.ndarray, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask, indexed by anchor offset and segment, of windows that also occur in another segment."""
    data = np.frombuffer(b"".join(segments["bytes"].to_pylist()), np.uint8)
    positions = np.cumsum(lengths) - lengths + anchors
    bucket_sizes = np.diff(
        np.flatnonzero(run_start_mask(segments["bucket"].to_numpy())),
        append=len(segments),
    )
    forward = sort_suffixes(data, positions, lengths - anchors, bucket_sizes)
    backward = sort_suffixes(data[::-1], len(data) - positions, anchors, bucket_sizes)

    def group_by_prefix(
        order: np.ndarray, lcp: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        group_ids = np.empty(len(order), np.int64)
        group_ids[order] = np.cumsum(lcp < prefix_length)
        return group_ids

    is_repeated = np.zeros((anchors.max() + 1, len(segments)), bool)
    for offset, row in enumerate(is_repeated):
        window_keys = group_by_prefix(
            *forward, window - offset
        ) << 32 | group_by_prefix(*backward, offset)
        order = np.argsort(window_keys)
        duplicate_idx = np.flatnonzero(~run_start_mask(window_keys[order]))
        row[order[duplicate_idx]] = row[order[duplicate_idx - 1]] = True
    return is_repeated
