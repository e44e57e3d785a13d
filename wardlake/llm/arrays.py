"""NumPy helpers for tasks that work through many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BLOCK_BYTES = 1 << 17


class TokenizedTexts(NamedTuple):
    """How many words each text has, and the length in bytes and the hash of every word."""

    counts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of these lengths laid end to end: each element's list, and its place in it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def segment_sums(
    values: np.ndarray, counts: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each of the lists laid end to end in ``values``; 0 for an empty one."""
    sums = np.zeros(len(counts), dtype)
    filled = counts > 0
    sums[filled] = np.add.reduceat(
        values, (np.cumsum(counts) - counts)[filled], dtype=dtype
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each element is the first, or differs from the one before in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch between texts, so that working arrays outgrow the cache only for a long text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 64
    firsts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // _BLOCK_BYTES)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def split_words(texts: Sequence[bytes]) -> TokenizedTexts:
    """The words between ASCII white space, with A-Z lower-cased."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]).lower(), np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)

    # A word is read eight bytes at a time; the shift drops what lies beyond its end.
    n_chunks = (lengths + 7) // 8
    word, place = ragged_indices(n_chunks)
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[
        starts[word] + 8 * place
    ]
    remaining = (lengths[word] - 8 * place).astype(np.uint64)
    chunks <<= 8 * (8 - np.minimum(remaining, 8))
    return TokenizedTexts(
        counts,
        lengths,
        segment_sums(mix64(mix64(chunks) + remaining), n_chunks, np.uint64),
    )
