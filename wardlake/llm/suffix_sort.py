"""Sort suffixes with mergesort, comparing them by polynomial prefix hashes.

A binary search over hashes finds the longest common prefix (LCP) of two suffixes in logarithmic time, and
the next byte determines their order. Adjacent suffixes in the result are then verified byte by byte. If a
hash collision corrupted the order, the sort is retried with another base, so the result is always exact.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardlake.llm.arrays import ragged_indices

_PRIME = (1 << 31) - 1


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    bucket_sizes: np.ndarray,
    prime: int = _PRIME,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[start : start + length]`` within consecutive buckets.

    Returns the sort order and the LCP array: the number of leading bytes each sorted string shares with
    its predecessor in the same bucket. The sort is stable.
    """
    padded = np.concatenate([data, np.zeros(lengths.max(initial=0) + 1, np.uint8)])
    bucket_idx, offset_in_bucket = ragged_indices(bucket_sizes)
    non_first = np.flatnonzero(offset_in_bucket > 0)
    rng = np.random.default_rng(0)
    while True:
        comparator = _SuffixComparator(
            padded, starts, lengths, int(rng.integers(2, prime)), prime
        )
        order = _mergesort(comparator, offset_in_bucket, bucket_sizes[bucket_idx])
        lcp = np.zeros(len(order), np.int64)
        lcp[non_first] = comparator.exact_extension(
            order[non_first - 1], order[non_first]
        )
        if comparator.precedes(
            order[non_first - 1], order[non_first], lcp[non_first]
        ).all():
            return order, lcp


class _SuffixComparator:
    """Vectorized comparison of pairs of suffixes, identified by index."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        prime: int,
    ):
        self._data = data
        self._starts = starts
        self._lengths = lengths
        self._prime = prime
        powers = np.ones(1, np.int64)
        while len(powers) < len(data):
            next_powers = (
                powers[: len(data) - len(powers)]
                * pow(base, len(powers), prime)
                % prime
            )
            powers = np.concatenate([powers, next_powers])
        self._powers = powers
        self._prefixes = np.concatenate([[0], np.cumsum(powers * data % prime)])

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Find the LCP length of each pair by binary search. Hash collisions can cause overestimates."""
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            hash_diff = self._hash(left_starts, candidate, right_starts) - self._hash(
                right_starts, candidate, left_starts
            )
            lcp = np.where(hash_diff % self._prime == 0, candidate, lcp)
        return lcp

    def exact_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        windows = sliding_window_view(self._data, max_lcp.max(initial=0) + 1)
        mismatches = windows[self._starts[left]] != windows[self._starts[right]]
        mismatches[np.arange(len(left)), max_lcp] = True
        return mismatches.argmax(axis=1)

    def precedes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        left_byte = self._byte_after(left, lcp)
        right_byte = self._byte_after(right, lcp)
        return np.where(left_byte == right_byte, left < right, left_byte < right_byte)

    def _hash(
        self, start: np.ndarray, length: np.ndarray, other_start: np.ndarray
    ) -> np.ndarray:
        # Multiply by the power at the other suffix's start to align the exponents of both hashes.
        return (
            (self._prefixes[start + length] - self._prefixes[start])
            % self._prime
            * self._powers[other_start]
        )

    def _byte_after(self, suffix: np.ndarray, length: np.ndarray) -> np.ndarray:
        byte = self._data[self._starts[suffix] + length].astype(np.int16)
        return np.where(length < self._lengths[suffix], byte, -1)


def _mergesort(
    comparator: _SuffixComparator, offset_in_bucket: np.ndarray, bucket_size: np.ndarray
) -> np.ndarray:
    """Run a bottom-up mergesort on all buckets at once.

    For each suffix in a right run, a binary search finds its insertion point in the left run.
    """
    order = np.arange(len(offset_in_bucket))
    width = 1
    while width < bucket_size.max(initial=0):
        right_idx = np.flatnonzero(offset_in_bucket // width % 2)
        high = right_idx - offset_in_bucket[right_idx] % width
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            suffix = order[right_idx[active]]
            pivot = order[middle]
            precedes_pivot = comparator.precedes(
                suffix, pivot, comparator.extension(suffix, pivot)
            )
            high[active[precedes_pivot]] = middle[precedes_pivot]
            low[active[~precedes_pivot]] = middle[~precedes_pivot] + 1
        sort_keys = 2 * np.arange(len(order)) + 2
        sort_keys[right_idx] = 2 * low + 1
        order = order[np.argsort(sort_keys, kind="stable")]
        width *= 2
    return order
