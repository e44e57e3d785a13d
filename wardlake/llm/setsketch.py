"""SetSketch construction and maximum-likelihood Jaccard estimation.

See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). A register holds the
minimum of one exponential variable per element, quantized on a logarithmic scale and clipped to one byte.
The probability that two sets match in a register is roughly their Jaccard similarity or higher.
"""

from __future__ import annotations

import numpy as np

from wardlake.llm.arrays import GOLDEN_GAMMA, mix64

# With these parameters, a one-byte register covers cardinalities from 1 to about a billion.
BASE, RATE, TOP = 1.12, 20.0, 255

_GRID = np.linspace(0, 1, 65)


def registers_of(
    elements: np.ndarray, sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one row of registers per set, given the sets' concatenated 64-bit ``elements``.

    Each element seeds an increasing sequence of exponentially spaced points, each assigned to a random
    register. The sequence stops once it exceeds all minima of its set, so large sets take one step per
    element.
    """
    set_idx = np.repeat(np.arange(len(sizes)), sizes)
    minima = np.full((len(sizes), n_registers), np.inf)
    last_points, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        steps = np.arange(n_drawn, n_drawn + n_drawn // 3 + 1, dtype=np.uint64)
        hash_halves = mix64(elements + GOLDEN_GAMMA * steps[:, None]).view(np.uint32)
        spacings = np.log((hash_halves[:, ::2] + 0.5) / 2**32) / (-RATE * n_registers)
        points = last_points + np.cumsum(spacings, axis=0)
        register_idx = set_idx * n_registers + (
            hash_halves[:, 1::2].astype(np.int64) * n_registers >> 32
        )
        np.minimum.at(minima.ravel(), register_idx.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_idx])
        elements = elements[active]
        set_idx = set_idx[active]
        last_points = points[-1, active]
        n_drawn += len(steps)
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, TOP).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def choose_band_width(similarity: float, n_registers: int, miss_rate: float) -> int:
    """Return the largest LSH band width with a false-negative rate of at most ``miss_rate`` at ``similarity``."""
    for width in range(n_registers, 0, -1):
        if (1 - similarity**width) ** (n_registers // width) <= miss_rate:
            return width
    raise ValueError(
        f"{n_registers} registers are too few for a similarity of {similarity}"
    )


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood Jaccard similarity between one non-empty set and each of the others.

    Also returns the log-likelihood ratio against a similarity of at least ``threshold``. For sets that
    meet the threshold, the ratio exceeds ``x`` with a probability of at most about ``exp(-x)``.
    """
    n_above = np.count_nonzero(registers > other_registers, axis=1, keepdims=True)
    n_below = np.count_nonzero(registers < other_registers, axis=1, keepdims=True)
    relative_size = (size / (size + other_sizes))[:, None]
    max_similarity = (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[
        :, None
    ]
    similarity = np.minimum(np.append(_GRID, threshold), max_similarity)

    p_above = _higher_register_probability(
        relative_size - (1 - relative_size) * similarity
    )
    p_below = _higher_register_probability(
        1 - relative_size - relative_size * similarity
    )
    n_equal = len(registers) - n_above - n_below
    log_likelihood = (
        n_above * np.log(p_above)
        + n_below * np.log(p_below)
        + n_equal * np.log1p(-p_above - p_below)
    )
    estimate = similarity[
        np.arange(len(other_registers)), log_likelihood.argmax(axis=1)
    ]
    return estimate, log_likelihood.max(axis=1) - np.where(
        similarity >= threshold, log_likelihood, -np.inf
    ).max(axis=1)


def _higher_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the higher register, given its exclusive fraction of the union."""
    return np.maximum(
        -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE), 1e-15
    )
