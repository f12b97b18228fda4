"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each set element samples an exponential value for every register, and each register stores the minimum,
quantized to a 16-bit logarithmic scale. The sketch of a union is the element-wise maximum of the sketches, and
the probability that two sketches match in a register approximates the Jaccard similarity of their sets.
"""

from __future__ import annotations

import math

import numpy as np

from shelfmark.llm.arrays import splitmix64_mix

REGISTERS, REGISTER_TYPE = 192, np.dtype("<u2")

# The paper's parameters for 16-bit registers: the logarithm base and the rate of the exponential distribution.
BASE, RATE = 1.001, 20.0

_POINTS_PER_STEP = 1024
_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)


def compute_sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the registers for a set of unsigned 64-bit hashes. An empty set gives all zeros.

    Each element generates values in ascending order with exponential spacings, each assigned to a random register.
    It stops at the first value too large to lower any minimum, which in a large set is nearly always its first.
    """
    minima = np.full(REGISTERS, np.inf)
    last_points = np.zeros(len(hashes))
    num_drawn = 0
    while len(hashes):
        batch_size = -(-_POINTS_PER_STEP // max(len(hashes), 4))
        bits = splitmix64_mix(
            np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
            * _STREAM_STEP
            + hashes
        )
        spacings = np.log(
            ((bits >> np.uint64(24)).astype(np.int64) + 0.5) / 2**40
        ) / -(RATE * REGISTERS)
        spacings[0] += last_points
        points = np.cumsum(spacings, axis=0)
        register_ids = (bits & np.uint64(2**24 - 1)).astype(np.int64) * REGISTERS >> 24
        np.minimum.at(minima, register_ids.ravel(), points.ravel())
        is_active = points[-1] < minima.max()
        hashes = hashes[is_active]
        last_points = points[-1, is_active]
        num_drawn = num_drawn + batch_size
    levels = np.floor(1 - np.log(minima) / math.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(some, others)


def registers_per_band(threshold: float, false_negative_rate: float) -> int:
    """Return the largest LSH band width that misses pairs at the threshold with at most ``false_negative_rate``."""
    widths = range(1, REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (REGISTERS // width) <= false_negative_rate
        ),
        default=1,
    )


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of sketches, given their set cardinalities.

    Each argument has one row per pair. The likelihood depends on the number of registers in which the first sketch
    is greater than, less than and equal to the second.
    """

    def __init__(
        self,
        some: np.ndarray,
        others: np.ndarray,
        sizes: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._larger = (some > others).sum(axis=1)
        self._smaller = (some < others).sum(axis=1)
        self._share = sizes / (sizes + other_sizes)
        self.highest_possible = np.minimum(sizes, other_sizes) / np.maximum(
            sizes, other_sizes
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_greater(share: np.ndarray, other_share: np.ndarray) -> np.ndarray:
            return -np.log1p(
                -(share - other_share * similarity) * (BASE - 1) / BASE
            ) / math.log(BASE)

        p_larger = prob_greater(self._share, 1 - self._share)
        p_smaller = prob_greater(1 - self._share, self._share)
        counts = self._larger, self._smaller, REGISTERS - self._larger - self._smaller
        probs = p_larger, p_smaller, 1 - p_larger - p_smaller
        return sum(
            count * np.log(np.maximum(prob, 1e-300))
            for count, prob in zip(counts, probs)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, using ternary search since the log-likelihood is concave."""
        low = np.zeros_like(self._share)
        high = self.highest_possible
        for _ in range(24):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            is_increasing = self.log_likelihood(left) < self.log_likelihood(right)
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        return (low + high) / 2

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return False where set sizes or a likelihood-ratio test at ``false_negative_rate`` rule out the threshold."""
        estimate = self.estimate()
        log_likelihood_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            threshold
        )
        is_plausible = (estimate >= threshold) | (
            log_likelihood_ratio <= -math.log(false_negative_rate)
        )
        return is_plausible & (self.highest_possible >= threshold)
