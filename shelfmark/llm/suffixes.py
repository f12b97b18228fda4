"""Sparse suffix arrays over bounded-size blocks: the task-local part of substring deduplication.

A *window* is a substring of the minimum duplicate length. Each window selects one position (its minimizer) based
only on its content, so identical windows select the same position. Only suffixes at minimizer positions are
sorted, about one in 70, without missing any duplicates. A suffix's *context* is the text of the windows that
selected it: ``right`` starts at the suffix, and ``left`` holds the preceding bytes in reverse order.

In a periodic region, such as a long line of dashes, the same context repeats every few bytes. Only the first and
last occurrences are sorted. They match each other, and ``periodic_across`` detects the region between them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from shelfmark.llm.arrays import find_run_bounds, sliding_window_min

WINDOWS_PER_STEP = 2**16

# Minimizers are selected by a multiplicative hash of this many bytes. The multiplier is 2**64 over the golden ratio.
_HASHED_BYTES = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_HALF = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class WindowSpec:
    """Windows of ``length`` bytes. Each contains at least the first ``head`` bytes of its minimizer suffix."""

    length: int

    def __post_init__(self):
        if not _HASHED_BYTES <= self.length < 2**16:
            raise ValueError(
                f"A passage must be from {_HASHED_BYTES} to {2**16 - 1} bytes long."
            )

    @property
    def head(self) -> int:
        return max(_HASHED_BYTES, min(32, self.length // 2))

    @property
    def choices(self) -> int:
        """The number of candidate minimizer positions in a window."""
        return self.length - self.head + 1

    def elected(self, text: bytes) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """Yield the heads and positions of minimizer suffixes. Each position packs the offset and context lengths."""
        for start in range(0, len(text) - self.length + 1, WINDOWS_PER_STEP):
            count = (
                min(WINDOWS_PER_STEP, len(text) - self.length + 1 - start)
                + self.choices
                - 1
            )
            words = np.ndarray((count,), "<u8", text, offset=start, strides=(1,))
            hash_keys = (words * _MULTIPLIER) & ~_LOW_HALF | np.arange(
                count, dtype=np.uint64
            )
            minimizers = sliding_window_min(hash_keys, self.choices)
            run_starts, run_ends = find_run_bounds(minimizers)
            offsets = (minimizers[run_starts] & _LOW_HALF).astype(np.int64)
            positions = (
                (start + offsets) << 32
                | (offsets - run_starts) << 16
                | (run_ends - 1 + self.length - offsets)
            )
            positions = self._without_echoes(
                text, positions, minimizers[run_starts] & ~_LOW_HALF
            )
            yield [
                text[offset : offset + self.head]
                for offset in (positions >> 32).tolist()
            ], positions

    def _without_echoes(
        self, text: bytes, positions: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Keep only the first and last position in each run of identical contexts."""
        if not (hashes[2:] == hashes[:-2]).any():
            return positions
        run_starts, run_ends = find_run_bounds(
            hashes | positions.view(np.uint64) & _LOW_HALF
        )
        keep_mask = np.ones(len(positions), bool)
        is_long_run = run_ends - run_starts > 2
        for first, last in zip(
            run_starts[is_long_run].tolist(), (run_ends[is_long_run] - 1).tolist()
        ):
            offset, left, right = self.context(text, int(positions[first]))
            second_offset, last_offset = (positions[[first + 1, last]] >> 32).tolist()
            if _has_period(
                text[offset - len(left) : last_offset + len(right)],
                second_offset - offset,
            ):
                keep_mask[first + 1 : last] = False
        return positions[keep_mask]

    def periodic_across(self, text: bytes, start: int, end: int) -> bool:
        """Check whether the text has a short period from the window before ``start`` through the one after ``end``.

        If so, every byte between the two offsets is in a window that repeats one period later.
        """
        window_start = start - self.length
        period = (
            text.find(text[window_start:start], window_start + 1, start + self.length)
            - window_start
        )
        return period > 0 and _has_period(
            text[window_start : end + self.length], period
        )

    @staticmethod
    def context(text: bytes, position: int) -> tuple[int, bytes, bytes]:
        """Return the offset and the ``left`` and ``right`` context of the suffix at a packed position."""
        offset = position >> 32
        left_len = position >> 16 & 0xFFFF
        right_len = position & 0xFFFF
        return (
            offset,
            text[offset - left_len : offset][::-1],
            text[offset : offset + right_len],
        )

    def repeated(
        self, lefts: Sequence[bytes], rights: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how many bytes left and right of each suffix's start are in a window shared with another suffix.

        Two windows that start ``left_len`` bytes before their suffixes are equal if and only if they share an LCP
        interval in both the suffix array at depth ``length - left_len`` and the backward array at depth ``left_len``.
        """
        forward = _SortedStrings(rights, self.length)
        backward = _SortedStrings(lefts, self.choices)
        before = np.zeros(len(rights), np.int64)
        after = np.zeros(len(rights), np.int64)
        for left_len in range(self.choices):
            right_len = self.length - left_len
            rows = np.flatnonzero(
                (backward.lengths >= left_len) & (forward.lengths >= right_len)
            )
            interval_keys = forward.intervals(right_len, rows) * len(
                rights
            ) + backward.intervals(left_len, rows)
            order = np.argsort(interval_keys, kind="stable")
            ties = np.flatnonzero(np.diff(interval_keys[order]) == 0)
            matched_rows = rows[order[np.concatenate((ties, ties + 1))]]
            before[matched_rows], after[matched_rows] = left_len, np.maximum(
                after[matched_rows], right_len
            )
        return before, after


def _has_period(segment: bytes, period: int) -> bool:
    return segment.startswith(memoryview(segment)[period:])


def _to_byte_matrix(strings: Sequence[bytes] | np.ndarray, width: int) -> np.ndarray:
    """Convert strings to a zero-padded byte matrix with one row per string."""
    return np.asarray(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    return np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), mismatches.shape[1]
    )


class _SortedStrings:
    """Sort ranks and longest common prefix (LCP) array for a sequence of strings."""

    def __init__(self, strings: Sequence[bytes], width: int):
        padded = np.array(strings, f"S{width}")
        order = np.argsort(padded, kind="stable")
        matrix = _to_byte_matrix(padded[order], width)
        self.lengths = np.fromiter(map(len, strings), np.int32, len(strings))
        self._rank = np.argsort(order)
        self._shared = np.concatenate(
            ([width], _common_prefix_lengths(matrix[1:], matrix[:-1]))
        ).astype(np.int32)

    def intervals(self, depth: int, rows: np.ndarray) -> np.ndarray:
        """Return LCP interval ids. Strings of at least ``depth`` bytes share an id when those leading bytes match."""
        return np.cumsum(self._shared < depth)[self._rank[rows]]


def boundary_lcp_bounds(strings: Sequence[bytes], width: int) -> np.ndarray:
    """For a contiguous block of sorted strings, return an upper bound on each one's LCP with any string outside it."""
    matrix = _to_byte_matrix(strings, width)
    boundary_lcp = np.maximum(
        _common_prefix_lengths(matrix, matrix[0]),
        _common_prefix_lengths(matrix, matrix[-1]),
    )
    return np.minimum(
        boundary_lcp, np.fromiter(map(len, strings), np.int64, len(strings))
    )
