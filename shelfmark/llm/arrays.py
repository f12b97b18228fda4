"""Small helpers for the NumPy and Arrow code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")


def values(batches: Iterable[pa.Array]) -> Iterator:
    """The values of Arrow arrays, turned into Python objects one at a time rather than a batch at once."""
    return (value.as_py() for batch in batches for value in batch)


def chunk_by_size(
    items: Iterable[Item], limit: int, size: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """The items in lists that end as soon as their sizes reach ``limit``. This bounds a task's memory."""
    portion, filled = [], 0
    for item in items:
        portion.append(item)
        filled += max(size(item), 1)
        if filled >= limit:
            yield portion
            portion, filled = [], 0
    if portion:
        yield portion


def splitmix64_mix(numbers: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers mixed one-to-one by the SplitMix64 finaliser, whose constants these are."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def sliding_window_min(numbers: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive numbers, found by doubling the width covered."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        numbers = np.minimum(numbers[:-step], numbers[step:])
        covered = covered + step
    return numbers


def find_run_bounds(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal numbers starts, and where it ends (exclusive). There is at least one number."""
    edges = np.concatenate(
        ([0], np.flatnonzero(numbers[1:] != numbers[:-1]) + 1, [len(numbers)])
    )
    return edges[:-1], edges[1:]
