"""Arrow batch functions that count set overlap on rare members. A set is identified by ``place``, its rank by size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.operators.gaps import pack_slices, unpack_slices

# Batches are processed in chunks of about this many co-occurrences.
CHUNK_SIZE = 2**17


@dataclass(frozen=True)
class SizeIndex:
    """Maps a set's rank to its size.

    Holds the distinct ``sizes`` in ascending order and the rank at which each ``starts``.
    n rows produce at most ``sqrt(2n)`` distinct sizes.
    """

    sizes: np.ndarray
    starts: np.ndarray

    def at(self, ranks: np.ndarray) -> np.ndarray:
        return self.sizes[np.searchsorted(self.starts, ranks, side="right") - 1]


def _pieces(batch: pa.RecordBatch, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    starts = np.flatnonzero(np.diff(np.cumsum(weights) // CHUNK_SIZE, prepend=-1))
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)


def list_larger_holders(
    batches: Iterator[pa.RecordBatch],
    steps: SizeIndex,
    threshold: Fraction,
    lane_members: int,
) -> Iterator[pa.RecordBatch]:
    """For each set in a sorted posting list (``holders``), pack the ``larger`` sets with which it can reach ``threshold``."""
    for batch in batches:
        for chunk in _pieces(batch, _list_lengths(batch["holders"]) ** 2 // 2):
            ranks = chunk["holders"].flatten().to_numpy()
            sizes = steps.at(ranks)
            size_limits = (
                -(-sizes * threshold.denominator // threshold.numerator)
                if threshold
                else sizes.max()
            )
            member_indices = np.repeat(
                np.arange(len(chunk)), _list_lengths(chunk["holders"])
            )
            offsets = member_indices * (sizes.max() + 1)
            end_indices = np.searchsorted(
                offsets + sizes,
                offsets + np.minimum(size_limits, sizes.max()),
                side="right",
            )
            base_indices = np.flatnonzero(end_indices > np.arange(len(ranks)) + 1)
            salts = chunk["draw"].to_numpy()[member_indices[base_indices]] % -(
                -sizes[base_indices] // lane_members
            )
            packed_candidates = pack_slices(
                ranks, base_indices, end_indices[base_indices]
            )
            yield pa.record_batch(
                {
                    "place": ranks[base_indices],
                    "lane": salts,
                    "larger": packed_candidates,
                }
            )


def count_meetings(
    batches: Iterator[pa.RecordBatch], steps: SizeIndex
) -> Iterator[pa.RecordBatch]:
    """Count overlaps, emitting each row once per ``other_place`` found in ``least`` or more of its ``larger`` lists."""
    for batch in batches:
        parent_indices = np.repeat(
            np.arange(len(batch)), _list_lengths(batch["larger"])
        )
        bytes_per_row = np.bincount(
            parent_indices,
            pc.binary_length(batch["larger"].flatten()).to_numpy(),
            len(batch),
        )
        for chunk in _pieces(batch, bytes_per_row):
            row_indices = np.repeat(
                np.arange(len(chunk)), _list_lengths(chunk["larger"])
            )
            other_ranks, counts = unpack_slices(
                chunk["larger"].flatten(), chunk["place"].to_numpy()[row_indices]
            )
            stride = other_ranks.max() + 1
            pair_keys, overlaps = np.unique(
                np.repeat(row_indices * stride, counts) + other_ranks,
                return_counts=True,
            )
            row_indices = pair_keys // stride
            has_min_overlap = overlaps >= chunk["least"].to_numpy()[row_indices]
            matches = chunk.drop_columns(["least", "larger"]).take(
                row_indices[has_min_overlap]
            )
            matches = matches.append_column(
                "other_place", pa.array(pair_keys[has_min_overlap] % stride)
            )
            matches = matches.append_column(
                "other_size", pa.array(steps.at(matches["other_place"].to_numpy()))
            )
            yield matches.append_column(
                "shared_rare", pa.array(overlaps[has_min_overlap])
            )
