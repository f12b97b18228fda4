"""A fixed-size cache of token ids by word, local to each Python worker."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfmark.llm.arrays import splitmix64_mix

# With 16-bit ids a slot takes 64 bytes, and the table 64 MB.
SLOTS, WORD_WIDTH, IDS_WIDTH = 2**20, 32, 16


def _lists_to_padded_rows(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Convert flattened lists to length-prefixed, zero-padded rows. A list that does not fit gets length ``width``."""
    rows = sliding_window_view(np.pad(values, (1, width)), width)[
        np.cumsum(lengths) - lengths
    ]
    rows *= np.arange(width) <= lengths[:, None]
    rows[:, 0] = np.minimum(lengths, width)
    return rows


def _padded_rows_to_lists(rows: np.ndarray) -> pa.ListArray:
    lengths, values = rows[:, :1], rows[:, 1:]
    offsets = np.pad(np.cumsum(lengths, dtype=np.int32), (1, 0))
    return pa.ListArray.from_arrays(
        offsets, values[np.arange(values.shape[1]) < lengths].astype(np.int32)
    )


class WordCache:
    """Direct-mapped cache: each word hashes to one slot and evicts its previous entry. Lookups compare the full key."""

    def __init__(self, vocabulary_size: int, num_slots: int = SLOTS):
        self._words = np.zeros((num_slots, WORD_WIDTH // 8), np.uint64)
        self._ids = np.zeros(
            (num_slots, IDS_WIDTH), np.min_scalar_type(vocabulary_size)
        )

    def ids(
        self, words: pa.Array, encode: Callable[[bytes], list[int]]
    ) -> pa.ListArray:
        """Return token ids for each word of an unsliced binary array, calling ``encode`` for uncached or oversized words."""
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        lengths = pc.binary_length(words).to_numpy()
        keys = _lists_to_padded_rows(word_bytes, lengths, WORD_WIDTH).view(np.uint64)
        slots = reduce(lambda acc, part: splitmix64_mix(acc + part), keys.T, 0) % len(
            self._words
        )
        # An unused slot has the same key as the empty word, so empty words must always miss.
        is_hit = (self._words[slots] == keys).all(axis=1) & (lengths > 0)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        cached_ids = _padded_rows_to_lists(self._ids[slots[hits]])
        new_ids = pa.array(
            map(encode, words.take(misses).to_numpy(zero_copy_only=False)),
            cached_ids.type,
        )
        rows = _lists_to_padded_rows(
            new_ids.flatten().to_numpy(), new_ids.value_lengths().to_numpy(), IDS_WIDTH
        )
        cacheable = np.flatnonzero(
            (lengths[misses] < WORD_WIDTH) & (rows[:, 0] < IDS_WIDTH)
        )
        write_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        self._words[write_slots], self._ids[write_slots] = (
            keys[misses[cacheable[first_idx]]],
            rows[cacheable[first_idx]],
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate((hits, misses)), kind="stable")
        )
