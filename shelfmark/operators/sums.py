"""Sum aggregation for high-cardinality integer keys, where map-side aggregation still leaves many partial sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from shelfmark.operators.gaps import pack_slices, unpack_slices

# Each task aggregates CHUNK_ROWS rows at a time and flushes its partial sums once they reach HELD_KEYS keys.
CHUNK_ROWS, HELD_KEYS = 2**20, 2**22

# Runs of 2**RUN_BITS consecutive keys hash to the same block, which keeps the deltas between keys small.
RUN_BITS = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

KeyedSums = tuple[np.ndarray, np.ndarray]


def _merge_partial_sums(parts: list[KeyedSums]) -> KeyedSums:
    keys, amounts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[group_starts], np.add.reduceat(amounts[order], group_starts)


def _pack_by_block(
    keys: np.ndarray, amounts: np.ndarray, blocks: int
) -> pa.RecordBatch:
    block_ids = (
        ((keys >> RUN_BITS).view(np.uint64) * _HASH_MULTIPLIER >> 32) % blocks
    ).astype(np.min_scalar_type(blocks))
    order = np.argsort(block_ids, kind="stable")
    keys = keys[order]
    block_ids = block_ids[order].astype(np.int64)
    offsets = np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
    starts = offsets[:-1]
    amounts = pa.ListArray.from_arrays(offsets, amounts[order])
    packed_keys = pack_slices(keys, starts, offsets[1:])
    return pa.record_batch(
        {
            "block": block_ids[starts],
            "head": keys[starts],
            "later": packed_keys,
            "amounts": amounts,
        }
    )


def sum_by_key(df: DataFrame, key: str, value_col: str, blocks: int) -> DataFrame:
    """Sum ``value_col`` by ``key``, skipping rows where either is null. Keys are hash-partitioned into ``blocks``.

    Each task emits one row per block with delta-encoded keys, which roughly halves the size of a partial sum.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts, buffered_rows = [], 0
        for batch in filter(len, batches):
            parts.append((batch[key].to_numpy(), batch[value_col].to_numpy()))
            if (buffered_rows := buffered_rows + len(batch)) >= CHUNK_ROWS:
                parts = [_merge_partial_sums(parts)]
                buffered_rows = 0
                if len(parts[0][0]) >= HELD_KEYS:
                    yield _pack_by_block(*parts.pop(), blocks)
        if parts:
            yield _pack_by_block(*_merge_partial_sums(parts), blocks)

    def compute_final_sums(block: pa.Table) -> pa.Table:
        first_keys = block["head"].to_numpy()
        remaining_keys, counts = unpack_slices(
            block["later"].combine_chunks(), first_keys
        )
        keys = np.insert(remaining_keys, np.cumsum(counts) - counts, first_keys)
        return pa.table(
            list(
                _merge_partial_sums(
                    [(keys, block["amounts"].combine_chunks().flatten().to_numpy())]
                )
            ),
            [key, value_col],
        )

    return (
        df.select(col(key).cast("long"), col(value_col).cast("double"))
        .where(isnotnull(key) & isnotnull(value_col))
        .mapInArrow(
            compute_partial_sums,
            "block long, head long, later binary, amounts array<double>",
        )
        .groupBy("block")
        .applyInArrow(compute_final_sums, f"{key} long, {value_col} double")
    )
