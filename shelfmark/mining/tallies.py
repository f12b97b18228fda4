"""The two community detection steps that scan every edge: community assignment and merge target selection.

Both count edges by a pair of ids and keep the top-scoring pairs for the first id. Ids are partitioned into blocks,
and a task shuffles one compressed columnar payload to each block instead of one row per edge.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, pmod, sequence, when

# A task sends, and a block receives, about this many edges at a time.
EDGES_PER_BLOCK = 2**21

# Ids are first taken modulo a prime, so that evenly spaced ones do not fall into the same block.
_PRIME = 1_000_003
_PAYLOAD_SCHEMA = "block long, parcel binary"
_TALLY_SCHEMA = "member long, links long, surplus double, tied array<long>, communities array<long>, counts array<long>"

Columns = dict[str, np.ndarray]


def _take(columns: Columns, rows: np.ndarray) -> Columns:
    return {name: values[rows] for name, values in columns.items()}


def _concatenate(*parts: Columns) -> Columns:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _group_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def _serialize_blocks(columns: Columns, by: np.ndarray, blocks: int) -> pa.RecordBatch:
    block_ids = (by % _PRIME % blocks).astype(np.min_scalar_type(blocks))
    order = np.argsort(block_ids, kind="stable")
    batch = pa.record_batch(_take(columns, order))
    block_ids = block_ids[order]
    payloads = []
    starts = _group_starts(block_ids)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for start, length in zip(starts, np.diff(starts, append=len(batch)), strict=True):
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), batch.schema, options=options
        ) as writer:
            writer.write(batch.slice(start, length))
        payloads.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {
            "block": block_ids[starts].astype(np.int64),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_blocks(payloads: pa.Table) -> Columns:
    table = pa.concat_tables(
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for payload in payloads["parcel"]
    )
    return {name: table[name].to_numpy() for name in table.column_names}


def _explode_batches(
    batches: Iterator[pa.RecordBatch], *list_cols: str
) -> Iterator[Columns]:
    """Explode the equal-length ``list_cols`` into one row per element, yielding chunks sorted by ``community``."""

    def flatten(buffered: list[pa.RecordBatch]) -> Columns:
        rows = pa.concat_batches(buffered).sort_by("community")
        lengths = rows[list_cols[0]].value_lengths().to_numpy()
        return {
            name: (
                rows[name].flatten().to_numpy()
                if name in list_cols
                else np.repeat(rows[name].to_numpy(), lengths)
            )
            for name in rows.column_names
        }

    buffered, edge_count = [], 0
    for batch in batches:
        buffered.append(batch)
        if (
            edge_count := edge_count + len(batch[list_cols[0]].flatten())
        ) >= EDGES_PER_BLOCK:
            yield flatten(buffered)
            buffered, edge_count = [], 0
    if edge_count:
        yield flatten(buffered)


def _sum_by_pair(
    columns: Columns, first_key: str, second_key: str, *sum_cols: str
) -> Columns:
    """Group by the two keys and sum ``sum_cols``. Output rows with the same ``first_key`` are contiguous."""
    pair_codes = (
        pd.factorize(columns[first_key])[0] * len(columns[first_key])
        + pd.factorize(columns[second_key])[0]
    )
    order = np.argsort(pair_codes)
    starts = _group_starts(pair_codes[order])
    return _take(columns, order[starts]) | {
        name: np.add.reduceat(columns[name][order], starts) for name in sum_cols
    }


def _is_group_max(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return scores == np.repeat(
        np.maximum.reduceat(scores, starts), np.diff(starts, append=len(scores))
    )


def tally_communities(
    candidates: DataFrame, hubs: Mapping[int, int], blocks: int
) -> DataFrame:
    """Return each ``member``'s edge ``counts`` to ``communities``, and those ``tied`` for the largest ``surplus``.

    Surplus is the actual minus the expected edge count. Each candidate row has a ``community``, its ``share``
    of all edges, and a list of ``members`` in which each element represents one edge to that community.
    ``hubs`` holds the degrees of the members that would overload a block. They get one row from each of several blocks.
    """
    hub_degrees = pd.Series(dict(hubs), dtype=np.int64)

    def partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in _explode_batches(batches, "members"):
            edges["count"], is_hub = np.ones(len(edges["members"]), np.int32), np.isin(
                edges["members"], list(hubs)
            )
            other_edges = _take(edges, ~is_hub)
            hub_edges = _sum_by_pair(
                _take(edges, is_hub), "members", "community", "count"
            )
            yield _serialize_blocks(
                _concatenate(other_edges, hub_edges),
                np.append(other_edges["members"], hub_edges["community"]),
                blocks,
            )

    def select_best_communities(payloads: pa.Table) -> pa.Table:
        tallies = _sum_by_pair(
            _deserialize_blocks(payloads), "members", "community", "count"
        )
        starts = _group_starts(tallies["members"])
        members = tallies["members"][starts]
        offsets = np.append(starts, len(tallies["members"]))
        degrees = np.maximum(
            np.add.reduceat(tallies["count"], starts),
            hub_degrees.reindex(members, fill_value=0).values,
        )
        surplus = (
            tallies["count"] - np.repeat(degrees, np.diff(offsets)) * tallies["share"]
        )
        best_indices = np.flatnonzero(_is_group_max(surplus, starts))
        tied = pa.ListArray.from_arrays(
            np.searchsorted(best_indices, offsets), tallies["community"][best_indices]
        )
        list_arrays = (
            pa.ListArray.from_arrays(offsets, tallies[name])
            for name in ("community", "count")
        )
        names = [column.split()[0] for column in _TALLY_SCHEMA.split(", ")]
        return pa.table(
            [
                members,
                degrees,
                np.maximum.reduceat(surplus, starts),
                tied,
                *list_arrays,
            ],
            names,
        )

    payloads = candidates.select("community", "share", "members").mapInArrow(
        partition_edges, _PAYLOAD_SCHEMA
    )
    return payloads.groupBy("block").applyInArrow(
        select_best_communities, _TALLY_SCHEMA
    )


def find_best_merges(
    tallies: DataFrame,
    weights: DataFrame,
    large: Sequence[int],
    total: int,
    blocks: int,
) -> DataFrame:
    """Return, for each ``community``, every merge ``target`` tied for the largest positive modularity ``gain``.

    ``tallies`` has each book's ``community`` and its edge ``counts`` to the readers' ``communities``. Each pair is
    shuffled to the block of each endpoint in turn to look up its ``weights``. The weights of ``large`` communities
    are replicated to every block, and each block returns its local best targets for them.
    """
    large = np.array(large, np.int64)

    def partition_pairs(pairs: Columns, key: str, fallback_key: str) -> pa.RecordBatch:
        return _serialize_blocks(
            pairs,
            np.where(np.isin(pairs[key], large), pairs[fallback_key], pairs[key]),
            blocks,
        )

    def lookup_weights(
        communities: np.ndarray, block_weights: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = pd.Index(block_weights["community"].to_numpy()).get_indexer(
            communities
        )
        return (
            block_weights["books"].to_numpy()[indices],
            block_weights["readers"].to_numpy()[indices],
        )

    def emit_community_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in _explode_batches(batches, "communities", "counts"):
            pair_counts = _sum_by_pair(edges, "community", "communities", "counts")
            pair_counts = _take(
                pair_counts, pair_counts["community"] != pair_counts["communities"]
            )
            book_community = pair_counts["community"]
            reader_community = pair_counts["communities"]
            count = pair_counts["counts"]
            outgoing = {
                "community": book_community,
                "target": reader_community,
                "lent": count,
                "borrowed": 0 * count,
            }
            incoming = {
                "community": reader_community,
                "target": book_community,
                "lent": 0 * count,
                "borrowed": count,
            }
            yield partition_pairs(
                _concatenate(outgoing, incoming), "target", "community"
            )

    def add_target_weights(payloads: pa.Table, block_weights: pa.Table) -> pa.Table:
        if not len(payloads):
            return pa.table(
                {"block": pa.array([], pa.int64()), "parcel": pa.array([], pa.binary())}
            )
        pairs = _sum_by_pair(
            _deserialize_blocks(payloads), "target", "community", "lent", "borrowed"
        )
        pairs["its_books"], pairs["its_readers"] = lookup_weights(
            pairs["target"], block_weights
        )
        pairs["flow"] = pairs.pop("lent") / total + pairs.pop("borrowed") / total
        return pa.table(partition_pairs(pairs, "community", "target"))

    def select_best_targets(payloads: pa.Table, block_weights: pa.Table) -> pa.Table:
        if not len(payloads):
            return pa.schema(
                {"community": pa.int64(), "target": pa.int64(), "gain": pa.float64()}
            ).empty_table()
        pairs = _deserialize_blocks(payloads)
        book_share, reader_share = lookup_weights(pairs["community"], block_weights)
        gain = pairs.pop("flow") - (
            reader_share * pairs.pop("its_books")
            + book_share * pairs.pop("its_readers")
        )
        pairs = _take(pairs | {"gain": gain}, np.argsort(pairs["community"]))
        return pa.table(
            _take(
                pairs,
                _is_group_max(pairs["gain"], _group_starts(pairs["community"]))
                & (pairs["gain"] > 0),
            )
        )

    def cogroup_with_weights(payloads: DataFrame):
        assigned_block = array(pmod(pmod("community", lit(_PRIME)), lit(blocks)))
        replica_blocks = when(
            col("community").isin(large.tolist()), sequence(lit(0), lit(blocks - 1))
        )
        block_weights = weights.withColumn(
            "its_block", explode(replica_blocks.otherwise(assigned_block))
        )
        return payloads.groupBy("block").cogroup(block_weights.groupBy("its_block"))

    payloads = tallies.select("community", "communities", "counts").mapInArrow(
        emit_community_pairs, _PAYLOAD_SCHEMA
    )
    payloads = cogroup_with_weights(payloads).applyInArrow(
        add_target_weights, _PAYLOAD_SCHEMA
    )
    return cogroup_with_weights(payloads).applyInArrow(
        select_best_targets, "community long, target long, gain double"
    )
