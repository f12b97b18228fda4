"""Exact substring deduplication using a logarithmic number of sparse suffix arrays.

1. Build a suffix array for each batch of documents, sorted by a fixed-length prefix of each suffix (its *head*).
   Merge-join it against every index level, then add it as a new level. Levels of similar size are compacted,
   so n batches produce O(log n) levels and each suffix is rewritten O(log n) times.
2. Sort the suffixes with matching heads to full depth and scan them in blocks for duplicate windows.
   Only these candidates carry their text, so the cost of this step scales with the amount of duplication.

Matching compares bytes, never hashes. A passage found in a third of all documents takes one row per level and
is spread across range partitions in step 2. See ``suffixes.py`` for why a sparse array misses no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    isnotnull,
    isnull,
    sort_array,
    struct,
    substring,
)

from shelfmark.llm.arrays import chunk_by_size, values
from shelfmark.llm.documents import (
    KEY_TYPE,
    join_doc_results,
    distinct_documents,
    document_key,
    temp_column_name,
    text_bytes,
    with_udf_fields,
)
from shelfmark.llm.runs import BATCHES, SortedRun, split_into_batches
from shelfmark.llm.suffixes import WindowSpec, boundary_lcp_bounds
from shelfmark.operators.frames import materialize, settled, union_by_name
from shelfmark.operators.joins import lookup_join
from shelfmark.sources.store import Store

MIN_BYTES = 200
BLOCK_ROWS, PORTION_BYTES = 2**14, 2**22

# Two levels are compacted unless the older one is more than this many times the size of the newer one.
LEVEL_RATIO = 1.5

# Windows that may have duplicates outside their block: (left, right) -> (row, delta from the row's offset).
UnresolvedWindows = dict[tuple[bytes, bytes], tuple[int, int]]


def select_minimizer_suffixes(docs: DataFrame, windows: WindowSpec) -> DataFrame:
    """Return the ``head`` and ``site`` (``doc`` and packed position ``place``) of each minimizer suffix."""

    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = enumerate(values([batch["text"]]))
            minimizers = (
                (row, heads, positions)
                for row, text in texts
                for heads, positions in windows.elected(text)
            )
            for chunk in chunk_by_size(
                minimizers, BLOCK_ROWS, lambda entry: len(entry[1])
            ):
                rows, heads, positions = zip(*chunk)
                yield pa.record_batch(
                    {
                        "head": pa.array(
                            [head for row_heads in heads for head in row_heads],
                            pa.binary(),
                        ),
                        "doc": batch["doc"].take(
                            np.repeat(rows, list(map(len, positions)))
                        ),
                        "place": np.concatenate(positions),
                    }
                )

    texts = docs.select(document_key(), text_bytes().alias("text"))
    suffixes = texts.mapInArrow(
        extract_minimizers, f"head binary, doc {KEY_TYPE}, place long"
    )
    return suffixes.select("head", struct("doc", "place").alias("site"))


@settled
def _find_suffix_matches(
    suffixes: DataFrame, array: SortedRun, levels: Sequence[SortedRun]
) -> DataFrame:
    level_matches = (
        level.rows.join(array.rows, "head", "left_semi") for level in levels
    )
    shared_heads = materialize(
        union_by_name([array.rows.where("tied"), *level_matches]).select("head", "site")
    )
    batch_matches = lookup_join(
        suffixes, shared_heads.select("head"), "head", "left_semi", spread_by="site"
    )
    return union_by_name([shared_heads, batch_matches]).select("site.*")


class SuffixIndex:
    """Suffix arrays of all indexed batches, largest first. Adding a batch shuffles only that batch.

    Suffixes with matching heads are reported on insertion, so each level stores only one suffix per head.
    """

    def __init__(self):
        self.levels: list[SortedRun] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index the output of ``select_minimizer_suffixes`` for new documents.

        Returns the ``doc`` and ``place`` of each new suffix that shares its head with any other suffix, and of
        the previously indexed suffixes it matches. The result may contain duplicates.
        """
        self.merge_equal_levels()
        first, last = F.min("site"), F.max("site")
        array = SortedRun(
            suffixes.groupBy("head").agg(
                first.alias("site"), (first != last).alias("tied")
            ),
            "head",
        )
        matches = _find_suffix_matches(suffixes, array, self.levels)
        self.levels.append(array)
        return matches

    def merge_equal_levels(self) -> None:
        while (
            len(self.levels) > 1
            and self.levels[-2].size <= LEVEL_RATIO * self.levels[-1].size
        ):
            older, newer = self.levels[-2:]
            joined = older.rows.join(
                newer.rows.select("head", col("site").alias("newer")), "head", "full"
            )
            self.levels[-2:] = [
                SortedRun(
                    joined.select("head", coalesce("site", "newer").alias("site")),
                    "head",
                )
            ]
            older.discard()
            newer.discard()

    def save(self, store: Store) -> None:
        """Save the index to a store so that a later session can add more batches."""
        with store.transaction() as tx:
            tx.replace(
                "suffixes",
                union_by_name(
                    level.rows.select("head", "site") for level in self.levels
                ),
            )

    @classmethod
    def load(cls, store: Store) -> SuffixIndex:
        """Load a saved index from the store and compact it into a single level."""
        index = cls()
        index.levels.append(
            SortedRun(
                store.read("suffixes").groupBy("head").agg(F.min("site").alias("site")),
                "head",
            )
        )
        return index


@settled
def _find_match_positions(
    docs: DataFrame, windows: WindowSpec, batches: int
) -> DataFrame:
    index = SuffixIndex()
    suffixes = materialize(select_minimizer_suffixes(docs, windows))
    matches = [
        index.add(batch) for batch in split_into_batches(suffixes, batches, "site.doc")
    ]
    return (
        union_by_name(matches)
        .groupBy("doc")
        .agg(sort_array(collect_set("place")).alias("places"))
    )


def _extract_contexts(texts: DataFrame, windows: WindowSpec) -> DataFrame:
    """Return the ``offset`` and the ``left`` and ``right`` context of each position in a text's ``places``."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = enumerate(zip(values([batch["text"]]), values([batch["places"]])))
            contexts = (
                (row, *windows.context(text, pos))
                for row, (text, positions) in docs
                for pos in positions
            )
            for chunk in chunk_by_size(contexts, BLOCK_ROWS, lambda _: 1):
                rows, offsets, lefts, rights = map(pa.array, zip(*chunk))
                yield pa.record_batch(
                    [batch["doc"].take(rows), offsets, lefts, rights], column_names
                )

    column_names = ["doc", "offset", "left", "right"]
    return texts.mapInArrow(
        extract_batches, f"doc {KEY_TYPE}, offset long, left binary, right binary"
    )


def _find_unresolved_right(
    windows: WindowSpec, lefts: list[bytes], rights: list[bytes]
) -> UnresolvedWindows:
    """Find windows that may recur in another block: in suffix order, their right part must match a boundary row."""
    lcp_bounds = enumerate(boundary_lcp_bounds(rights, windows.length).tolist())
    return {
        (lefts[row], rights[row][:max_lcp]): (row, 0)
        for row, max_lcp in lcp_bounds
        if len(lefts[row]) + max_lcp >= windows.length
    }


def _find_unresolved_left(
    windows: WindowSpec, lefts: list[bytes], rights: list[bytes]
) -> UnresolvedWindows:
    """Find windows still unresolved in (head, left) order. Few distinct ones remain, so return their full bytes."""
    keys = [right[: windows.head] + left for left, right in zip(lefts, rights)]
    lcp_bounds = enumerate(
        (boundary_lcp_bounds(keys, windows.length) - windows.head).tolist()
    )
    contexts = {
        (lefts[row][:max_lcp], rights[row]): row
        for row, max_lcp in lcp_bounds
        if max_lcp >= 0
    }
    return {
        (b"", left[:left_len][::-1] + right[: windows.length - left_len]): (
            row,
            -left_len,
        )
        for (left, right), row in contexts.items()
        for left_len in range(windows.length - len(right), len(left) + 1)
    }


def _scan(
    contexts: DataFrame,
    windows: WindowSpec,
    sort_keys: Sequence[Column | str],
    find_unresolved: Callable[..., UnresolvedWindows],
) -> tuple[DataFrame, DataFrame]:
    """Sort the contexts and compare them within each block.

    Returns the repeated spans, and one representative per block of each context that may occur in an adjacent block.
    """

    def scan_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        docs = block["doc"]
        offsets = block["offset"].to_numpy()
        lefts = block["left"].to_pylist()
        rights = block["right"].to_pylist()
        before, after = windows.repeated(lefts, rights)
        rows = np.flatnonzero(after)
        starts = (offsets - before)[rows]
        ends = (offsets + after)[rows]
        null_texts = pa.nulls(len(rows), pa.binary())
        yield pa.record_batch(
            [docs.take(rows), starts, ends, null_texts, null_texts], column_names
        )
        if unresolved := find_unresolved(windows, lefts, rights):
            rows, deltas = map(np.array, zip(*unresolved.values()))
            texts = (pa.array(side, pa.binary()) for side in zip(*unresolved))
            null_ends = pa.nulls(len(rows), pa.int64())
            yield pa.record_batch(
                [docs.take(rows), offsets[rows] + deltas, null_ends, *texts],
                column_names,
            )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                yield from scan_block(batch.slice(start, BLOCK_ROWS))

    column_names = ["doc", "offset", "end", "left", "right"]
    sorted_df = contexts.repartitionByRange(
        *sort_keys, "doc", "offset"
    ).sortWithinPartitions(*sort_keys)
    result = materialize(
        sorted_df.mapInArrow(
            scan_partition,
            f"doc {KEY_TYPE}, offset long, end long, left binary, right binary",
        )
    )
    return result.where(isnotnull("end")).select("doc", "offset", "end"), result.where(
        isnull("end")
    ).drop("end")


@settled
def _find_repeated_spans(
    docs: DataFrame, windows: WindowSpec, batches: int
) -> DataFrame:
    """Return the ``spans`` of repeated windows for each ``doc`` that has any. Spans may overlap."""
    texts = materialize(
        distinct_documents(docs).join(
            _find_match_positions(docs, windows, batches), "doc"
        )
    )
    forward, unresolved = _scan(
        _extract_contexts(texts, windows), windows, ["right"], _find_unresolved_right
    )
    head = substring("right", 1, windows.head)
    backward, full_windows = _scan(
        unresolved, windows, [head, "left"], _find_unresolved_left
    )
    cross_block = (
        full_windows.withColumn("blocks", count("*").over(Window.partitionBy("right")))
        .where(col("blocks") > 1)
        .select("doc", "offset", (col("offset") + windows.length).alias("end"))
    )
    spans = flatten(sort_array(collect_list(F.array("offset", "end"))))
    return (
        union_by_name([forward, backward, cross_block])
        .groupBy("doc")
        .agg(spans.alias("spans"))
    )


def _remove_spans(
    text: bytes, bounds: Iterable[int] | None, windows: WindowSpec
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge sorted spans, including periodic regions between them, and return the runs and the remaining bytes.

    ``bounds`` is a flat sequence of alternating start and end offsets.
    """
    runs: list[tuple[int, int]] = []
    bounds = iter(bounds or ())
    for start, end in zip(bounds, bounds):
        if runs and (
            start <= runs[-1][1] or windows.periodic_across(text, runs[-1][1], start)
        ):
            runs[-1] = runs[-1][0], max(runs[-1][1], end)
        else:
            runs.append((start, end))
    offsets = [0, *(offset for run in runs for offset in run), len(text)]
    return runs, b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, batches: int = BATCHES
) -> DataFrame:
    """Add ``removed``, the maximal runs (``start``, ``end``) of repeated UTF-8 bytes, and ``kept_bytes``, the rest.

    A byte is repeated if it is part of a substring of length ``min_bytes`` that also starts at another position,
    in the same or another document, overlapping or not. All occurrences are removed, so no tie-breaking is needed.
    A span boundary may split a character, so the remainder is returned as bytes. The result does not depend on
    ``batches``; using more batches makes each shuffle smaller.

    Nothing is removed from null, empty or short texts. Long texts are processed without truncation. Duplicate rows
    count as one document, are not matched against each other, and get the same result.
    """

    @arrow_udf("removed array<struct<start:bigint,end:bigint>>, kept_bytes binary")
    def remove_spans_udf(
        columns: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        result_type = pa.struct(
            [("removed", pa.list_(span_type)), ("kept_bytes", pa.binary())]
        )
        pairs = (pair for batch in columns for pair in zip(*batch))
        rows = (
            _remove_spans(text.as_py(), spans.as_py(), windows) for text, spans in pairs
        )
        return (
            pa.array(chunk, result_type)
            for chunk in chunk_by_size(rows, PORTION_BYTES, lambda row: len(row[1]))
        )

    spans_col = temp_column_name()
    windows = WindowSpec(min_bytes)
    docs_with_spans = join_doc_results(
        docs, _find_repeated_spans(docs, windows, batches).toDF("doc", spans_col)
    )
    return with_udf_fields(
        docs_with_spans, remove_spans_udf, text_bytes(), spans_col
    ).drop(spans_col)
