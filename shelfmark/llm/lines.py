"""Remove boilerplate lines shared by many documents, using an incrementally built index.

The index stores line hashes in levels of sorted runs, like an LSM tree. Each batch is merge-anti-joined against
every run and the remaining hashes form a new run, so each hash is in exactly one run. A full level is compacted
into a single run in the next level. All other occurrences are logged as duplicates, and only those are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
)

from shelfmark.llm.arrays import chunk_by_size, values
from shelfmark.llm.documents import (
    join_doc_results,
    document_key,
    temp_column_name,
    text_bytes,
    with_udf_fields,
)
from shelfmark.llm.runs import BATCHES, SortedRun, split_into_batches
from shelfmark.operators.frames import materialize, settled, union_by_name
from shelfmark.operators.joins import lookup_join
from shelfmark.sources.store import Store

MIN_CHARACTERS, MIN_DOCUMENTS = 20, 3
RUNS_PER_LEVEL = 3
CHUNK_BYTES = 2**22


def _key(line: bytes) -> bytes:
    """Normalise a line by trimming ASCII whitespace and lowercasing A-Z."""
    return line.strip().lower()


def line_hashes(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """Return one row per ``doc`` and distinct normalised line, with its 128-bit hash in ``line``.

    Lines with fewer than ``min_characters`` code points after normalisation are skipped.
    """

    def hash_lines(text: bytes) -> list[bytes]:
        keys = dict.fromkeys(map(_key, text.split(b"\n")))
        return [
            xxhash.xxh3_128_digest(key)
            for key in keys
            if len(key.decode(errors="replace")) >= min_characters
        ]

    @arrow_udf("array<binary>")
    def hash_lines_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunk_by_size(values(batches), CHUNK_BYTES):
            yield pa.array(map(hash_lines, texts), pa.list_(pa.binary()))

    return docs.select(
        document_key(), explode(hash_lines_udf(text_bytes())).alias("line")
    )


class LineIndex:
    """Incremental index of line hashes. Adding a batch shuffles only that batch, never the index."""

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL):
        if runs_per_level < 2:
            raise ValueError("A level must have room for two runs.")
        self._runs_per_level = runs_per_level
        self.levels: list[list[SortedRun]] = [[]]
        self._repeats: list[DataFrame] = []

    def add(self, lines: DataFrame) -> DataFrame:
        """Index the ``line_hashes`` of new documents and return the duplicate occurrences."""
        self.compact()
        new_lines = lines.groupBy("line").agg(F.max("doc").alias("doc"))
        for run in self._runs():
            new_lines = new_lines.join(run.rows, "line", "left_anti")
        self.levels[0].append(new_run := SortedRun(new_lines, "line"))
        self._repeats.append(
            materialize(
                lines.join(new_run.rows, ["line", "doc"], "left_anti").distinct()
            )
        )
        return self._repeats[-1]

    def compact(self) -> None:
        """Merge the runs of each full level into a single run in the next level."""

        def merge_runs(older: DataFrame, newer: DataFrame) -> DataFrame:
            joined = older.join(newer.withColumnRenamed("doc", "newer"), "line", "full")
            return joined.select("line", coalesce("doc", "newer").alias("doc"))

        for level, runs in enumerate(self.levels):
            if len(runs) >= self._runs_per_level:
                if runs is self.levels[-1]:
                    self.levels.append([])
                self.levels[level + 1].append(
                    SortedRun(reduce(merge_runs, (run.rows for run in runs)), "line")
                )
                while runs:
                    runs.pop().discard()

    def surplus(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """Return the (``line``, ``doc``) pairs to drop.

        A line found in at least ``min_documents`` documents is retained only in the one with the largest key.
        """
        if min_documents < 2:
            raise ValueError("A line is shared by at least two documents.")
        duplicates = union_by_name(self._repeats)
        line_counts = duplicates.groupBy("line").agg(
            count("*").alias("repeats"), F.max("doc").alias("last")
        )
        line_counts = line_counts.where(col("repeats") + 1 >= min_documents)
        first_seen = materialize(
            union_by_name(
                run.rows.join(line_counts, "line") for run in self._runs()
            ).select("line", "doc", greatest("doc", "last").alias("keeper"))
        )
        occurrences = union_by_name(
            [
                first_seen,
                lookup_join(
                    duplicates, first_seen.drop("doc"), "line", spread_by="doc"
                ),
            ]
        )
        return occurrences.where(col("doc") != col("keeper")).select("line", "doc")

    def save(self, store: Store) -> None:
        """Write the index to a store so that a later session can add more batches."""
        with store.transaction() as tx:
            tx.replace("first_lines", union_by_name(run.rows for run in self._runs()))
            tx.replace("repeated_lines", union_by_name(self._repeats))

    @classmethod
    def load(cls, store: Store, runs_per_level: int = RUNS_PER_LEVEL) -> LineIndex:
        """Load a saved index from the store as a single compacted run."""
        index = cls(runs_per_level)
        index.levels.append([SortedRun.restored(store.read("first_lines"), "line")])
        index._repeats.append(store.read("repeated_lines"))
        return index

    def _runs(self) -> list[SortedRun]:
        return [run for level in self.levels for run in level]


@settled
def _find_duplicate_lines(
    docs: DataFrame, min_characters: int, min_documents: int, batches: int
) -> DataFrame:
    index = LineIndex()
    for batch in split_into_batches(
        materialize(line_hashes(docs, min_characters)), batches
    ):
        index.add(batch)
    return index.surplus(min_documents)


def _remove_lines(
    text: bytes, hashes_to_drop: list[bytes] | None
) -> tuple[int, int, str]:
    lines = retained_lines = text.split(b"\n")
    if hashes := set(hashes_to_drop or ()):
        retained_lines = [
            line for line in lines if xxhash.xxh3_128_digest(_key(line)) not in hashes
        ]
    return (
        len(lines),
        len(lines) - len(retained_lines),
        b"\n".join(retained_lines).decode(errors="replace"),
    )


def drop_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` (the text without the lines from ``LineIndex.surplus``)."""

    @arrow_udf("n_lines long, n_dropped long, kept_text string")
    def remove_lines_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        result_type = pa.struct(
            [
                ("n_lines", pa.int64()),
                ("n_dropped", pa.int64()),
                ("kept_text", pa.string()),
            ]
        )
        rows = (
            _remove_lines(text.as_py(), hashes.as_py())
            for batch in batches
            for text, hashes in zip(*batch)
        )
        return (
            pa.array(chunk, result_type)
            for chunk in chunk_by_size(rows, CHUNK_BYTES, lambda row: len(row[2]))
        )

    hashes_col = temp_column_name()
    docs_with_hashes = join_doc_results(
        docs, lines_to_drop.groupBy("doc").agg(collect_list("line").alias(hashes_col))
    )
    return with_udf_fields(
        docs_with_hashes, remove_lines_udf, text_bytes(), hashes_col
    ).drop(hashes_col)


def drop_shared_lines(
    docs: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines``, ``n_dropped`` and the cleaned ``kept_text``.

    Lines are split on ``\\n`` and compared ignoring surrounding whitespace and ASCII case. A line of at least
    ``min_characters`` found in ``min_documents`` or more documents is retained only in the one with the largest
    id, which keeps all its occurrences. Increasing ``batches`` makes each shuffle smaller without changing
    the result.

    A null or empty text counts as one empty line, and a text with all lines removed becomes empty. Texts are
    never truncated. Duplicate rows count as one document and get the same result.
    """
    return drop_lines(
        docs, _find_duplicate_lines(docs, min_characters, min_documents, batches)
    )
