"""Sorted-run storage and input batching for the line and suffix indexes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfmark.operators.frames import ScratchTable
from shelfmark.session import get_shuffle_partitions

BATCHES = 4


class SortedRun:
    """A table in the shared scratch directory with one row per ``key``, bucketed and sorted by that key.

    Runs have one bucket per shuffle partition, so Spark can sort-merge join them to each other, or to any
    aggregate on the key, bucket by bucket without shuffling them.
    """

    def __init__(self, df: DataFrame, key: str):
        spark = df.sparkSession
        name = f"sorted_run_{uuid.uuid4().hex}"
        self._table = ScratchTable(spark)
        writer = df.write.bucketBy(get_shuffle_partitions(spark), key).sortBy(key)
        writer.saveAsTable(
            name, format="parquet", path=self._table.path, compression="zstd"
        )
        self.rows = spark.table(name).hint("merge")
        # The DataFrame has already resolved the bucketing metadata, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {name}")

    @classmethod
    def restored(cls, df: DataFrame, key: str) -> SortedRun:
        """Rebuild a run from saved rows, using the current session's bucket count."""
        return cls(df.repartition(get_shuffle_partitions(df.sparkSession), key), key)

    @cached_property
    def size(self) -> int:
        return self.rows.count()

    def discard(self) -> None:
        self._table.remove()


def split_into_batches(
    df: DataFrame, num_batches: int, doc_col: str = "doc"
) -> Iterator[DataFrame]:
    """Hash-partition ``df`` by document into batches of roughly equal size."""
    if num_batches < 1:
        raise ValueError("There must be at least one batch.")
    return (
        df.where(pmod(xxhash64(doc_col), lit(num_batches)) == batch_id)
        for batch_id in range(num_batches)
    )
