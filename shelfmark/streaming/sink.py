"""Exactly-once sink that writes streaming micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.operators.frames import materialize, union_by_name, temporary_tables
from shelfmark.sources.store import Store, Transaction

# RocksDB state need not fit in memory, and changelog checkpointing saves only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store settings, without overriding any already set on the session."""
    unset_keys = [key for key in _STATE_SETTINGS if not spark.conf.get(key, None)]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def open_store(
    spark: SparkSession,
    location: str | None,
    sorted_by: Mapping[str, Sequence[str]] | None = None,
    **schemas: str,
) -> Store:
    """Open the store and declare any missing tables, so they can be read before the first batch arrives.

    Tables that batches update should be ``sorted_by`` their key, so each batch reads and rewrites few files.
    """
    store = Store(spark, location)
    with store.transaction() as tx:
        for table_name, schema in schemas.items():
            tx.declare(
                table_name,
                StructType.fromDDL(schema),
                (sorted_by or {}).get(table_name, ()),
            )
    return store


def write_stream_to_store(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[DataFrame, Transaction], object],
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Run the streaming query, calling ``process_batch`` on each micro-batch within a transaction.

    The next batch ID is committed atomically with each batch's changes, so batches that Spark replays
    after a restart are skipped. The checkpoint is kept inside the store, so the two stay in sync.
    Temporary tables are dropped at the end of each batch.
    """
    progress_key = f"streamed {stream_name}"

    @temporary_tables()
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output_mode != "append":
            # Evaluating a batch commits its state, so evaluate it exactly once, even if it is then skipped.
            batch_df = materialize(batch_df)
        if batch_id >= (store.mark(progress_key) or 0):
            with store.transaction() as tx:
                process_batch(batch_df, tx)
                tx.set_mark(progress_key, batch_id + 1)

    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", store.folder.path(f"_streams/{stream_name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def increment_counters(
    tx: Transaction, table_name: str, increments: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add a batch's counts to a counter table, upserting and returning only the rows that changed."""
    existing_counts = tx.read(table_name).join(
        increments, list(key_columns), "left_semi"
    )
    sum_exprs = [
        F.sum(column).alias(column)
        for column in increments.columns
        if column not in key_columns
    ]
    return tx.upsert(
        table_name,
        union_by_name([existing_counts, increments])
        .groupBy(*key_columns)
        .agg(*sum_exprs),
        key_columns,
    )
