"""Exactly-once ingestion and aggregation of desk events.

The event log has at-least-once delivery, with no bound on the delay between duplicates. Processed events
are therefore stored in a table rather than in streaming state, and each micro-batch is deduplicated
against only the part of that table it can overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, window

from shelfmark.functions.events import is_late_arrival, rejection_reason, is_kind
from shelfmark.model import DESK_EVENTS, EVENT_KINDS
from shelfmark.operators.frames import cached
from shelfmark.operators.joins import filter_by_batch_keys
from shelfmark.quality.screening import is_rejected
from shelfmark.sources.extracts import read_stream
from shelfmark.sources.store import Transaction
from shelfmark.streaming.sink import (
    increment_counters,
    open_store,
    write_stream_to_store,
)


def append_new_events(tx: Transaction, name: str, events: DataFrame) -> DataFrame:
    """Append and return the events not already in the table. ``events`` must be deduplicated."""
    return tx.append(
        name,
        events.join(
            filter_by_batch_keys(tx.read(name), events, "event_id"),
            "event_id",
            "left_anti",
        ),
    )


def stream_desk_ingest(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write valid events to ``clean_desk_events`` and rejects, with the reason, to ``quarantined_desk_events``."""
    event_ddl = DESK_EVENTS.schema.toDDL()
    target = open_store(
        spark,
        store,
        clean_desk_events=f"{event_ddl}, event_date date, is_late boolean",
        quarantined_desk_events=f"{event_ddl}, reason string",
    )

    def ingest_batch(batch_df: DataFrame, tx: Transaction) -> None:
        derived_columns = {
            "event_date": col("event_time").cast("date"),
            "is_late": is_late_arrival(),
        }
        with cached(
            batch_df.distinct().withColumn("reason", rejection_reason())
        ) as events:
            valid_events = (
                events.where(~is_rejected()).drop("reason").withColumns(derived_columns)
            )
            append_new_events(tx, "clean_desk_events", valid_events)
            append_new_events(
                tx, "quarantined_desk_events", events.where(is_rejected())
            )

    write_stream_to_store(
        read_stream(spark, source, DESK_EVENTS, files_per_batch),
        target,
        "desk_ingest",
        ingest_batch,
        every=every,
    )
    return target.read("clean_desk_events")


def stream_desk_hourly(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count checkouts, returns and payments per event-time hour in ``desk_hours``. Late events count separately."""
    target = open_store(
        spark,
        store,
        counted_desk_events="event_id long, kind string, event_time timestamp_ntz, is_late boolean",
        desk_hours="hour_start timestamp_ntz, checkouts long, returns long, payments long, late_events long",
    )
    valid_events = (
        read_stream(spark, source, DESK_EVENTS, files_per_batch)
        .where(is_kind(*EVENT_KINDS) & col("event_time").isNotNull())
        .select("event_id", "kind", "event_time", is_late_arrival().alias("is_late"))
    )

    def update_hourly_counts(batch_df: DataFrame, tx: Transaction) -> None:
        with cached(batch_df.distinct()) as events:
            new_events = append_new_events(tx, "counted_desk_events", events)
        hourly_counts = new_events.groupBy(
            window("event_time", "1 hour")["start"].alias("hour_start")
        ).agg(
            *(
                count_if(is_kind(kind) & ~col("is_late")).alias(f"{kind}s")
                for kind in EVENT_KINDS
            ),
            count_if("is_late").alias("late_events"),
        )
        increment_counters(tx, "desk_hours", hourly_counts, ["hour_start"])

    write_stream_to_store(
        valid_events, target, "desk_hourly", update_hourly_counts, every=every
    )
    return target.read("desk_hours")
