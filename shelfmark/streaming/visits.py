"""Incremental sessionization of desk events into reader visits.

A visit is a session of one reader's events with no gap longer than 30 minutes. New events and the same readers'
stored visits are treated as time intervals and merged, which handles arbitrarily late events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnotnull,
    lit,
    make_dt_interval,
    when,
    window,
)

from shelfmark.functions.events import is_kind
from shelfmark.model import DESK_EVENTS, EVENT_KINDS
from shelfmark.operators.frames import cached, materialize, union_by_name
from shelfmark.operators.joins import filter_by_batch_keys
from shelfmark.operators.ranking import running_sum
from shelfmark.sources.extracts import read_stream
from shelfmark.sources.store import Transaction
from shelfmark.streaming.intake import append_new_events
from shelfmark.streaming.sink import open_store, write_stream_to_store

SESSION_GAP_MINUTES = 30
VISIT_KEY = ["reader_id", "started_at"]
COUNT_COLUMNS = [f"{kind}s" for kind in EVENT_KINDS]


def _aggregate_to_intervals(events: DataFrame, pause_minutes: int) -> DataFrame:
    """Pre-aggregate each reader's events into intervals, using tumbling windows as long as the session gap.

    Events in one window always belong to the same visit. This reduces even the busiest reader to a few dozen rows a day.
    """
    time_window = window("event_time", f"{pause_minutes} minutes")
    counts = (
        count_if(is_kind(kind)).alias(name)
        for kind, name in zip(EVENT_KINDS, COUNT_COLUMNS)
    )
    bounds = F.min("event_time").alias("started_at"), F.max("event_time").alias(
        "ended_at"
    )
    return events.groupBy("reader_id", time_window).agg(*bounds, *counts).drop("window")


def _merge_intervals(intervals: DataFrame, pause_minutes: int) -> DataFrame:
    reader_window = Window.partitionBy("reader_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        reader_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("started_at") <= max_previous_end + make_dt_interval(
        mins=lit(pause_minutes)
    )
    # Break ties so that the interval starting the visit comes first in the running sum.
    visit_number_window = Window.partitionBy("reader_id").orderBy(
        "started_at", desc("opens")
    )
    return (
        intervals.withColumn("opens", when(is_within_gap, 0).otherwise(1))
        .withColumn("visit", running_sum("opens", visit_number_window))
        .groupBy("reader_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        )
        .drop("visit")
    )


def stream_reader_visits(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    pause_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Upsert each reader's visits, with checkout, return and payment counts, into ``reader_visits``.

    A late-arriving event may extend a visit or merge two visits.
    """
    target = open_store(
        spark,
        store,
        sorted_by={"reader_visits": VISIT_KEY},
        visit_events="event_id long, kind string, reader_id long, event_time timestamp_ntz",
        reader_visits=(
            "reader_id long, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "checkouts long, returns long, payments long"
        ),
    )
    valid_events = (
        read_stream(spark, source, DESK_EVENTS, files_per_batch)
        .where(is_kind(*EVENT_KINDS) & isnotnull("reader_id") & isnotnull("event_time"))
        .select("event_id", "kind", "reader_id", "event_time")
    )

    def upsert_visits(batch_df: DataFrame, tx: Transaction) -> None:
        with cached(batch_df.distinct()) as events:
            new_events = append_new_events(tx, "visit_events", events)
        existing_visits = filter_by_batch_keys(
            tx.read("reader_visits"),
            new_events.select("reader_id").distinct(),
            "reader_id",
        )
        merged_visits = materialize(
            _merge_intervals(
                union_by_name(
                    [
                        existing_visits,
                        _aggregate_to_intervals(new_events, pause_minutes),
                    ]
                ),
                pause_minutes,
            )
        )
        superseded_visits = existing_visits.join(
            merged_visits, VISIT_KEY, "left_anti"
        ).withColumn("absorbed", lit(True))
        tx.upsert(
            "reader_visits",
            union_by_name([merged_visits.subtract(existing_visits), superseded_visits]),
            VISIT_KEY,
            remove=col("absorbed"),
        )

    write_stream_to_store(
        valid_events, target, "reader_visits", upsert_visits, every=every
    )
    return target.read("reader_visits")
