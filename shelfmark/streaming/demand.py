"""Streaming jobs that maintain demand metrics from the loan stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from shelfmark.functions.lending import is_late_return, is_returned
from shelfmark.functions.periods import month_label
from shelfmark.model import LOANS
from shelfmark.operators.frames import cached, union_by_name
from shelfmark.operators.ranking import top_per_group
from shelfmark.reports.demand import with_running_total
from shelfmark.reports.relations import loan_month, with_genre_name
from shelfmark.sources.extracts import read_library, read_stream
from shelfmark.sources.store import Transaction
from shelfmark.streaming.sink import (
    increment_counters,
    open_store,
    write_stream_to_store,
)


def stream_monthly_loans(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain monthly loan, return and late return counts and a running total in the ``live_months`` table."""
    target = open_store(
        spark,
        store,
        live_months="loan_month string, loans_count long, returned_total long, overdue_count long, running_total long",
    )
    monthly_counts = (
        read_stream(spark, source, LOANS, files_per_batch)
        .groupBy(loan_month())
        .agg(
            count("*").alias("loans_count"),
            count_if(is_returned()).alias("returned_total"),
            count_if(is_late_return()).alias("overdue_count"),
        )
        .withColumn("month", month_label("month"))
        .withColumnRenamed("month", "loan_month")
    )

    def overwrite_monthly_counts(all_months: DataFrame, tx: Transaction) -> None:
        tx.replace("live_months", with_running_total(all_months))

    write_stream_to_store(
        monthly_counts,
        target,
        "monthly_loans",
        overwrite_monthly_counts,
        "complete",
        every,
    )
    return target.read("live_months")


def _update_leaderboard(
    leaders: DataFrame, deltas: DataFrame, totals: DataFrame, n: int
) -> DataFrame:
    """Return the updated leaderboard, given a micro-batch's loan count ``deltas`` per title and their new ``totals``.

    Counts never decrease, so only the current leaders and the titles in the micro-batch need to be ranked.
    """
    latest_count = F.max("times_loaned").alias("times_loaned")
    candidates = (
        union_by_name([leaders, totals])
        .groupBy("genre_name", "title")
        .agg(latest_count)
    )
    genres = (
        union_by_name(
            [
                leaders.where(col("position") == 1),
                deltas.withColumnRenamed("times_loaned", "genre_loans"),
            ]
        )
        .groupBy("genre_name")
        .agg(F.sum("genre_loans").alias("genre_loans"))
    )
    return top_per_group(
        candidates, ["genre_name"], [desc("times_loaned"), "title"], n
    ).join(genres, "genre_name")


def stream_top_titles_by_genre(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    feed: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    n: int = 10,
) -> DataFrame:
    """Maintain each genre's loan count and ``n`` most borrowed titles in the ``title_leaderboard`` table."""
    lib = read_library(spark, source)
    target = open_store(
        spark,
        store,
        title_counts="genre_name string, title string, times_loaned long",
        title_leaderboard="genre_name string, title string, times_loaned long, position int, genre_loans long",
    )

    def update_top_titles(loans: DataFrame, tx: Transaction) -> None:
        loans_per_title = (
            with_genre_name(
                loans.groupBy("book_id").count().join(lib.books, "book_id"), lib
            )
            .groupBy("genre_name", "title")
            .agg(F.sum("count").alias("times_loaned"))
        )
        with cached(loans_per_title) as deltas:
            totals = increment_counters(
                tx, "title_counts", deltas, ["genre_name", "title"]
            )
            tx.replace(
                "title_leaderboard",
                _update_leaderboard(tx.read("title_leaderboard"), deltas, totals, n),
            )

    loaned_book_ids = read_stream(spark, feed or source, LOANS, files_per_batch).select(
        "book_id"
    )
    write_stream_to_store(
        loaned_book_ids, target, "top_titles", update_top_titles, every=every
    )
    return target.read("title_leaderboard")
