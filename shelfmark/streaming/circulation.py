"""Streaming jobs that maintain open loans, fines and unpaid balances from desk events.

Streaming state holds the earliest event of each type per loan or fine. This is insensitive to arrival order
and duplicates, and allows partial aggregation before the shuffle, even for frequently scanned IDs. Each
micro-batch emits only the updated IDs, whose rows are then upserted into or deleted from the target table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, isnotnull, lit

from shelfmark.defaults import PERIOD_END
from shelfmark.functions.arithmetic import sum_money
from shelfmark.functions.events import (
    first_checkout,
    first_event_date,
    is_loan_event,
    is_payment,
)
from shelfmark.functions.lending import (
    compute_due_date,
    compute_fine,
    is_checked_out,
    is_past_due,
    is_unpaid,
)
from shelfmark.model import DESK_EVENTS, FINES, RETURN
from shelfmark.operators.frames import cached, union_by_name
from shelfmark.operators.joins import lookup_join, filter_by_batch_keys
from shelfmark.sources.extracts import read_library, read_stream
from shelfmark.sources.store import Store, Transaction
from shelfmark.streaming.sink import open_store, write_stream_to_store

OPEN_LOAN_COLUMNS = ("loan_id", "book_id", "reader_id", "due_date")


def _stream_loan_actions(
    spark: SparkSession, feed: str, files_per_batch: int | None
) -> DataFrame:
    return (
        read_stream(spark, feed, DESK_EVENTS, files_per_batch)
        .where(is_loan_event())
        .groupBy("loan_id")
        .agg(
            first_checkout().alias("checkout"),
            first_event_date(RETURN).alias("returned_on"),
        )
    )


def _with_loan_details(actions: DataFrame, loans: DataFrame) -> DataFrame:
    """Add each loan's book, reader and dates from ``loans``, falling back to its first checkout, then to null."""
    return actions.join(
        filter_by_batch_keys(loans, actions, "loan_id"), "loan_id", "left"
    ).withColumns(
        {
            "book_id": coalesce("book_id", "checkout.book_id"),
            "reader_id": coalesce("reader_id", "checkout.reader_id"),
            "due_date": coalesce(
                "due_date", compute_due_date(col("checkout.event_time").cast("date"))
            ),
        }
    )


def stream_late_return_fines(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    feed: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one fine per late return in the ``return_fines`` table.

    A late-arriving checkout or return with an earlier event time updates or deletes the fine.
    """
    loans = read_library(spark, source).loans
    target = open_store(
        spark,
        store,
        sorted_by={"return_fines": ["loan_id"]},
        return_fines="loan_id long, due_date date, issued_date date, days_late int, amount decimal(18,2)",
    )

    def upsert_fines(actions: DataFrame, tx: Transaction) -> None:
        days_late = datediff("returned_on", "due_date")
        fines = (
            _with_loan_details(actions.where(col("returned_on").isNotNull()), loans)
            .where(is_checked_out() & col("due_date").isNotNull())
            .select(
                "loan_id",
                "due_date",
                col("returned_on").alias("issued_date"),
                days_late.alias("days_late"),
                compute_fine(days_late).alias("amount"),
            )
        )
        tx.upsert("return_fines", fines, ["loan_id"], remove=col("days_late") <= 0)

    stream = _stream_loan_actions(spark, feed or source, files_per_batch)
    write_stream_to_store(stream, target, "return_fines", upsert_fines, "update", every)
    return target.read("return_fines")


def stream_overdue_loans(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    feed: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    day: date = PERIOD_END,
) -> DataFrame:
    """Maintain the ``open_loans`` table and return the loans that are overdue as of ``day``."""
    loans = read_library(spark, source).loans
    target = Store(spark, store)
    if "open_loans" not in target:
        with target.transaction() as tx:
            open_loans = loans.where(is_checked_out()).select(*OPEN_LOAN_COLUMNS)
            tx.declare("open_loans", open_loans.schema, sorted_by=["loan_id"])
            tx.replace("open_loans", open_loans)

    def upsert_open_loans(actions: DataFrame, tx: Transaction) -> None:
        changes = (
            _with_loan_details(actions, loans)
            .where(is_checked_out())
            .select(*OPEN_LOAN_COLUMNS, "returned_on")
        )
        tx.upsert(
            "open_loans", changes, ["loan_id"], remove=col("returned_on").isNotNull()
        )

    stream = _stream_loan_actions(spark, feed or source, files_per_batch)
    write_stream_to_store(
        stream, target, "open_loans", upsert_open_loans, "update", every
    )
    overdue_loans = target.read("open_loans").where(is_past_due(day))
    return overdue_loans.withColumn("days_overdue", datediff(lit(day), "due_date"))


def _compute_balances(readers: DataFrame, open_fines: DataFrame) -> DataFrame:
    """Compute the balance of each reader in ``readers``. Those who owe nothing get an ``open_fines`` count of 0."""
    return (
        union_by_name(
            [
                readers,
                filter_by_batch_keys(
                    open_fines, readers, "reader_id", spread_by="fine_id"
                ),
            ]
        )
        .groupBy("reader_id")
        .agg(
            count("fine_id").alias("open_fines"),
            sum_money().alias("unpaid_amount"),
            F.min("issued_date").alias("oldest_issued_date"),
        )
    )


def stream_unpaid_balances(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    feed: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each reader's open fines and unpaid amount in ``reader_balances`` from the fine and payment streams.

    A payment may arrive before its fine. Balances are recomputed only for readers affected by a micro-batch,
    and a reader's row is deleted once their last open fine is paid.
    """
    borrowers = read_library(spark, source).loans.select("loan_id", "reader_id")
    target = open_store(
        spark,
        store,
        sorted_by={
            "open_fines": ["reader_id", "fine_id"],
            "reader_balances": ["reader_id"],
        },
        open_fines="fine_id long, reader_id long, amount decimal(8,2), issued_date date",
        reader_balances="reader_id long, open_fines long, unpaid_amount decimal(18,2), oldest_issued_date date",
    )
    unpaid_fines = read_stream(spark, feed or source, FINES, files_per_batch).where(
        is_unpaid()
    )
    payments = read_stream(spark, feed or source, DESK_EVENTS, files_per_batch).where(
        is_payment()
    )
    fine_states = (
        union_by_name(
            [unpaid_fines, payments.select("fine_id", lit(True).alias("paid"))]
        )
        .groupBy("fine_id")
        .agg(*(F.max(name).alias(name) for name in FINES.columns[1:]))
    )

    def upsert_balances(fines: DataFrame, tx: Transaction) -> None:
        issued_fines = fines.where(isnotnull("loan_id"))
        fined_loans = filter_by_batch_keys(
            borrowers, issued_fines.select("loan_id").distinct(), "loan_id"
        )
        with cached(
            lookup_join(issued_fines, fined_loans, "loan_id", spread_by="fine_id")
        ) as changes:
            tx.upsert(
                "open_fines", changes, ["reader_id", "fine_id"], remove=col("paid")
            )
            balances = _compute_balances(
                changes.select("reader_id").distinct(), tx.read("open_fines")
            )
            tx.upsert(
                "reader_balances",
                balances,
                ["reader_id"],
                remove=col("open_fines") == 0,
            )

    write_stream_to_store(
        fine_states, target, "reader_balances", upsert_balances, "update", every
    )
    return target.read("reader_balances")
