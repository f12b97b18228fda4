"""Inventory reports: dead stock, turnover, shortages and open loans over time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from shelfmark.functions.arithmetic import coalesce_zero
from shelfmark.functions.lending import is_checked_out, clamp_to_loan_date
from shelfmark.model import Library
from shelfmark.operators.ranking import running_sum, with_rank
from shelfmark.reports.relations import count_loans_by


def never_loaned_books(lib: Library) -> DataFrame:
    """Return catalogue entries that were never loaned, without deduplicating by title and year."""
    loaned_book_ids = lib.loans.select("book_id").distinct()
    return lib.books.join(loaned_book_ids, "book_id", "left_anti").select(
        "title", "publish_year"
    )


def publisher_book_counts(lib: Library) -> DataFrame:
    """Count catalogue entries (not copies) per publisher name, sorted by descending count."""
    return (
        lib.books.groupBy("publisher_id")
        .count()
        .join(lib.publishers, "publisher_id")
        .groupBy("publisher_name")
        .agg(F.sum("count").alias("books_count"))
        .orderBy(desc("books_count"), "publisher_name")
    )


def book_turnover(lib: Library) -> DataFrame:
    """Compute demand metrics for each catalogue entry, including loans per copy and rank within its genre."""
    loan_stats = lib.loans.groupBy("book_id").agg(
        count("*").alias("loans"),
        count_distinct("reader_id").alias("readers"),
        F.max("loan_date").alias("last_loan_date"),
    )
    books = lib.books.join(loan_stats, "book_id", "left").select(
        "book_id",
        "genre_id",
        coalesce_zero("loans").alias("total_loans"),
        coalesce_zero("readers").alias("distinct_readers"),
        "last_loan_date",
        when(
            col("total_copies") > 0, coalesce_zero("loans") / col("total_copies")
        ).alias("loans_per_copy"),
    )
    return with_rank(
        books,
        "rank_in_genre",
        by="total_loans",
        within=["genre_id"],
        spread_by="book_id",
    )


def _daily_delta(day: Column | str, **deltas: int) -> Column:
    """Build a struct of the deltas that one loan applies to the daily counters on ``day``."""
    day = col(day) if isinstance(day, str) else day
    return struct(
        day.alias("day"), *(lit(delta).alias(name) for name, delta in deltas.items())
    )


def _open_loan_intervals(lib: Library, end_date: date) -> DataFrame:
    """Return each book's intervals with a constant number of open loans, through ``end_date``.

    Each interval has a start (``day``), a length (``days``) and an open loan count (``out``).
    A loan is open from its loan date (inclusive) to its return date (exclusive). Loans become +1 and -1
    deltas that are summed per book and day, so each window partition has at most one row per calendar day.
    """
    book_window = Window.partitionBy("book_id").orderBy("day")
    next_change_date = coalesce(
        lead("day").over(book_window), lit(end_date + timedelta(days=1))
    )
    return (
        lib.loans.where(is_checked_out() | (col("return_date") > col("loan_date")))
        .select(
            "book_id",
            inline(
                array(
                    _daily_delta("loan_date", change=1),
                    _daily_delta("return_date", change=-1),
                )
            ),
        )
        .where(col("day") <= lit(end_date))
        .groupBy("book_id", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "out": running_sum("change", book_window),
                "days": datediff(next_change_date, "day"),
            }
        )
    )


def copy_shortage(lib: Library, day: date) -> DataFrame:
    """Return books that had every copy on loan at once on or before ``day``, with the extra copies needed at peak."""
    return (
        _open_loan_intervals(lib, day)
        .join(lib.books, "book_id")
        .where(col("out") >= greatest(col("total_copies"), lit(1)))
        .groupBy("book_id", "total_copies")
        .agg(
            F.sum("days").alias("exhausted_days"),
            F.max("out").alias("peak_out"),
            F.min(struct((-col("out")).alias("order"), "day"))["day"].alias(
                "peak_date"
            ),
        )
        .withColumn("extra_copies", col("peak_out") - col("total_copies"))
    )


def purchase_plan(
    lib: Library, day: date, days: int = 365, tolerated_days: int = 18
) -> DataFrame:
    """Return understocked and overstocked books. ``change`` is the number of copies to buy, or withdraw if negative.

    A book needs the smallest number of copies (at least one) that its open loans exceeded on no more than
    ``tolerated_days`` of the ``days`` days ending on ``day``. A book with no open loans in that period
    keeps its last copy, but none is bought if it has no copies.
    """
    period_start = lit(day - timedelta(days=days - 1))
    recent_lib = lib.with_tables(
        loans=lib.loans.where(is_checked_out() | (col("return_date") > period_start))
    )
    days_in_period = greatest(
        least("days", col("days") - datediff(period_start, "day")), lit(0)
    )
    demand_window = Window.partitionBy("book_id").orderBy(desc("out"))
    exceeds_tolerance = col("days_this_busy") > tolerated_days
    copy_requirements = (
        _open_loan_intervals(recent_lib, day)
        .withColumn("days_this_busy", running_sum(days_in_period, demand_window))
        .groupBy("book_id")
        .agg(
            greatest(F.max(when(exceeds_tolerance, col("out"))), lit(1)).alias("needed")
        )
    )
    copies_needed = coalesce("needed", least("total_copies", lit(1)))
    return (
        lib.books.join(copy_requirements, "book_id", "left")
        .select(
            "book_id", "title", "total_copies", copies_needed.alias("copies_needed")
        )
        .withColumn("change", col("copies_needed") - col("total_copies"))
        .where(col("change") != 0)
    )


def daily_open_loans(lib: Library, day: date) -> DataFrame:
    """Count new, returned, open and overdue loans for each day from the first loan through ``day``.

    Each loan contributes at most four deltas, regardless of its duration. The unpartitioned windows run over
    the aggregated deltas, which have at most one row per calendar day.
    """
    end_date = clamp_to_loan_date(col("return_date"))
    overdue_from = greatest(col("loan_date"), date_add("due_date", 1))
    becomes_overdue = is_checked_out() | (end_date > overdue_from)
    deltas = array(
        _daily_delta("loan_date", loaned=1, returned=0, overdue=0),
        _daily_delta(end_date, loaned=0, returned=1, overdue=0),
        _daily_delta(
            when(becomes_overdue, overdue_from), loaned=0, returned=0, overdue=1
        ),
        _daily_delta(when(becomes_overdue, end_date), loaned=0, returned=0, overdue=-1),
    )
    date_window = Window.orderBy("day")
    daily_totals = (
        count_loans_by(lib, "loan_date", "due_date", "return_date")
        .select("loans", inline(deltas))
        .where(col("day") <= lit(day))
        .groupBy("day")
        .agg(
            *(
                F.sum(col(name) * col("loans")).alias(name)
                for name in ("loaned", "returned", "overdue")
            )
        )
        .withColumns(
            {
                "open_loans": running_sum(col("loaned") - col("returned"), date_window),
                "overdue_loans": running_sum("overdue", date_window),
                "until": coalesce(date_sub(lead("day").over(date_window), 1), lit(day)),
            }
        )
    )
    return daily_totals.select(
        "*", posexplode(sequence("day", "until")).alias("days_since", "date")
    ).select(
        col("date").alias("day"),
        *(
            when(col("days_since") == 0, col(name)).otherwise(0).alias(name)
            for name in ("loaned", "returned")
        ),
        "open_loans",
        "overdue_loans",
    )
