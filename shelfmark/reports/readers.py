"""Reports on reader activity, tenure, reliability and retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    struct,
    when,
)

from shelfmark.functions.arithmetic import coalesce_zero
from shelfmark.functions.lending import (
    is_late,
    is_late_return,
    is_checked_out,
    is_returned,
)
from shelfmark.functions.periods import month_label, month_number, month_start
from shelfmark.model import Library
from shelfmark.operators.frames import partition_count_by_rows
from shelfmark.operators.joins import HotKeyDetector, KeySalter, lookup_join
from shelfmark.operators.ranking import with_rank
from shelfmark.reports.relations import (
    loan_month,
    count_loans_by,
    reader_names,
    unpaid_per_reader,
    with_genre_name,
)

# Pairs of tenure label and exclusive upper bound in days since registration.
TENURE_SEGMENTS = (("до 6 мес", 180), ("6-12 мес", 365), ("1-2 года", 730))
LONGEST_TENURE_LABEL = "более 2 лет"


def top_readers(lib: Library, n: int = 10) -> DataFrame:
    """Return the ``n`` readers with the most loans, grouped by id rather than name. Ties are broken by ascending id."""
    return (
        count_loans_by(lib, "reader_id")
        .join(reader_names(lib), "reader_id")
        .select("reader_id", "reader_name", col("loans").alias("total_loans"))
        .orderBy(desc("total_loans"), "reader_id")
        .limit(n)
    )


def top_readers_by_name(lib: Library, n: int = 10) -> DataFrame:
    """Return the ``n`` full names with the most loans, combining accounts that share a name."""
    return (
        count_loans_by(lib, "reader_id")
        .join(reader_names(lib), "reader_id")
        .groupBy("reader_name")
        .agg(F.sum("loans").alias("total_loans"))
        .orderBy(desc("total_loans"), "reader_name")
        .limit(n)
    )


def monthly_reader_rank(lib: Library) -> DataFrame:
    """Rank readers by loan count within each month, excluding unknown reader ids. Ties share a rank and leave a gap."""
    activity = count_loans_by(lib, "reader_id", loan_month()).join(
        lib.readers, "reader_id", "left_semi"
    )
    return (
        with_rank(
            activity,
            "rank_in_month",
            by="loans",
            within=["month"],
            spread_by="reader_id",
        )
        .join(reader_names(lib), "reader_id")
        # Include reader_id in the sort key to avoid partition skew: many readers tie for a month's last rank.
        .orderBy("month", "rank_in_month", "reader_id")
        .select(
            "reader_name",
            month_label("month").alias("loan_month"),
            col("loans").alias("loans_in_month"),
            "rank_in_month",
        )
    )


def reader_tenure_segments(lib: Library, day: date) -> DataFrame:
    """Count reader accounts by time from registration to ``day``, largest segment first."""
    tenure = datediff(lit(day), "registration_date")
    segment = coalesce(
        *(when(tenure < end, label) for label, end in TENURE_SEGMENTS),
        lit(LONGEST_TENURE_LABEL),
    )
    return (
        lib.readers.groupBy(segment.alias("registration_segment"))
        .agg(count("*").alias("readers_count"))
        .orderBy(desc("readers_count"), "registration_segment")
    )


def reliable_readers(lib: Library) -> DataFrame:
    """Find readers with at least one return and no late returns. Open loans are ignored."""
    return (
        lib.loans.where(is_returned())
        .groupBy("reader_id")
        .agg(count("*").alias("total_loans"), bool_or(is_late()).alias("ever_late"))
        .where(~col("ever_late"))
        .join(reader_names(lib), "reader_id")
        .select("reader_id", "reader_name", "total_loans")
        .orderBy(desc("total_loans"), "reader_id")
    )


def reader_summary(lib: Library) -> DataFrame:
    """Return one row per reader with their activity, punctuality, favourite genre and debt.

    Loans are rolled up by book, then by genre, then by reader, so the counts are additive at each level.
    There are nearly as many groups as loans, so rows are shuffled into fixed-size partitions before aggregation.
    """
    num_partitions = partition_count_by_rows(lib.loans)
    hot_keys = HotKeyDetector(lib.loans, "reader_id", "book_id")
    count_columns = ("total_loans", "distinct_books", "open_loans", "late_returns")
    agg_exprs = [
        *(F.sum(name).alias(name) for name in count_columns),
        F.max("last_loan_date").alias("last_loan_date"),
    ]
    per_book = (
        lib.loans.repartition(num_partitions, "reader_id", "book_id")
        .groupBy("reader_id", "book_id")
        .agg(
            count("*").alias("total_loans"),
            lit(1).alias("distinct_books"),
            count_if(is_checked_out()).alias("open_loans"),
            count_if(is_late_return()).alias("late_returns"),
            F.max("loan_date").alias("last_loan_date"),
        )
    )
    genre_sort_key = struct(
        (-col("total_loans")).alias("order"), "genre_id", "genre_name"
    )
    top_genre = F.min(when(col("genre_name").isNotNull(), genre_sort_key))["genre_name"]
    book_genres = lib.books.select("book_id", "genre_id")
    salter = KeySalter(["reader_id"], "book_id", hot_keys)
    per_genre = (
        salter.deal(
            lookup_join(
                per_book,
                book_genres,
                "book_id",
                "left",
                spread_by="reader_id",
                hot=hot_keys,
            )
        )
        .repartition(num_partitions, *salter.keys)
        .groupBy(*salter.keys, "genre_id")
        .agg(*agg_exprs)
    )
    if salter.needed:
        per_genre = per_genre.repartition(num_partitions, "reader_id")
    activity = (
        with_genre_name(per_genre, lib, "left", spread_by="reader_id")
        .groupBy("reader_id", "genre_id", "genre_name")
        .agg(*agg_exprs)
        .groupBy("reader_id")
        .agg(*agg_exprs, top_genre.alias("top_genre"))
    )
    return (
        reader_names(lib)
        .join(activity, "reader_id", "left")
        .join(unpaid_per_reader(lib), "reader_id", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in (*count_columns, "unpaid_amount")}
        )
    )


def registration_cohorts(lib: Library) -> DataFrame:
    """Compute monthly reader retention for each registration cohort, starting from its registration month."""
    reader_cohorts = lib.readers.select(
        "reader_id", month_start("registration_date").alias("cohort")
    )
    cohort_sizes = reader_cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    return (
        count_loans_by(lib, "reader_id", loan_month())
        .join(reader_cohorts, "reader_id")
        .where(col("month") >= col("cohort"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_readers"), F.sum("loans").alias("loans_count"))
        .join(cohort_sizes, "cohort")
        .select(
            month_label("cohort").alias("cohort_month"),
            (month_number("month") - month_number("cohort")).alias("months_since"),
            "cohort_size",
            "active_readers",
            "loans_count",
            (col("active_readers") * 100 / col("cohort_size")).alias("active_pct"),
        )
    )
