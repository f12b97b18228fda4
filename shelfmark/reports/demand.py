"""Reports on loan demand by title, genre, author and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lag,
    sequence,
    struct,
    try_divide,
    when,
)

from shelfmark.functions.arithmetic import coalesce_zero
from shelfmark.functions.lending import full_name
from shelfmark.functions.periods import month_label, month_start
from shelfmark.model import Library
from shelfmark.operators.ranking import running_sum
from shelfmark.reports.relations import (
    book_totals_with_genre,
    loan_month,
    count_loans_by,
    loans_per_genre_and_month,
    with_book_column,
)


def top_books(lib: Library, n: int = 10) -> DataFrame:
    """Return the ``n`` most borrowed titles. Books sharing a title are combined; ties are broken by ascending title."""
    return (
        count_loans_by(lib, "book_id")
        .join(lib.books, "book_id")
        .groupBy("title")
        .agg(F.sum("loans").alias("times_loaned"))
        .orderBy(desc("times_loaned"), "title")
        .limit(n)
    )


def genre_popularity(lib: Library) -> DataFrame:
    """Count loans per genre, highest first. Loans with no matching book or genre are excluded."""
    return (
        book_totals_with_genre(count_loans_by(lib, "book_id"), lib)
        .groupBy("genre_name")
        .agg(F.sum("loans").alias("total_loans"))
        .orderBy(desc("total_loans"), "genre_name")
    )


def monthly_loans(lib: Library) -> DataFrame:
    """Count loans per calendar month, oldest first. Months without loans are omitted."""
    return (
        count_loans_by(lib, loan_month())
        .select(
            month_label("month").alias("loan_month"), col("loans").alias("loans_count")
        )
        .orderBy("loan_month")
    )


def with_running_total(months: DataFrame) -> DataFrame:
    """Add ``running_total``. The unpartitioned window is safe because the input has only one row per month."""
    total = running_sum("loans_count", Window.orderBy("loan_month"))
    return months.withColumn("running_total", total).orderBy("loan_month")


def monthly_running_total(lib: Library) -> DataFrame:
    """Return monthly loan counts with a running total that does not reset each year."""
    return with_running_total(monthly_loans(lib))


def genre_monthly_trend(lib: Library) -> DataFrame:
    """Return gap-filled monthly loans per genre with month-over-month and year-over-year change and monthly share."""
    month_range = lib.loans.agg(
        sequence(
            month_start(F.min("loan_date")),
            month_start(F.max("loan_date")),
            expr("INTERVAL 1 MONTH"),
        )
    )
    genre_month_spine = (
        lib.genres.select("genre_name")
        .distinct()
        .withColumn("months", month_range.scalar())
        .select("genre_name", explode("months").alias("month"))
    )
    loan_count = col("loans_count")
    genre_window = Window.partitionBy("genre_name").orderBy("month")
    prior_year_count = lag(loan_count, 12).over(genre_window)
    return (
        genre_month_spine.join(
            loans_per_genre_and_month(lib), ["genre_name", "month"], "left"
        )
        .withColumn("loans_count", coalesce_zero("loans"))
        .select(
            "genre_name",
            month_label("month").alias("loan_month"),
            loan_count,
            (loan_count - lag(loan_count).over(genre_window)).alias("month_change"),
            try_divide((loan_count - prior_year_count) * 100, prior_year_count).alias(
                "year_change_pct"
            ),
            try_divide(
                loan_count * 100, F.sum(loan_count).over(Window.partitionBy("month"))
            ).alias("share_pct"),
        )
    )


def author_popularity(lib: Library) -> DataFrame:
    """Return each author's book count, loan count, distinct reader count and most borrowed title."""
    most_borrowed = F.min(
        when(col("loans") > 0, struct((-col("loans")).alias("order"), "title"))
    )
    author_totals = (
        lib.books.join(count_loans_by(lib, "book_id"), "book_id", "left")
        .groupBy("author_id", "title")
        .agg(count("*").alias("books"), F.sum("loans").alias("loans"))
        .groupBy("author_id")
        .agg(
            F.sum("books").alias("books"),
            F.sum("loans").alias("loans"),
            most_borrowed["title"].alias("top_title"),
        )
    )
    reader_counts = (
        with_book_column(lib.loans, lib, "author_id")
        .groupBy("author_id")
        .agg(count_distinct("reader_id").alias("readers"))
    )
    return (
        lib.authors.join(author_totals, "author_id", "left")
        .join(reader_counts, "author_id", "left")
        .select(
            "author_id",
            full_name().alias("author_name"),
            coalesce_zero("books").alias("books_count"),
            coalesce_zero("loans").alias("total_loans"),
            coalesce_zero("readers").alias("distinct_readers"),
            "top_title",
        )
    )
