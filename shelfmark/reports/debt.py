"""Reports on accrued fines and outstanding reader balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lit

from shelfmark.functions.arithmetic import sum_money, truncating_divide
from shelfmark.functions.lending import (
    compute_fine,
    full_name,
    is_checked_out,
    is_past_due,
    is_unpaid,
)
from shelfmark.model import Library
from shelfmark.operators.frames import union_by_name
from shelfmark.operators.ranking import with_rank
from shelfmark.reports.relations import (
    book_totals_with_genre,
    fines_per_loan,
    reader_names,
    unpaid_per_reader,
)


def fine_totals(lib: Library) -> DataFrame:
    """Return the total accrued and unpaid fine amounts."""
    return lib.fines.agg(
        sum_money().alias("accrued_amount"),
        sum_money(where=is_unpaid()).alias("unpaid_amount"),
    )


def unpaid_fines(lib: Library) -> DataFrame:
    """Sum unpaid fines by (first name, last name), largest first. Different pairs can produce the same full name."""
    return (
        unpaid_per_reader(lib)
        .join(lib.readers, "reader_id")
        .groupBy("first_name", "last_name")
        .agg(sum_money("unpaid_amount").alias("unpaid_fines"))
        .select(full_name().alias("reader_name"), "unpaid_fines")
        .orderBy(desc("unpaid_fines"), "reader_name")
    )


def unpaid_amount_by_name(lib: Library) -> DataFrame:
    """Sum unpaid fines by full name, largest first, regardless of how it splits into first and last name."""
    return (
        unpaid_per_reader(lib)
        .join(reader_names(lib), "reader_id")
        .groupBy("reader_name")
        .agg(sum_money("unpaid_amount").alias("unpaid_amount"))
        .orderBy(desc("unpaid_amount"), "reader_name")
    )


def avg_fine_by_genre(lib: Library) -> DataFrame:
    """Return the mean fine (truncated to six decimal places) and fine count per genre, highest mean first."""
    per_book = (
        fines_per_loan(lib.fines)
        .join(lib.loans, "loan_id")
        .groupBy("book_id")
        .agg(
            sum_money("accrued_amount").alias("amount"),
            F.sum("fines_count").alias("fines"),
        )
    )
    mean = truncating_divide(sum_money(), F.sum("fines"), places=6).cast(
        "decimal(18,6)"
    )
    return (
        book_totals_with_genre(per_book, lib)
        .groupBy("genre_name")
        .agg(mean.alias("avg_fine_amount"), F.sum("fines").alias("fines_count"))
        .orderBy(desc("avg_fine_amount"), "genre_name")
    )


def debtor_worklist(lib: Library, day: date) -> DataFrame:
    """Rank readers with unpaid fines or overdue books as of ``day`` by their unpaid plus pending fines."""
    age_days = datediff(lit(day), "issued_date")
    aging_buckets = {
        "unpaid_amount": None,
        "unpaid_0_30": age_days <= 30,
        "unpaid_31_90": age_days.between(31, 90),
        "unpaid_over_90": age_days > 90,
    }
    unpaid_per_loan = (
        lib.fines.where(is_unpaid())
        .groupBy("loan_id")
        .agg(
            *(
                sum_money(where=in_bucket).alias(name)
                for name, in_bucket in aging_buckets.items()
            )
        )
        .join(lib.loans, "loan_id")
        .select("reader_id", *aging_buckets)
    )
    pending_fines = lib.loans.where(is_checked_out() & is_past_due(day)).select(
        "reader_id", compute_fine(datediff(lit(day), "due_date")).alias("pending")
    )
    balances = (
        union_by_name([unpaid_per_loan, pending_fines])
        .groupBy("reader_id")
        .agg(
            *(sum_money(name).alias(name) for name in aging_buckets),
            count("pending").alias("overdue_loans"),
            sum_money("pending").alias("pending_amount"),
        )
        .where((col("unpaid_amount") > 0) | (col("overdue_loans") > 0))
        .withColumn("exposure", col("unpaid_amount") + col("pending_amount"))
    )
    debtors = reader_names(lib).join(balances, "reader_id")
    return with_rank(
        debtors, "debt_rank", by="exposure", spread_by="reader_id", band_width=1000
    ).drop("exposure")
