"""Lending rules as DataFrame transformations, shared by the loader, the fines job and the test data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, isnotnull, lit

from shelfmark.functions import lending
from shelfmark.functions.lending import FINE_PER_DAY, LOAN_DAYS
from shelfmark.model import AMOUNT, FINES
from shelfmark.operators.numbering import number_rows


def with_loan_dates(
    raw_loans: DataFrame, day: date, loan_days: int = LOAN_DAYS
) -> DataFrame:
    """Derive ``due_date``, ``return_date`` and ``status`` from ``loan_date`` and ``delay_days``."""
    return (
        raw_loans.withColumn(
            "due_date", lending.compute_due_date("loan_date", loan_days)
        )
        .withColumn(
            "return_date",
            lending.clamp_to_loan_date(date_add("due_date", "delay_days")),
        )
        .withColumn("status", lending.loan_status_as_of(day))
    )


def assess_fines(loans: DataFrame, per_day: int = FINE_PER_DAY) -> DataFrame:
    """Compute a fine for each late return, issued on its return date. Drop fines that overflow the amount column."""
    amount = lending.compute_fine(lending.days_late(), per_day).try_cast(AMOUNT)
    return (
        loans.where(lending.is_late_return())
        .select(
            "loan_id", amount.alias("amount"), col("return_date").alias("issued_date")
        )
        .where(isnotnull("amount"))
    )


def late_return_fines(
    loans: DataFrame, first_id: int = 1, per_day: int = FINE_PER_DAY
) -> DataFrame:
    """Return the assessed fines as unpaid rows for the fines table, with sequential IDs in ``loan_id`` order."""
    fines = number_rows(assess_fines(loans, per_day), FINES.key, ["loan_id"], first_id)
    return fines.withColumn("paid", lit(False)).select(*FINES.columns)
