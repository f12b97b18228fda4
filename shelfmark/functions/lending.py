"""Lending business rules, as column expressions over loans, readers and fines.

"Overdue" has two meanings. As a status it means still checked out and past due. In punctuality metrics
it means returned after the due date, which this module calls late. A return on the due date is on time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    datediff,
    greatest,
    lit,
    when,
)

from shelfmark.model import ACTIVE, MONEY, OVERDUE, RETURNED

LOAN_DAYS = 14
FINE_PER_DAY = 10


def full_name() -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def compute_due_date(loan_date: Column | str, loan_days: int = LOAN_DAYS) -> Column:
    return date_add(loan_date, loan_days)


def clamp_to_loan_date(day: Column) -> Column:
    """Clamp ``day`` to be no earlier than the loan date. Preserve nulls, which ``greatest`` alone would skip."""
    return when(day.isNotNull(), greatest(day, col("loan_date")))


def is_checked_out() -> Column:
    """Check whether the loan has no return date, regardless of its stored status."""
    return col("return_date").isNull()


def is_past_due(day: date) -> Column:
    return col("due_date") < lit(day)


def loan_status_as_of(day: date) -> Column:
    """Derive a loan's status as of ``day`` from its return and due dates."""
    return (
        when(~is_checked_out(), RETURNED)
        .when(is_past_due(day), OVERDUE)
        .otherwise(ACTIVE)
    )


def is_returned() -> Column:
    """Check whether the stored status is returned. Reports use it as is; only maintenance jobs recompute it."""
    return col("status") == RETURNED


def is_late() -> Column:
    """Check whether the book was returned after its due date. Return false if there is no return date."""
    return coalesce(col("return_date") > col("due_date"), lit(False))


def is_late_return() -> Column:
    return is_returned() & is_late()


def days_held() -> Column:
    return datediff("return_date", "loan_date")


def days_late() -> Column:
    return datediff("return_date", "due_date")


def compute_fine(days_overdue: Column, daily_rate: int = FINE_PER_DAY) -> Column:
    """Compute the fine for ``days_overdue`` days, with no grace period or cap."""
    return (days_overdue.cast("long") * daily_rate).cast(MONEY)


def is_unpaid() -> Column:
    return ~col("paid")
