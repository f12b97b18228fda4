"""Reports on late returns and loan duration. All except ``return_curve`` use only loans with status ``returned``.

The standard reports and the dashboard round the same two metrics differently: ``overdue_rate`` rounds
half up and ``avg_days_held`` truncates, while ``headline_metrics`` rounds half to even.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    least,
    lit,
    product,
    stack,
)

from shelfmark.functions.arithmetic import percentage, safe_divide, truncating_divide
from shelfmark.functions.lending import days_held, is_late, is_checked_out, is_returned
from shelfmark.model import Library
from shelfmark.operators.ranking import running_sum
from shelfmark.reports.relations import with_genre

# Slice labels for the punctuality chart.
ON_TIME_LABEL = "Вовремя"
LATE_LABEL = "Просрочено"


def returned_loans(lib: Library) -> DataFrame:
    """Filter to returned loans and add the ``is_overdue`` and ``days_held`` columns."""
    return lib.loans.where(is_returned()).withColumns(
        {"is_overdue": is_late(), "days_held": days_held()}
    )


def _return_counts(lib: Library) -> DataFrame:
    return returned_loans(lib).agg(
        count_if("is_overdue").alias("overdue_count"),
        count("*").alias("returned_total"),
    )


def overdue_rate(lib: Library) -> DataFrame:
    """Compute the late and total return counts and the percentage late, which is null if there are no returns."""
    overdue_pct = percentage(col("overdue_count"), col("returned_total"))
    return _return_counts(lib).withColumn(
        "overdue_pct", overdue_pct.cast("decimal(5,2)")
    )


def avg_days_held(lib: Library) -> DataFrame:
    """Compute the mean loan duration, truncated to whole days."""
    mean = truncating_divide(F.sum("days_held"), count("days_held"))
    return returned_loans(lib).agg(mean.cast("int").alias("avg_days_held"))


def headline_metrics(lib: Library) -> DataFrame:
    """Compute ``overdue_pct`` to two decimal places and ``avg_days_held`` to one, both as doubles."""
    return returned_loans(lib).agg(
        bround(percentage(count_if("is_overdue"), count("*")), 2)
        .cast("double")
        .alias("overdue_pct"),
        bround(safe_divide(F.sum("days_held"), count("days_held")), 1)
        .cast("double")
        .alias("avg_days_held"),
    )


def return_punctuality(lib: Library) -> DataFrame:
    """Compute the count and share of on-time and late returns. Labels depend on ``is_overdue``, not slice size."""
    late = col("overdue_count")
    total = col("returned_total")
    slices = stack(
        lit(2),
        lit(False),
        lit(ON_TIME_LABEL),
        total - late,
        lit(True),
        lit(LATE_LABEL),
        late,
    )
    return (
        _return_counts(lib)
        .select(slices.alias("is_overdue", "label", "loans_count"), total)
        .where(col("loans_count") > 0)
        .withColumn(
            "share_pct", bround(percentage(col("loans_count"), total), 1).cast("double")
        )
        .drop("returned_total")
    )


def return_curve(lib: Library, day: date) -> DataFrame:
    """Compute a Kaplan-Meier survival curve per genre: the share of loans still open after each number of days.

    A mean over returned loans misses the longest-running ones, so loans still open on ``day`` are
    right-censored at that date. Loans marked returned without a return date are excluded.
    """
    observed_days = greatest(
        datediff(least("return_date", lit(day)), "loan_date"), lit(0)
    )
    loans = lib.loans.where(
        (col("loan_date") <= lit(day)) & ~(is_returned() & is_checked_out())
    )
    genre_window = Window.partitionBy("genre_name")
    conditional_survival = 1 - col("returns") / col("loans_out")
    return (
        with_genre(loans, lib)
        .groupBy("genre_name", observed_days.alias("days_held"))
        .agg(
            count("*").alias("loans"),
            count_if(col("return_date") <= lit(day)).alias("returns"),
        )
        .withColumn(
            "loans_out", running_sum("loans", genre_window.orderBy(desc("days_held")))
        )
        .where(col("returns") > 0)
        .withColumn(
            "still_out_share",
            product(conditional_survival).over(genre_window.orderBy("days_held")),
        )
        .select("genre_name", "days_held", "loans_out", "returns", "still_out_share")
    )
