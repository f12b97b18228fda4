"""Report entry points. Each takes a Spark session and a ``source``: a directory of extracts or a store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmark.defaults import EXTRACT_DAY, FEATURED_GENRES, SEED
from shelfmark.reports import (
    dashboard,
    debt,
    demand,
    estimates,
    punctuality,
    readers,
    stock,
)
from shelfmark.sources.extracts import read_library
from shelfmark.sources.store import Store


def top_books(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most borrowed titles."""
    return demand.top_books(read_library(spark, source), n)


def genre_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Count loans per genre."""
    return demand.genre_popularity(read_library(spark, source))


def monthly_loans(spark: SparkSession, source: str) -> DataFrame:
    """Count loans per calendar month."""
    return demand.monthly_loans(read_library(spark, source))


def monthly_running_total(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly loan counts with a running total."""
    return demand.monthly_running_total(read_library(spark, source))


def genre_monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly loans per genre with month-over-month and year-over-year change."""
    return demand.genre_monthly_trend(read_library(spark, source))


def author_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Return each author's book count, loan count, distinct reader count and most borrowed title."""
    return demand.author_popularity(read_library(spark, source))


def never_loaned_books(spark: SparkSession, source: str) -> DataFrame:
    """Return catalogue entries that have never been borrowed."""
    return stock.never_loaned_books(read_library(spark, source))


def publisher_book_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count catalogue entries per publisher name."""
    return stock.publisher_book_counts(read_library(spark, source))


def book_turnover(spark: SparkSession, source: str) -> DataFrame:
    """Return each book's loans per copy and rank within its genre, to guide purchases and withdrawals."""
    return stock.book_turnover(read_library(spark, source))


def copy_shortage(
    spark: SparkSession, source: str, day: date = EXTRACT_DAY
) -> DataFrame:
    """Return books that ran out of copies, with the duration and size of the shortage."""
    return stock.copy_shortage(read_library(spark, source), day)


def purchase_plan(
    spark: SparkSession, source: str, day: date = EXTRACT_DAY, tolerated_days: int = 18
) -> DataFrame:
    """Return the copies to buy or withdraw to keep each book's past-year shortage within ``tolerated_days``."""
    return stock.purchase_plan(
        read_library(spark, source), day, tolerated_days=tolerated_days
    )


def daily_open_loans(
    spark: SparkSession, source: str, day: date = EXTRACT_DAY
) -> DataFrame:
    """Count issued, returned, open and overdue loans for each calendar day."""
    return stock.daily_open_loans(read_library(spark, source), day)


def top_readers(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """Return the ``n`` reader accounts with the most loans."""
    return readers.top_readers(read_library(spark, source), n)


def top_readers_by_name(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """Return the ``n`` full names with the most loans, combining accounts that share a name."""
    return readers.top_readers_by_name(read_library(spark, source), n)


def monthly_reader_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank readers by loan count within each month."""
    return readers.monthly_reader_rank(read_library(spark, source))


def reader_tenure_segments(
    spark: SparkSession, source: str, day: date = EXTRACT_DAY
) -> DataFrame:
    """Count reader accounts by time since registration."""
    return readers.reader_tenure_segments(read_library(spark, source), day)


def reliable_readers(spark: SparkSession, source: str) -> DataFrame:
    """Find readers with at least one return and no late returns."""
    return readers.reliable_readers(read_library(spark, source))


def reader_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each reader's activity, punctuality, favourite genre and debt."""
    return readers.reader_summary(read_library(spark, source))


def registration_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly reader retention for each registration cohort."""
    return readers.registration_cohorts(read_library(spark, source))


def returned_loans(spark: SparkSession, source: str) -> DataFrame:
    """List returned loans with their overdue flag and duration."""
    return punctuality.returned_loans(read_library(spark, source))


def overdue_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the late and total return counts and the percentage late."""
    return punctuality.overdue_rate(read_library(spark, source))


def avg_days_held(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean loan duration, truncated to whole days."""
    return punctuality.avg_days_held(read_library(spark, source))


def overdue_pct(spark: SparkSession, source: str) -> DataFrame:
    """Compute the percentage of late returns, rounded as on the dashboard."""
    return punctuality.headline_metrics(read_library(spark, source)).select(
        "overdue_pct"
    )


def mean_days_held(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean loan duration in days, rounded to one decimal place."""
    return punctuality.headline_metrics(read_library(spark, source)).select(
        "avg_days_held"
    )


def return_punctuality(spark: SparkSession, source: str) -> DataFrame:
    """Count on-time and late returns for the punctuality chart."""
    return punctuality.return_punctuality(read_library(spark, source))


def return_curve(
    spark: SparkSession, source: str, day: date = EXTRACT_DAY
) -> DataFrame:
    """Estimate the share of each genre's loans still open by days elapsed, right-censoring unreturned loans."""
    return punctuality.return_curve(read_library(spark, source), day)


def fine_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return the total accrued and unpaid fine amounts."""
    return debt.fine_totals(read_library(spark, source))


def unpaid_fines(spark: SparkSession, source: str) -> DataFrame:
    """Sum unpaid fines by (first name, last name)."""
    return debt.unpaid_fines(read_library(spark, source))


def unpaid_amount_by_name(spark: SparkSession, source: str) -> DataFrame:
    """Sum unpaid fines by full name."""
    return debt.unpaid_amount_by_name(read_library(spark, source))


def avg_fine_by_genre(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean fine and fine count per genre."""
    return debt.avg_fine_by_genre(read_library(spark, source))


def debtor_worklist(
    spark: SparkSession, source: str, day: date = EXTRACT_DAY
) -> DataFrame:
    """Return debtors to follow up, with unpaid fines by aging bucket and pending fines on overdue books."""
    return debt.debtor_worklist(read_library(spark, source), day)


def dashboard_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return the two dashboard KPIs: total loans and unpaid fines."""
    return dashboard.dashboard_kpis(read_library(spark, source))


def filter_by_genre(
    spark: SparkSession, source: str, genres: Sequence[str] = FEATURED_GENRES
) -> DataFrame:
    """Return the keys of the genres, books, loans and fines that match the genre filter."""
    return dashboard.rows_in_genres(read_library(spark, source), genres)


def genre_month_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate loans, readers, returns and fines by genre and month, with subtotals."""
    return dashboard.genre_month_cube(read_library(spark, source))


def approx_days_held_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the median, 90th and 99th percentiles of loan duration per genre."""
    return estimates.days_held_quantiles(read_library(spark, source))


def approx_frequent_titles(
    spark: SparkSession, source: str, min_share: float = 0.002
) -> DataFrame:
    """Estimate each month's most borrowed titles using fixed-size sketches."""
    return estimates.frequent_titles(read_library(spark, source), min_share)


def sample_loans_by_genre(
    spark: SparkSession, source: str, one_in: int = 100, seed: int = SEED
) -> DataFrame:
    """Return a reproducible weighted sample of loans, stratified so that every genre is represented."""
    return estimates.sample_loans_by_genre(read_library(spark, source), one_in, seed)


def approx_active_readers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct readers by genre and month, saving the underlying sketches as ``reader_sketches``."""
    with Store(spark, output).transaction() as tx:
        sketches = tx.replace(
            "reader_sketches", estimates.reader_sketches(read_library(spark, source))
        )
    return estimates.active_readers(sketches)
