"""Joins and aggregations shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from shelfmark.functions.arithmetic import sum_money
from shelfmark.functions.lending import full_name, is_unpaid
from shelfmark.functions.periods import month_start
from shelfmark.model import Library
from shelfmark.operators.joins import lookup_join


def loan_month() -> Column:
    """Return the first day of the loan's month, aliased as ``month``."""
    return month_start("loan_date").alias("month")


def count_loans_by(lib: Library, *keys: Column | str) -> DataFrame:
    """Return the loan count grouped by ``keys``, aliased as ``loans``."""
    return lib.loans.groupBy(*keys).agg(count("*").alias("loans"))


def reader_names(lib: Library) -> DataFrame:
    return lib.readers.select("reader_id", full_name().alias("reader_name"))


def with_loan_columns(fines: DataFrame, lib: Library, *columns: str) -> DataFrame:
    """Left join the given loan columns onto ``fines``; they are null for fines with no matching loan."""
    return lookup_join(
        fines,
        lib.loans.select("loan_id", *columns),
        "loan_id",
        "left",
        spread_by="fine_id",
    )


def with_book_column(
    df: DataFrame,
    lib: Library,
    column: str,
    how: str = "inner",
    spread_by: str = "loan_id",
) -> DataFrame:
    """Join a column from the books table onto ``df``, which may be skewed on ``book_id``."""
    return lookup_join(
        df, lib.books.select("book_id", column), "book_id", how, spread_by=spread_by
    )


def with_genre_name(
    df: DataFrame, lib: Library, how: str = "inner", spread_by: str = "book_id"
) -> DataFrame:
    return lookup_join(df, lib.genres, "genre_id", how, spread_by=spread_by)


def with_genre(
    df: DataFrame, lib: Library, how: str = "inner", spread_by: str = "loan_id"
) -> DataFrame:
    """Join ``genre_id`` and ``genre_name`` onto ``df``, which may be skewed on ``book_id``."""
    return with_genre_name(
        with_book_column(df, lib, "genre_id", how=how, spread_by=spread_by),
        lib,
        how,
        spread_by,
    )


def books_read(lib: Library) -> DataFrame:
    """Return distinct reader and book pairs with their ``genre_id``, excluding loans with no matching book."""
    return (
        with_book_column(lib.loans, lib, "genre_id")
        .select("reader_id", "book_id", "genre_id")
        .distinct()
    )


def book_totals_with_genre(book_totals: DataFrame, lib: Library) -> DataFrame:
    """Add ``genre_name`` to per-book aggregates, excluding books with no matching genre."""
    return with_genre_name(
        book_totals.join(lib.books.select("book_id", "genre_id"), "book_id"), lib
    )


def loans_per_genre_and_month(lib: Library) -> DataFrame:
    """Count ``loans`` per ``genre_name`` and ``month``, excluding loans with no matching book or genre."""
    return (
        with_genre(lib.loans, lib)
        .groupBy("genre_name", loan_month())
        .agg(count("*").alias("loans"))
    )


def fines_per_loan(fines: DataFrame) -> DataFrame:
    """Aggregate fines to one row per loan to avoid fan-out when joining to the loans table."""
    return fines.groupBy("loan_id").agg(
        count("*").alias("fines_count"),
        sum_money().alias("accrued_amount"),
        sum_money(where=is_unpaid()).alias("unpaid_amount"),
    )


def unpaid_per_reader(lib: Library) -> DataFrame:
    """Return ``unpaid_amount`` for each reader id with unpaid fines, excluding fines with no matching loan."""
    return (
        fines_per_loan(lib.fines.where(is_unpaid()))
        .join(lib.loans, "loan_id")
        .groupBy("reader_id")
        .agg(sum_money("unpaid_amount").alias("unpaid_amount"))
    )
