"""Jobs that publish reports and extracts.

A run's tables are committed atomically and replace those of the previous run. Each CSV extract is stored in
``output/NAME``, which is swapped for the staged version once all of the run's extracts are complete.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shelfmark.defaults import EXTRACT_DAY
from shelfmark.functions.arithmetic import coalesce_zero
from shelfmark.functions.periods import month_label
from shelfmark.model import Library
from shelfmark.operators.frames import (
    checkpoint,
    run_concurrently,
    repartition_if_small,
    union_by_name,
    temporary_tables,
)
from shelfmark.operators.joins import fits_broadcast
from shelfmark.reports import dashboard, debt, demand, punctuality, readers, stock, wide
from shelfmark.reports.relations import with_genre, with_loan_columns
from shelfmark.sources.bi_csv import read_bi_csv, replacing_extracts, write_bi_csv
from shelfmark.sources.extracts import read_library, read_snapshot
from shelfmark.sources.store import Store

# The analysis extracts, keyed by the names the dashboard uses. Each has a label column and a value column.
ANALYSIS_EXTRACTS = {
    "top_books": demand.top_books,
    "genre_popularity": demand.genre_popularity,
    "monthly_loans": demand.monthly_loans,
    "top_readers": readers.top_readers_by_name,
    "unpaid_fines": debt.unpaid_amount_by_name,
}
CHARTED_EXTRACTS = ("genre_popularity", "monthly_loans")


def _get_standard_reports(day: date) -> dict:
    """Return the fourteen standard reports, each with the column that is summed for its control total."""
    return {
        "top_books": (demand.top_books, "times_loaned"),
        "genre_popularity": (demand.genre_popularity, "total_loans"),
        "monthly_loans": (demand.monthly_loans, "loans_count"),
        "monthly_running_total": (demand.monthly_running_total, "running_total"),
        "monthly_reader_rank": (readers.monthly_reader_rank, "rank_in_month"),
        "top_readers": (readers.top_readers, "total_loans"),
        "reader_tenure_segments": (
            partial(readers.reader_tenure_segments, day=day),
            "readers_count",
        ),
        "reliable_readers": (readers.reliable_readers, "total_loans"),
        "unpaid_fines": (debt.unpaid_fines, "unpaid_fines"),
        "avg_fine_by_genre": (debt.avg_fine_by_genre, "avg_fine_amount"),
        "never_loaned_books": (stock.never_loaned_books, "publish_year"),
        "publisher_book_counts": (stock.publisher_book_counts, "books_count"),
        "overdue_rate": (punctuality.overdue_rate, "overdue_pct"),
        "avg_days_held": (punctuality.avg_days_held, "avg_days_held"),
    }


def run_report_suite(
    spark: SparkSession, source: str, output: str | None = None, day: date = EXTRACT_DAY
) -> DataFrame:
    """Publish the fourteen standard reports from a single snapshot and return their control totals."""
    with temporary_tables(), Store(spark, output).transaction() as tx:
        lib = read_snapshot(spark, source)
        reports = _get_standard_reports(day)

        def publish_report(name: str) -> DataFrame:
            build_report, control_column = reports[name]
            return tx.replace(name, build_report(lib)).agg(
                lit(name).alias("report"),
                count("*").alias("row_count"),
                coalesce_zero(F.sum(col(control_column).cast("decimal(28,6)"))).alias(
                    "total"
                ),
            )

        return union_by_name(run_concurrently(spark, publish_report, reports).values())


def _denormalize_loans(lib: Library) -> DataFrame:
    """Build the wide loan table, repartitioning to use all cores unless a join already shuffles the loans."""
    if fits_broadcast(lib.loans) or (
        fits_broadcast(lib.books) and fits_broadcast(lib.readers)
    ):
        lib = lib.with_tables(loans=repartition_if_small(lib.loans, "loan_id"))
    return wide.loans_full(lib)


def export_loans_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the wide loan table as the CSV extract ``loans_full`` and return the rows read back from it."""
    folder = Store(spark, output).folder
    loans = _denormalize_loans(read_library(spark, source))
    with replacing_extracts(folder) as staging:
        write_bi_csv(loans, staging.path("loans_full"))
    return read_bi_csv(spark, folder.path("loans_full"), loans.schema)


def _as_dataset(name: str, metric_df: DataFrame) -> DataFrame:
    value = col("value").cast(dashboard.PANEL_VALUE_TYPE)
    return metric_df.toDF("label", "value").select(
        lit(name).alias("dataset"), "label", value
    )


def run_analysis_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the seven headline metrics, write the six CSV extracts and save the data for the three charts.

    Returns the metrics as one row per dataset and label.
    """
    lib = read_snapshot(spark, source)
    store = Store(spark, output)
    with replacing_extracts(store.folder) as staging, store.transaction() as tx:

        def export_metric(name: str) -> DataFrame:
            metric_df = checkpoint(ANALYSIS_EXTRACTS[name](lib))
            write_bi_csv(metric_df, staging.path(name))
            if name in CHARTED_EXTRACTS:
                tx.replace(f"chart_{name}", metric_df)
            return metric_df

        def publish_summary() -> DataFrame:
            metrics = punctuality.headline_metrics(lib)
            return tx.replace(
                "summary", metrics.unpivot([], metrics.columns, "label", "value")
            )

        steps = {
            "loans_full": lambda: write_bi_csv(
                _denormalize_loans(lib), staging.path("loans_full")
            ),
            **{name: partial(export_metric, name) for name in ANALYSIS_EXTRACTS},
            "summary": publish_summary,
            "punctuality": lambda: tx.replace(
                "chart_return_punctuality", punctuality.return_punctuality(lib)
            ),
        }
        results = run_concurrently(spark, lambda name: steps[name](), steps)
    return union_by_name(
        _as_dataset(name, results[name]) for name in (*ANALYSIS_EXTRACTS, "summary")
    )


def _build_dashboard_extracts(lib: Library) -> dict[str, DataFrame]:
    """Build the extracts with book and genre existence flags, since CSV cannot distinguish empty strings from nulls."""
    has_genre = col("genre_name").isNotNull().alias("has_genre")
    loans = _denormalize_loans(lib).select(
        "loan_id",
        month_label("loan_date").alias("loan_month"),
        "reader_name",
        "title",
        "genre_name",
        col("title").isNotNull().alias("has_book"),
        has_genre,
    )
    fines = with_genre(
        with_loan_columns(lib.fines, lib, "book_id"), lib, "left", spread_by="fine_id"
    ).select("fine_id", "loan_id", "amount", "paid", "genre_name", has_genre)
    return {
        "dashboard_loans": loans,
        "dashboard_fines": fines,
        "dashboard_genres": lib.genres.select("*", has_genre),
    }


def _restore_empty_string(flag: str, column: str) -> Column:
    return when(col(flag), coalesce(column, lit("")))


def refresh_dashboard(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the dashboard's CSV extracts, then use them to build and publish every panel for every filter value."""
    store = Store(spark, output)
    with temporary_tables(), replacing_extracts(
        store.folder
    ) as staging, store.transaction() as tx:
        extracts = _build_dashboard_extracts(read_snapshot(spark, source))

        def export_extract(name: str) -> DataFrame:
            write_bi_csv(extracts[name], staging.path(name))
            return read_bi_csv(spark, staging.path(name), extracts[name].schema)

        exported_dfs = run_concurrently(spark, export_extract, extracts)
        loans, fines, genres = (
            df.withColumn(
                "genre_name", _restore_empty_string("has_genre", "genre_name")
            )
            for df in exported_dfs.values()
        )
        loans = loans.withColumn("title", _restore_empty_string("has_book", "title"))
        return tx.replace(
            "dashboard_panels", dashboard.build_panels(loans, fines, genres)
        )
