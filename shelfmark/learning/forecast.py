"""Forecast monthly demand per genre from seasonality and trend.

Each forecast is a weighted mean of the same month in all previous years, preserving each genre's seasonality.
Each year is rescaled to the latest year's level and extrapolated by the trend, with recent years weighted most.
The trend is the year-over-year growth in monthly loans, also weighted towards recent
months. If a genre has no history for the calendar month, the forecast falls back to the mean of its months. After
the first aggregation there is one row per genre and month, so window partitions stay small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    explode,
    first,
    floor,
    isnotnull,
    lag,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from shelfmark.defaults import QUARTER_CUTOFF
from shelfmark.functions.arithmetic import coalesce_zero
from shelfmark.functions.periods import month_label, month_number
from shelfmark.learning.evaluation import BASELINE, MODEL, report_metrics
from shelfmark.operators.frames import materialize, temporary_tables
from shelfmark.reports.relations import loans_per_genre_and_month
from shelfmark.sources.extracts import read_library
from shelfmark.sources.store import Store

# Loan count at which a genre's own growth and the library-wide growth get equal weight.
GROWTH_PRIOR_LOANS = 2000

# Pseudo-count that shrinks library-wide growth towards zero, so that small samples do not produce a trend.
STEADY_PRIOR_LOANS = 20

# Exponential decay per month for the weights in the trend estimate.
MONTHLY_DECAY = 0.7

# Exponential decay per year for the weights in the seasonal estimate.
YEARLY_DECAY = 0.5


def _build_monthly_history(counts_df: DataFrame) -> DataFrame:
    """Build each genre's monthly series from its first loan up to the cutoff, filling missing months with zero."""
    past_df = counts_df.where(col("offset") < 0)
    return (
        past_df.groupBy("genre_name")
        .agg(sequence(F.min("offset"), lit(-1)).alias("offsets"))
        .select("genre_name", explode("offsets").alias("offset"))
        .join(past_df, ["genre_name", "offset"], "left")
        .withColumn("loans", coalesce_zero("loans"))
        .withColumn(
            "year_before",
            lag("loans", 12).over(Window.partitionBy("genre_name").orderBy("offset")),
        )
    )


def _with_growth(history_df: DataFrame) -> DataFrame:
    weight = when(
        col("year_before") > 0, F.pow(lit(MONTHLY_DECAY), -1 - col("offset"))
    ).otherwise(0)
    current_sum = F.sum(weight * col("loans"))
    prior_year_sum = F.sum(weight * coalesce_zero("year_before"))
    overall_growth = history_df.agg(
        (current_sum + STEADY_PRIOR_LOANS) / (prior_year_sum + STEADY_PRIOR_LOANS)
    ).scalar()
    genre_window = Window.partitionBy("genre_name")
    growth = (col("now") + GROWTH_PRIOR_LOANS * overall_growth) / (
        col("before") + GROWTH_PRIOR_LOANS
    )
    return history_df.withColumns(
        {
            "now": current_sum.over(genre_window),
            "before": prior_year_sum.over(genre_window),
        }
    ).withColumn("growth", growth)


def _with_level_adjustment(history_df: DataFrame) -> DataFrame:
    """Add ``years_ago``, the yearly total ``in_year``, and ``levelled``: loans rescaled to the latest year's level.

    A genre's first year may be incomplete, so it is compared with the same months of the latest year.
    """
    history_df = history_df.withColumn("years_ago", floor((-1 - col("offset")) / 12))
    month_window = Window.partitionBy("genre_name", pmod("offset", lit(12))).orderBy(
        "years_ago"
    )
    year_window = Window.partitionBy("genre_name", "years_ago")
    scale = try_divide(F.sum("last_year").over(year_window), col("in_year"))
    adjusted_loans = when(col("years_ago") == 0, col("loans")).otherwise(
        col("loans") * scale
    )
    window_columns = {
        "last_year": first("loans").over(month_window),
        "in_year": F.sum("loans").over(year_window),
    }
    return history_df.withColumns(window_columns).withColumn("levelled", adjusted_loans)


def forecast_months(counts_df: DataFrame, cutoff: date, months: int) -> DataFrame:
    """Forecast ``months`` months from the ``cutoff`` month onward, given ``loans`` per ``genre_name`` and ``month``.

    ``baseline_loans`` is the trailing twelve-month mean, and ``actual_loans`` is the observed count in ``counts_df``.
    """
    counts_df = materialize(counts_df).select(
        "genre_name",
        (month_number("month") - month_number(lit(cutoff))).alias("offset"),
        "loans",
    )
    lag_months = col("target") - col("offset")
    projected_loans = col("levelled") * F.pow(
        "growth", lag_months / 12 - col("years_ago")
    )
    weight = when(
        lag_months % 12 == 0,
        F.pow(lit(YEARLY_DECAY), "years_ago") * (col("in_year") + 1),
    )
    seasonal_mean = try_divide(
        F.sum(weight * projected_loans), F.sum(when(isnotnull("levelled"), weight))
    )
    return (
        _with_level_adjustment(_with_growth(_build_monthly_history(counts_df)))
        .withColumn("target", explode(sequence(lit(0), lit(months - 1))))
        .groupBy("genre_name", "target")
        .agg(
            F.round(coalesce(seasonal_mean, avg(projected_loans)), 9).alias("forecast"),
            (F.sum(when(col("years_ago") == 0, col("loans"))) / 12).alias(
                "baseline_loans"
            ),
        )
        .join(
            counts_df.withColumnRenamed("offset", "target"),
            ["genre_name", "target"],
            "left",
        )
        .select(
            "genre_name",
            month_label(add_months(lit(cutoff), "target")).alias("loan_month"),
            col("forecast").alias("forecast_loans"),
            "baseline_loans",
            coalesce_zero("loans").alias("actual_loans"),
        )
    )


def compute_forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Compute the total absolute error, and its ratio to actual loans (WAPE), for the model and the baseline."""
    absolute_error = F.sum(F.abs(col("loans") - col("actual_loans")))
    return (
        forecasts_df.withColumnsRenamed(
            {"forecast_loans": MODEL, "baseline_loans": BASELINE}
        )
        .unpivot("actual_loans", [MODEL, BASELINE], "predictor", "loans")
        .groupBy("predictor")
        .agg(
            absolute_error.alias("absolute_error"),
            try_divide(absolute_error, F.sum("actual_loans")).alias("relative_error"),
        )
    )


@temporary_tables()
def forecast_genre_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = QUARTER_CUTOFF,
    months: int = 3,
) -> DataFrame:
    """Forecast monthly loans per genre from ``cutoff`` onward, and publish ``genre_forecasts`` and error metrics."""
    counts_df = loans_per_genre_and_month(read_library(spark, source))
    with Store(spark, output).transaction() as tx:
        forecasts_df = tx.replace(
            "genre_forecasts", forecast_months(counts_df, cutoff, months)
        )
        report_metrics(tx, "genre_forecasts", compute_forecast_errors(forecasts_df))
    return forecasts_df
