"""Metrics computed from sketches, histograms or samples instead of the full dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from shelfmark.functions.draws import RandomColumnGenerator
from shelfmark.functions.periods import month_label, label_or_all
from shelfmark.model import Library
from shelfmark.operators.ranking import running_sum
from shelfmark.operators.sampling import stratified_sample
from shelfmark.reports.dashboard import label_cells
from shelfmark.reports.punctuality import returned_loans
from shelfmark.reports.relations import loan_month, with_book_column, with_genre

# 2**13 HyperLogLog registers: at most 8 KB per sketch, for a standard error of about 1.2%.
READER_SKETCH_BITS = 13

PERCENTILES = (50, 90, 99)

# Each month's title sketches are merged in two stages: within this many buckets, then across them.
MERGE_BUCKETS = 64


def reader_sketches(lib: Library) -> DataFrame:
    """Return the loan count and a mergeable HyperLogLog sketch of reader ids per genre and month."""
    return (
        with_genre(lib.loans, lib)
        .groupBy("genre_name", loan_month())
        .agg(
            count("*").alias("loans"),
            hll_sketch_agg("reader_id", READER_SKETCH_BITS).alias("readers"),
        )
    )


def active_readers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct readers by genre and month, with all subtotals, from any subset of ``reader_sketches``."""
    return (
        sketches.cube("genre_name", "month")
        .agg(
            F.sum("loans").alias("loans_count"),
            hll_sketch_estimate(hll_union_agg("readers")).alias("active_readers"),
        )
        .transform(label_cells)
    )


def days_held_quantiles(lib: Library) -> DataFrame:
    """Return the median and tail percentiles of loan duration per genre and overall (``*``).

    Durations are whole days, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    window = Window.partitionBy("genre_name")
    histogram = (
        with_genre(returned_loans(lib).where(col("days_held").isNotNull()), lib)
        .groupBy("genre_name", "days_held")
        .count()
        .groupingSets(
            [["genre_name", "days_held"], ["days_held"]], "genre_name", "days_held"
        )
        .agg(F.sum("count").alias("loans"))
        .withColumns(
            {
                "up_to": running_sum("loans", window.orderBy("days_held")),
                "size": F.sum("loans").over(window),
            }
        )
    )
    quantiles = [
        F.min(
            when(col("up_to") * 100 >= col("size") * percentile, col("days_held"))
        ).alias(f"p{percentile}")
        for percentile in PERCENTILES
    ]
    return (
        histogram.groupBy("genre_name")
        .agg(F.sum("loans").alias("loans_count"), *quantiles)
        .withColumn("genre_name", label_or_all("genre_name"))
    )


def frequent_titles(lib: Library, min_share: float = 0.002) -> DataFrame:
    """Find titles with at least ``min_share`` of each month's loans, using fixed-size frequent-item sketches.

    Counts are overestimated by less than a quarter of that share and never underestimated. The threshold is
    three quarters of ``min_share``, so no frequent title is missed and none below half the share is included.
    """
    threshold = 0.75 * min_share
    top_k = int(2 / min_share)
    max_tracked = int(12 / min_share)
    bucket = pmod(spark_partition_id(), lit(MERGE_BUCKETS)).alias("lane")
    sketches = (
        with_book_column(lib.loans, lib, "title")
        .select(loan_month(), bucket, "title")
        .groupBy("month", "lane")
        .agg(
            count("*").alias("loans"),
            expr(f"approx_top_k_accumulate(title, {max_tracked})").alias("titles"),
        )
        .groupBy("month")
        .agg(
            F.sum("loans").alias("month_loans"),
            expr(f"approx_top_k_combine(titles, {max_tracked})").alias("titles"),
        )
    )
    return (
        sketches.select(
            "month",
            "month_loans",
            inline(expr(f"approx_top_k_estimate(titles, {top_k})")),
        )
        .where(col("count") >= threshold * col("month_loans"))
        .select(
            month_label("month").alias("loan_month"),
            col("item").alias("title"),
            col("count").alias("times_loaned"),
            "month_loans",
        )
    )


def sample_loans_by_genre(lib: Library, one_in: int, seed: int) -> DataFrame:
    """Sample one in ``one_in`` loans, stratified by genre. Each genre's weights sum to its loan count."""
    loans = with_book_column(lib.loans, lib, "genre_id").select(
        "loan_id", "genre_id", "loan_date"
    )
    return stratified_sample(
        loans, "genre_id", one_in, RandomColumnGenerator("loan_id", seed)
    )
