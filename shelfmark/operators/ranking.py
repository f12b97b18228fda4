"""Ranking and top-N operators that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, row_number

from shelfmark.operators.frames import materialize
from shelfmark.operators.joins import lookup_join


def running_sum(value_col: Column | str, window: WindowSpec) -> Column:
    """Return the cumulative sum of ``value_col``, including the current row. Intended for windows of bounded size."""
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_rank(
    rows: DataFrame,
    output_col: str,
    by: str,
    within: Sequence[str] = (),
    *,
    spread_by: str,
    band_width: int | None = None,
) -> DataFrame:
    """Add each row's rank within its group, ordered by ``by`` descending. Ties share a rank, as in SQL ``RANK``.

    Ranks are computed on the distinct values of ``by``, which must be non-null, and joined back. Counts
    that sum to n have at most ``sqrt(2n)`` distinct values, so their window stays small. For high-cardinality
    values, such as money, set ``band_width``: one window then runs within each band and another over band totals.
    """

    def count_higher_rows(order_col: str, *group_cols: str) -> Column:
        return running_sum(
            "count", Window.partitionBy(*group_cols).orderBy(desc(order_col))
        ) - col("count")

    rows = materialize(rows)
    value_counts = rows.groupBy(*within, by).count()
    higher_count = count_higher_rows(by, *within)
    if band_width:
        value_counts = value_counts.withColumn("band", floor(col(by) / band_width))
        band_counts = value_counts.groupBy(*within, "band").agg(
            F.sum("count").alias("count")
        )
        offsets = band_counts.select(
            *within, "band", count_higher_rows("band", *within).alias("offset")
        )
        value_counts = value_counts.join(offsets, [*within, "band"])
        higher_count = col("offset") + count_higher_rows(by, *within, "band")
    ranks = materialize(
        value_counts.select(*within, by, (higher_count + 1).alias(output_col))
    )
    return lookup_join(rows, ranks, [*within, by], spread_by=spread_by).select(
        *rows.columns, output_col
    )


def top_per_group(
    rows: DataFrame, within: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``position``.

    Spark applies the limit map-side as long as ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so large groups are pruned before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return rows.withColumn("position", position).where(col("position") <= n)
