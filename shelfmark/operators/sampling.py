"""Deterministic sampling. Results depend only on the seed and the ids, never on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright

from shelfmark.functions.arithmetic import ceil_divide
from shelfmark.functions.draws import RandomColumnGenerator
from shelfmark.operators.frames import materialize
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.numbering import number_rows
from shelfmark.operators.ranking import running_sum

# Each stratum is distributed uniformly over 2**BUCKET_BITS buckets, and rows are only sorted within a bucket.
BUCKET_BITS = 12


def sample_parent_keys(
    df: DataFrame, parent_df: DataFrame, key: str, rng: RandomColumnGenerator
) -> DataFrame:
    """Set ``key`` to a parent key sampled uniformly with replacement, or null if there are no parent keys.

    Contiguous keys are sampled directly. Otherwise the parent rows are numbered and a row number is sampled,
    so that gaps in the keys do not bias the sample.
    """
    key_count, min_key, max_key = parent_df.agg(
        count(key), F.min(key), F.max(key)
    ).first()
    if key_count == 0:
        return df.withColumn(key, lit(None).cast("long"))
    if max_key - min_key + 1 == key_count:
        return df.withColumn(key, rng.integer(key, min_key, max_key))
    numbered_keys = number_rows(parent_df.select(key), "_slot", [key])
    return (
        df.drop(key)
        .withColumn("_slot", rng.integer(key, 1, key_count))
        .join(numbered_keys, "_slot")
        .drop("_slot")
    )


def stratified_sample(
    df: DataFrame, stratum_col: str, downsample_factor: int, rng: RandomColumnGenerator
) -> DataFrame:
    """Sample exactly ``ceil(n / downsample_factor)`` of each stratum's ``n`` rows, with ``weight`` summing to ``n``.

    The rows with the smallest random values are selected. A histogram of those values determines how many rows
    each bucket contributes, so all rows beyond the cutoff bucket are dropped before any shuffle.
    """
    randomized_df = df.withColumn("_draw", rng.bits("sample"))
    randomized_df = randomized_df.withColumn(
        "_bucket", shiftright("_draw", 64 - BUCKET_BITS)
    )

    stratum_window = Window.partitionBy(stratum_col)
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = ceil_divide(stratum_size, downsample_factor)
    remaining_count = sample_size - (
        running_sum("count", stratum_window.orderBy("_bucket")) - col("count")
    )
    cutoffs = (
        randomized_df.groupBy(stratum_col, "_bucket")
        .count()
        .withColumns({"_needed": remaining_count, "weight": stratum_size / sample_size})
        .where(col("_needed").between(1, col("count")))
        .select(stratum_col, col("_bucket").alias("_last_bucket"), "_needed", "weight")
    )

    row_number = F.row_number().over(
        Window.partitionBy(stratum_col, "_bucket").orderBy("_draw", rng.row_id)
    )
    return (
        lookup_join(
            randomized_df, materialize(cutoffs), stratum_col, spread_by=rng.row_id
        )
        .where(col("_bucket") <= col("_last_bucket"))
        .withColumn("_place", row_number)
        .where(
            (col("_bucket") < col("_last_bucket")) | (col("_place") <= col("_needed"))
        )
        .select(*df.columns, "weight")
    )
