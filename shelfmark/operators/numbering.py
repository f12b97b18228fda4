"""Global row numbers, running totals and next-row lookups without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    isnotnull,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from shelfmark.functions.arithmetic import literal_array_element
from shelfmark.operators.frames import COMPACT_CODEC, materialize
from shelfmark.operators.joins import HotKeyDetector, lookup_join
from shelfmark.session import get_shuffle_partitions

# monotonically_increasing_id stores the row index in the lower 33 bits and the partition id in the upper bits.
_INDEX_BITS = 33

# ``with_next_row`` sorts blocks of 2**BLOCK_BITS rows.
BLOCK_BITS = 12


def index_in_partition(monotonic_id: Column) -> Column:
    """Extract a row's 0-based index within its partition from its ``monotonically_increasing_id``."""
    return monotonic_id.bitwiseAND(2**_INDEX_BITS - 1)


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key, or 0 if the table is empty."""
    return df.agg(coalesce(F.max(key), lit(0))).first()[0]


def _compute_range_offsets(sizes: dict[int, int], start: int = 0) -> list[int]:
    """Return the starting offset of each range, given the sizes of the non-empty ranges."""
    return list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))),
            initial=start,
        )
    )


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_col``, ordered by ``order_by``, which must be unique.

    Rows are range-partitioned, sorted and materialized so that the sampled range boundaries cannot change.
    Each partition is then offset by the preceding row counts; only one count per partition is collected.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _INDEX_BITS).cast("int")
    offsets = _compute_range_offsets(
        dict(sorted_df.groupBy(partition_id).count().collect()), start
    )
    return sorted_df.withColumn(
        output_col,
        literal_array_element(offsets, "long", partition_id)
        + index_in_partition(col(output_col)),
    )


def number_rows_by_uniform_key(
    df: DataFrame, output_col: str, key: str, max_key: int
) -> DataFrame:
    """Add row numbers like ``number_rows``, for a unique ``key`` uniformly distributed from 0 to ``max_key``.

    Uses fixed-width ranges, which require no sampling or materialization.
    """
    range_width = max_key // get_shuffle_partitions(df.sparkSession) + 1
    range_id = call_function("div", col(key), lit(range_width)).cast("int")
    offsets = _compute_range_offsets(dict(df.groupBy(range_id).count().collect()))
    row_number = F.row_number().over(Window.partitionBy(range_id).orderBy(key))
    return df.withColumn(
        output_col, literal_array_element(offsets, "long", range_id) + row_number
    )


def with_running_total(
    df: DataFrame, output_col: str, value_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the running total of integer column ``value_col``, ordered by ``order_by``, which must be unique.

    As in ``number_rows``, each range partition is summed independently and offset by the preceding totals.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offsets = _compute_range_offsets(
        dict(partitioned_df.groupBy("_range").sum(value_col).collect())
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = literal_array_element(offsets, "long", col("_range")) + F.sum(
        value_col
    ).over(window)
    return partitioned_df.withColumn(output_col, total).drop("_range")


class KeyRankIndex:
    """Bitmap index of the 1-based rank of each integer ``key`` in ``df``. Lookups do not require a sort.

    Keys are stored as bits in 64-bit words, each with the rank of its last key. For dense keys, the index stays
    broadcastable at far larger sizes than a table with one row per key. Sparse keys take one word each.
    """

    def __init__(self, df: DataFrame, key: str):
        self._key = key
        self._word = shiftright(key, 6).alias("_word")
        words = (
            df.where(isnotnull(key))
            .groupBy(self._word)
            .agg(bit_or(self._shifted(1)).alias("_bits"))
        )
        words = with_running_total(
            words.withColumn("_keys", bit_count("_bits")), "_last", "_keys", ["_word"]
        )
        self.words = materialize(words.select("_word", "_bits", "_last"), COMPACT_CODEC)

    def _shifted(self, bits: int) -> Column:
        return call_function(
            "shiftleft", lit(bits).cast("long"), pmod(self._key, lit(64)).cast("int")
        )

    def add(
        self,
        df: DataFrame,
        output_col: str,
        *,
        spread_by: str,
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Add each key's rank, or null if unknown. In chained lookups, pass ``origin`` for hot key detection."""
        hot_keys = HotKeyDetector((origin or df).select("*", self._word), "_word")
        joined_df = lookup_join(
            df.select("*", self._word),
            self.words,
            "_word",
            "left",
            spread_by=spread_by,
            hot=hot_keys,
        )
        is_known = col("_bits").bitwiseAND(self._shifted(1)) != 0
        rank = col("_last") - bit_count(col("_bits").bitwiseAND(self._shifted(-2)))
        return joined_df.select(*df.columns, when(is_known, rank).alias(output_col))


def with_next_row(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the next row's ``columns`` as the struct ``next``, dropping the last row.

    Sorted rows are split into equal-sized blocks regardless of key distribution. The first row of each block
    is duplicated into the previous block, so that no adjacent pair is lost at a block boundary.
    """
    row_number = col("_place")
    block_ids = array_distinct(
        array(
            shiftright(row_number, BLOCK_BITS), shiftright(row_number - 1, BLOCK_BITS)
        )
    )
    return (
        number_rows(df, "_place", order_by)
        .withColumn("_block", explode(block_ids))
        .withColumn(
            "next",
            lead(struct(*columns)).over(
                Window.partitionBy("_block").orderBy(row_number)
            ),
        )
        .where(col("next").isNotNull())
        .drop("_place", "_block")
    )
