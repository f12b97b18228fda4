"""Skew-aware joins for data in which a few hot keys account for most of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from shelfmark.operators.frames import (
    cached,
    estimated_bytes,
    materialize,
    partition_count_by_size,
    partition_count_by_rows,
)
from shelfmark.session import get_shuffle_partitions

SAMPLE_ONE_IN = 100
MIN_SAMPLED_ROWS = 5

# A key is hot if its rows fill at least this fraction of an average shuffle partition.
HOT_KEY_PARTITION_FRACTION = 0.25
SALTS_PER_PARTITION = 16
MAX_SALTS = 16384

KEY_RANGES = 16

# Task memory budget in ``chained_lookup_join``: bytes of parent data per narrow row that a task normally processes.
HELD_BYTES = 768


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size figure for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _key_columns(on: str | Sequence[str]) -> tuple[str, ...]:
    return (on,) if isinstance(on, str) else tuple(on)


def _key_hash_in(on: str | Sequence[str], hashes: Collection[int]) -> Column:
    """Build a predicate matching keys whose hash is in ``hashes``. Uses one SQL string to avoid a JVM call per value."""
    columns = ", ".join(f"`{name}`" for name in _key_columns(on))
    return expr(
        f"xxhash64({columns}) IN ({', '.join(f'{value}L' for value in hashes)})"
        if hashes
        else "false"
    )


class HotKeyDetector:
    """Detects the hot values of one or more join keys of ``table``, lazily and from a single sample.

    A key has at most ``1 / HOT_KEY_PARTITION_FRACTION`` hot values per shuffle partition. They are identified
    by their hashes, which affect only partitioning and never the result.
    """

    def __init__(self, table: DataFrame, *keys: str | Sequence[str]):
        self.table = table
        self._keys = [_key_columns(key) for key in keys]

    def hashes(self, on: str | Sequence[str]) -> dict[int, float]:
        """Map the hash of each hot value to the number of shuffle partitions its rows would fill."""
        key_index = self._keys.index(_key_columns(on))
        return {
            row.hash: row.partitions
            for row in sorted(self._found)
            if row.which == key_index
        }

    def is_hot(self, on: str | Sequence[str]) -> Column:
        return _key_hash_in(on, self.hashes(on))

    @cached_property
    def _found(self) -> list[Row]:
        sample = self.table.select(
            array(*(xxhash64(*key) for key in self._keys)).alias("hashes")
        )
        sample = sample.sample(1 / SAMPLE_ONE_IN, seed=0)
        counts = (
            sample.select(posexplode("hashes").alias("which", "hash"))
            .groupBy("which", "hash")
            .count()
        )
        sample_size = counts.agg(F.sum("count")).scalar() / len(self._keys)
        partitions = (
            col("count") / sample_size * get_shuffle_partitions(self.table.sparkSession)
        )
        estimates = counts.where(col("count") >= MIN_SAMPLED_ROWS).withColumn(
            "partitions", partitions
        )
        return estimates.where(
            col("partitions") >= HOT_KEY_PARTITION_FRACTION
        ).collect()


@dataclass(frozen=True)
class KeySalter:
    """Salts hot keys to spread their rows across partitions, and replicates only the matching parent rows.

    ``spread_by`` is a column that varies among the rows of one key. Without hot keys, both sides are unchanged.
    """

    on: Sequence[str]
    spread_by: str
    hot: HotKeyDetector

    @property
    def needed(self) -> bool:
        return bool(self.hot.hashes(self.on))

    @property
    def keys(self) -> list[str]:
        return [*self.on, "_salt"] if self.needed else list(self.on)

    def deal(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_salt", pmod(F.hash(self.spread_by), self._salts()))
            if self.needed
            else rows
        )

    def repeat(self, parent: DataFrame) -> DataFrame:
        return (
            parent.withColumn("_salt", explode(sequence(lit(0), self._salts() - 1)))
            if self.needed
            else parent
        )

    def join(
        self, salted: DataFrame, parent: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return salted.join(self.repeat(parent), self.keys, how).drop("_salt")

    def _salts(self) -> Column:
        """Return each key's salt count, proportional to its row count so only a few parent copies are added per partition.

        Counts are rounded up to a power of four to limit the number of branches in the expression.
        """
        hashes_by_salt_count: dict[int, list[int]] = {}
        for key_hash, partitions in self.hot.hashes(self.on).items():
            salt_count = 4 ** math.ceil(math.log(partitions * SALTS_PER_PARTITION, 4))
            hashes_by_salt_count.setdefault(min(salt_count, MAX_SALTS), []).append(
                key_hash
            )
        return coalesce(
            *(
                when(_key_hash_in(self.on, hashes), salt_count)
                for salt_count, hashes in hashes_by_salt_count.items()
            ),
            lit(1),
        )


def lookup_join(
    rows: DataFrame,
    parent: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeyDetector | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``parent`` table that has at most a few rows per join key.

    A small parent is broadcast, and a small ``rows`` prefilters the parent with a semi join, so the large side
    is not shuffled. Otherwise hot keys are detected by sampling and salted with ``KeySalter``. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. When chaining lookups, pass the source table's detector
    as ``hot``; that table is then sized and sampled instead of ``rows``, which avoids recomputing earlier joins.
    """
    join_keys = list(_key_columns(on))
    if fits_broadcast(parent) or (how == "inner" and fits_broadcast(rows)):
        return rows.join(parent, join_keys, how)
    hot = hot or HotKeyDetector(rows, join_keys)
    if fits_broadcast(hot.table):
        return rows.join(
            parent.join(hot.table.select(*join_keys), join_keys, "left_semi"),
            join_keys,
            how,
        )
    salter = KeySalter(join_keys, spread_by, hot)
    return salter.join(salter.deal(rows), parent, how)


def _estimate_row_bytes(table: DataFrame) -> float:
    """Estimate a row's size in a hash table: its string bytes, a word per column and six words for its key and entry."""
    string_lengths = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in table.dtypes
        if dtype == "string"
    )
    return 8 * (len(table.columns) + 6) + (
        table.agg(avg(sum(string_lengths, lit(0)))).first()[0] or 0
    )


def chained_lookup_join(
    rows: DataFrame,
    first_parent: DataFrame,
    on: str,
    second_parent: DataFrame,
    second_on: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Left join ``rows`` to two large parent tables, shuffling ``rows`` only once, before the joins widen them.

    Rows are bucketed by their join key to ``first_parent``. Each ``second_parent`` row is shuffled once per bucket
    that references it, instead of once per child row. The bucket count scales with the data to bound bucket size.
    """
    num_buckets = partition_count_by_rows(
        rows, _estimate_row_bytes(second_parent) / HELD_BYTES
    )
    salter = KeySalter([on], spread_by, HotKeyDetector(rows, on))
    bucket = pmod(F.hash(*salter.keys), lit(num_buckets))
    rows, first_parent = salter.deal(rows).withColumn("_bucket", bucket), salter.repeat(
        first_parent
    ).withColumn("_bucket", bucket)
    buckets_by_key = rows.groupBy(second_on).agg(
        collect_set("_bucket").alias("_bucket")
    )
    second_parent = second_parent.join(buckets_by_key, second_on).withColumn(
        "_bucket", explode("_bucket")
    )
    rows, first_parent, second_parent = (
        df.repartitionById(num_buckets, "_bucket")
        for df in (rows, first_parent, second_parent)
    )
    return (
        rows.join(first_parent.hint("merge"), [*salter.keys, "_bucket"], "left")
        .join(second_parent.hint("shuffle_hash"), [second_on, "_bucket"], "left")
        .drop("_salt", "_bucket")
    )


def with_group_aggregates(
    rows: DataFrame, group_cols: Sequence[str], *aggregates: Column, spread_by: str
) -> DataFrame:
    """Add group-level aggregates to each row. Avoids a window function, which would put a whole group in one task."""
    rows = materialize(rows)
    return lookup_join(
        rows,
        rows.groupBy(*group_cols).agg(*aggregates),
        group_cols,
        spread_by=spread_by,
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame,
    on: str,
    *,
    spread_by: str,
    partitions: int | None = None,
    fixed: DataFrame | None = None,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an inner ``lookup_join`` equivalent for joining the same ``rows`` to a new parent in every iteration.

    The rows are salted, shuffled, sorted and cached once, so each iteration shuffles only its parent. A ``fixed``
    parent, which is the same in every iteration, is joined once up front.
    """
    salter = KeySalter([on], spread_by, HotKeyDetector(rows, on))
    partitions = partitions or partition_count_by_size(rows)
    salted = (
        salter.deal(rows)
        .repartition(partitions, *salter.keys)
        .sortWithinPartitions(*salter.keys)
    )
    with ExitStack() as stack:
        cached_rows = stack.enter_context(cached(salted))
        if fixed is not None:
            cached_rows = stack.enter_context(
                cached(
                    cached_rows.hint("merge").join(salter.repeat(fixed), salter.keys)
                )
            )
            salted.unpersist()
        yield lambda parent: salter.join(cached_rows.hint("merge"), parent)


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a filter covering every integer ``key`` in the batch, for Parquet data skipping on a sorted table.

    Uses about ``KEY_RANGES`` tight ranges, so that one old key among new ones does not force a scan of all in between.
    """
    non_null_rows = batch.where(isnotnull(key))
    bounds = (F.min(key), F.max(key))
    low, high = non_null_rows.agg(*bounds).first()
    if low is None:
        return lit(False)
    range_id = call_function("div", col(key), lit((high - low) // KEY_RANGES + 1))
    ranges = non_null_rows.groupBy(range_id).agg(*bounds).collect()
    return reduce(or_, (col(key).between(low, high) for _, low, high in ranges))


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: str, spread_by: str | None = None
) -> DataFrame:
    """Semi join a large table to a small batch on an integer ``key``, which must be unique in the batch.

    If the table may be skewed on ``key``, pass a column that varies among the rows of one key as ``spread_by``.
    """
    pruned = table.where(build_key_range_filter(batch, key))
    if spread_by:
        return lookup_join(
            pruned, batch.select(key), key, "left_semi", spread_by=spread_by
        )
    return pruned.join(batch, key, "left_semi")


def flag_orphans(
    rows: DataFrame, parent: DataFrame, on: str, flag_col: str, *, spread_by: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose foreign key is non-null but has no match in ``parent``.

    A large parent is anti joined with the distinct keys only. Usually few keys are unmatched, so the
    rows themselves can be flagged without a shuffle.
    """
    parent_keys = parent.select(on)
    if fits_broadcast(parent_keys):
        joined = rows.join(parent_keys.withColumn(flag_col, lit(False)), on, "left")
        return joined.select(
            *rows.columns, coalesce(flag_col, isnotnull(on)).alias(flag_col)
        )
    unmatched_keys = materialize(
        rows.select(on)
        .where(isnotnull(on))
        .distinct()
        .join(parent_keys, on, "left_anti")
    )
    joined = lookup_join(
        rows,
        unmatched_keys.withColumn(flag_col, lit(True)),
        on,
        "left",
        spread_by=spread_by,
    )
    return joined.select(*rows.columns, isnotnull(flag_col).alias(flag_col))
