"""Data profiling statistics for a set of tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shelfmark.functions.arithmetic import coalesce_zero
from shelfmark.model import STORED_TABLES, Library, Table
from shelfmark.operators.frames import union_by_name
from shelfmark.quality.fields import NOT_NULL
from shelfmark.quality.screening import is_rejected, with_rejection_reason
from shelfmark.quality.soundness import Audit


def column_profile(lib: Library, tables: Iterable[Table] = STORED_TABLES) -> DataFrame:
    """Return the row count, null count and exact distinct count of every column, scanning each table once."""

    def profile_table(table: Table) -> DataFrame:
        column_stats = [
            struct(
                lit(table.name).alias("table_name"),
                lit(name).alias("column_name"),
                lit(position).alias("position"),
                count("*").alias("row_count"),
                (count("*") - count(name)).alias("null_count"),
                count_distinct(name).alias("distinct_count"),
            )
            for position, name in enumerate(table.columns, start=1)
        ]
        return (
            lib[table.name]
            .agg(array(*column_stats).alias("columns"))
            .select(inline("columns"))
        )

    return union_by_name(map(profile_table, tables))


def _summarize_table(
    df: DataFrame, table: Table, row_count: Column, violations: Column
) -> DataFrame:
    return df.agg(
        lit(table.name).alias("table_name"),
        coalesce_zero(row_count).alias("row_count"),
        F.min(table.key).alias("min_id"),
        F.max(table.key).alias("max_id"),
        coalesce_zero(violations).alias("violations"),
    )


def key_summary(lib: Library, tables: Iterable[Table] = STORED_TABLES) -> DataFrame:
    """Return each table's row count, key range and violation count.

    A violation is a row with a duplicate key, a missing required value or an orphaned foreign key.
    """

    def summarize_keys(table: Table) -> DataFrame:
        counts_by_key = (
            with_rejection_reason(lib[table.name], table, lib, rules=[NOT_NULL])
            .groupBy(table.key)
            .agg(count("*").alias("rows"), count_if(is_rejected()).alias("broken"))
        )
        violations = when(col("rows") > 1, col("rows")).otherwise(col("broken"))
        return _summarize_table(counts_by_key, table, F.sum("rows"), F.sum(violations))

    return union_by_name(map(summarize_keys, tables))


def integrity_summary(lib: Library) -> DataFrame:
    """Return each table's row count, key range and number of rows that directly violate a declared constraint."""
    audit = Audit(lib)
    aggregates = (count("*"), count_if("is_invalid"))
    return union_by_name(
        _summarize_table(audit.judged(table), table, *aggregates)
        for table in STORED_TABLES
    )
