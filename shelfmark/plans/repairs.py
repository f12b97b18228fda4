"""Deduplicate loans and fines so that demand and debt are not double-counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct

from shelfmark.functions.arithmetic import sum_money
from shelfmark.functions.lending import is_unpaid
from shelfmark.model import FINES, LOANS, Table
from shelfmark.operators.frames import materialize, union_by_name
from shelfmark.operators.joins import lookup_join
from shelfmark.plans.workspace import Workspace
from shelfmark.sources.store import Transaction

FINE_DEDUP_COLUMNS = ("loan_id", "amount", "issued_date")


def _find_duplicates(
    df: DataFrame,
    table: Table,
    dedup_columns: list[str] | tuple[str, ...],
    *figures: Column,
) -> DataFrame:
    """Return all rows that have a duplicate on ``dedup_columns``, with their group's minimum key as ``kept_id``."""
    df = df.withColumn("entry", struct(*dedup_columns))
    groups = df.groupBy("entry").agg(
        F.min(table.key).alias("kept_id"), count("*").alias("entries"), *figures
    )
    duplicate_groups = materialize(groups.where(col("entries") > 1).drop("entries"))
    return materialize(
        lookup_join(df, duplicate_groups, "entry", spread_by=table.key).drop("entry")
    )


def _archive_duplicates(
    tx: Transaction, table: Table, duplicates: DataFrame
) -> DataFrame:
    removed_df = duplicates.where(col(table.key) != col("kept_id")).select(
        *table.columns, "kept_id"
    )
    return (
        removed_df
        if removed_df.isEmpty()
        else tx.append(f"removed_{table.name}", removed_df)
    )


def _deduplicate_loans_and_fines(tx: Transaction) -> tuple[DataFrame, DataFrame]:
    """Rewrite the files that contain a duplicate or a reassigned fine, and return the removed loans and fines."""
    removed_loans = _archive_duplicates(
        tx, LOANS, _find_duplicates(tx.read(LOANS.name), LOANS, LOANS.columns[1:])
    )
    tx.upsert(LOANS.name, removed_loans, [LOANS.key], remove=lit(True))

    key_mapping = removed_loans.select("loan_id", col("kept_id").alias("moved_to"))
    fines = lookup_join(
        tx.read(FINES.name), key_mapping, "loan_id", "left", spread_by=FINES.key
    )
    fines = fines.withColumn("loan_id", coalesce("moved_to", "loan_id"))
    duplicate_fines = _find_duplicates(
        fines, FINES, FINE_DEDUP_COLUMNS, F.max("paid").alias("any_paid")
    )
    reassigned_fines = fines.where(isnotnull("moved_to")).join(
        duplicate_fines, FINES.key, "left_anti"
    )
    changes = union_by_name(
        [reassigned_fines, duplicate_fines.withColumn("paid", col("any_paid"))]
    )
    tx.upsert(FINES.name, changes, [FINES.key], remove=col(FINES.key) != col("kept_id"))
    return removed_loans, _archive_duplicates(tx, FINES, duplicate_fines)


def remove_double_entries(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Remove duplicate loans and fines, and return each remaining loan with its removal counts and fine totals.

    Loans that differ only in their key are merged into the one with the lowest key, which inherits their fines.
    Fines are then deduplicated on loan, amount and date, keeping the lowest key and marking it paid if any in the
    group was paid. Removed rows are archived in ``removed_loans`` and ``removed_fines`` with the key of the
    surviving row. Both tables are updated in one transaction.
    """
    workspace = Workspace(spark, source, store, changes=(LOANS, FINES))
    with workspace.store.transaction() as tx:
        removed_loans, removed_fines = _deduplicate_loans_and_fines(tx)
    lib, true_lit = workspace.library(), lit(True)
    stats_dfs = [
        lib.loans.select("loan_id", true_lit.alias("is_stored")),
        removed_loans.select(
            col("kept_id").alias("loan_id"), true_lit.alias("removed_loans")
        ),
        removed_fines.select("loan_id", true_lit.alias("removed_fines")),
        lib.fines.select("loan_id", true_lit.alias("fines_count"), "amount", "paid"),
    ]
    return (
        union_by_name(stats_dfs)
        .groupBy("loan_id")
        .agg(
            F.max("is_stored").alias("is_stored"),
            *(
                count(name).alias(name)
                for name in ("removed_loans", "removed_fines", "fines_count")
            ),
            sum_money().alias("accrued_amount"),
            sum_money(where=is_unpaid()).alias("unpaid_amount"),
        )
        .where("is_stored")
        .drop("is_stored")
    )
