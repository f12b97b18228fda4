"""Append a batch of new readers, books, loan slips and fines.

The whole batch is validated first, then all tables are updated in one transaction. Every loaded line
gets a receipt in ``loaded_NAME`` that maps it to its new key, and every rejected line is written to
``quarantined_NAME``. Both carry a ``batch_id`` derived from the batch's content, which makes the load
idempotent: a redelivered batch is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfmark.defaults import EXTRACT_DAY
from shelfmark.model import (
    FINES,
    INCOMING_BOOKS,
    INCOMING_LOANS,
    INCOMING_READERS,
    INCOMING_TABLES,
    LOANS,
    Library,
    Table,
)
from shelfmark.operators.frames import (
    run_concurrently,
    materialize,
    union_by_name,
    temporary_tables,
)
from shelfmark.operators.joins import filter_by_batch_keys
from shelfmark.operators.numbering import get_max_key, number_rows
from shelfmark.plans.workspace import (
    Workspace,
    compute_fingerprint,
    quarantine_table_name,
)
from shelfmark.quality.screening import (
    get_accepted_rows,
    is_rejected,
    with_rejection_reason,
)
from shelfmark.rules import late_return_fines, with_loan_dates
from shelfmark.sources.extracts import read_library
from shelfmark.sources.store import Store, Transaction

LATE_RETURN_FINES = "late_return_fines"


@dataclass(frozen=True)
class LoadedBatch:
    """The results of loading one batch into a store, in this run or an earlier one."""

    store: Store
    batch_ids: dict[Table, str]

    def receipts(self, table: Table) -> DataFrame:
        """Return the ``line_id`` and new key of each loaded line."""
        return self._own_rows(_receipts_table_name(table.name), table)

    def loaded(self, table: Table) -> DataFrame:
        """Return the stored rows loaded from this batch, each with its ``line_id``."""
        target = table.feeds
        return self._stored(target, self.receipts(table)).select(
            target.key, table.key, *target.columns[1:]
        )

    def rejected(self, table: Table) -> DataFrame:
        return self._own_rows(quarantine_table_name(table.name), table)

    def late_return_receipts(self) -> DataFrame:
        return self._own_rows(_receipts_table_name(LATE_RETURN_FINES), INCOMING_LOANS)

    def late_return_fines(self) -> DataFrame:
        return self._stored(FINES, self.late_return_receipts())

    def _stored(self, target: Table, receipts: DataFrame) -> DataFrame:
        return filter_by_batch_keys(
            self.store.read(target.name), receipts, target.key
        ).join(receipts, target.key)

    def _own_rows(self, name: str, table: Table) -> DataFrame:
        return (
            self.store.read(name)
            .where(col("batch_id") == self.batch_ids[table])
            .drop("batch_id")
        )


def _receipts_table_name(name: str) -> str:
    return f"loaded_{name}"


def _loaded_marker(table: Table, batch_id: str = "") -> str:
    return f"loaded {table.name} {batch_id}"


def get_loaded_batch_ids(store: Store, table: Table) -> list[str]:
    """Return the ids of the batches already loaded into the store for an incoming table."""
    return [
        marker.removeprefix(_loaded_marker(table))
        for marker in store.marks
        if marker.startswith(_loaded_marker(table))
    ]


def _filter_new_records(df: DataFrame, table: Table) -> DataFrame:
    """Drop rows that already have a target key. These are corrections, which the upsert jobs handle."""
    key = table.feeds.key
    return df.where(col(key).isNull()) if key in table.columns else df


def _prepare_rows(
    tx: Transaction,
    table: Table,
    df: DataFrame,
    parents: Library,
    batch_id: str,
    day: date,
) -> DataFrame:
    """Quarantine invalid rows and return the rest ready to store, with keys numbered from 1."""
    validated_df = materialize(with_rejection_reason(df, table, parents))
    target = table.feeds
    tx.append(
        quarantine_table_name(table.name),
        validated_df.where(is_rejected()).withColumn("batch_id", lit(batch_id)),
    )
    accepted_df = get_accepted_rows(validated_df, table, day)
    if target is LOANS:
        accepted_df = with_loan_dates(accepted_df, day)
    return number_rows(accepted_df, target.key, [table.key]).select(
        target.key, table.key, *target.columns[1:]
    )


def _append_with_new_keys(
    tx: Transaction, target: Table, df: DataFrame, origin: str, batch_id: str
) -> DataFrame:
    """Offset the 1-based keys by the table's maximum key, append the rows and their receipts, and return the rows."""
    df = df.withColumn(
        target.key, col(target.key) + get_max_key(tx.read(target.name), target.key)
    )
    tx.append(
        _receipts_table_name(origin),
        df.drop(*target.columns[1:]).withColumn("batch_id", lit(batch_id)),
    )
    if not df.isEmpty():
        tx.append(target.name, df.select(*target.columns))
    return df


def _load_tables(
    spark: SparkSession,
    source: str,
    store: str | None,
    batch: str | None,
    day: date,
    tables: Sequence[Table],
) -> LoadedBatch:
    """Load the given incoming tables, parents first. Foreign keys must match rows stored before the batch."""
    target_tables = {table.feeds for table in tables} | (
        {FINES} if INCOMING_LOANS in tables else set()
    )
    workspace = Workspace(spark, source, store, tuple(target_tables))
    existing = workspace.library()
    incoming = read_library(spark, batch or source)
    new_records = {
        table: _filter_new_records(incoming[table.name], table) for table in tables
    }
    batch_ids = run_concurrently(
        spark, lambda table: compute_fingerprint(new_records[table]), tables
    )
    markers = {table: _loaded_marker(table, batch_ids[table]) for table in tables}
    pending = [table for table in tables if not workspace.store.mark(markers[table])]

    with temporary_tables(), workspace.store.transaction() as tx:

        def prepare_table(table: Table) -> DataFrame:
            return _prepare_rows(
                tx, table, new_records[table], existing, batch_ids[table], day
            )

        for table, df in run_concurrently(spark, prepare_table, pending).items():
            loaded_df = _append_with_new_keys(
                tx, table.feeds, df, table.name, batch_ids[table]
            )
            if table.feeds is LOANS:
                _append_with_new_keys(
                    tx,
                    FINES,
                    late_return_fines(loaded_df),
                    LATE_RETURN_FINES,
                    batch_ids[table],
                )
            tx.set_mark(markers[table])
    return LoadedBatch(workspace.store, batch_ids)


def load_readers(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    batch: str | None = None,
    day: date = EXTRACT_DAY,
) -> DataFrame:
    """Register the batch's new readers and return them with their new keys."""
    return _load_tables(spark, source, store, batch, day, [INCOMING_READERS]).loaded(
        INCOMING_READERS
    )


def load_books(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    batch: str | None = None,
    day: date = EXTRACT_DAY,
) -> DataFrame:
    """Add the batch's new catalogue entries and return them with their new keys."""
    return _load_tables(spark, source, store, batch, day, [INCOMING_BOOKS]).loaded(
        INCOMING_BOOKS
    )


def load_loans_and_fines(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    batch: str | None = None,
    day: date = EXTRACT_DAY,
) -> DataFrame:
    """Load the batch's loan slips as loans, create fines for late returns, and return each new loan with its fine."""
    result = _load_tables(spark, source, store, batch, day, [INCOMING_LOANS])
    loans_with_fines = result.loaded(INCOMING_LOANS).join(
        result.late_return_fines(), "loan_id", "left"
    )
    return loans_with_fines.select(*LOANS.columns, "line_id", "fine_id", "amount")


def load_incoming_batch(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    batch: str | None = None,
    day: date = EXTRACT_DAY,
) -> DataFrame:
    """Load readers, books, loans and fines in one transaction and return load statistics per table."""
    result = _load_tables(spark, source, store, batch, day, INCOMING_TABLES)

    def flag_rows(df: DataFrame, target: Table, *flags: str) -> DataFrame:
        return df.select(
            lit(target.name).alias("table_name"),
            *(lit(True).alias(name) for name in flags),
        )

    stats_dfs = [flag_rows(result.late_return_receipts(), FINES, "appended")]
    for table in INCOMING_TABLES:
        target = table.feeds
        stats_dfs += [
            flag_rows(result.receipts(table), target, "received", "appended"),
            flag_rows(result.rejected(table), target, "received", "rejected"),
            result.store.read(target.name).agg(
                lit(target.name).alias("table_name"),
                F.max(target.key).alias("last_id"),
                count("*").alias("total_rows"),
            ),
        ]
    return (
        union_by_name(stats_dfs)
        .groupBy("table_name")
        .agg(
            *(count(name).alias(name) for name in ("received", "rejected", "appended")),
            *(F.max(name).alias(name) for name in ("last_id", "total_rows")),
        )
    )
