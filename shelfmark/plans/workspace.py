"""Shared helpers for jobs that modify tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from shelfmark.model import Library, Table
from shelfmark.operators.frames import run_concurrently
from shelfmark.sources.extracts import read_library
from shelfmark.sources.store import Store, Transaction


class Workspace:
    """A writable store overlaid on a read-only source. Tables listed in ``changes`` are copied into the store once."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        store: str | None,
        changes: tuple[Table, ...] = (),
    ):
        self.source = read_library(spark, source)
        self.store = Store(spark, store)
        missing_tables = [
            table.name for table in changes if table.name not in self.store
        ]
        with self.store.transaction() as tx:
            run_concurrently(
                spark, lambda name: tx.replace(name, self.source[name]), missing_tables
            )

    def library(self) -> Library:
        """Return the current tables, with the store taking precedence over the source."""
        return self.store.over(self.source)


def get_sort_columns(table: Table) -> list[str]:
    """Return the columns by which a store sorts the table, if any."""
    return [*table.looked_up_by, table.key] if table.looked_up_by else []


def declare_stored_table(tx: Transaction, table: Table) -> None:
    """Create a library table sorted by its first lookup column, with a Bloom filter on its second."""
    tx.declare(
        table.name,
        table.schema,
        get_sort_columns(table),
        next(iter(table.looked_up_by[1:]), None),
    )


def quarantine_table_name(name: str) -> str:
    """Return the name of the table that holds an input's rejected rows, each with its ``reason``."""
    return f"quarantined_{name}"


def compute_fingerprint(df: DataFrame) -> str:
    """Return a content-based batch id that is independent of row order, file names and location."""
    # Hash functions skip nulls, so add null flags to distinguish the same value in different columns.
    row_hash = xxhash64(*df.columns, *(col(name).isNull() for name in df.columns))
    count, checksum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))
    ).first()
    return f"{count}-{int(checksum or 0) % 2**64:016x}"
