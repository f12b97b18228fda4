"""Initial load of a store from the library's database extracts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmark.model import LOAD_STAGES, Library, Table
from shelfmark.operators.frames import run_concurrently, temporary_tables
from shelfmark.plans.workspace import (
    Workspace,
    declare_stored_table,
    quarantine_table_name,
)
from shelfmark.quality.profiles import column_profile
from shelfmark.quality.screening import is_rejected, with_rejection_reason
from shelfmark.sources.store import Transaction


def _populate_table(tx: Transaction, extracts: Library, table: Table) -> None:
    df = extracts[table.name]
    if table.foreign_keys:
        validated_df = with_rejection_reason(df, table, Library(tx.read), rules=())
        tx.replace(quarantine_table_name(table.name), validated_df.where(is_rejected()))
        df = validated_df.where(~is_rejected()).drop("reason")
    declare_stored_table(tx, table)
    tx.replace(table.name, df)
    tx.set_mark(f"created {table.name}")


@temporary_tables()
def create_library_store(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    view_prefix: str = "library_",
) -> DataFrame:
    """Create the seven tables in a new store, load them from the extracts and profile every column.

    The extracts are taken sequentially, so they may contain orphan rows. Orphans and their child rows are
    quarantined. A rerun resumes after the last completed stage. Each table is then registered as a
    Spark SQL view, with ``view_prefix`` prepended to its name.
    """
    workspace = Workspace(spark, source, store)
    pending_stages = [
        [table for table in stage if not workspace.store.mark(f"created {table.name}")]
        for stage in LOAD_STAGES
    ]
    if any(
        table.name in workspace.store for stage in pending_stages for table in stage
    ):
        raise ValueError(
            f"{workspace.store.folder.location} already holds library tables from another job"
        )
    for stage in pending_stages:
        with workspace.store.transaction() as tx:
            run_concurrently(
                spark, partial(_populate_table, tx, workspace.source), stage
            )
    workspace.store.register_views(view_prefix)
    return column_profile(workspace.library())
