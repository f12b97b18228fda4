"""Upsert batch records that already have a key: corrections to stored rows and transfers from elsewhere."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from shelfmark.defaults import EXTRACT_DAY
from shelfmark.model import INCOMING_BOOKS, INCOMING_READERS, Table
from shelfmark.operators.frames import materialize
from shelfmark.plans.workspace import (
    Workspace,
    compute_fingerprint,
    quarantine_table_name,
)
from shelfmark.quality.fields import is_omitted, to_stored_value
from shelfmark.quality.screening import is_rejected, with_rejection_reason
from shelfmark.sources.extracts import read_library

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def get_changed_rows(
    current: DataFrame, valid_df: DataFrame, table: Table, day: date
) -> DataFrame:
    """Return the rows inserted or updated by the latest record for each key, labelled with ``action``.

    An omitted field that has a default keeps its stored value; the default only applies to inserts.
    """
    key = table.feeds.key
    columns = table.feeds.columns
    latest_df = valid_df.groupBy(key).agg(
        max_by(struct(*columns[1:]), table.key).alias("line")
    )
    old_row = col("old")
    merged_values = {}
    for field in map(table.field, columns[1:]):
        new_value = to_stored_value(field, day)
        keep_existing = (
            is_omitted(field) & old_row.isNotNull() if field.default else lit(False)
        )
        merged_values[field.name] = when(keep_existing, old_row[field.name]).otherwise(
            new_value
        )
    action = when(old_row.isNull(), INSERTED).when(
        old_row != struct(*columns[1:]), UPDATED
    )
    return (
        latest_df.select(key, "line.*")
        .join(current.select(key, struct(*columns[1:]).alias("old")), key, "left")
        .withColumns(merged_values)
        .select(*columns, action.alias("action"))
        .where(col("action").isNotNull())
    )


def _upsert_table(
    spark: SparkSession,
    source: str,
    store: str | None,
    batch: str | None,
    day: date,
    table: Table,
) -> DataFrame:
    """Upsert an incoming table by key and return the merged table with this run's ``action`` for each row.

    Previously merged batches are skipped, so a replay cannot overwrite a later correction.
    """
    target_table = table.feeds
    workspace = Workspace(spark, source, store, changes=(target_table,))
    library = workspace.library()
    incoming_df = read_library(spark, batch or source)[table.name].where(
        col(target_table.key).isNotNull()
    )
    batch_id = compute_fingerprint(incoming_df)
    batch_marker = f"merged {table.name} {batch_id}"
    if workspace.store.mark(batch_marker):
        return library[target_table.name].withColumn("action", lit(UNCHANGED))

    validated_df = materialize(with_rejection_reason(incoming_df, table, library))
    changes = get_changed_rows(
        library[target_table.name], validated_df.where(~is_rejected()), table, day
    )
    with workspace.store.transaction() as tx:
        tx.append(
            quarantine_table_name(table.name),
            validated_df.where(is_rejected()).withColumn("batch_id", lit(batch_id)),
        )
        actions = tx.upsert(target_table.name, changes, [target_table.key]).select(
            target_table.key, "action"
        )
        tx.set_mark(batch_marker)
    return (
        workspace.store.read(target_table.name)
        .join(actions, target_table.key, "left")
        .fillna({"action": UNCHANGED})
    )


def upsert_readers(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    batch: str | None = None,
    day: date = EXTRACT_DAY,
) -> DataFrame:
    """Upsert corrected and transferred accounts into the readers table."""
    return _upsert_table(spark, source, store, batch, day, INCOMING_READERS)


def upsert_books(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    batch: str | None = None,
    day: date = EXTRACT_DAY,
) -> DataFrame:
    """Upsert corrected and transferred catalogue entries into the books table."""
    return _upsert_table(spark, source, store, batch, day, INCOMING_BOOKS)
