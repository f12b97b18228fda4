"""Import another library's seven tables into a store, for example when a branch is merged in.

Every appended row gets a new key above the store's maximum, and foreign keys are remapped. ``imported_keys``
records the outcome for each source row, so that the branch's old ids can still be resolved.

A new key is the store's maximum key plus the rank of the source key. Ranks do not depend on the store, so they are
precomputed and the import only adds an offset. Only genres are matched and numbered at import time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from shelfmark.model import LOAD_STAGES, STORED_TABLES, TABLES, Library, Table
from shelfmark.operators.frames import (
    COMPACT_CODEC,
    run_concurrently,
    materialize,
    union_by_name,
    temporary_tables,
)
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.numbering import KeyRankIndex, get_max_key, number_rows
from shelfmark.plans.workspace import (
    declare_stored_table,
    quarantine_table_name,
    get_sort_columns,
)
from shelfmark.quality.soundness import Audit
from shelfmark.sources.extracts import read_snapshot
from shelfmark.sources.store import Store, Transaction

IMPORTED_KEYS = "imported_keys"
REHEARSAL = (1, 2)
REHEARSING = "rehearsing an import"
APPENDED = "appended"
MATCHED = "matched"
REJECTED = "rejected"
FOREIGN_KEY_COLUMNS = [
    key.name for table in STORED_TABLES for key in table.foreign_keys
]


def _build_outcome(
    df: DataFrame, table: Table, action: str, *columns: str
) -> DataFrame:
    table_name = lit(table.name).alias("table_name")
    source_id = col(table.key).alias("source_id")
    return df.select(table_name, source_id, lit(action).alias("action"), *columns)


def _has_unique_field(table: Table) -> bool:
    return any(field.unique for field in table.fields)


def _preserves_sort_order(table: Table) -> bool:
    """Return whether the table is stored sorted and remapping its keys preserves that order."""
    parents = [
        TABLES[key.parent]
        for key in table.foreign_keys
        if key.name in table.looked_up_by
    ]
    return bool(get_sort_columns(table)) and not any(map(_has_unique_field, parents))


@dataclass(frozen=True)
class _RankedTable:
    """A source table's valid (``sound``) rows, with a ``rank`` and ranks as foreign keys, and its ``rejected`` rows."""

    sound: DataFrame
    rejected: DataFrame


def _rank_table(
    lib: Library, audit: Audit, ranks: dict[Table, KeyRankIndex], table: Table
) -> _RankedTable:
    if _has_unique_field(table):
        return _RankedTable(audit.sound(table), audit.rejected(table))
    source = lib[table.name]
    is_valid = isnotnull("rank")
    df = ranks[table].add(source, "rank", spread_by=table.columns[1])
    for key in table.foreign_keys:
        if parent_ranks := ranks.get(TABLES[key.parent]):
            df = parent_ranks.add(df, "parent", spread_by=table.key, origin=source)
            df = df.withColumn(
                key.name, when(is_valid, col("parent")).otherwise(col(key.name))
            )
            df = df.drop("parent")
    if _preserves_sort_order(table):
        df = df.repartitionByRange(*get_sort_columns(table)).sortWithinPartitions(
            *get_sort_columns(table)
        )
    df = materialize(df, COMPACT_CODEC)
    return _RankedTable(
        df.where(is_valid),
        materialize(audit.rejected(table, among=df.where(~is_valid))),
    )


def _rank_source(spark: SparkSession, lib: Library) -> dict[Table, _RankedTable]:
    audit = Audit(lib)
    tables_to_rank = [table for table in STORED_TABLES if not _has_unique_field(table)]
    ranks = run_concurrently(
        spark, lambda table: KeyRankIndex(audit.sound(table), table.key), tables_to_rank
    )
    return run_concurrently(
        spark, partial(_rank_table, lib, audit, ranks), STORED_TABLES
    )


def _remap_foreign_keys(
    df: DataFrame,
    table: Table,
    largest: dict[Table, int],
    outcomes: dict[Table, DataFrame],
) -> DataFrame:
    """Replace each foreign key with the new key assigned to its parent row."""
    for key in table.foreign_keys:
        if _has_unique_field(parent := TABLES[key.parent]):
            key_mapping = outcomes[parent].select(
                col("source_id").alias(key.name), "new_id"
            )
            df = lookup_join(df, key_mapping, key.name, spread_by=table.key)
            df = df.withColumn(key.name, col("new_id")).drop("new_id")
        else:
            df = df.withColumn(key.name, col(key.name) + largest[parent])
    return df


def _import_table(
    tx: Transaction,
    source: dict[Table, _RankedTable],
    batch: int,
    largest: dict[Table, int],
    outcomes: dict[Table, DataFrame],
    table: Table,
) -> DataFrame:
    """Append one table and return its outcomes, given the pre-batch ``largest`` keys and its parents' ``outcomes``."""
    df = source[table].sound
    rejected_df = source[table].rejected.withColumn("batch", lit(batch))
    outcome_dfs = [
        _build_outcome(
            tx.append(quarantine_table_name(f"imported_{table.name}"), rejected_df),
            table,
            REJECTED,
        )
    ]
    for name in (field.name for field in table.fields if field.unique):
        existing_keys = (
            tx.read(table.name).groupBy(name).agg(F.min(table.key).alias("new_id"))
        )
        outcome_dfs.append(
            _build_outcome(
                materialize(df.join(existing_keys, name)), table, MATCHED, "new_id"
            )
        )
        df = df.join(existing_keys, name, "left_anti")
    if _has_unique_field(table):
        df = number_rows(df, "rank", [table.key])
    remapped_df = _remap_foreign_keys(df, table, largest, outcomes).withColumn(
        "new_id", col("rank") + largest[table]
    )
    if not df.isEmpty():
        append_df = remapped_df.withColumn(table.key, col("new_id")).select(
            *table.columns
        )
        tx.append(table.name, append_df, in_order=_preserves_sort_order(table))
    return union_by_name(
        [
            *outcome_dfs,
            _build_outcome(
                remapped_df,
                table,
                APPENDED,
                "new_id",
                *(key.name for key in table.foreign_keys),
            ),
        ]
    )


def _import_batch(
    source: dict[Table, _RankedTable], batch: int, tx: Transaction
) -> None:
    for table in STORED_TABLES:
        declare_stored_table(tx, table)
    max_keys = run_concurrently(
        tx.spark,
        lambda table: get_max_key(tx.read(table.name), table.key),
        STORED_TABLES,
    )
    outcomes: dict[Table, DataFrame] = {}
    for stage in LOAD_STAGES:
        outcomes |= run_concurrently(
            tx.spark,
            partial(_import_table, tx, source, batch, max_keys, outcomes),
            stage,
        )
    columns = (
        lit(batch).alias("batch"),
        "table_name",
        "source_id",
        "action",
        "new_id",
        *FOREIGN_KEY_COLUMNS,
    )
    tx.append(IMPORTED_KEYS, union_by_name(outcomes.values()).select(*columns))


def import_library(
    spark: SparkSession, source: str, store: str | None = None, batch: int | None = None
) -> DataFrame:
    """Append the source's seven tables to the store under new keys and return the outcome for each row.

    Invalid rows are quarantined, a genre whose name already exists reuses the existing key, and stored rows never
    change. Each ``batch`` number is applied only once. Without one, the job does a trial run in an empty store: it
    imports the source as batch 1 and again as batch 2, to show the behaviour against a populated store.
    """
    target = Store(spark, store)
    batches = REHEARSAL if batch is None else (batch,)
    if batch is None and target.tables and not target.mark(REHEARSING):
        raise ValueError(
            f"{target.folder.location} is in use, so the import needs a batch number"
        )
    if batch is None:
        target.apply_once(REHEARSING, lambda _: None)
    if pending := [
        number for number in batches if not target.mark(f"imported {number}")
    ]:
        with temporary_tables():
            ranked_tables = _rank_source(spark, read_snapshot(spark, source))
            for number in pending:
                target.apply_once(
                    f"imported {number}", partial(_import_batch, ranked_tables, number)
                )
    return target.read(IMPORTED_KEYS).where(col("batch").isin(*batches))
