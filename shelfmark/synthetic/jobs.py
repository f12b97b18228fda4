"""Jobs that write synthetic tables. Tables omitted from ``sizes`` default to their row count in ``source``."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmark.defaults import EXTRACT_DAY, SEED
from shelfmark.functions.draws import RandomColumnGenerator
from shelfmark.model import FINES, LOANS, READERS, STORED_TABLES, Library, Table
from shelfmark.operators.frames import run_concurrently
from shelfmark.operators.sampling import sample_parent_keys
from shelfmark.quality.profiles import key_summary
from shelfmark.sources.extracts import read_library
from shelfmark.sources.store import Store, Transaction
from shelfmark.synthetic import tables
from shelfmark.synthetic.tables import DIMENSIONS


def _resolve_sizes(
    spark: SparkSession,
    source: str,
    wanted: Iterable[Table],
    given: Mapping[str, int] | None,
) -> dict:
    lib, given = read_library(spark, source), given or {}
    missing_tables = [table.name for table in wanted if table.name not in given]
    return {
        **given,
        **run_concurrently(spark, lambda name: lib[name].count(), missing_tables),
    }


def _populate_once(
    store: Store,
    target_tables: Iterable[Table],
    params: list,
    populate: Callable[[Transaction], object],
) -> None:
    """Populate the tables, unless already seeded with the same parameters. Never overwrite existing data."""
    table_names = [table.name for table in target_tables]
    idempotency_key = (
        f"seeded {json.dumps([table_names, *params], sort_keys=True, default=str)}"
    )
    if not store.mark(idempotency_key) and any(name in store for name in table_names):
        raise ValueError(
            f"{store.folder.location} already holds library tables; test data needs an empty store"
        )
    store.apply_once(idempotency_key, populate)


def _write_dimensions(
    tx: Transaction, sizes: Mapping[str, int], seed: int, day: date
) -> None:
    dimension_dfs = tables.generate_dimensions(tx.spark, sizes, seed, day)
    for has_foreign_keys in (False, True):
        table_names = [
            table.name
            for table in DIMENSIONS
            if bool(table.foreign_keys) == has_foreign_keys
        ]
        run_concurrently(
            tx.spark, lambda name: tx.replace(name, dimension_dfs[name]), table_names
        )


def _write_facts(
    tx: Transaction, parents: Library, size: int, seed: int, day: date
) -> None:
    loans = tx.replace(
        LOANS.name, tables.loans(parents.books, parents.readers, size, seed, day)
    )
    tx.replace(FINES.name, tables.fines(loans, size, seed))


def synth_dimensions(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    sizes: Mapping[str, int] | None = None,
    seed: int = SEED,
    day: date = EXTRACT_DAY,
) -> DataFrame:
    """Write synthetic authors, genres, publishers, books and readers, and return the readers."""
    target, sizes = Store(spark, store), _resolve_sizes(
        spark, source, DIMENSIONS, sizes
    )
    _populate_once(
        target,
        DIMENSIONS,
        [sizes, seed, day],
        lambda tx: _write_dimensions(tx, sizes, seed, day),
    )
    return target.read(READERS.name)


def synth_loans_and_fines(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    size: int | None = None,
    seed: int = SEED,
    day: date = EXTRACT_DAY,
) -> DataFrame:
    """Write synthetic loans and fines for the source's books and readers, and return loans left-joined to fines."""
    target = Store(spark, store)
    lib = read_library(spark, source)
    size = lib.loans.count() if size is None else size
    _populate_once(
        target,
        (LOANS, FINES),
        [source, size, seed, day],
        lambda tx: _write_facts(tx, lib, size, seed, day),
    )
    return target.read(LOANS.name).join(target.read(FINES.name), "loan_id", "left")


def seed_test_library(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    sizes: Mapping[str, int] | None = None,
    seed: int = SEED,
    day: date = EXTRACT_DAY,
) -> DataFrame:
    """Seed an empty store with a consistent synthetic library, and return its key integrity summary."""
    target, sizes = Store(spark, store), _resolve_sizes(
        spark, source, (*DIMENSIONS, LOANS), sizes
    )

    def populate(tx: Transaction) -> None:
        _write_dimensions(tx, sizes, seed, day)
        _write_facts(tx, Library(tx.read), sizes[LOANS.name], seed, day)

    _populate_once(target, STORED_TABLES, [sizes, seed, day], populate)
    return key_summary(Library(target.read))


def sample_foreign_keys(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Assign each incoming loan a ``book_id`` sampled uniformly, with replacement, from the stored books."""
    lib = read_library(spark, source)
    return sample_parent_keys(
        lib.incoming_loans.select("line_id"),
        lib.books,
        "book_id",
        RandomColumnGenerator("line_id", seed),
    )
