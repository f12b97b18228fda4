"""Assess fines for late returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.lending import FINE_PER_DAY
from shelfmark.model import FINES
from shelfmark.operators.numbering import get_max_key
from shelfmark.plans.workspace import Workspace
from shelfmark.rules import late_return_fines
from shelfmark.sources.store import Transaction


def charge_unfined_returns(
    tx: Transaction, loans: DataFrame, per_day: int = FINE_PER_DAY
) -> DataFrame:
    """Append a fine for each late return with no existing fine, paid or unpaid, and return the new fines."""
    existing_fines = tx.read(FINES.name)
    unfined_loans = loans.join(
        existing_fines.select("loan_id").distinct(), "loan_id", "left_anti"
    )
    new_fines = late_return_fines(
        unfined_loans, get_max_key(existing_fines, FINES.key) + 1, per_day
    )
    return new_fines if new_fines.isEmpty() else tx.append(FINES.name, new_fines)


def assess_missing_fines(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    per_day: int = FINE_PER_DAY,
) -> DataFrame:
    """Create, append and return fines for late returns that have not been fined yet."""
    workspace = Workspace(spark, source, store, changes=(FINES,))
    with workspace.store.transaction() as tx:
        return charge_unfined_returns(tx, workspace.library().loans, per_day)
