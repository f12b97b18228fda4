"""Monthly metrics, updated incrementally between period closes and published at each close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shelfmark.defaults import EXTRACT_DAY, PERIOD_END
from shelfmark.functions.arithmetic import sum_money, coalesce_zero
from shelfmark.functions.lending import is_late
from shelfmark.functions.periods import month_label
from shelfmark.model import (
    ACTIVE,
    FINES,
    INCOMING_LOANS,
    LOANS,
    OVERDUE,
    RETURNED,
    Library,
)
from shelfmark.operators.frames import union_by_name
from shelfmark.plans.desk import record_loan_events, record_payments
from shelfmark.plans.fining import charge_unfined_returns
from shelfmark.plans.loading import LoadedBatch, get_loaded_batch_ids
from shelfmark.plans.workspace import Workspace, compute_fingerprint
from shelfmark.quality.screening import get_accepted_rows, with_rejection_reason
from shelfmark.reports.demand import monthly_loans, with_running_total
from shelfmark.reports.relations import fines_per_loan, loan_month
from shelfmark.sources.database import is_jdbc_url
from shelfmark.sources.extracts import read_library
from shelfmark.sources.store import Store, Transaction

MONTHLY_TOTALS = "monthly_totals"
PERIOD_METRICS = "period_figures"


def _update_monthly_totals(totals: DataFrame, new_loans: DataFrame) -> DataFrame:
    increments = monthly_loans(Library.of(loans=new_loans)).withColumn(
        "added", col("loans_count")
    )
    return (
        union_by_name([totals.select("loan_month", "loans_count"), increments])
        .groupBy("loan_month")
        .agg(
            coalesce_zero(F.sum("added")).alias("added"),
            F.sum("loans_count").alias("loans_count"),
        )
        .transform(with_running_total)
    )


def _counted_marker(batch_id: str) -> str:
    return f"counted {INCOMING_LOANS.name} {batch_id}"


def refresh_monthly_totals(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    batch: str | None = None,
    day: date = EXTRACT_DAY,
) -> DataFrame:
    """Add a batch's valid loan slips to the stored monthly totals, counting backdated slips in their loan month.

    The full loan history is aggregated only when the table is created. After that each batch is added exactly once,
    whether it is loaded before or after this refresh. ``added`` holds the latest batch's increment.
    """
    workspace = Workspace(spark, source, store)
    lib = workspace.library()
    incoming_loans = read_library(spark, batch or source).incoming_loans
    loans_store = (
        workspace.store
        if LOANS.name in workspace.store or is_jdbc_url(source)
        else Store(spark, source)
    )
    batch_id = compute_fingerprint(incoming_loans)
    loaded_batch = LoadedBatch(loans_store, {INCOMING_LOANS: batch_id})

    def backfill_totals(tx: Transaction) -> None:
        history = lib.loans
        for loaded_id in get_loaded_batch_ids(loans_store, INCOMING_LOANS):
            if loaded_id == batch_id:
                history = history.join(
                    loaded_batch.receipts(INCOMING_LOANS), LOANS.key, "left_anti"
                )
            else:
                tx.set_mark(_counted_marker(loaded_id))
        tx.replace(
            MONTHLY_TOTALS,
            _update_monthly_totals(
                monthly_loans(Library.of(loans=history)), history.limit(0)
            ),
        )

    def add_batch(tx: Transaction) -> None:
        new_loans = get_accepted_rows(
            with_rejection_reason(incoming_loans, INCOMING_LOANS, lib),
            INCOMING_LOANS,
            day,
        )
        if batch_id in get_loaded_batch_ids(loans_store, INCOMING_LOANS):
            # Count only what the loader accepted: it validated before adding the batch's own books and readers.
            new_loans = new_loans.join(
                loaded_batch.receipts(INCOMING_LOANS), INCOMING_LOANS.key, "left_semi"
            )
        tx.replace(
            MONTHLY_TOTALS, _update_monthly_totals(tx.read(MONTHLY_TOTALS), new_loans)
        )

    workspace.store.apply_once(f"counted {LOANS.name}", backfill_totals)
    workspace.store.apply_once(_counted_marker(batch_id), add_batch)
    return workspace.store.read(MONTHLY_TOTALS)


def period_figures(lib: Library) -> DataFrame:
    """Return loan counts by status, late return counts and fine totals for each loan month."""
    return (
        lib.loans.join(fines_per_loan(lib.fines), "loan_id", "left")
        .groupBy(loan_month())
        .agg(
            count("*").alias("loans_count"),
            *(
                count_if(col("status") == status).alias(f"{status}_loans")
                for status in (ACTIVE, OVERDUE, RETURNED)
            ),
            count_if(is_late()).alias("late_returns"),
            *(
                sum_money(name).alias(name)
                for name in ("accrued_amount", "unpaid_amount")
            ),
        )
        .withColumn("month", month_label("month"))
        .withColumnRenamed("month", "loan_month")
    )


def close_period(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    desk_log: str | None = None,
    day: date = PERIOD_END,
) -> DataFrame:
    """Close the period that ends on ``day``: apply the desk log, charge late returns and publish monthly metrics.

    Each stage is committed with a completion marker, so a restart resumes from the first incomplete stage.
    """
    workspace = Workspace(spark, source, store, changes=(LOANS, FINES))
    events = read_library(spark, desk_log or source).desk_events
    stages = {
        "loans": lambda tx: record_loan_events(tx, workspace.source, events, day),
        "payments": lambda tx: record_payments(tx, events),
        "fines": lambda tx: charge_unfined_returns(tx, tx.read(LOANS.name)),
        "figures": lambda tx: tx.replace(
            PERIOD_METRICS, period_figures(tx.over(workspace.source))
        ),
    }
    marker_prefix = f"closed {day} {compute_fingerprint(events)}"
    for stage, run_stage in stages.items():
        workspace.store.apply_once(f"{marker_prefix} {stage}", run_stage)
    return workspace.store.read(PERIOD_METRICS).orderBy("loan_month")
