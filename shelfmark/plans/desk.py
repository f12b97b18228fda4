"""Apply desk log events to loans and fines, and refresh date-dependent loan statuses.

Each job rewrites only the files that contain changed rows. Only the earliest event of each type is used per
loan or fine, so out-of-order and duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shelfmark.defaults import EXTRACT_DAY, PERIOD_END
from shelfmark.functions.events import (
    rejection_reason,
    first_checkout,
    first_event_date,
    is_kind,
    is_payment,
)
from shelfmark.functions.lending import (
    compute_due_date,
    is_checked_out,
    is_unpaid,
    clamp_to_loan_date,
    loan_status_as_of,
)
from shelfmark.model import (
    BOOKS,
    CHECKOUT,
    DESK_EVENTS,
    FINES,
    LOANS,
    PAYMENT,
    READERS,
    RETURN,
    Library,
)
from shelfmark.operators.frames import materialize, union_by_name, temporary_tables
from shelfmark.operators.joins import flag_orphans
from shelfmark.plans.workspace import Workspace, quarantine_table_name
from shelfmark.quality.fields import FOREIGN_KEY
from shelfmark.quality.screening import is_rejected
from shelfmark.sources.extracts import read_library
from shelfmark.sources.store import Transaction

QUARANTINED_LOAN_EVENTS = quarantine_table_name("loan_events")
QUARANTINED_PAYMENTS = quarantine_table_name("payments")


def _check_foreign_key(
    events: DataFrame, kind: str, parents: DataFrame, key: str
) -> DataFrame:
    """Set ``reason`` on events of type ``kind`` whose ``key`` is not in ``parents``, unless already rejected."""
    flagged_df = flag_orphans(
        events, parents, key, "is_orphan", spread_by=DESK_EVENTS.key
    )
    orphan_reason = when(is_kind(kind) & col("is_orphan"), f"{key}:{FOREIGN_KEY}")
    return flagged_df.select(
        *DESK_EVENTS.columns, coalesce("reason", orphan_reason).alias("reason")
    )


def _deduplicate_and_validate(events: DataFrame, *kinds: str) -> DataFrame:
    """Deduplicate events of the given types and add a rejection ``reason`` to incomplete ones."""
    return materialize(
        events.where(is_kind(*kinds))
        .distinct()
        .withColumn("reason", rejection_reason())
    )


def _aggregate_loan_actions(valid_events: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the earliest checkout and return date for each loan that already exists or has a checkout event."""
    return (
        valid_events.groupBy("loan_id")
        .agg(
            first_checkout().alias("checkout"),
            first_event_date(RETURN).alias("returned_on"),
        )
        .join(loans.select("loan_id", lit(True).alias("is_stored")), "loan_id", "left")
        .fillna({"is_stored": False})
        .where(col("is_stored") | col("checkout").isNotNull())
    )


def _get_changed_loans(loans: DataFrame, actions: DataFrame, day: date) -> DataFrame:
    """Return the loans to upsert due to ``actions`` or a stale status. Closed loans are filtered out at the scan."""
    is_stale = col("status") != loan_status_as_of(day)
    updated_loans = (
        loans.where(is_checked_out() | is_stale)
        .join(actions, "loan_id", "left")
        .where(col("returned_on").isNotNull() | is_stale)
    )
    new_loans = (
        actions.where(~col("is_stored"))
        .select("loan_id", "checkout.*", "returned_on")
        .withColumn("loan_date", col("event_time").cast("date"))
        .withColumn("due_date", compute_due_date("loan_date"))
    )
    return (
        union_by_name([updated_loans, new_loans])
        .withColumn(
            "return_date",
            coalesce("return_date", clamp_to_loan_date(col("returned_on"))),
        )
        .withColumn("status", loan_status_as_of(day))
        .select(*LOANS.columns)
    )


def record_loan_events(
    tx: Transaction, source: Library, events: DataFrame, day: date
) -> None:
    """Merge checkouts and returns, retrying quarantined events in case their checkout or parent row arrived late."""
    if QUARANTINED_LOAN_EVENTS in tx:
        events = union_by_name(
            [events, tx.read(QUARANTINED_LOAN_EVENTS).drop("reason")]
        )
    library = tx.over(source)
    validated_df = _deduplicate_and_validate(events, CHECKOUT, RETURN)
    for parent in (BOOKS, READERS):
        validated_df = _check_foreign_key(
            validated_df, CHECKOUT, library[parent.name], parent.key
        )
    actions = materialize(
        _aggregate_loan_actions(validated_df.where(~is_rejected()), library.loans)
    )
    tx.upsert(LOANS.name, _get_changed_loans(library.loans, actions, day), [LOANS.key])
    rejected_df = _check_foreign_key(validated_df, RETURN, actions, "loan_id").where(
        is_rejected()
    )
    tx.replace(QUARANTINED_LOAN_EVENTS, rejected_df)


def record_payments(tx: Transaction, events: DataFrame) -> DataFrame:
    """Merge payments and return ``paid_at`` for each newly paid fine.

    Each payment in ``events`` is validated against the current fines and released from quarantine if its fine now
    exists. Others stay quarantined until resent, since their fine id may have been assigned to someone else's fine.
    """
    payments = _deduplicate_and_validate(events, PAYMENT)
    first_payments = (
        payments.where(is_payment())
        .groupBy("fine_id")
        .agg(F.min("event_time").alias("paid_at"))
    )
    matched_fines = materialize(tx.read(FINES.name).join(first_payments, "fine_id"))
    validated_df = _check_foreign_key(payments, PAYMENT, matched_fines, "fine_id")
    tx.upsert(
        QUARANTINED_PAYMENTS, validated_df, [DESK_EVENTS.key], remove=~is_rejected()
    )
    paid_fines = tx.upsert(
        FINES.name,
        matched_fines.where(is_unpaid()).withColumn("paid", lit(True)),
        [FINES.key],
    )
    return paid_fines.select("fine_id", "paid_at")


@temporary_tables()
def merge_desk_loans(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    desk_log: str | None = None,
    day: date = PERIOD_END,
) -> DataFrame:
    """Apply desk checkouts and returns, refresh every status as of ``day`` and return the merged loans.

    A checkout opens a loan if its loan id is new and its book and reader exist. A return closes a
    loan that is still open. Existing return dates are never overwritten.
    """
    workspace = Workspace(spark, source, store, changes=(LOANS,))
    with workspace.store.transaction() as tx:
        record_loan_events(
            tx,
            workspace.source,
            read_library(spark, desk_log or source).desk_events,
            day,
        )
    return workspace.library().loans


def merge_fine_payments(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    desk_log: str | None = None,
) -> DataFrame:
    """Mark fines as paid from desk payments. Return all fines, with ``paid_at`` set on those paid in this run."""
    workspace = Workspace(spark, source, store, changes=(FINES,))
    with workspace.store.transaction() as tx:
        paid_fines = record_payments(
            tx, read_library(spark, desk_log or source).desk_events
        )
    return workspace.library().fines.join(paid_fines, "fine_id", "left")


def refresh_loan_status(
    spark: SparkSession, source: str, store: str | None = None, day: date = EXTRACT_DAY
) -> DataFrame:
    """Update loan statuses that are stale as of ``day`` and return their old and new values."""
    workspace = Workspace(spark, source, store, changes=(LOANS,))
    stale_loans = workspace.library().loans.where(
        col("status") != loan_status_as_of(day)
    )
    updated_loans = stale_loans.withColumns(
        {"old_status": col("status"), "status": loan_status_as_of(day)}
    )
    with workspace.store.transaction() as tx:
        return tx.upsert(LOANS.name, updated_loans, [LOANS.key]).select(
            "loan_id", "old_status", "status"
        )
