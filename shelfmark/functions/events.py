"""Predicates and aggregates for desk events, shared by the batch merges and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, struct, when

from shelfmark.model import CHECKOUT, EVENT_KINDS, PAYMENT, RETURN

LATE_AFTER_HOURS = 24

# The id columns that must be non-null for each event kind.
REQUIRED_IDS = {
    CHECKOUT: ("loan_id", "book_id", "reader_id"),
    RETURN: ("loan_id",),
    PAYMENT: ("fine_id",),
}


def is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def is_loan_event() -> Column:
    """Check whether the event is a checkout or return with a non-null ``loan_id`` and ``event_time``."""
    return (
        is_kind(CHECKOUT, RETURN)
        & col("loan_id").isNotNull()
        & col("event_time").isNotNull()
    )


def is_payment() -> Column:
    return is_kind(PAYMENT) & col("fine_id").isNotNull() & col("event_time").isNotNull()


def rejection_reason() -> Column:
    """Return the first failed validation rule as ``column:rule``, or null for a valid event."""
    reason = (
        when(col("kind").isNull(), "kind:not_null")
        .when(~is_kind(*EVENT_KINDS), "kind:allowed_value")
        .when(col("event_time").isNull(), "event_time:not_null")
    )
    for kind, id_cols in REQUIRED_IDS.items():
        for id_col in id_cols:
            reason = reason.when(
                is_kind(kind) & col(id_col).isNull(), f"{id_col}:not_null"
            )
    return reason


def is_late_arrival() -> Column:
    """Check whether the event was received more than ``LATE_AFTER_HOURS`` after its desk-reported event time."""
    return col("received_at") > col("event_time") + make_dt_interval(
        hours=lit(LATE_AFTER_HOURS)
    )


def first_checkout() -> Column:
    """Aggregate a loan's events to its earliest checkout, as a struct. Ties are broken by event id."""
    return F.min(
        when(
            is_kind(CHECKOUT), struct("event_time", "event_id", "book_id", "reader_id")
        )
    )


def first_event_date(kind: str) -> Column:
    """Aggregate events of the given kind to their earliest date."""
    return F.min(when(is_kind(kind), col("event_time").cast("date")))
