"""Decimal sums and division, so that results do not depend on row order."""

from __future__ import annotations

import json
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    from_json,
    get,
    lit,
    nullif,
    try_divide,
    when,
)

from shelfmark.model import MONEY


def coalesce_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def literal_array_element(
    values: Sequence[float], element_type: str, index: Column
) -> Column:
    """Return ``values[index]``. The list is sent as a single JSON string to avoid one JVM call per element."""
    return get(
        from_json(lit(json.dumps(list(values))), f"array<{element_type}>"), index
    )


def sum_money(amount_col: str = "amount", where: Column | None = None) -> Column:
    """Return the exact sum of the amounts matching ``where``, or 0 if there are none."""
    filtered_amount = col(amount_col) if where is None else when(where, col(amount_col))
    return coalesce_zero(F.sum(filtered_amount)).cast(MONEY)


def to_cents(amount_col: str) -> Column:
    """Convert an amount to integer cents. Nested sums exceed Spark's compact decimal precision but fit in a long."""
    return (col(amount_col) * 100).cast("long")


def from_cents(cents: Column) -> Column:
    return (cents * lit(Decimal("0.01"))).cast(MONEY)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide integers to 18 decimal places, enough to detect rounding ties. Return null on division by zero."""
    return try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )


def percentage(part: Column, total: Column) -> Column:
    return safe_divide(part * 100, total)


def ceil_divide(count: Column, divisor: int) -> Column:
    """Divide a non-negative integer by ``divisor``, rounding up."""
    return call_function("div", count + (divisor - 1), lit(divisor))


def truncating_divide(
    numerator: Column, denominator: Column, places: int = 0
) -> Column:
    """Return the exact quotient truncated toward zero to ``places`` decimals, or null on division by zero."""
    scaled_quotient = call_function(
        "div", numerator * 10**places, nullif(denominator, lit(0))
    )
    return scaled_quotient * lit(Decimal(1).scaleb(-places))
