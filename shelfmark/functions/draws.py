"""Deterministic pseudorandom column expressions.

``rand(seed)`` depends on how rows are partitioned. These expressions hash the row id instead, so they
are stable across repartitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    element_at,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generates random values keyed on the ``row_id`` column. Each ``salt`` gives an independent draw."""

    row_id: str
    seed: int

    def bits(self, salt: str) -> Column:
        return xxhash64(lit(f"{self.seed}:{self.row_id}:{salt}"), self.row_id)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return pmod(self.bits(salt), lit(high - low + 1)) + low

    def chance(self, salt: str, probability: float) -> Column:
        return shiftrightunsigned(self.bits(salt), 11) < int(probability * 2**53)

    def choice(self, salt: str, values: Sequence) -> Column:
        return element_at(
            lit(list(values)), self.integer(salt, 1, len(values)).cast("int")
        )

    def day(self, salt: str, end_date: date, num_days: int) -> Column:
        """Sample a date uniformly from the ``num_days`` days ending on ``end_date``, inclusive."""
        return date_sub(lit(end_date), self.integer(salt, 0, num_days - 1).cast("int"))
