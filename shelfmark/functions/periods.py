"""Expressions for calendar months and subtotal row labels.

Jobs group by ``month_start`` and apply ``month_label`` afterwards, so that dates are formatted once
per group rather than once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, lit, month, trunc, year

ALL_LABEL = "*"


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def month_label(day: Column | str) -> Column:
    return date_format(day, "yyyy-MM")


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return year(day) * 12 + month(day) - 1


def label_or_all(label: Column | str) -> Column:
    """Return a cube dimension's label, or ``*`` where the dimension is rolled up."""
    return coalesce(label, lit(ALL_LABEL))
