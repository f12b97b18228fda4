"""Field-level validation and parsing of a batch's raw strings, based on each field's declaration.

An empty string means the field was omitted, so its default applies if there is one. An explicit null is
preserved. Whitespace and case are not normalized.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, length, lit, when
from pyspark.sql.types import NumericType, StringType

from shelfmark.functions.parsing import is_well_formed, parse
from shelfmark.model import Field

NOT_NULL = "not_null"
LENGTH = "length"
RANGE = "range"
FORMAT = "format"
ALLOWED_VALUE = "allowed_value"
FOREIGN_KEY = "foreign_key"

# Rules that can be evaluated on a single field.
FIELD_RULES = (NOT_NULL, LENGTH, ALLOWED_VALUE, FORMAT, RANGE)


def is_omitted(field: Field) -> Column:
    return col(field.name).eqNullSafe("")


def null_if_omitted(field: Field) -> Column:
    """Return the field's raw value, or null if it was omitted."""
    return (
        when(~is_omitted(field), col(field.name)) if field.as_text else col(field.name)
    )


def with_default(field: Field, day: date) -> Column:
    """Return the field's raw value, or its default as of ``day`` if it was omitted."""
    return when(is_omitted(field), lit(field.default_on(day))).otherwise(
        col(field.name)
    )


def to_stored_value(field: Field, day: date) -> Column:
    """Apply the default and parse the value to the field's type, returning null if parsing fails."""
    return (
        parse(with_default(field, day), field.type)
        if field.as_text
        else col(field.name)
    )


def is_malformed(field: Field) -> Column:
    """Return whether a value was supplied but cannot be parsed as the field's type."""
    return (
        null_if_omitted(field).isNotNull() & parse(col(field.name), field.type).isNull()
    )


def build_violation_conditions(
    field: Field, rules: Sequence[str] = FIELD_RULES
) -> dict[str, Column]:
    """Return the violation condition for each rule in ``rules`` that applies to the field."""
    conditions = {rule: _build_violation_condition(field, rule) for rule in rules}
    return {
        rule: condition
        for rule, condition in conditions.items()
        if condition is not None
    }


def _build_violation_condition(field: Field, rule: str) -> Column | None:
    needs_parsing = field.as_text and not isinstance(field.type, StringType)
    is_numeric = needs_parsing and isinstance(field.type, NumericType)
    if rule == NOT_NULL and field.required:
        return isnull(field.name if field.default else null_if_omitted(field))
    if rule == LENGTH and field.max_length:
        return length(field.name) > field.max_length
    if rule == ALLOWED_VALUE and field.allowed:
        return ~null_if_omitted(field).isin(*field.allowed)
    if rule == FORMAT and needs_parsing:
        return (
            ~is_well_formed(null_if_omitted(field), field.type)
            if is_numeric
            else is_malformed(field)
        )
    if rule == RANGE and is_numeric:
        return is_well_formed(col(field.name), field.type) & is_malformed(field)
    return None
