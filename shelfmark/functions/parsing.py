"""Strict parsing of strings to the declared types. Invalid input returns null and never raises.

Spark's casts accept padding, exponents and partial dates, so each cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
)

# The only accepted formats. Year 0000 is not a valid calendar year.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
BOOLEAN_PATTERN = r"\A(?i:0|1|true|false)\z"

_PATTERNS = {
    DateType: DATE_PATTERN,
    IntegerType: INTEGER_PATTERN,
    DecimalType: DECIMAL_PATTERN,
    BooleanType: BOOLEAN_PATTERN,
}


def is_well_formed(text: Column, data_type: DataType) -> Column:
    """Check whether ``text`` matches the format for ``data_type``. The value may still be out of range."""
    return text.rlike(_PATTERNS[type(data_type)])


def parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``. Decimals are rounded to their scale, with ties away from zero."""
    if isinstance(data_type, StringType):
        return text
    return when(is_well_formed(text, data_type), text.try_cast(data_type))
