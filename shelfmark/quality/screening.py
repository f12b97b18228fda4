"""Validate batch rows, converting valid rows for storage and recording rejection reasons for the rest."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct, when

from shelfmark.functions.parsing import parse
from shelfmark.model import Library, Table
from shelfmark.operators.frames import union_by_name
from shelfmark.operators.joins import flag_orphans
from shelfmark.quality import fields


def with_rejection_reason(
    df: DataFrame, table: Table, lib: Library, rules: Sequence[str] = fields.FIELD_RULES
) -> DataFrame:
    """Add a ``reason`` column listing each row's violations as ``column:rule`` entries, or null if the row is valid.

    Foreign keys are always checked against ``lib``. ``rules`` selects which other checks run.
    """
    columns, violation_labels = df.columns, []
    for field in table.fields:
        violations = fields.build_violation_conditions(field, rules)
        if field.parent:
            orphan_flag = f"_no_parent_{field.name}"
            df = flag_orphans(
                df, lib[field.parent], field.name, orphan_flag, spread_by=table.key
            )
            violations[fields.FOREIGN_KEY] = col(orphan_flag)
        violation_labels += [
            when(condition, f"{field.name}:{rule}")
            for rule, condition in violations.items()
        ]
    reasons_df = df.select(*columns, concat_ws(" ", *violation_labels).alias("reason"))
    return reasons_df.withColumn("reason", when(col("reason") != "", col("reason")))


def is_rejected() -> Column:
    """Return a condition that is true for rows with a rejection ``reason``."""
    return col("reason").isNotNull()


def get_accepted_rows(validated_df: DataFrame, table: Table, day: date) -> DataFrame:
    """Return the rows without a rejection ``reason``, with defaults applied and text fields parsed."""
    stored_columns = {
        field.name: fields.to_stored_value(field, day)
        for field in table.fields
        if field.as_text
    }
    return validated_df.where(~is_rejected()).drop("reason").withColumns(stored_columns)


def conform_types(raw_df: DataFrame, table: Table) -> DataFrame:
    """Parse every text field without applying defaults, and flag rows with a parse failure as ``malformed``."""
    text_fields = [field for field in table.fields if field.as_text]
    parsed = {
        field.name: parse(fields.null_if_omitted(field), field.type)
        for field in text_fields
    }
    return raw_df.withColumn(
        "malformed", reduce(or_, map(fields.is_malformed, text_fields))
    ).withColumns(parsed)


def get_defaulted_fields(lib: Library, tables: Iterable[Table], day: date) -> DataFrame:
    """Return one row per record and column with a default: its text after defaulting and whether it was omitted."""

    def unpivot_defaults(table: Table) -> DataFrame:
        field_structs = [
            struct(
                lit(field.name).alias("column_name"),
                fields.with_default(field, day).alias("value"),
                fields.is_omitted(field).alias("defaulted"),
            )
            for field in table.fields
            if field.default
        ]
        return lib[table.name].select(
            lit(table.name).alias("table_name"),
            table.key,
            inline(array(*field_structs)),
        )

    return union_by_name(map(unpivot_defaults, tables))
