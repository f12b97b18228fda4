"""Record linkage for accounts of the same person or household, based on a shared email or phone number."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    regexp_replace,
    translate,
    trim,
    when,
)

from shelfmark.functions.arithmetic import sum_money
from shelfmark.model import Library
from shelfmark.operators.graphs import connected_components, build_edges_by_key
from shelfmark.operators.joins import with_group_aggregates
from shelfmark.reports.relations import unpaid_per_reader

MIN_PHONE_DIGITS = 7


def email_key() -> Column:
    """Return the trimmed email with ASCII letters lowercased, or null for a placeholder without ``@``."""
    return when(
        col("email").contains("@"),
        translate(trim("email"), ascii_uppercase, ascii_lowercase),
    )


def phone_key() -> Column:
    """Return the phone number's digits, or null if there are too few for a valid number."""
    digits = regexp_replace("phone", "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def linked_reader_accounts(lib: Library) -> DataFrame:
    """Group readers transitively by shared contacts, returning each with its group's smallest id, size and unpaid total."""
    contacts = lib.readers.select(
        "reader_id", explode(array(email_key(), phone_key()))
    ).toDF("node", "key")
    components = connected_components(build_edges_by_key(contacts)).toDF(
        "reader_id", "household"
    )
    members = (
        lib.readers.join(components, "reader_id", "left")
        .join(unpaid_per_reader(lib), "reader_id", "left")
        .select(
            "reader_id",
            coalesce("household", "reader_id").alias("household"),
            "unpaid_amount",
        )
    )
    return with_group_aggregates(
        members,
        ["household"],
        F.min("reader_id").alias("group_id"),
        count("*").alias("group_size"),
        sum_money("unpaid_amount").alias("group_unpaid_amount"),
        spread_by="reader_id",
    ).drop("household", "unpaid_amount")
