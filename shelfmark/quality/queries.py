"""Read-only checks and load steps, each taking a Spark session and a ``source`` folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, isnotnull

from shelfmark import model, rules
from shelfmark.defaults import EXTRACT_DAY
from shelfmark.functions.lending import FINE_PER_DAY
from shelfmark.operators.frames import union_by_name
from shelfmark.operators.numbering import get_max_key, number_rows
from shelfmark.quality import audits, fields, profiles, screening
from shelfmark.sources.extracts import read_library, read_snapshot


def conform_types(
    spark: SparkSession, source: str, table: str = model.INCOMING_FINES.name
) -> DataFrame:
    """Cast an incoming table to its declared types and flag malformed rows."""
    return screening.conform_types(
        read_library(spark, source)[table], model.TABLES[table]
    )


def apply_defaults(
    spark: SparkSession, source: str, day: date = EXTRACT_DAY
) -> DataFrame:
    """Return the batch's fields that have a default, with omitted values filled in."""
    return screening.get_defaulted_fields(
        read_library(spark, source), model.INCOMING_TABLES, day
    )


def assign_ids(
    spark: SparkSession, source: str, order_by: str = "loan_date"
) -> DataFrame:
    """Assign sequential ids to incoming loans, starting after the maximum stored loan id."""
    lib = read_library(spark, source)
    incoming_loans = lib.incoming_loans.select("line_id", col(order_by).alias("order"))
    start_id = get_max_key(lib.loans, "loan_id") + 1
    return number_rows(
        incoming_loans, "loan_id", [asc_nulls_last("order"), "line_id"], start_id
    ).drop("order")


def derive_loan_dates(
    spark: SparkSession, source: str, day: date = EXTRACT_DAY
) -> DataFrame:
    """Derive the due date, return date and status of every incoming loan with a valid loan date."""
    loan_date = fields.to_stored_value(model.INCOMING_LOANS.field("loan_date"), day)
    incoming_loans = read_library(spark, source).incoming_loans.withColumn(
        "loan_date", loan_date
    )
    loans_with_dates = rules.with_loan_dates(
        incoming_loans.where(isnotnull("loan_date")), day
    )
    return loans_with_dates.select(
        "line_id", "loan_date", "due_date", "return_date", "status"
    )


def assess_fines(
    spark: SparkSession, source: str, per_day: int = FINE_PER_DAY
) -> DataFrame:
    """Compute the expected fine for each late return, ignoring actual charges. Set ``per_day`` to try another rate."""
    return rules.assess_fines(read_library(spark, source).loans, per_day)


def check_library_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count, key range and number of constraint-violating rows for each of the seven tables."""
    return profiles.integrity_summary(read_snapshot(spark, source))


def audit_loan_rules(
    spark: SparkSession, source: str, day: date = EXTRACT_DAY
) -> DataFrame:
    """Return stored loans that are duplicates or whose dates or status violate the lending rules."""
    return audits.audit_loan_rules(read_library(spark, source), day)


def reconcile_fines(spark: SparkSession, source: str) -> DataFrame:
    """Return loans whose total fines differ from the expected late return fine."""
    return audits.reconcile_fines(read_library(spark, source))
