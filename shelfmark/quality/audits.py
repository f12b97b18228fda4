"""Audits that flag rows which satisfy every constraint but violate the lending rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct, when

from shelfmark.functions.arithmetic import coalesce_zero
from shelfmark.functions.lending import (
    days_late,
    compute_due_date,
    compute_fine,
    is_late_return,
    loan_status_as_of,
)
from shelfmark.model import LOANS, MONEY, Library
from shelfmark.operators.frames import materialize, union_by_name
from shelfmark.operators.joins import lookup_join
from shelfmark.reports.relations import fines_per_loan


def find_duplicate_loans(loans: DataFrame) -> DataFrame:
    """Return the ids of loans that match a loan with a lower id on every non-key column."""
    dedup_columns = LOANS.columns[1:]
    duplicate_groups = materialize(
        loans.groupBy(*dedup_columns)
        .agg(F.min("loan_id").alias("original_id"), count("*").alias("entries"))
        .where(col("entries") > 1)
    )
    # A struct join key makes the join null-safe, so null return dates match each other.
    join_key = struct(*dedup_columns).alias("entry")
    keyed_loans = loans.select("loan_id", join_key)
    matched_df = lookup_join(
        keyed_loans,
        duplicate_groups.select("original_id", join_key),
        "entry",
        spread_by="loan_id",
    )
    return matched_df.where(col("loan_id") > col("original_id")).select("loan_id")


def audit_loan_rules(lib: Library, day: date) -> DataFrame:
    """Return one row per loan and violated rule as of ``day``."""
    rules = {
        "loan_period": col("due_date") != compute_due_date("loan_date"),
        "return_before_loan": col("return_date") < col("loan_date"),
        "future_return": col("return_date") > lit(day),
        "wrong_status": col("status") != loan_status_as_of(day),
        "before_registration": col("loan_date") < col("registration_date"),
    }
    registrations = lib.readers.select("reader_id", "registration_date")
    violations = (
        lookup_join(lib.loans, registrations, "reader_id", "left", spread_by="loan_id")
        .select(
            "loan_id",
            explode(
                array(*(when(condition, rule) for rule, condition in rules.items()))
            ).alias("rule"),
        )
        .where(col("rule").isNotNull())
    )
    return union_by_name(
        [
            violations,
            find_duplicate_loans(lib.loans).withColumn("rule", lit("double_entry")),
        ]
    )


def reconcile_fines(lib: Library) -> DataFrame:
    """Return loans whose total fines differ from the expected late return fine, with the type of discrepancy."""
    expected = col("expected_amount")
    difference = col("difference")
    finding = (
        when(col("fines_count") == 0, "missing")
        .when(expected == 0, "not_due")
        .when(difference < 0, "under")
        .otherwise("over")
    )
    return (
        lib.loans.join(fines_per_loan(lib.fines), "loan_id", "left")
        .select(
            "loan_id",
            compute_fine(when(is_late_return(), days_late()).otherwise(0)).alias(
                "expected_amount"
            ),
            coalesce_zero("accrued_amount").alias("charged_amount"),
            coalesce_zero("fines_count").alias("fines_count"),
        )
        .withColumn("difference", (col("charged_amount") - expected).cast(MONEY))
        .where(difference != 0)
        .withColumn("finding", finding)
    )
