"""Risk models for late returns, unpaid fines and reader lapse (churn).

Each job saves its model to ``output``, scores with the saved model, and publishes ``NAME_scores`` and
``NAME_quality`` to the same store.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    datediff,
    every,
    explode,
    greatest,
    isnotnull,
    lit,
    log1p,
    month,
    when,
)

from shelfmark.defaults import HALF_YEAR_CUTOFF, QUARTER_CUTOFF
from shelfmark.functions.arithmetic import coalesce_zero
from shelfmark.functions.lending import LOAN_DAYS, is_late, is_checked_out, is_returned
from shelfmark.learning.classifier import OutcomeModel
from shelfmark.learning.evaluation import (
    BASELINE,
    MODEL,
    evaluate_probabilities,
    report_metrics,
)
from shelfmark.model import Library
from shelfmark.operators.frames import materialize, temporary_tables
from shelfmark.operators.joins import lookup_join
from shelfmark.reports.relations import with_book_column, with_loan_columns
from shelfmark.sources.extracts import read_library
from shelfmark.sources.store import Store

# A reader is active if they borrowed within ACTIVE_DAYS, and lapses after LAPSE_MONTHS without a loan.
ACTIVE_DAYS, LAPSE_MONTHS = 180, 3
ACTIVITY_WINDOWS = (30, 90, ACTIVE_DAYS)

# The lapse model is trained on the latest complete period and on the same season of the previous year.
TRAINING_MONTHS_BACK = (LAPSE_MONTHS, 12)

LATE_RETURN_MODEL = OutcomeModel(
    "late_return",
    key="loan_id",
    outcome="was_late",
    records=("reader_id", "genre_id", "month_of_year"),
    measures=("loan_period", "tenure"),
)
FINE_PAYMENT_MODEL = OutcomeModel(
    "fine_payment",
    key="fine_id",
    outcome="paid",
    records=("reader_id",),
    measures=("fine_size", "tenure"),
)
READER_LAPSE_MODEL = OutcomeModel(
    "reader_lapse",
    key="reader_id",
    outcome="lapsed",
    measures=(
        "idleness",
        "missed_visits",
        *(f"loans_{days}" for days in ACTIVITY_WINDOWS),
        "tenure",
    ),
)


def _log_scale(value: Column) -> Column:
    """Apply ``log1p``, treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)))


def _log_tenure_as_of(day: str) -> Column:
    return _log_scale(datediff(day, "registration_date") / 365)


def _with_registration(df: DataFrame, lib: Library, key: str) -> DataFrame:
    return lookup_join(
        df,
        lib.readers.select("reader_id", "registration_date"),
        "reader_id",
        "left",
        spread_by=key,
    )


def build_loan_features(lib: Library) -> DataFrame:
    """Build features for each loan as of its loan date, plus the ``was_late`` label for returned loans."""
    return _with_registration(
        with_book_column(lib.loans, lib, "genre_id", "left"), lib, "loan_id"
    ).withColumns(
        {
            "tenure": _log_tenure_as_of("loan_date"),
            "month_of_year": month("loan_date"),
            "loan_period": _log_scale(datediff("due_date", "loan_date") / LOAN_DAYS),
            "was_late": when(is_returned() & ~is_checked_out(), is_late()),
        }
    )


def build_fine_features(lib: Library) -> DataFrame:
    """Build features for each fine as of its issue date, including the reader if known."""
    fines_df = _with_registration(
        with_loan_columns(lib.fines, lib, "reader_id"), lib, "fine_id"
    )
    return fines_df.withColumns(
        {
            "tenure": _log_tenure_as_of("issued_date"),
            "fine_size": _log_scale(col("amount")),
        }
    )


def build_reader_features(lib: Library, cutoff: date) -> DataFrame:
    """Build point-in-time features for registered readers who were active as of the cutoff or a training date."""
    as_of_dates = array(
        *(add_months(lit(cutoff), -months) for months in (0, *TRAINING_MONTHS_BACK))
    )
    days_since_loan = datediff("as_of", "loan_date")
    activity_df = (
        lib.loans.withColumn("as_of", explode(as_of_dates))
        .where(
            (days_since_loan <= ACTIVE_DAYS)
            & (col("loan_date") < add_months("as_of", LAPSE_MONTHS))
        )
        .groupBy("reader_id", "as_of")
        .agg(
            F.min(when(days_since_loan > 0, days_since_loan)).alias("days_idle"),
            *(
                count_if(days_since_loan.between(1, days)).alias(f"loans_{days}")
                for days in ACTIVITY_WINDOWS
            ),
            every(days_since_loan > 0).alias("lapsed"),
        )
        .where(isnotnull("days_idle"))
    )
    inactivity_ratio = col("days_idle") / ACTIVE_DAYS
    return activity_df.join(lib.readers, "reader_id").withColumns(
        {
            "tenure": _log_tenure_as_of("as_of"),
            "idleness": inactivity_ratio,
            "missed_visits": _log_scale(inactivity_ratio * col(f"loans_{ACTIVE_DAYS}")),
            **{
                f"loans_{days}": _log_scale(col(f"loans_{days}"))
                for days in ACTIVITY_WINDOWS
            },
        }
    )


def _train_and_score(
    store: Store,
    model: OutcomeModel,
    features_df: DataFrame,
    *,
    is_history: Column,
    is_new: Column,
    baseline: Column,
    shown: Sequence[str] = (),
) -> DataFrame:
    """Train on ``is_history`` rows, score ``is_new`` rows, and evaluate against ``baseline`` and the overall rate."""
    features_df = materialize(
        features_df.where(is_history | is_new).select(
            *model.columns, *shown, is_new.alias("is_new")
        )
    )
    with store.transaction() as tx:
        overall_rate = model.train(tx, features_df.where(~col("is_new")))
        predictors = {
            MODEL: col("probability"),
            BASELINE: baseline,
            "overall_rate": lit(overall_rate),
        }
        scored_df = model.score(tx, features_df.where("is_new")).withColumns(predictors)
        saved_scores_df = tx.replace(
            f"{model.name}_scores",
            scored_df.select(model.key, *shown, *predictors, model.outcome),
        )
        report_metrics(
            tx,
            model.name,
            evaluate_probabilities(saved_scores_df, model.outcome, *predictors),
        )
    return saved_scores_df.select(model.key, *shown, MODEL, model.outcome)


def _smoothed_reader_rate(model: OutcomeModel) -> Column:
    """Return the reader's Laplace-smoothed historical outcome rate, which is 0.5 for an unseen reader."""
    encoding = model.record("reader_id")
    return (coalesce_zero(encoding["hits"]) + 1) / (
        coalesce_zero(encoding["cases"]) + 2
    )


@temporary_tables()
def predict_late_return(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = HALF_YEAR_CUTOFF,
) -> DataFrame:
    """Predict the late return probability of each loan made on or after ``cutoff``, training on earlier returns."""
    is_new = col("loan_date") >= lit(cutoff)
    return _train_and_score(
        Store(spark, output),
        LATE_RETURN_MODEL,
        build_loan_features(read_library(spark, source)),
        is_history=is_returned() & ~is_new & (col("return_date") < lit(cutoff)),
        is_new=is_new,
        baseline=_smoothed_reader_rate(LATE_RETURN_MODEL),
    ).withColumnRenamed(MODEL, "late_probability")


@temporary_tables()
def predict_fine_payment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = HALF_YEAR_CUTOFF,
) -> DataFrame:
    """Predict the payment probability of each fine issued on or after ``cutoff``, training on earlier fines."""
    is_new = col("issued_date") >= lit(cutoff)
    return _train_and_score(
        Store(spark, output),
        FINE_PAYMENT_MODEL,
        build_fine_features(read_library(spark, source)),
        is_history=~is_new,
        is_new=is_new,
        baseline=_smoothed_reader_rate(FINE_PAYMENT_MODEL),
    ).withColumnRenamed(MODEL, "pay_probability")


@temporary_tables()
def predict_reader_lapse(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = QUARTER_CUTOFF,
) -> DataFrame:
    """Predict the probability that each recently active reader borrows nothing in the three months from ``cutoff``.

    The baseline ranks readers by days since their last loan: the longer the gap, the higher the lapse risk.
    """
    is_new = col("as_of") == lit(cutoff)
    return _train_and_score(
        Store(spark, output),
        READER_LAPSE_MODEL,
        build_reader_features(read_library(spark, source), cutoff),
        is_history=~is_new,
        is_new=is_new,
        baseline=col("idleness"),
        shown=["days_idle"],
    ).withColumnRenamed(MODEL, "lapse_probability")
