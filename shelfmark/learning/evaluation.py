"""Evaluation metrics for comparing a model with its baseline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, isnotnull, try_divide

from shelfmark.operators.ranking import running_sum
from shelfmark.sources.store import Transaction

logger = logging.getLogger(__name__)

MODEL, BASELINE = "model", "baseline"

# Number of equal-width bins used to rank probabilities, which bounds the window partition size.
SCORE_STEPS = 100_000


def evaluate_probabilities(
    scored_df: DataFrame, label_col: str, *predictors: str
) -> DataFrame:
    """Compute ROC AUC and mean squared error for each probability column, ignoring unlabeled rows."""
    probability = col("probability")
    label = col(label_col)
    bins_df = (
        scored_df.where(isnotnull(label_col))
        .unpivot(label_col, list(predictors), "predictor", "probability")
        .groupBy("predictor", floor(probability * SCORE_STEPS).alias("step"))
        .agg(
            count_if(label).cast("double").alias("positives"),
            count_if(~label).cast("double").alias("negatives"),
            F.sum((probability - label.cast("int")) ** 2).alias("squared_error"),
        )
    )
    negatives_below = (
        running_sum("negatives", Window.partitionBy("predictor").orderBy("step"))
        - col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return (
        bins_df.withColumn("ordered_pairs", col("positives") * negatives_below)
        .groupBy("predictor")
        .agg(
            (positives + negatives).cast("long").alias("outcomes"),
            try_divide(F.sum("ordered_pairs"), positives * negatives).alias("roc_auc"),
            (F.sum("squared_error") / (positives + negatives)).alias(
                "mean_squared_error"
            ),
        )
    )


def report_metrics(tx: Transaction, name: str, metrics_df: DataFrame) -> None:
    """Save the metrics, one row per predictor, to the ``NAME_quality`` table and log them."""
    for row in tx.replace(f"{name}_quality", metrics_df).collect():
        logger.info("Quality of %s: %s", name, row.asDict())
