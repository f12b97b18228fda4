"""Logistic regression for binary outcomes, using target-encoded and numeric features."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    struct,
)

from shelfmark.operators.frames import (
    cached,
    run_concurrently,
    repartition_if_small,
    union_by_name,
)
from shelfmark.operators.joins import lookup_join
from shelfmark.sources.store import Snapshot, Transaction

# Target encodings are smoothed with this many pseudo-observations at the overall positive rate.
PRIOR_CASES = 5

# Round probabilities to remove floating-point differences caused by Spark's summation order.
PROBABILITY_PLACES = 8


def _smoothed_log_odds_ratio(
    positives: Column, total: Column, overall_rate: float
) -> Column:
    """Return the log odds ratio of the smoothed rate to ``overall_rate``, or 0 if there are no observations."""
    odds = (positives + PRIOR_CASES * overall_rate) / (
        total - positives + PRIOR_CASES * (1 - overall_rate)
    )
    return log(odds) - math.log(overall_rate / (1 - overall_rate))


@dataclass(frozen=True)
class OutcomeModel:
    """Binary classifier that predicts the boolean ``outcome`` column for rows identified by ``key``.

    Each categorical column in ``records``, such as the reader id, is target-encoded from its historical
    outcome rate. The encodings are joined from lookup tables, so the regression has one coefficient per column
    regardless of cardinality. ``measures`` are numeric features of roughly unit scale; nulls are imputed as 0.
    """

    name: str
    key: str
    outcome: str
    records: tuple[str, ...] = ()
    measures: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.records, *self.measures, self.outcome]

    def train(self, tx: Transaction, train_df: DataFrame) -> float:
        """Fit on ``train_df``, save the target encodings and regression, and return the overall positive rate."""
        label = col(self.outcome).cast("int")
        overall_rate = train_df.agg(
            (count_if(self.outcome) + 1) / (count("*") + 2)
        ).first()[0]

        def save_encoding(column: str) -> DataFrame:
            counts_df = (
                train_df.where(isnotnull(column))
                .groupBy(column)
                .agg(F.sum(label), count("*"))
            )
            log_odds = _smoothed_log_odds_ratio(col("hits"), col("cases"), overall_rate)
            return tx.replace(
                self._record_table(column),
                counts_df.toDF(column, "hits", "cases").withColumn("odds", log_odds),
            )

        run_concurrently(tx.spark, save_encoding, self.records)
        # Use leave-one-out encoding to avoid target leakage: as in scoring, a row's own label is excluded.
        log_odds = [
            _smoothed_log_odds_ratio(
                self.record(column)["hits"] - label,
                self.record(column)["cases"] - 1,
                overall_rate,
            )
            for column in self.records
        ]
        examples_df = self._with_records(
            tx, repartition_if_small(train_df, self.key)
        ).select(self._features(log_odds), label.alias("label"))
        self._fit(examples_df).save(tx.new_artifact(f"{self.name}_regression"))
        return overall_rate

    def score(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        """Add ``probability`` and the target encoding columns, using the model saved in ``snapshot``."""
        regression = GeneralizedLinearRegressionModel.load(
            snapshot.artifacts[f"{self.name}_regression"]
        )
        features = self._features(
            [self.record(column)["odds"] for column in self.records]
        )
        scored_df = regression.transform(
            self._with_records(snapshot, df).withColumn(
                "features", array_to_vector(features)
            )
        )
        probability = F.round("prediction", PROBABILITY_PLACES)
        return scored_df.withColumn("probability", probability).drop(
            "features", "prediction"
        )

    def record(self, column: str) -> Column:
        """Return the encoding struct (``hits``, ``cases``, ``odds``) for ``column``, or null for an unseen value."""
        return col(f"{column}_record")

    def _fit(self, examples_df: DataFrame) -> GeneralizedLinearRegressionModel:
        """Fit the regression with IRLS, which needs far fewer passes than gradient descent for so few features."""
        # Add one all-zero example per class to keep coefficients finite on empty or single-class training data.
        zero_features = array_repeat(
            lit(0.0), len(self.records) + len(self.measures)
        ).alias("features")
        prior_df = examples_df.sparkSession.range(0, 2, numPartitions=1).select(
            zero_features, col("id").alias("label")
        )
        with cached(union_by_name([examples_df, prior_df])) as train_df:
            regression = GeneralizedLinearRegression(
                family="binomial", regParam=0.005, maxIter=15, tol=1e-3
            )
            return regression.fit(
                train_df.withColumn("features", array_to_vector("features"))
            )

    def _record_table(self, column: str) -> str:
        return f"{self.name}_by_{column}"

    def _with_records(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        for column in self.records:
            encoding = struct("hits", "cases", "odds").alias(f"{column}_record")
            encodings_df = snapshot.read(self._record_table(column)).select(
                column, encoding
            )
            df = lookup_join(df, encodings_df, column, "left", spread_by=self.key)
        return df

    def _features(self, log_odds: list[Column]) -> Column:
        values = [*log_odds, *map(col, self.measures)]
        return array(
            *(coalesce(value.cast("double"), lit(0.0)) for value in values)
        ).alias("features")
