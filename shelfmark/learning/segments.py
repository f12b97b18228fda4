"""Reader segmentation using k-means on activity, recency and late-return features."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    log,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
)

from shelfmark.defaults import EXTRACT_DAY, SEED
from shelfmark.functions.arithmetic import coalesce_zero
from shelfmark.functions.lending import is_late_return, is_returned
from shelfmark.model import Library
from shelfmark.operators.frames import materialize
from shelfmark.sources.extracts import read_library
from shelfmark.sources.store import Snapshot, Store, Transaction

FEATURE_COLUMNS = ("activity", "days_idle", "late_share")
SCALING = "segment_scaling"
CENTRES = "segment_centres"


def build_segment_features(lib: Library, day: date) -> DataFrame:
    """Compute log loan count, days since the last loan and late-return rate for each known reader with a loan."""
    return (
        lib.loans.groupBy("reader_id")
        .agg(
            log(count("*")).alias("activity"),
            datediff(lit(day), F.max("loan_date")).alias("days_idle"),
            coalesce_zero(
                try_divide(count_if(is_late_return()), count_if(is_returned()))
            ).alias("late_share"),
        )
        .join(lib.readers, "reader_id", "left_semi")
    )


def _standardize_features(scaling: list[Row]) -> list[Column]:
    """Scale the features to zero mean and unit variance. Constant features become 0."""
    scaled = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in scaling
    }
    return [scaled[name] for name in FEATURE_COLUMNS]


def fit_segments(
    tx: Transaction, measures: DataFrame, segments: int, seed: int
) -> None:
    """Fit k-means and save the scaling statistics and standardized centroids, numbered by ascending activity."""
    feature_stats = [
        struct(
            lit(name).alias("measure"),
            avg(name).alias("mean"),
            stddev_pop(name).alias("deviation"),
        )
        for name in FEATURE_COLUMNS
    ]
    scaling = tx.replace(
        SCALING, measures.agg(array(*feature_stats).alias("all")).select(inline("all"))
    ).collect()
    centroids = [np.zeros(len(FEATURE_COLUMNS))]
    # Spark's k-means fails when all feature vectors are identical.
    if any(row.deviation for row in scaling):
        features_df = measures.select(
            array_to_vector(array(*_standardize_features(scaling))).alias("features")
        )
        centroids = (
            KMeans(k=segments, seed=seed, maxIter=50, tol=0.01)
            .fit(features_df)
            .clusterCenters()
        )
    centroid_cols = posexplode(
        lit(sorted(centroid.tolist() for centroid in centroids))
    ).alias("segment", "centre")
    tx.replace(CENTRES, tx.spark.range(0, 1, numPartitions=1).select(centroid_cols))


def assign_segments(snapshot: Snapshot, measures: DataFrame) -> DataFrame:
    """Add ``segment``, the id of the nearest saved centroid. Also works for readers not seen during training."""
    scaled_features = _standardize_features(snapshot.read(SCALING).collect())

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (value - coordinate) ** 2
            for value, coordinate in zip(scaled_features, centroid, strict=True)
        )

    centroids = snapshot.read(CENTRES).collect()
    distances = [
        struct(squared_distance(centroid), lit(segment).alias("id"))
        for segment, centroid in centroids
    ]
    return measures.withColumn("segment", array_min(array(*distances))["id"])


def cluster_readers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    day: date = EXTRACT_DAY,
    segments: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Cluster readers, save the centroids and scaling statistics, and return each borrower's features and segment."""
    features_df = materialize(build_segment_features(read_library(spark, source), day))
    if features_df.isEmpty():
        return features_df.withColumn("segment", lit(0))
    with Store(spark, output).transaction() as tx:
        fit_segments(tx, features_df, segments, seed)
        return assign_segments(tx, features_df)
