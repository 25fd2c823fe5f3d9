"""Cluster accounts by their journal activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions.dates import day_literal
from snapfold.operators.days import newest_day
from snapfold.sources.workspace import materialize

_FEATURE_COLUMNS = ("record_days", "active_share", "idle_days")


def build_account_features(journal: DataFrame) -> DataFrame:
    """Compute each account's days with records, active record share and days since last record."""
    last_day = day_literal(newest_day(journal, "journal_date"))
    records = journal.filter(F.col("id").isNotNull()).select(
        "id", "journal_date", "seq", "active"
    )
    by_account = records.distinct().groupBy("id")
    return by_account.agg(
        F.count_distinct("journal_date").alias("record_days"),
        (F.count_if("active") / F.count("*")).alias("active_share"),
        F.datediff(last_day, F.max("journal_date")).alias("idle_days"),
    )


def assign_segments(features: DataFrame, num_segments: int, seed: int = 0) -> DataFrame:
    """Add a ``segment`` column by running k-means on the standardised features.

    Many accounts have identical features, so the model is fitted to the distinct points, weighted
    by account count.
    """
    features = materialize(features, "traits")
    points = materialize(
        features.groupBy(*_FEATURE_COLUMNS)
        .count()
        .sortWithinPartitions(*_FEATURE_COLUMNS),
        "points",
    )
    if points.count() < 2:
        return features.withColumn("segment", F.lit(0))
    feature_vector = _standardise_features(features)
    k_means = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, weightCol="count")
    model = k_means.setPredictionCol("segment").fit(
        points.withColumn("features", feature_vector)
    )
    return model.transform(features.withColumn("features", feature_vector)).drop(
        "features"
    )


def _standardise_features(features: DataFrame) -> Column:
    feature_cols = [F.log("record_days"), F.col("active_share"), F.col("idle_days")]
    stats = features.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in feature_cols)
    ).first()
    scaled = [
        (col - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for col, (mean, stddev) in zip(feature_cols, stats, strict=True)
    ]
    return array_to_vector(F.array(*scaled))
