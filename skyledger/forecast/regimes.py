"""Identify weather regimes by clustering daily features across all locations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.climate.days import full_days
from skyledger.functions.weather import wet_fraction
from skyledger.operators.reuse import materialise
from skyledger.plans.staging import load_readings
from skyledger.sources.landed import Inputs

FEATURES = ("avg_temperature", "temperature_range", "avg_humidity", "wet_share")


def build_daily_features(readings: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per location and complete UTC day, dropping days with any null feature."""
    daily_df = full_days(
        readings,
        avg_temperature=F.avg("temperature"),
        temperature_range=F.max("temperature") - F.min("temperature"),
        avg_humidity=F.avg("humidity"),
        wet_share=wet_fraction(F.col("precipitation")),
    )
    return daily_df.select("location_id", "day", *FEATURES).dropna()


def cluster_days(daily_df: DataFrame, num_regimes: int = 6, seed: int = 1) -> DataFrame:
    """Assign each day a ``regime`` using k-means on standardised features, ignoring constant features."""
    daily_df = materialise(daily_df, "day_features")
    feature_stats = (
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    )
    scaled_cols = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(
            FEATURES, daily_df.agg(*feature_stats).first()
        )
        if has_variance
    ]
    if not scaled_cols:
        return daily_df.withColumn("regime", F.lit(0))
    features_df = daily_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    model = KMeans(
        k=num_regimes, seed=seed, maxIter=100, tol=0.01, predictionCol="regime"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def day_regimes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each complete day with its features, labelled with one of six weather regimes."""
    return cluster_days(
        build_daily_features(
            load_readings(spark, inputs, "temperature", "humidity", "precipitation")
        )
    )
