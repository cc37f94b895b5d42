"""Cluster stations into climate types by mean temperature and daily temperature range."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.session import run_concurrently
from gaugeworks.sources.scratch import checkpoint

FEATURES = ["mean_temperature", "daily_range"]

# A smaller standard deviation is rounding noise, which standardising would amplify into a feature.
_CONSTANT_FEATURE_TOLERANCE = 1e-9


def build_temperature_profiles(
    temperatures: DataFrame, min_readings: int = 12
) -> DataFrame:
    """Average each station's daily mean and range over days with at least `min_readings`."""
    value = F.col("base_value")
    return (
        temperatures.filter(F.col("station_code").isNotNull())
        .groupBy("station_code", F.to_date("observed_at"))
        .agg(
            F.count("*").alias("n"),
            F.avg(value).alias("mean_temperature"),
            (F.max(value) - F.min(value)).alias("daily_range"),
        )
        .filter(F.col("n") >= min_readings)
        .groupBy("station_code")
        .agg(*(F.avg(name).alias(name) for name in FEATURES))
    )


def climate_clusters(profiles: DataFrame, k: int = 4, starts: int = 8) -> DataFrame:
    """Assign each station a `cluster` by running k-means on the standardised profiles.

    K-means can converge to a poor local optimum, so models with different seeds are fitted
    concurrently and the one with the lowest training cost is used.
    """
    profiles = checkpoint(profiles)
    stats = profiles.agg(
        *(F.array(F.avg(x), F.stddev_pop(x)).alias(x) for x in FEATURES)
    ).first()
    scales = {
        x: stats[x]
        for x in FEATURES
        if (stats[x][1] or 0) > _CONSTANT_FEATURE_TOLERANCE
    }
    if not scales:
        return profiles.withColumn("cluster", F.lit(0))

    standardised = ((F.col(x) - mean) / stddev for x, (mean, stddev) in scales.items())
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )

    def fit_kmeans(seed: int):
        return KMeans(k=k, seed=seed, maxIter=100, predictionCol="cluster").fit(
            features_df
        )

    models = run_concurrently(profiles.sparkSession, fit_kmeans, range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
