"""Forecast of the probability that a gauge records rain in the next hour."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.clock import hour_start
from gaugeworks.models import TRAIN_TEST_CUTOFF
from gaugeworks.operators.points import with_hourly_lags
from gaugeworks.schema import SERIES_KEY
from gaugeworks.sources.scratch import checkpoint

# Rainfall above this cap adds no information about the next hour, and is often a spike.
_SATURATION_MM = 50.0


def build_rain_examples(points: DataFrame) -> DataFrame:
    """Build a label and lag features per gauge and hour, if it and the previous hour have data."""
    hourly = points.groupBy(
        *SERIES_KEY, hour_start("observed_at").alias("hour_start")
    ).agg(
        F.sum("value").alias("mm"),
        F.max_by("value", "observed_at").alias("closing_mm"),
        F.count_if(F.col("value") > 0).alias("n_wet"),
        F.count("*").alias("n"),
    )
    lags = {"mm": [1, 2, 3], "closing_mm": [1], "n_wet": [1], "n": [1]}
    return (
        with_hourly_lags(
            hourly.withColumnRenamed("hour_start", "observed_at"), SERIES_KEY, lags
        )
        .filter(F.col("n_1").isNotNull())
        .withColumnRenamed("observed_at", "hour_start")
        .withColumn("rained", F.col("n_wet") > 0)
        .drop(*lags)
    )


def _feature_columns() -> list[Column]:
    """Return features for rain in the last three hours and at the end of the previous hour."""

    def rain_indicator(column: str) -> Column:
        return F.when(F.col(column) > 0, 1.0).otherwise(0.0)

    return [
        *(
            rain_indicator(column)
            for column in ("closing_mm_1", "mm_1", "mm_2", "mm_3")
        ),
        F.col("n_wet_1") / F.col("n_1"),
        F.log1p(F.least("mm_1", F.lit(_SATURATION_MM))),
        (F.col("n_1") > 1).cast("double"),
    ]


def rain_next_hour(points: DataFrame, cutoff: str = TRAIN_TEST_CUTOFF) -> DataFrame:
    """Fit a logistic regression to the examples before `cutoff`, and score the rest.

    If the training data lacks either wet or dry hours, the forecast falls back to the smoothed
    fraction of wet points in the previous hour.
    """
    examples = checkpoint(build_rain_examples(points))
    is_training = F.col("hour_start") < F.to_timestamp(F.lit(cutoff))
    training = examples.filter(is_training).select(
        F.col("rained").cast("double").alias("label"),
        array_to_vector(F.array(*_feature_columns())).alias("features"),
    )
    if 0 < (training.agg(F.avg("label")).first()[0] or 0) < 1:
        model = LogisticRegression(regParam=1e-3, maxIter=15).fit(training)
        log_odds = sum(
            x * float(w) for x, w in zip(_feature_columns(), model.coefficients)
        )
        probability = 1 / (1 + F.exp(-(log_odds + model.intercept)))
    else:
        probability = (F.col("n_wet_1") + 0.5) / (F.col("n_1") + 1)
    return examples.filter(~is_training).select(
        *SERIES_KEY, "hour_start", "rained", probability.alias("probability")
    )
