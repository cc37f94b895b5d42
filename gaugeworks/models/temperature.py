"""Three-hour-ahead forecast of each station's hourly temperature."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.clock import HOUR, hour_start, seconds_between
from gaugeworks.functions.numeric import median_of
from gaugeworks.models import TRAIN_TEST_CUTOFF
from gaugeworks.operators.points import with_hourly_lags
from gaugeworks.sources.scratch import checkpoint

LEAD_HOURS = 3

# A station's baseline temperature is the median of the same hour over this many previous days.
_BASELINE_DAYS = 5

# Larger anomalies are mostly spikes or short showers, and do not persist.
_PERSISTENT_ANOMALY_LIMIT = 3.0


def build_temperature_examples(temperatures: DataFrame) -> DataFrame:
    """Build an example per station and hour that also has a temperature 3 and 24 hours earlier.

    Returns the `actual` mean, the `latest` one known at forecast time, and the features in
    `inputs`: the station's daily cycle, its current anomaly, and the time of day.
    """
    hourly = (
        temperatures.filter(F.col("station_code").isNotNull())
        .groupBy("station_code", hour_start("observed_at").alias("observed_at"))
        .agg(F.avg("base_value").alias("actual"))
    )
    target_lags = [24 * day for day in range(1, _BASELINE_DAYS + 1)]
    issue_lags = [lag + LEAD_HOURS for lag in target_lags]
    latest = F.col(f"actual_{LEAD_HOURS}")
    yesterday = F.col("actual_24")
    anomaly = F.coalesce(latest - F.col("usual_at_issue"), F.lit(0.0))
    angle = F.hour("observed_at") * (2 * math.pi / 24)
    features = F.array(
        F.col("usual") - latest,
        yesterday - latest,
        F.signum(anomaly) * F.least(F.abs(anomaly), F.lit(_PERSISTENT_ANOMALY_LIMIT)),
        F.sin(angle),
        F.cos(angle),
    )
    return (
        with_hourly_lags(
            hourly,
            ["station_code"],
            {"actual": [LEAD_HOURS, *target_lags, *issue_lags]},
        )
        .filter(latest.isNotNull() & yesterday.isNotNull())
        .withColumns(
            {
                "usual": _median_at_lags(target_lags),
                "usual_at_issue": _median_at_lags(issue_lags),
            }
        )
        .select(
            "station_code",
            F.col("observed_at").alias("hour_start"),
            "actual",
            latest.alias("latest"),
            features.alias("inputs"),
        )
    )


def _median_at_lags(lags: list[int]) -> Column:
    return median_of(*(F.col(f"actual_{lag}") for lag in lags))


def temperature_forecast(
    temperatures: DataFrame, cutoff: str = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Fit a ridge regression of the three-hour change before `cutoff`, and score later examples.

    Forecasts begin with the first hour whose issue time is not before the cutoff. With no training
    data, the forecast is the average of the latest and the baseline temperature.
    """
    examples = checkpoint(build_temperature_examples(temperatures))
    seconds_since_cutoff = seconds_between(F.to_timestamp(F.lit(cutoff)), "hour_start")
    training = examples.filter(seconds_since_cutoff < 0).select(
        (F.col("actual") - F.col("latest")).alias("label"),
        array_to_vector(F.col("inputs")).alias("features"),
    )
    if training.isEmpty():
        change = F.col("inputs")[0] / 2
    else:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(training)
        terms = (
            F.col("inputs")[i] * float(w) for i, w in enumerate(model.coefficients)
        )
        change = sum(terms) + model.intercept
    return examples.filter(seconds_since_cutoff >= (LEAD_HOURS - 1) * HOUR).select(
        "station_code",
        "hour_start",
        "actual",
        (F.col("latest") + change).alias("forecast"),
    )
