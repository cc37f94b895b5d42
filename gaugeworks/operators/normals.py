"""Daily weather anomalies relative to the normals of the stations and hours that reported."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.clock import hour_start


def compute_daily_department_anomalies(
    readings: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute the mean station value, normal and anomaly per department, quantity and day.

    An hourly normal is the station's mean for that calendar month and hour of day, so coverage
    changes, such as a new mountain station or missing night hours, shift both value and normal.
    The window holds one row per day of that month, regardless of reporting frequency.
    """
    is_additive = F.col("quantity") == "precipitation"

    def aggregate_daily(name: str) -> Column:
        return F.when(is_additive, F.sum(name)).otherwise(F.avg(name)).alias(name)

    group_keys = ["station_code", "quantity"]
    hourly_value = F.when(is_additive, F.max("total")).otherwise(
        F.sum("total") / F.sum("n")
    )
    month_hour_window = Window.partitionBy(
        *group_keys, F.month("hour_start"), F.hour("hour_start")
    )
    return (
        readings.dropna(subset="station_code")
        .groupBy(*group_keys, hour_start("observed_at").alias("hour_start"), "sensor")
        .agg(F.sum("base_value").alias("total"), F.count("*").alias("n"))
        .groupBy(*group_keys, "hour_start")
        .agg(hourly_value.alias("value"))
        .withColumn("normal", F.avg("value").over(month_hour_window))
        .groupBy(*group_keys, F.to_date("hour_start").alias("day"))
        .agg(aggregate_daily("value"), aggregate_daily("normal"))
        .join(departments, "station_code", "left")
        .groupBy("department", "quantity", "day")
        .agg(
            F.count("*").alias("n_stations"),
            F.avg("value").alias("avg_value"),
            F.avg("normal").alias("normal_value"),
        )
        .withColumn("anomaly", F.col("avg_value") - F.col("normal_value"))
    )
