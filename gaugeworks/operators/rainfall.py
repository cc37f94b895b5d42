"""Rainfall totals, extremes and indices. Each point counts entirely towards its observation date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.clock import HOUR
from gaugeworks.functions.numeric import round6
from gaugeworks.operators.cleaning import filter_sensor
from gaugeworks.operators.points import assign_overlapping_chunks
from gaugeworks.schema import SERIES_KEY

WET_DAY_MM = 1.0
HEAVY_DAY_MM = 20.0
_FILL_VALUE_THRESHOLD = 1e4

# Grouping columns for each level of the precipitation rollup.
AREA_LEVELS = {
    "network": [],
    "hydro_zone": ["hydro_zone"],
    "department": ["department"],
    "municipality": ["department", "municipality"],
}
AREA_LABELS = ["hydro_zone", "department", "municipality"]


def aggregate_gauge_days(points: DataFrame) -> DataFrame:
    """Aggregate rainfall points to a total, maximum and count per gauge and day with data."""
    return points.groupBy(*SERIES_KEY, F.to_date("observed_at").alias("day")).agg(
        F.sum("value").alias("total_mm"),
        F.max("value").alias("max_mm"),
        F.count("*").alias("n"),
    )


def _get_rounded_daily_totals(points: DataFrame) -> DataFrame:
    return aggregate_gauge_days(points).withColumns(
        {
            "total_mm": round6(F.col("total_mm")),
            "year": F.year("day"),
            "month": F.month("day"),
        }
    )


def compute_daily_gauge_totals(points: DataFrame) -> DataFrame:
    """Compute daily and month-to-date rainfall totals for each gauge."""
    month_window = Window.partitionBy(*SERIES_KEY, F.trunc("day", "month")).orderBy(
        "day"
    )
    return aggregate_gauge_days(points).withColumn(
        "month_to_date_mm", F.sum("total_mm").over(month_window)
    )


def get_wettest_gauge_days(
    points: DataFrame, departments: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` daily totals per department and month.

    Each task keeps its local top `k` before the shuffle, so large departments do not cause skew.
    """
    month_keys = ["department", "year", "month"]
    rank_window = Window.partitionBy(month_keys).orderBy(
        F.desc("total_mm"), "day", *SERIES_KEY
    )
    return (
        _get_rounded_daily_totals(points)
        .filter(F.col("total_mm") > 0)
        .join(departments, "station_code", "left")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= k)
        .select(*month_keys, "position", *SERIES_KEY, "day", "total_mm")
    )


def compute_monthly_rain_indices(points: DataFrame) -> DataFrame:
    """Compute wet and heavy day counts, maximum 5-day total and longest spells per gauge and month.

    A day without data is neither wet nor dry: it adds no rainfall and ends the current spell.
    """
    month_keys = [*SERIES_KEY, "year", "month"]
    month_window = Window.partitionBy(month_keys).orderBy("date")
    day = F.col("date")
    is_wet = F.col("total_mm") >= WET_DAY_MM
    continues_spell = (F.lag(day).over(month_window) == day - 1) & (
        F.lag(is_wet).over(month_window) == is_wet
    )
    daily_totals = (
        _get_rounded_daily_totals(points)
        .withColumn("date", F.day("day"))
        .withColumn(
            "five_day_mm", F.sum("total_mm").over(month_window.rangeBetween(-4, 0))
        )
        .withColumn("spell_start", F.when(continues_spell, None).otherwise(day))
        .withColumn("spell_days", day - F.max("spell_start").over(month_window) + 1)
    )

    def get_longest_spell(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("spell_days")).otherwise(0))

    return daily_totals.groupBy(month_keys).agg(
        F.count("*").cast("int").alias("n_days"),
        F.count_if(is_wet).cast("int").alias("wet_days"),
        F.count_if(F.col("total_mm") >= HEAVY_DAY_MM).cast("int").alias("heavy_days"),
        F.sum("total_mm").alias("total_mm"),
        F.max("five_day_mm").alias("max_5day_mm"),
        get_longest_spell(~is_wet).alias("longest_dry_spell"),
        get_longest_spell(is_wet).alias("longest_wet_spell"),
    )


def peak_rain_intensity(
    points: DataFrame, durations: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Compute each gauge's peak rolling total and its earliest end time, per duration in hours.

    Time is split into blocks of the window's length, so each rolling total is a prefix sum (`head`)
    of one block plus a suffix sum (`tail`) of the previous one. This takes linear time even for
    high-frequency gauges. Nothing is subtracted, so a large fill value causes no precision loss in
    windows that do not contain it.
    """
    epoch_seconds = F.col("second")
    value = F.col("value")
    # Sum fill values separately, split into high and low bits, so that equal sums tie exactly.
    is_fill = value >= _FILL_VALUE_THRESHOLD
    low_bits = value % F.pow(F.lit(2.0), F.floor(F.log2(value)) - 25)
    components = {
        "rain": F.when(~is_fill, value),
        "high": F.when(is_fill, value - low_bits),
        "low": F.when(is_fill, low_bits),
        "n": F.lit(1),
    }

    def compute_running_sums(hours: int, order: Column) -> Column:
        block_window = Window.partitionBy(
            *SERIES_KEY, "chunk", f"block_{hours}"
        ).orderBy(order)
        return F.struct(
            *(
                F.sum(component).over(block_window).alias(component)
                for component in components
            )
        )

    def get_previous_suffix_sums(hours: int) -> Column:
        desc_window = Window.partitionBy(*SERIES_KEY, "chunk").orderBy(
            epoch_seconds.desc()
        )
        lookback_window = desc_window.rangeBetween(
            Window.unboundedPreceding, hours * HOUR - 1
        )
        start_block, suffix_sums = (
            F.last(f"{name}_{hours}").over(lookback_window)
            for name in ("block", "tail")
        )
        return F.when(start_block < F.col(f"block_{hours}"), suffix_sums)

    def compute_chunk_peak(hours: int) -> Column:
        rain, high, low, n = (
            F.zeroifnull(f"tail_{hours}.{component}")
            + F.zeroifnull(f"head_{hours}.{component}")
            for component in components
        )
        total_mm = round6(high + low + round6(rain))
        peak_candidate = F.struct(
            (-total_mm).alias("order"),
            total_mm.alias("peak_mm"),
            F.col("observed_at").alias("peak_end"),
            n.alias("n"),
        )
        peak = F.min(peak_candidate)
        return F.struct(F.lit(hours).alias("duration_hours"), peak.alias("peak"))

    return (
        assign_overlapping_chunks(points, before=max(durations) * HOUR)
        .repartition(*SERIES_KEY, "chunk")
        .withColumns({"second": F.unix_seconds("observed_at"), **components})
        .withColumns(
            {
                f"block_{hours}": F.floor(epoch_seconds / (hours * HOUR))
                for hours in durations
            }
        )
        .withColumns(
            {
                f"head_{hours}": compute_running_sums(hours, epoch_seconds)
                for hours in durations
            }
        )
        .withColumns(
            {
                f"tail_{hours}": compute_running_sums(hours, epoch_seconds.desc())
                for hours in durations
            }
        )
        .withColumns(
            {f"tail_{hours}": get_previous_suffix_sums(hours) for hours in durations}
        )
        .filter("is_own")
        .groupBy(*SERIES_KEY, "chunk")
        .agg(F.array(*map(compute_chunk_peak, durations)).alias("peaks"))
        .select(*SERIES_KEY, F.inline("peaks"))
        .groupBy(*SERIES_KEY, "duration_hours")
        .agg(F.min("peak").alias("peak"))
        .select(
            *SERIES_KEY, "duration_hours", "peak.peak_mm", "peak.peak_end", "peak.n"
        )
    )


def build_precipitation_rollup(clean_df: DataFrame) -> DataFrame:
    """Build one table of monthly precipitation statistics for every level in `AREA_LEVELS`.

    Readings are pre-aggregated per station before the grouping sets replicate them to each level.
    """
    month_keys = ["year", "month"]
    area_columns = AREA_LABELS
    per_station = (
        filter_sensor(clean_df)
        .groupBy(*month_keys, *area_columns, "station_code")
        .agg(
            F.sum("value").alias("total"),
            F.max("value").alias("largest"),
            F.count("*").alias("readings"),
            F.count_if(F.col("value") > 0).alias("wet"),
        )
    )
    level_candidates = (
        F.when(F.grouping(name) == 0, name) for name in reversed(area_columns)
    )
    rolled_up = per_station.groupingSets(
        [[*month_keys, *area_keys] for area_keys in AREA_LEVELS.values()],
        *month_keys,
        *area_columns,
    ).agg(
        F.coalesce(*level_candidates, F.lit("network")).alias("level"),
        (F.sum("total") / F.sum("readings")).alias("avg_precipitation_mm"),
        F.max("largest").alias("max_precipitation_mm"),
        F.sum("readings").alias("n"),
        F.sum("wet").alias("n_wet"),
        F.count_distinct("station_code").alias("n_stations"),
    )
    key_columns = [*month_keys, "level", *area_columns]
    return rolled_up.select(
        *key_columns, *(name for name in rolled_up.columns if name not in key_columns)
    )
