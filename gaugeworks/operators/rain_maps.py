"""Spatial analysis of daily rainfall: neighbour checks, grid interpolation and basin totals."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.geo import CELLS_PER_DEGREE, EARTH_RADIUS_KM, distance_km
from gaugeworks.functions.numeric import round6
from gaugeworks.operators.neighbours import (
    NEIGHBOUR_KEYS,
    find_nearest_series,
    neighbour_median,
)
from gaugeworks.operators.rainfall import aggregate_gauge_days
from gaugeworks.schema import POSITION_COLUMNS, SERIES_KEY
from gaugeworks.sources.scratch import checkpoint


def check_rain_against_neighbours(
    points: DataFrame,
    positions: DataFrame,
    k: int = 5,
    radius_km: float = 100.0,
    min_neighbours: int = 3,
    max_difference_mm: float = 20.0,
) -> DataFrame:
    """Compare each gauge's daily total with the median of its `k` nearest gauges at other stations.

    A day is `suspect` if enough neighbours reported and the total is far from their median, e.g.
    due to a blocked funnel or a spurious high reading. Stations without a position are excluded.
    """
    gauge_days = checkpoint(
        aggregate_gauge_days(points).drop("max_mm", "n").join(positions, "station_code")
    )
    neighbours = find_nearest_series(
        gauge_days.drop("day", "total_mm").distinct(), k, radius_km
    )
    totals = gauge_days.select(*SERIES_KEY, "day", "total_mm")
    neighbour_stats = (
        neighbours.join(totals.toDF(*NEIGHBOUR_KEYS, "day", "total_mm"), NEIGHBOUR_KEYS)
        .groupBy("station_code", "day")
        .agg(
            F.count("*").cast("int").alias("n_neighbours"),
            neighbour_median("total_mm", k).alias("neighbour_median_mm"),
        )
    )
    difference = round6(F.abs(F.col("total_mm") - F.col("neighbour_median_mm")))
    is_suspect = (F.col("n_neighbours") >= min_neighbours) & (
        difference > max_difference_mm
    )
    return (
        totals.join(neighbour_stats, ["station_code", "day"], "left")
        .fillna({"n_neighbours": 0})
        .select(
            *totals.columns,
            "n_neighbours",
            "neighbour_median_mm",
            is_suspect.alias("suspect")
        )
    )


def interpolate_daily_rain_grid(
    points: DataFrame, positions: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Interpolate daily rainfall at each grid node by inverse distance weighting (power 2).

    Each station within the radius contributes its highest gauge total. Distances are clamped to
    at least 1 km.
    """
    weight = 1 / F.greatest("distance_km", F.lit(1.0)) ** 2
    weighted_mean = F.sum(weight * F.col("mm")) / F.sum(weight)
    return (
        _aggregate_station_days(points)
        .join(find_nearby_grid_nodes(positions, radius_km), "station_code")
        .groupBy("day", "grid_row", "grid_col")
        .agg(
            # Clamp the mean, as floating-point error could push it just outside the input range.
            F.greatest(F.min("mm"), F.least(F.max("mm"), weighted_mean)).alias(
                "rain_mm"
            ),
            F.count("*").alias("n_stations"),
        )
    )


def basin_daily_rainfall(
    points: DataFrame, stations: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Compute daily rainfall depth and volume per river basin, over the area its stations cover.

    An unweighted mean is biased towards densely gauged areas. Instead, each grid cell is assigned
    to the nearest station within the radius that reported that day (Thiessen's method), and so to
    that station's basin. `stations` provides each station's position and `hydro_zone`.
    """
    stations = checkpoint(
        stations.select("station_code", "hydro_zone", *POSITION_COLUMNS).dropna(
            subset=POSITION_COLUMNS
        )
    )
    nearest_station = F.min(
        F.struct(round6(F.col("distance_km")), "station_code", "mm")
    ).alias("nearest")
    cell_side_km = EARTH_RADIUS_KM * math.radians(1 / CELLS_PER_DEGREE)
    cell_area_km2 = cell_side_km**2 * F.cos(
        F.radians(F.col("grid_row") / CELLS_PER_DEGREE)
    )
    volume_mm_km2 = F.sum(F.col("mm") * F.col("km2"))
    return (
        _aggregate_station_days(points)
        .join(find_nearby_grid_nodes(stations, radius_km), "station_code")
        .groupBy("day", "grid_row", "grid_col")
        .agg(nearest_station)
        .groupBy("day", "nearest.station_code", "nearest.mm")
        .agg(F.sum(cell_area_km2).alias("km2"))
        .join(stations, "station_code")
        .groupBy("hydro_zone", "day")
        .agg(
            (volume_mm_km2 / F.sum("km2")).alias("rain_mm"),
            F.sum("km2").alias("area_km2"),
            (volume_mm_km2 / 1000).alias("volume_hm3"),
            F.count("*").alias("n_stations"),
        )
    )


def _aggregate_station_days(points: DataFrame) -> DataFrame:
    return (
        aggregate_gauge_days(points)
        .groupBy("station_code", "day")
        .agg(F.max("total_mm").alias("mm"))
    )


def find_nearby_grid_nodes(positions: DataFrame, radius_km: float) -> DataFrame:
    """Find the grid nodes within the radius of each station, handling the antimeridian and poles."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    pole_row = 90 * CELLS_PER_DEGREE
    antimeridian_col = 180 * CELLS_PER_DEGREE
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    lon_delta = F.degrees(
        F.asin(
            F.least(math.sin(angular_radius) / F.cos(F.radians(latitude)), F.lit(1.0))
        )
    )

    def get_grid_indices(centre, delta):
        first = (centre - delta) * CELLS_PER_DEGREE
        last = (centre + delta) * CELLS_PER_DEGREE
        return F.sequence(F.floor(first).cast("int"), F.ceil(last).cast("int"))

    all_grid_cols = F.sequence(F.lit(-antimeridian_col), F.lit(antimeridian_col - 1))
    grid_cols = F.when(F.abs(latitude) + lat_delta >= 90, all_grid_cols).otherwise(
        get_grid_indices(longitude, lon_delta)
    )
    node_coords = (F.col(name) / CELLS_PER_DEGREE for name in ("grid_row", "grid_col"))
    return (
        positions.withColumn(
            "grid_row", F.explode(get_grid_indices(latitude, lat_delta))
        )
        .filter(F.abs("grid_row") <= pole_row)
        .withColumn("grid_col", F.explode(grid_cols))
        .withColumn(
            "grid_col",
            F.pmod(F.col("grid_col") + antimeridian_col, 2 * antimeridian_col)
            - antimeridian_col,
        )
        .withColumn("distance_km", distance_km(latitude, longitude, *node_coords))
        .filter(F.col("distance_km") <= radius_km)
        .select("station_code", "grid_row", "grid_col", "distance_km")
    )
