"""Exact geospatial k-nearest-neighbour search that scales linearly with the number of stations.

A fixed search radius would cross join all stations in a dense region. Instead each *site* (a
distinct position) uses an adaptive radius just large enough to guarantee enough stations. A site
shared by many stations contributes only the candidates that rank first in the tie-break order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.geo import cartesian_km, distance_km
from gaugeworks.functions.numeric import median_of, round6
from gaugeworks.schema import POSITION_COLUMNS
from gaugeworks.sources.scratch import checkpoint

NEIGHBOUR_KEYS = ["neighbour_station", "neighbour_sensor"]

_AXES = ["x", "y", "z"]
_CUBE_KEYS = ["level", *(f"cube_{axis}" for axis in _AXES)]

# Depth of the spatial grid. Level 0 cubes are as wide as the radius; each level halves the width.
_LEVELS = 20

# Distances are compared after rounding to a millimetre, so pad the search radius slightly.
_TOLERANCE_KM = 1e-5


def find_nearest_series(
    series: DataFrame, k: int, radius_km: float, within: Sequence[str] = ()
) -> DataFrame:
    """Find each station's `k` nearest series from other stations within the radius.

    `series` has one row per series with its station's position. Neighbours must match on the
    `within` columns. Ties are broken by ascending station code, then sensor code. Returns
    `within`, `station_code`, `neighbour_station`, `neighbour_sensor`, `distance_km` and the
    neighbour's rank as `place`, starting at 1 for the nearest.
    """
    site_key = [*within, *POSITION_COLUMNS]
    series = checkpoint(series.select(*site_key, "station_code", "sensor_code"))
    stations = series.select(*site_key, "station_code").distinct()

    # Keep `k + 1` stations throughout, because one may be the query station itself.
    candidates = (
        series.transform(
            _bottom_k_per_group, k, [*within, "station_code"], ["sensor_code"]
        )
        .transform(_bottom_k_per_group, k + 1, site_key, ["station_code"])
        .drop("place")
        .toDF(*within, "near_latitude", "near_longitude", *NEIGHBOUR_KEYS)
    )
    distance_order = ["distance_km", "neighbour_station"]
    nearest_per_site = (
        _find_candidate_sites(
            stations.groupBy(site_key).count(), k + 1, radius_km, within
        )
        .join(candidates, [*within, "near_latitude", "near_longitude"])
        .transform(_bottom_k_per_group, k + 1, site_key, distance_order)
    )
    return (
        stations.join(nearest_per_site, site_key)
        .filter(F.col("station_code") != F.col("neighbour_station"))
        .transform(
            _bottom_k_per_group,
            k,
            [*within, "station_code"],
            [*distance_order, "neighbour_sensor"],
        )
        .select(*within, "station_code", *NEIGHBOUR_KEYS, "distance_km", "place")
    )


def neighbour_median(column: str, k: int) -> Column:
    """Return an aggregate for the median over a station's `k` neighbours, given one value each.

    Pivoting on `place` is much cheaper than the per-group hash map that `median` maintains.
    """
    values_by_rank = (
        F.max(F.when(F.col("place") == rank, F.col(column))) for rank in range(1, k + 1)
    )
    return median_of(*values_by_rank)


def _bottom_k_per_group(
    rows: DataFrame, k: int, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep rows with the `k` smallest `order` values per group. Spark prunes before the shuffle."""
    rank = F.dense_rank().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= k)


def _find_candidate_sites(
    sites: DataFrame, min_stations: int, radius_km: float, within: Sequence[str]
) -> DataFrame:
    """Pair each site with every site that may contain one of its `min_stations` nearest stations.

    The search radius is bounded by the distance to the farthest corner of the smallest enclosing
    cube with at least `min_stations` stations, since they all lie within that distance.
    """
    cube_size = radius_km / F.pow(F.lit(2.0), "level")
    cubes = (
        checkpoint(
            sites.withColumns(cartesian_km(F.col("latitude"), F.col("longitude")))
        )
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))))
        .withColumns(
            {f"cube_{axis}": F.floor(F.col(axis) / cube_size) for axis in _AXES}
        )
    )
    eligible_cubes = (
        cubes.groupBy(*within, *_CUBE_KEYS)
        .agg(F.sum("count").alias("stations"))
        .filter((F.col("stations") >= min_stations) | (F.col("level") == 0))
    )
    corner_distance = _vector_norm(
        [
            F.abs(F.pmod(axis, cube_size) - cube_size / 2) + cube_size / 2
            for axis in _AXES
        ]
    )
    search_radius = (
        F.least(
            F.when(F.col("stations") >= min_stations, corner_distance), F.lit(radius_km)
        )
        + _TOLERANCE_KM
    )
    queries = (
        cubes.join(eligible_cubes, [*within, *_CUBE_KEYS])
        .groupBy(*within, *POSITION_COLUMNS, *_AXES)
        .agg(F.max("level").alias("level"), F.min(search_radius).alias("reach"))
    )
    for axis in _AXES:
        bounds = (
            F.floor((F.col(axis) + sign * F.col("reach")) / cube_size)
            for sign in (-1, 1)
        )
        queries = queries.withColumn(f"cube_{axis}", F.explode(F.sequence(*bounds)))

    target_coords = ["near_latitude", "near_longitude"]
    targets = cubes.select(*within, *_CUBE_KEYS, *POSITION_COLUMNS).toDF(
        *within, *_CUBE_KEYS, *target_coords
    )
    distance = distance_km(
        *(F.col(name) for name in [*POSITION_COLUMNS, *target_coords])
    )
    return (
        queries.join(targets, [*within, *_CUBE_KEYS])
        .select(
            *within, *POSITION_COLUMNS, *target_coords, distance.alias("distance_km")
        )
        .withColumn("distance_km", round6(F.col("distance_km")))
        .filter(F.col("distance_km") <= radius_km)
    )


def _vector_norm(components: Sequence[Column]) -> Column:
    return F.sqrt(sum(component**2 for component in components))
