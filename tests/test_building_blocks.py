"""Tests for ranks, joins, nearest neighbours and connected components against brute-force results."""

import math
import random
import statistics

import pytest

from gaugeworks.operators import outliers
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.neighbours import _find_candidate_sites, find_nearest_series
from gaugeworks.operators.ranks import (
    compute_medians,
    compute_modes,
    percentile_rank,
    locate_ranks,
    value_counts,
)
from tests.builders import rows, make_df

SERIES_SCHEMA = (
    "station_code string, sensor_code string, latitude double, longitude double"
)


def make_readings_df(spark, groups):
    readings = [
        (sensor, float(value)) for sensor, values in groups.items() for value in values
    ]
    return make_df(spark, readings, "sensor string, value double")


BAND_CASES = {
    "single": [5],
    "ninety-nine": range(1, 100),
    "hundred": range(1, 101),
    "hundred and one": range(1, 102),
    "mostly dry": [0] * 199 + [50],
    "extremes": [-math.inf] * 3 + [1e-300] * 200 + [math.inf],
    None: range(1, 2001),
}


@pytest.mark.parametrize("accuracy", [None, 10_000])
def test_bands_are_observed_values_at_exact_ranks(spark, accuracy):
    assert rows(
        outliers.compute_percentile_bands(
            make_readings_df(spark, BAND_CASES), accuracy=accuracy
        )
    ) == [
        (None, 20, 1980),
        ("extremes", -math.inf, 1e-300),
        ("hundred", 1, 99),
        ("hundred and one", 2, 100),
        ("mostly dry", 0, 0),
        ("ninety-nine", 1, 99),
        ("single", 5, 5),
    ]


def test_small_groups_and_null_sensor_have_no_outliers(spark):
    outlier_counts = dict(
        rows(
            outliers.compute_outlier_rates(make_readings_df(spark, BAND_CASES)),
            "sensor",
            "n_outliers",
        )
    )
    assert outlier_counts == dict(zip(BAND_CASES, [0, 0, 1, 2, 1, 1, 0]))


def test_medians_handle_wide_ranges_narrow_ranges_and_ties(spark):
    rng = random.Random(1)
    groups = {
        f"{scale}/{size}": [
            round(rng.gauss(0, 1), digits) * scale + 7 for _ in range(size)
        ]
        for scale, digits in [(1e-7, 9), (1, 0), (1e12, 9)]
        for size in (1, 2, 3, 100, 101)
    }
    medians_df = compute_medians(
        value_counts(make_readings_df(spark, groups), ["sensor"]), ["sensor"], "median"
    )
    assert rows(medians_df) == sorted(
        (k, len(v), statistics.median(v)) for k, v in groups.items()
    )


def test_mode_breaks_ties_by_smallest_value(spark):
    readings_df = make_readings_df(spark, {"tie": [3, 3, 2, 2, 1], "clear": [1, 9, 9]})
    assert rows(compute_modes(readings_df, ["sensor"], ["value"])) == [
        ("clear", 9),
        ("tie", 2),
    ]


@pytest.mark.parametrize(
    ("limit_bytes", "strategy"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, capsys, limit_bytes, strategy
):
    lookup_df = make_df(spark, [("a", 10), (None, 20)], "sensor string, extra int")
    facts_df = make_readings_df(spark, {"a": [1], None: [2]})
    joined_df = join_lookup(facts_df, lookup_df, ["sensor"], "left", limit_bytes)
    assert rows(joined_df) == [(None, 2, None), ("a", 1, 10)]
    joined_df.explain()
    assert strategy in capsys.readouterr().out


def reference_haversine_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return round(2 * 6371 * math.asin(math.sqrt(min(haversine, 1))), 6)


def test_nearest_series_handles_clusters_colocated_sites_pole_and_antimeridian(spark):
    rng = random.Random(2)
    positions = [
        *(
            (4 + rng.gauss(0, sigma), -74 + rng.gauss(0, sigma))
            for sigma in [1e-6, 1e-3, 0.1, 1.5] * 60
        ),
        *[(4.2, -74.2)] * 100,
        *((rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(25)),
        *(
            (rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179.5, 180))
            for _ in range(25)
        ),
        (-60.0, 0.0),
    ]
    rng.shuffle(positions)
    sensors = [
        (f"{station_index:03d}", str(sensor_index), *position)
        for station_index, position in enumerate(positions)
        for sensor_index in range(rng.choice([1, 1, 1, 2, 7]))
    ]
    expected = []
    for station_index, position in enumerate(positions):
        station_code = f"{station_index:03d}"
        candidates = sorted(
            (reference_haversine_km(position, s[2:]), *s[:2])
            for s in sensors
            if s[0] != station_code
        )
        nearest = enumerate(candidates[:5], start=1)
        expected += [
            (station_code, *neighbour, rank)
            for rank, (km, *neighbour) in nearest
            if km <= 100
        ]
    neighbours_df = find_nearest_series(
        make_df(spark, sensors, SERIES_SCHEMA), k=5, radius_km=100
    )
    assert rows(neighbours_df.drop("distance_km")) == sorted(expected)


def test_neighbour_candidates_do_not_grow_with_density(spark):
    def count_candidates_per_site(n_sites: int) -> float:
        rng = random.Random(n_sites)
        sites = [
            (4 + rng.random() / 2, -74 + rng.random() / 2, 1) for _ in range(n_sites)
        ]
        schema = "latitude double, longitude double, count bigint"
        return (
            _find_candidate_sites(make_df(spark, sites, schema), 6, 100, []).count()
            / n_sites
        )

    assert count_candidates_per_site(16_000) < 1.5 * count_candidates_per_site(1_000)


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [f"c{i:02d}" for i in range(30)]
    random.Random(3).shuffle(chain)
    star = [f"s{i:02d}" for i in range(30)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[-1]) for leaf in star),
        ("é", "z"),
        ("x", "x"),
    ]
    components_df = connected_components(
        make_df(spark, edges * 2, "a string, b string")
    )
    assert rows(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, ["é", "z"])
        for node in component
    )


def test_connected_components_of_random_graph(spark):
    rng = random.Random(4)
    edges = [tuple(rng.sample(range(2000), 2)) for _ in range(1100)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert rows(components_df) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_oversized_bin_is_split_until_within_sort_limit(spark):
    clustered_values = [1000 + i * 1e-9 for i in range(2999)] + [1000.01]
    counts_df = value_counts(
        make_readings_df(spark, {None: clustered_values, "b": [1, math.inf, math.inf]}),
        ["sensor"],
    )
    ranks_df = locate_ranks(counts_df, ["sensor"], [percentile_rank(0.5)], limit=10)
    assert rows(ranks_df, "sensor", "value", "last_rank") == [
        (None, clustered_values[1499], 1500),
        ("b", math.inf, 3),
    ]
