import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest

from gaugeworks.operators.storms import detect_storm_systems
from gaugeworks.plans import catalog, weather
from tests.builders import at, rows, make_df
from tests.comparison import run_sql


def flood_fill(readings) -> list[tuple]:
    cells = defaultdict(list)
    for time, latitude, longitude, value in readings:
        hour = time.replace(minute=0, second=0)
        cells[hour, math.floor(4 * latitude), math.floor(4 * longitude)].append(value)
    systems, unvisited = [], set(cells)
    for seed_cell in sorted(cells):
        component, frontier = [], [seed_cell]
        while frontier:
            hour, row, col = cell = frontier.pop()
            if cell in unvisited:
                unvisited.remove(cell)
                component.append(cell)
                offsets = product((-1, 0, 1), repeat=3)
                frontier += [
                    (hour + timedelta(hours=h), row + r, col + c) for h, r, c in offsets
                ]
        if component:
            values = [value for cell in component for value in cells[cell]]
            area = {cell[1:] for cell in component}
            systems.append(
                (
                    *seed_cell,
                    max(component)[0],
                    len(component),
                    len(area),
                    len(values),
                    max(values),
                )
            )
    return systems


def test_archive_storm_systems_match_flood_fill(spark, data_dir):
    rain_readings = run_sql(
        catalog.with_shared_ctes(
            "SELECT observed_at, latitude, longitude, value FROM located "
            "WHERE contains(sensor, 'PRECIPITACI') AND value >= 1"
        ),
        data_dir,
    )
    expected = flood_fill(row.values() for row in rain_readings.to_pylist())
    assert rows(weather.storm_systems(spark, data_dir)) == expected


@pytest.mark.parametrize("tile_size", [3, 48])
def test_storms_merge_across_tiles_but_not_across_antimeridian(spark, tile_size):
    rng = random.Random(4)
    readings = [
        *(
            (at(rng.randrange(20)), rng.uniform(-2, 2), rng.uniform(-2, 2), 2)
            for _ in range(400)
        ),
        *(
            (at(100 + step), 20 - step / 4, step / 4 - 10, step + 1)
            for step in range(150)
        ),
        (at(), 90.0, 180.0, 1.0),
        (at(), 90.0, -180.0, math.inf),
    ]
    schema = "observed_at timestamp, latitude double, longitude double, value double, sensor string"
    clean_df = make_df(
        spark, [(*reading, "PRECIPITACIÓN") for reading in readings], schema
    )
    assert rows(detect_storm_systems(clean_df, tile_size=tile_size)) == flood_fill(
        readings
    )
