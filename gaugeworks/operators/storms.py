"""Storm system detection using connected components of rainfall in space and time."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.clock import HOUR, period_number, period_start
from gaugeworks.functions.geo import CELLS_PER_DEGREE, has_valid_coordinates
from gaugeworks.operators.cleaning import filter_sensor
from gaugeworks.operators.components import connected_components, add_component
from gaugeworks.sources.scratch import checkpoint

# A cell-hour's id is the sum of its coordinates times these strides. Each stride far exceeds
# the range of the next axis, so ids sort by hour, row and column, and offsets never wrap around.
_STRIDES = {"hour": 1 << 24, "row": 1 << 12, "col": 1}
_FORWARD_NEIGHBOUR_OFFSETS = [
    offset
    for offset in map(
        sum, product(*((-stride, 0, stride) for stride in _STRIDES.values()))
    )
    if offset > 0
]


def detect_storm_systems(
    clean_df: DataFrame, min_mm: float = 1.0, tile_size: int = 48
) -> DataFrame:
    """Return one row per connected component of wet cell-hours.

    Cell-hours are adjacent if their hour, row and column each differ by at most 1.

    Space and time are partitioned into tiles of `tile_size` steps that overlap by one. Each tile
    is labelled independently, and only labels that share an overlapping cell-hour are merged
    across the cluster. Tile size is fixed, so per-group memory is bounded for any storm size.
    """
    cells = (
        filter_sensor(clean_df)
        .where((F.col("value") >= min_mm) & has_valid_coordinates())
        .groupBy(
            period_number("observed_at", HOUR).alias("hour"),
            F.floor(F.col("latitude") * CELLS_PER_DEGREE).alias("row"),
            F.floor(F.col("longitude") * CELLS_PER_DEGREE).alias("col"),
        )
        .agg(F.count("*").alias("n"), F.max("value").alias("max_value"))
        .withColumn(
            "id", sum(F.col(axis) * stride for axis, stride in _STRIDES.items())
        )
    )
    labelled = checkpoint(_label_tiles(cells, tile_size))
    owned_cells = labelled.where("is_own")
    overlap_cells = labelled.where(~F.col("is_own")).select(
        "id", F.col("patch").alias("a")
    )
    edges = overlap_cells.join(
        owned_cells.select("id", F.col("patch").alias("b")), "id"
    )
    return (
        add_component(owned_cells, "patch", connected_components(edges))
        .groupBy("component")
        .agg(
            period_start(F.min("hour"), HOUR).alias("start_hour"),
            F.min_by("row", "id").cast("int").alias("start_row"),
            F.min_by("col", "id").cast("int").alias("start_col"),
            period_start(F.max("hour"), HOUR).alias("last_hour"),
            F.count("*").alias("n_cell_hours"),
            F.count_distinct("row", "col").alias("n_cells"),
            F.sum("n").alias("n"),
            F.max("max_value").alias("max_value"),
        )
        .drop("component")
    )


def _label_tiles(cells: DataFrame, tile_size: int) -> DataFrame:
    """Label connected components within each tile.

    Each cell-hour appears once per tile that contains it. `patch` is the smallest id of its
    component in that tile.
    """
    tiled_cells = cells.withColumn("is_own", F.lit(True))
    tile_columns = [f"tile_{axis}" for axis in _STRIDES]
    for axis, tile_column in zip(_STRIDES, tile_columns):
        owner_tile = F.floor(F.col(axis) / tile_size)
        tile_indices = F.sequence(F.floor((F.col(axis) - 1) / tile_size), owner_tile)
        tiled_cells = tiled_cells.withColumn(
            tile_column, F.explode(tile_indices)
        ).withColumn("is_own", F.col("is_own") & (F.col(tile_column) == owner_tile))
    output_schema = tiled_cells.withColumn("patch", F.col("id")).schema
    return (
        tiled_cells.groupBy(tile_columns)
        .applyInPandas(_label_tile, output_schema)
        .drop(*tile_columns)
    )


def _label_tile(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("id")
    ids = cells["id"].to_numpy()
    neighbour_ids = ids[:, None] + _FORWARD_NEIGHBOUR_OFFSETS
    neighbour_indices = np.minimum(np.searchsorted(ids, neighbour_ids), len(ids) - 1)
    neighbour_exists = ids[neighbour_indices] == neighbour_ids
    roots = _find_component_roots(
        len(ids), np.nonzero(neighbour_exists)[0], neighbour_indices[neighbour_exists]
    )
    return cells.assign(patch=ids[roots])


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges `src` to `dst`."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
