"""Data skew handling for the few groups that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.joins import broadcast_if_small, estimate_table_bytes
from gaugeworks.sources.scratch import checkpoint, checkpoint_with_metrics

# Maximum number of rows in a window partition, which is processed by a single task.
MAX_WINDOW_ROWS = 250_000

Transform = Callable[[DataFrame], DataFrame]


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    default_fn: Transform,
    skewed_fn: Transform,
    max_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Apply `default_fn` to groups of up to `max_rows` rows and `skewed_fn` to the rest, then union.

    `default_fn` may use a window over each whole group; `skewed_fn` must produce the same result
    without one. The keys must not be null.
    """
    df = checkpoint(df)
    skewed_keys = (
        df.groupBy(*keys).count().filter(F.col("count") > max_rows).select(*keys)
    )
    skewed_keys, metrics = checkpoint_with_metrics(
        skewed_keys, groups=F.count("*"), size=estimate_table_bytes(skewed_keys)
    )
    if metrics["groups"] == 0:
        return default_fn(df)
    skewed_keys = broadcast_if_small(skewed_keys, metrics["size"])
    return default_fn(df.join(skewed_keys, list(keys), "left_anti")).unionByName(
        skewed_fn(df.join(skewed_keys, list(keys), "left_semi"))
    )
