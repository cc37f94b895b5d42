"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.sources.scratch import checkpoint_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimate_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the size of `df`: 8 bytes per field plus variable lengths."""
    sizes = [F.lit(8 * len(df.columns))]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            sizes.append(F.zeroifnull(F.octet_length(name)))
        elif dtype.endswith(">"):
            sizes.append(F.zeroifnull(F.octet_length(F.to_json(name))))
    return F.coalesce(F.sum(sum(sizes)), F.lit(0))


def broadcast_if_small(
    lookup: DataFrame, size_bytes: int, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to the lookup table if its size is within the limit.

    Otherwise hint a sort-merge join: both sides are shuffled and adaptive execution handles skew.
    """
    return lookup.hint("broadcast" if size_bytes <= limit_bytes else "merge")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a large DataFrame to a lookup table that is usually small but grows with the data.

    The lookup is checkpointed and measured first, so `df` is shuffled only if the lookup is too
    large to broadcast.
    """
    lookup, metrics = checkpoint_with_metrics(lookup, size=estimate_table_bytes(lookup))
    joined = df.join(
        broadcast_if_small(lookup, metrics["size"], limit_bytes), list(on), how
    )
    left_columns = df.columns
    return joined.select(
        *left_columns, *(name for name in joined.columns if name not in left_columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's join key columns."""
    right_aliases = {name: f"right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
