"""Exact percentiles, medians and modes for groups of any size.

Spark's exact `percentile` and `mode` hold all of a group's distinct values in one aggregation
buffer. These functions use value counts instead, so no task has to hold an entire group.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    estimate_table_bytes,
)
from gaugeworks.operators.skew import MAX_WINDOW_ROWS
from gaugeworks.sources.scratch import checkpoint_with_metrics

RankFunction = Callable[[Column], Column]

# Bins per unit of log(1 + |value|). Each bin spans about 0.025% of its value.
_BIN_RESOLUTION = 4096


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences (`n`) of each `value` per group."""
    return df.groupBy(*keys, "value").agg(F.count("*").alias("n"))


def percentile_rank(fraction: float) -> RankFunction:
    """Return the rank function ceil(fraction * n), using decimals so 0.07 * 100 gives 7, not 8."""
    return lambda n: F.greatest(F.ceil(n * F.lit(Decimal(str(fraction)))), F.lit(1))


def locate_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    rank_fns: Collection[RankFunction],
    limit: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Return the `value_counts` rows around the given ascending ranks, with their group's `total`.

    Each row covers `n` consecutive ranks ending at `last_rank`. A histogram with order-preserving
    bins identifies the bin containing each rank, and only the values in those bins are sorted.
    Bins are subdivided until none has more than `limit` distinct values. `counts` is read more
    than once, so it should be checkpointed.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    binned = counts.withColumn(
        "bin", F.rint(F.signum(value) * F.log1p(F.abs(value)) * _BIN_RESOLUTION)
    )
    bin_aggs = [
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum("n").alias("in_bin"),
        F.count("*").alias("n_values"),
    ]
    initial_columns = {
        "below": F.lit(0),
        "total": F.sum("in_bin").over(Window.partitionBy(*keys)),
    }
    bins = _filter_bins_containing_ranks(
        binned.groupBy(*keys, "bin").agg(*bin_aggs).withColumns(initial_columns),
        keys,
        rank_fns,
    )
    while True:
        bins, metrics = checkpoint_with_metrics(
            bins, most=F.max("n_values"), size=estimate_table_bytes(bins)
        )
        joined = join_null_safe(
            binned, broadcast_if_small(bins, metrics["size"]), [*keys, "bin"]
        )
        candidates = joined.filter(value.between(low, high))
        if (metrics["most"] or 0) <= limit:
            bin_window = Window.partitionBy(*keys, "below").orderBy("value")
            return candidates.withColumn(
                "last_rank", F.col("below") + F.sum("n").over(bin_window)
            )
        sub_bin_index = F.when(
            low < high, F.floor((value - low) / (high - low) * _BIN_RESOLUTION)
        )
        sub_bins = candidates.groupBy(
            *keys, "bin", "below", "total", sub_bin_index.alias("part")
        ).agg(*bin_aggs)
        bins = _filter_bins_containing_ranks(
            sub_bins.drop("part"), [*keys, "below"], rank_fns
        )


def _filter_bins_containing_ranks(
    bins: DataFrame, partition_keys: Sequence[str], rank_fns: Collection[RankFunction]
) -> DataFrame:
    """Add the counts of each partition's preceding bins to `below`; keep bins containing a rank."""
    cumulative_count = F.sum("in_bin").over(
        Window.partitionBy(*partition_keys).orderBy("low")
    )
    bins_with_offsets = bins.withColumn(
        "below", F.col("below") + cumulative_count - F.col("in_bin")
    )
    rank_conditions = (
        (rank_fn(F.col("total")) - F.col("below")).between(1, F.col("in_bin"))
        for rank_fn in rank_fns
    )
    return bins_with_offsets.filter(reduce(or_, rank_conditions))


def get_values_at_ranks(
    counts: DataFrame, keys: Sequence[str], rank_fns: Mapping[str, RankFunction]
) -> DataFrame:
    """Return the size `n` and the value at each named ascending rank per `value_counts` group."""
    total = F.col("total")
    rank_values = (
        F.min(F.when(F.col("last_rank") >= rank_fn(total), F.col("value"))).alias(name)
        for name, rank_fn in rank_fns.items()
    )
    ranked = locate_ranks(counts, keys, rank_fns.values())
    return ranked.groupBy(*keys).agg(F.max(total).alias("n"), *rank_values)


def compute_medians(
    counts: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Compute the size `n` and median per `value_counts` group, averaging the middle two if even."""
    middle_ranks = {
        "lower": lambda n: F.shiftright(n + 1, 1),
        "upper": lambda n: F.shiftright(n, 1) + 1,
    }
    median = F.col("lower") / 2 + F.col("upper") / 2
    return get_values_at_ranks(counts, keys, middle_ranks).select(
        *keys, "n", median.alias(output_column)
    )


def compute_modes(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the most frequent combination of `columns` per group, choosing the smallest on ties."""
    frequencies = df.groupBy(*keys, *columns).agg(F.count("*").alias("votes"))
    mode = F.min(F.struct(-F.col("votes"), *columns))
    return frequencies.groupBy(*keys).agg(*(mode[name].alias(name) for name in columns))
