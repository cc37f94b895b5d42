"""Arithmetic and aggregate expressions over measured values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this magnitude, a value scaled by 1e6 rounds to an integer that a double represents exactly.
_FAST_ROUND_LIMIT = 1e9


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite."""
    return F.abs(value) < math.inf


def round6(value: Column) -> Column:
    """Round to six decimals so that floating-point error does not affect thresholds or ties.

    `round` allocates a BigDecimal per row, so values below `_FAST_ROUND_LIMIT` in magnitude are
    rounded with plain arithmetic instead.
    """
    scaled = (value * 1e6 + F.signum(value) * 0.5).cast("bigint")
    use_fast_path = F.abs(value) < _FAST_ROUND_LIMIT
    return F.when(use_fast_path, scaled / 1e6).otherwise(F.round(value, 6))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part * 100.0, total)


def median_of(*values: Column) -> Column:
    """Return the row-wise median of non-null values, averaging the middle two for an even count."""
    sorted_values = F.sort_array(F.array(*values), asc=False)
    count = sum(value.isNotNull().cast("int") for value in values)
    upper, lower = (
        F.get(sorted_values, F.shiftright(count - offset, 1)) for offset in (1, 0)
    )
    return lower / 2 + upper / 2


def value_statistics(value: Column, stddev: bool = True) -> list[Column]:
    """Return mean, min, max, optional sample stddev and count aggregates over non-null values."""
    return [
        F.avg(value).alias("avg_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *([F.stddev_samp(value).alias("stddev_value")] if stddev else []),
        F.count(value).alias("n"),
    ]


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation aggregate of non-null pairs; null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
