"""Hash fingerprints that replace columns needed only for equality comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_COLUMNS = ["digest_high", "digest_low"]


def digest(columns: Sequence[str]) -> list[Column]:
    """Return a null-safe 128-bit hash of the columns as two 64-bit halves.

    The probability of any collision among a trillion distinct rows is below 1e-14.
    """
    # Spark's hash skips nulls, so without null flags ("a", null) would collide with (null, "a").
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]
