"""Bottom-k document sketches, implemented with built-in DataFrame functions only.

A sketch is the sorted array of the k smallest distinct hashes of a text's word shingles. It is a
uniform sample of the shingles that is consistent across texts, so sketches can be merged and
compared (Broder, 1997; Beyer et al., 2007). A sketch with fewer than k hashes contains the full
set, and estimates from such sketches are exact. A null sketch is treated as empty. Sketches must
be built with the same k to be merged or compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.llm.frames import pack_row, let, unpack_row, text_or_empty

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def fingerprint_documents(
    docs: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the `sketch` of each full text and `n_shingles`, its estimated distinct shingle count.

    Words are split on ASCII whitespace and compared exactly. Text with fewer than `shingle_words`
    words forms one shingle, and null or blank text has none. Rows are processed independently,
    without a shuffle.
    """
    sketched_df = docs.withColumn(
        "sketch", compute_sketch(text_or_empty(text_col), k, shingle_words)
    )
    return sketched_df.withColumn(
        "n_shingles", estimate_distinct_count(F.col("sketch"), k)
    )


def compute_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the bottom-k sketch of a text. Hashes are 63 bits wide, so they are non-negative."""

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            shingle = (F.get(words, start + offset) for offset in range(shingle_words))
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.when(F.size(words) > 0, F.transform(starts, hash_shingle_at))

    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    return _bottom_k(_or_empty(let(word_hashes, hash_shingles)), k)


def union_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return _bottom_k(F.concat(_or_empty(left), _or_empty(right)), k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by `keys` and merge each group's sketches into one `sketch`. Null keys are retained.

    Each task emits at most k hashes per key, regardless of the group size. Merging the sketches
    of a text's chunks gives the sketch of the full text if they overlap by `shingle_words - 1`
    words.
    """
    hashes_df = df.select(
        pack_row(df.select(*keys)), F.explode_outer("sketch").alias("hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k_df = (
        hashes_df.distinct().withColumn("rank", rank).filter(F.col("rank") <= k)
    )
    merged_df = bottom_k_df.groupBy("row").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return unpack_row(merged_df, "sketch")


def estimate_distinct_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
    size = F.size(_or_empty(sketch))
    return F.when(size < k, size).otherwise((k - 1) / (F.array_max(sketch) / _MAX_HASH))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, returning 1 if both are empty."""
    n_left, n_right, n_shared = _common_sample(left, right, k)
    return let(
        n_shared,
        lambda n: F.coalesce(F.try_divide(n, n_left + n_right - n), F.lit(1.0)),
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `reference`.

    Returns 1 if `query` is empty, and null if `reference` is so much larger that their common
    sample contains no hashes from `query`.
    """
    n_query, _, n_shared = _common_sample(query, reference, k)
    return F.when(F.size(_or_empty(query)) == 0, 1.0).otherwise(
        F.try_divide(n_shared, n_query)
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string of 16 lowercase hexadecimal digits per hash."""
    hex_hashes = F.transform(
        _or_empty(sketch), lambda value: F.lpad(F.hex(value), 16, "0")
    )
    return F.lower(F.array_join(hex_hashes, ""))


def _or_empty(sketch: Column) -> Column:
    return F.coalesce(sketch, F.array().cast("array<long>"))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _common_sample(
    left: Column, right: Column, k: int
) -> tuple[Column, Column, Column]:
    """Count hashes in each sketch and their intersection, within the range both fully cover."""
    left, right = _or_empty(left), _or_empty(right)
    threshold = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(_MAX_HASH))

    def count_in_range(sketch: Column) -> Column:
        return let(
            threshold,
            lambda limit: F.size(F.filter(sketch, lambda value: value <= limit)),
        )

    return (
        count_in_range(left),
        count_in_range(right),
        F.size(F.array_intersect(left, right)),
    )
