"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.digest import DIGEST_COLUMNS, digest
from gaugeworks.llm.frames import pack_row, unpack_row, text_or_empty
from gaugeworks.llm.vantage_trees import find_spanning_edges
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.joins import join_lookup
from gaugeworks.sources.scratch import materialize_to_parquet

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_BYTE_OFFSETS = 256 * np.arange(8)


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a long.

    ASCII letters are lowercased, the text is split on ASCII whitespace, and each space-joined
    shingle is hashed with XXH64. A bit is 1 if it is set in more than half of the hashes. Text
    with fewer than `shingle_words` words forms one shingle, and null or blank text returns 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text or b"", shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return F.arrow_udf(fingerprint_batch, "long")(text.cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BITS_OF_BYTE
    )
    return (
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8").item()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its group.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    Fingerprints are deduplicated before the search. Null and blank texts are matched like any
    other, and duplicate rows are preserved. `component_id` is null only if every id in the group
    is null.
    """
    members_df = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    groups_df = members_df.groupBy("component").agg(
        F.min("id").alias("first"), F.count("*").alias("n")
    )
    joined_df = join_lookup(
        members_df, groups_df.filter(F.col("n") > 1).drop("n"), ["component"], "left"
    )
    component_id = F.coalesce("first", "id").alias("component_id")
    return joined_df.select(F.col("id").alias(id_col), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_near_duplicate_groups`.

    Null ids sort last, and ties are broken by a hash of the text.
    """
    members_df = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    min_member = F.min(F.struct(F.isnull("id"), "id", *DIGEST_COLUMNS)).alias("first")
    canonical_df = (
        members_df.groupBy("component")
        .agg(min_member)
        .select("first.*")
        .select(DIGEST_COLUMNS)
    )
    # The join and dropDuplicates use the same keys, so the texts are shuffled only once.
    packed_df = docs.select(pack_row(docs), *digest([id_col, text_col]))
    return unpack_row(
        packed_df.join(
            canonical_df.hint("merge"), DIGEST_COLUMNS, "left_semi"
        ).dropDuplicates(DIGEST_COLUMNS)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's id, digest, fingerprint and `component` (its group's min fingerprint)."""
    fingerprint = simhash(text_or_empty(text_col), shingle_words).alias("fingerprint")
    hashes_df = docs.select(
        F.col(id_col).alias("id"), *digest([id_col, text_col]), fingerprint
    )
    members_df = materialize_to_parquet(hashes_df, "simhashes")
    distinct_df = materialize_to_parquet(
        members_df.select("fingerprint").distinct(), "distinct-simhashes"
    )
    components_df = connected_components(find_spanning_edges(distinct_df, max_distance))
    components_df = components_df.withColumnRenamed("node", "fingerprint")
    joined_df = join_lookup(members_df, components_df, ["fingerprint"], "left")
    return joined_df.withColumn("component", F.coalesce("component", "fingerprint"))
