"""Exact k-nearest-neighbour search over binary codes by multi-index hashing (Norouzi et al., 2014).

Codes are split into m segments, each with its own hash table. A search probes the tables in turn at
radius 0, then 1, and so on. A code not found after s probes differs by at least s bits, so the
search for a query stops as soon as its k-th verified distance is less than s.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.llm import arrays
from gaugeworks.llm.frames import apply_per_cogroup
from gaugeworks.sources.scratch import materialize_to_parquet

_MAX_ENTRIES_PER_BATCH = 1 << 18
_MATCHES_SCHEMA = "query_id long, neighbour_id long, distance long"


def sign_code(vector: Column) -> Column:
    """Binarise a vector to one bit per component, set if positive, zero-padded to whole bytes.

    Null and NaN components map to 0. A null or empty vector returns null.
    """

    def encode_hex_byte(byte_idx: Column) -> Column:
        values = (
            F.nanvl(F.get(vector, byte_idx * 8 + bit), F.lit(0.0)) for bit in range(8)
        )
        bits = (
            F.when(value > 0, 128 >> bit).otherwise(0)
            for bit, value in enumerate(values)
        )
        return F.lpad(F.hex(sum(bits)), 2, "0")

    byte_indices = F.sequence(F.lit(0), F.shiftright(F.size(vector) - 1, 3))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(byte_indices, encode_hex_byte), "")),
    )


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    code_col: str = "code",
    shard_size: int = 1 << 20,
    block_size: int = 1 << 14,
) -> DataFrame:
    """Return the k nearest rows per `query_id`, as `neighbour_id`, Hamming `distance` and `rank`.

    Ties are broken by the smaller id, and a query present in the corpus matches itself. The corpus
    is indexed in shards of about `shard_size` rows, each searched in blocks of at most about
    `block_size` queries. Only the first k rows sharing a code can be neighbours, so heavily
    duplicated codes add no search cost.

    Codes must be binary values of equal length. Query and corpus rows missing an id or a code are
    dropped, and the rest are deduplicated. A query id with several codes gets the top k across
    all of them.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_codes = materialize_to_parquet(
        _select_valid_codes(queries, id_col, code_col).distinct(), "query-codes"
    )
    # After deduplication, each task sends at most k rows per code to the window.
    duplicate_rank = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    corpus_codes = (
        _select_valid_codes(corpus, id_col, code_col)
        .distinct()
        .withColumn("copy", duplicate_rank)
    )
    corpus_codes = materialize_to_parquet(
        corpus_codes.filter(F.col("copy") <= k).drop("copy"), "codes"
    )
    if query_codes.union(corpus_codes).select(F.length("code")).distinct().count() > 1:
        raise ValueError("All codes must have the same length.")

    n_shards = 1 + corpus_codes.count() // shard_size
    n_queries = query_codes.count()
    min_blocks = min(
        n_queries, queries.sparkSession.sparkContext.defaultParallelism // n_shards
    )
    n_blocks = max(min_blocks, 1 + n_queries // block_size)
    blocks = _partition_and_replicate(query_codes, "block", n_blocks, "shard", n_shards)
    shards = _partition_and_replicate(
        corpus_codes, "shard", n_shards, "block", n_blocks
    )
    matches = apply_per_cogroup(
        blocks, shards, ["shard", "block"], partial(_search_shard, k=k), _MATCHES_SCHEMA
    )
    distance_window = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    ranked = matches.withColumn("rank", F.row_number().over(distance_window))
    return ranked.filter(F.col("rank") <= k)


def _select_valid_codes(df: DataFrame, id_col: str, code_col: str) -> DataFrame:
    codes = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")
    )
    return codes.filter(F.col("id").isNotNull() & (F.length("code") > 0))


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition rows by id and replicate them once per partition of the other side."""
    partitioned = df.withColumn(
        partition_col, F.pmod(F.hash("id"), F.lit(n_partitions))
    )
    replicated = partitioned.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    # Codes are small but expensive to search, so data size must not determine the task count.
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replicated.repartition(n_tasks, "shard", "block")


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("id")
    query_idx = row_idx = distance = np.empty(0, np.int64)
    if len(block) and len(shard):
        query_idx, row_idx, distance = MultiIndex(_to_code_matrix(shard)).nearest(
            _to_code_matrix(block), k
        )
    ids = {
        "query_id": block["id"].take(query_idx),
        "neighbour_id": shard["id"].take(row_idx),
    }
    return pa.table(ids | {"distance": distance})


def _to_code_matrix(table: pa.Table) -> np.ndarray:
    return arrays.flatten_bytes(table["code"])[0].reshape(len(table), -1)


class MultiIndex:
    """Hash tables over the segments of one shard's codes, with about one code per bucket."""

    def __init__(self, codes: np.ndarray):
        self.n_codes = len(codes)
        n_bits = 8 * codes.shape[1]
        segment_width = min(max(self.n_codes.bit_length(), 8), 22, n_bits)
        self.bounds = (
            np.linspace(0, n_bits, -(-n_bits // segment_width) + 1).round().astype(int)
        )
        self.segments = self._segments(codes)
        self.rows = np.argsort(self.segments, axis=1)
        self.buckets = [
            arrays.lengths_to_offsets(np.bincount(values, minlength=1 << bits))
            for values, bits in zip(self.segments, np.diff(self.bounds))
        ]
        self.set_bits = np.bitwise_count(np.arange(1 << segment_width))

    def _segments(self, codes: np.ndarray) -> np.ndarray:
        segments = np.zeros((len(self.bounds) - 1, len(codes)), np.uint32)
        for values, start, end in zip(
            segments, self.bounds.tolist(), self.bounds[1:].tolist()
        ):
            for bit in range(start, end):
                values[:] = values << 1 | codes[:, bit // 8] >> bit % 8 & 1
        return segments

    def nearest(
        self, codes: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and distances of the top k; ties go to earlier rows."""
        query_segments = self._segments(codes)
        # Encode each match as a single sort key: distance * n_codes + row index.
        top_k = np.full(
            (len(codes), min(k, self.n_codes)), (self.bounds[-1] + 1) * self.n_codes
        )
        active_queries = np.arange(len(codes))
        n_probes = 0
        while len(active_queries):
            radius, table_idx = divmod(n_probes, len(query_segments))
            for query_idx, row_idx in self._probe(
                query_segments[table_idx], active_queries, table_idx, radius
            ):
                self._verify(top_k, query_segments, query_idx, row_idx, n_probes)
            n_probes += 1
            active_queries = active_queries[
                top_k[active_queries, -1] // self.n_codes >= n_probes
            ]
        distance, row_idx = np.divmod(top_k.ravel(), self.n_codes)
        return np.repeat(np.arange(len(codes)), top_k.shape[1]), row_idx, distance

    def _probe(
        self,
        segment_values: np.ndarray,
        queries: np.ndarray,
        table_idx: int,
        radius: int,
    ):
        """Yield bounded batches of queries and rows whose segments differ by exactly `radius` bits."""
        bucket_offsets = self.buckets[table_idx]
        flip_masks = np.flatnonzero(self.set_bits[: len(bucket_offsets) - 1] == radius)
        for query_batch in arrays.bounded_slices(
            np.full(len(queries), len(flip_masks)), _MAX_ENTRIES_PER_BATCH
        ):
            probe_keys = (
                segment_values[queries[query_batch], None] ^ flip_masks
            ).ravel()
            starts = bucket_offsets[probe_keys]
            ends = bucket_offsets[probe_keys + 1]
            non_empty = np.flatnonzero(ends > starts)
            query_idx = queries[query_batch][non_empty // max(len(flip_masks), 1)]
            starts, sizes = starts[non_empty], ends[non_empty] - starts[non_empty]
            for bucket_batch in arrays.bounded_slices(sizes, _MAX_ENTRIES_PER_BATCH):
                row_idx = self.rows[table_idx][
                    arrays.concat_ranges(starts[bucket_batch], sizes[bucket_batch])
                ]
                yield np.repeat(query_idx[bucket_batch], sizes[bucket_batch]), row_idx

    def _verify(
        self,
        top_k: np.ndarray,
        query_segments: np.ndarray,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        probe_idx: int,
    ):
        """Compute full distances and merge candidates not seen by an earlier probe into `top_k`."""
        segment_distances = np.bitwise_count(
            query_segments.take(query_idx, 1) ^ self.segments.take(row_idx, 1)
        )
        sort_keys = (
            segment_distances.sum(axis=0, dtype=np.int64) * self.n_codes + row_idx
        )
        candidates = np.flatnonzero(sort_keys < top_k[query_idx, -1])
        matching_probes = (
            segment_distances[:, candidates].astype(np.int64) * len(query_segments)
            + np.arange(len(query_segments))[:, None]
        )
        candidates = candidates[matching_probes.min(axis=0) == probe_idx]
        updated_queries = np.unique(query_idx[candidates])
        k = top_k.shape[1]
        group_keys = np.concatenate(
            [np.repeat(updated_queries, k), query_idx[candidates]]
        )
        sort_keys = np.concatenate(
            [top_k[updated_queries].ravel(), sort_keys[candidates]]
        )
        order = np.lexsort([sort_keys, group_keys])
        top_k[updated_queries] = sort_keys[order][
            arrays.find_runs(group_keys[order])[0][:, None] + np.arange(k)
        ]
