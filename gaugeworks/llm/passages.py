"""Substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of `min_length` bytes. Comparing all pairs of shards would be quadratic
in the corpus size, so the text is partitioned by content instead:

1. Documents are hash-partitioned into *blocks*. Each window selects an *anchor*, a substring
   determined only by the window's bytes, and anchors are counted across the corpus.
2. Windows with a unique anchor have no duplicates and are skipped. The rest are routed, as
   contiguous *pieces* of text, to the shard of their anchor's first occurrence. This co-locates
   duplicates and keeps long passages intact. Hot anchors are salted across shards as needed.
3. Each shard builds its suffix array and longest common prefix (LCP) array to group equal windows.
4. The sorted, distinct windows of hot anchors are merged across shards by binary search.

Hashes are only used for routing. Every removal is based on an exact byte comparison.
A global position (the `place` column) is a long with the block id in the high 32 bits and the
offset within that block in the low 32 bits.
"""

from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gaugeworks.functions.digest import DIGEST_COLUMNS, digest
from gaugeworks.llm import arrays
from gaugeworks.llm.arrays import pack, find_runs, unpack
from gaugeworks.llm.frames import pack_row, apply_per_cogroup, per_group, unpack_row
from gaugeworks.llm.suffix_arrays import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from gaugeworks.sources.scratch import materialize_to_parquet

_MAX_ID = 2**63 - 1
_LOW_32_BITS_MASK = 2**32 - 1
_ID_BYTES = 8
_SEGMENT_BYTES = 4096
_CACHE_BYTES = 32 * 1024
_MAX_BLOCK_BYTES = 64 * 1024 * 1024

_ANCHORS_SCHEMA = (
    "bucket long, tags binary, stretches binary, counts binary, block long"
)
_ROUTES_SCHEMA = "block long, tags binary, homes binary, spreads binary, bucket long"
_PIECES_SCHEMA = "shard long, is_spread boolean, doc long, place long, text binary"
_MATCHES_SCHEMA = (
    "bucket long, starts binary, ends binary, "
    "windows binary, docs binary, n_places binary, places binary"
)
_SPANS_SCHEMA = "block long, starts binary, ends binary"
_RESULTS_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
)
_ADDED_COLUMNS = ["kept_bytes", "removed_spans"]


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 50,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 1024 * 1024,
    copies_per_shard: int = 256,
) -> DataFrame:
    """Remove every `min_length`-byte substring that also occurs in a document with a smaller id.

    Adds `removed_spans`, the maximal removed ranges as `[start, end)` offsets into the UTF-8 text,
    and `kept_bytes`, the remaining bytes. Matches are found in the original input and never cross
    document boundaries. With `whole_characters`, partially matched characters are retained so
    that `kept_bytes` is valid UTF-8. `shard_bytes` and `copies_per_shard` control task size and
    do not affect the result.

    Every input row is returned. Null text is treated as empty, and a null id as the largest id.
    Duplicates within a document, or between rows with the same id, do not trigger a removal.
    """
    if min_length < 10:
        raise ValueError("min_length must be at least 10 bytes.")
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_MAX_ID)).alias("doc"),
        F.col(text_col).cast("string").cast("binary").alias("text"),
        pack_row(docs).withField(text_col, F.lit("")).alias("row"),
    )
    add_spans = partial(
        _add_removed_spans, min_length, whole_characters, shard_bytes, copies_per_shard
    )
    total_bytes, distinct_bytes, max_duplicate_bytes = _measure_sizes(rows)
    if max_duplicate_bytes <= shard_bytes:
        result_df = add_spans(rows, total_bytes)
    else:
        # Duplicate rows would skew a single block, so process each once and join the result back.
        digest_cols = digest(["doc", "text"])
        distinct_df = materialize_to_parquet(
            rows.select("doc", "text").distinct(), "distinct-texts"
        )
        spans_df = add_spans(
            distinct_df.withColumn("row", F.struct(*digest_cols)), distinct_bytes
        )
        result_df = rows.select("*", *digest_cols).join(
            spans_df.select("row.*", *_ADDED_COLUMNS).hint("merge"), DIGEST_COLUMNS
        )
    restored_row = F.col("row").withField(text_col, F.col("text").cast("string"))
    return unpack_row(result_df.withColumn("row", restored_row), *_ADDED_COLUMNS)


def _measure_sizes(rows: DataFrame) -> list[int]:
    """Return total bytes, deduplicated bytes, and the most bytes added by one row's duplicates."""
    row_bytes = F.zeroifnull(F.length("text")) + _ID_BYTES
    group_sizes_df = rows.groupBy(digest(["doc", "text"])).agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("once")
    )
    sizes_df = group_sizes_df.agg(
        F.sum("total"), F.sum("once"), F.max(F.col("total") - F.col("once"))
    )
    return [n_bytes or 0 for n_bytes in sizes_df.first()]


def _add_removed_spans(
    min_length: int,
    whole_characters: bool,
    shard_bytes: int,
    copies_per_shard: int,
    rows: DataFrame,
    total_bytes: int,
) -> DataFrame:
    """Return `text`, `row`, `kept_bytes` and `removed_spans` for each input row."""
    n_shards = 1 + total_bytes // shard_bytes
    min_groups = min(n_shards, rows.sparkSession.sparkContext.defaultParallelism)
    # The shuffle has one row per (block, bucket) pair. Scale both with the corpus size so that
    # these rows stay densely packed.
    block_bytes = max(4 * shard_bytes, min(isqrt(256 * total_bytes), _MAX_BLOCK_BYTES))
    n_blocks = max(min_groups, total_bytes // block_bytes)
    n_buckets = max(min_groups, n_blocks // 2)
    stages = _DedupStages(
        min_length, whole_characters, n_buckets, n_shards, copies_per_shard
    )

    # All three passes over the blocks reuse the same shuffle.
    blocks_df = rows.select(
        F.pmod(F.xxhash64("doc", "text"), F.lit(n_blocks)).alias("block"), "*"
    )
    anchors_df = per_group(blocks_df, ["block"], stages.count_anchors, _ANCHORS_SCHEMA)
    routes_df = per_group(anchors_df, ["bucket"], stages.route_anchors, _ROUTES_SCHEMA)
    pieces_df = apply_per_cogroup(
        blocks_df, routes_df, ["block"], stages.cut_pieces, _PIECES_SCHEMA
    )
    matches_df = per_group(pieces_df, ["shard"], stages.search_shard, _MATCHES_SCHEMA)
    spans_df = per_group(matches_df, ["bucket"], stages.merge_shards, _SPANS_SCHEMA)
    schema = StructType(
        [
            blocks_df.schema["text"],
            blocks_df.schema["row"],
            *DataType.fromDDL(_RESULTS_SCHEMA),
        ]
    )
    return apply_per_cogroup(
        blocks_df, spans_df, ["block"], stages.remove_spans, schema
    )


def _flatten_block(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a block's rows, text bytes and offsets, sorted so every pass sees the same order."""
    block = block.sort_by([("doc", "ascending"), ("text", "ascending")])
    return block, *arrays.flatten_bytes(block["text"])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _repeat_per_tag(rows: pa.Table, col_name: str) -> np.ndarray:
    """Repeat each value of a scalar column once per packed tag in its row."""
    return np.repeat(
        rows[col_name].to_numpy(), pc.binary_length(rows["tags"]).to_numpy() // 4
    )


@dataclass(frozen=True)
class _DedupStages:
    """Grouped and cogrouped map functions for the stages of the deduplication pipeline."""

    min_length: int
    whole_characters: bool
    n_buckets: int
    n_shards: int
    copies_per_shard: int

    def _anchored_runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and anchor key of each run of windows with the same anchor.

        Anchors are mod-minimizers (Groot Koerkamp and Pibiri, 2024) about two thirds of a window
        long. Each key has its bucket in the high 32 bits and a hash tag in the low 32 bits.
        """
        n_candidates = (self.min_length - 7) // 3
        words = arrays.sliding_uint64(data)
        anchors = np.full(len(data), -1, np.int32)
        index = np.arange(_CACHE_BYTES + 3 * n_candidates, dtype=np.uint32)
        for start in range(0, len(data) - self.min_length + 1, _CACHE_BYTES):
            chunk = words[start : start + _CACHE_BYTES + 3 * n_candidates - 1]
            indexed_hashes = (
                chunk * arrays.GOLDEN_GAMMA >> 32 << 32 | index[: len(chunk)]
            )
            min_idx = _sliding_minimum(indexed_hashes, 3 * n_candidates).astype(
                np.uint32
            )
            mod_shifts = (
                (min_idx - index[: len(min_idx)]) // n_candidates * n_candidates
            )
            anchors[start : start + len(min_idx)] = min_idx - mod_shifts + start
        tail_lengths = np.minimum(np.diff(offsets), self.min_length - 1)
        anchors[arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = -1

        starts, lengths = find_runs(anchors)
        is_valid = anchors[starts] >= 0
        starts = starts[is_valid]
        lengths = lengths[is_valid]
        anchor_starts = anchors[starts].astype(np.int64)
        return starts, lengths, self._keys(words, anchor_starts, 8 + 2 * n_candidates)

    def _keys(self, words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the `length`-byte substrings at `starts` into packed (bucket, tag) keys."""
        hashes = words[starts + length - 8]
        for offset in range(0, length - 8, 8):
            hashes *= arrays.GOLDEN_GAMMA
            hashes ^= hashes >> 32 ^ words[starts + offset]
        hashes = arrays.hash_integers(hashes)
        return (
            (hashes >> 32) * self.n_buckets >> 32 << 32 | hashes & _LOW_32_BITS_MASK
        ).view(np.int64)

    def count_anchors(self, block: pa.Table) -> pa.Table:
        """Count each distinct anchor in a block and record the first segment it occurs in."""
        starts, _, keys = self._anchored_runs(*_flatten_block(block)[1:])
        order = np.argsort(keys)
        run_starts, counts = find_runs(keys[order])
        keys = keys[order[run_starts]]
        first_segments = (
            np.minimum.reduceat(starts[order], run_starts) // _SEGMENT_BYTES
        )
        packed = pack(
            "bucket",
            keys >> 32,
            tags=keys.astype(np.uint32),
            stretches=first_segments.astype(np.uint16),
            counts=counts.astype(np.uint32),
        )
        return pa.table(
            packed | {"block": pa.repeat(block["block"][0], len(packed["bucket"]))}
        )

    def route_anchors(self, bucket: pa.Table) -> pa.Table:
        """Assign each repeated anchor a base shard and a number of salt bits, grouped by block."""
        tags = unpack(bucket, "tags", np.uint32)
        blocks = _repeat_per_tag(bucket, "block")
        order = np.argsort(tags)
        run_starts, n_blocks = find_runs(tags[order])
        totals = np.add.reduceat(
            unpack(bucket, "counts", np.uint32)[order], run_starts, dtype=np.int64
        )
        segments = blocks << 16 | unpack(bucket, "stretches", np.uint16)
        repeated_idx = np.flatnonzero(totals > 1)
        first_segments = np.minimum.reduceat(segments[order], run_starts)[repeated_idx]
        base_shards = arrays.hash_integers(first_segments) % self.n_shards
        # Round up to a power of two so that adjacent anchors in a passage get the same fan-out.
        salt_bits = np.ceil(
            np.log2(np.maximum(totals[repeated_idx] / self.copies_per_shard, 1))
        )
        n_blocks = n_blocks[repeated_idx]
        routed_idx = order[arrays.concat_ranges(run_starts[repeated_idx], n_blocks)]
        packed = pack(
            "block",
            blocks[routed_idx],
            tags=tags[routed_idx],
            homes=np.repeat(base_shards.astype(np.uint32), n_blocks),
            spreads=np.repeat(salt_bits.astype(np.uint8), n_blocks),
        )
        return pa.table(
            packed | {"bucket": pa.repeat(bucket["bucket"][0], len(packed["block"]))}
        )

    def cut_pieces(self, block: pa.Table, routes: pa.Table) -> pa.Table:
        """Extract the maximal pieces of a block's text whose windows route to the same shard."""
        block, data, offsets = _flatten_block(block)
        block_start = block["block"][0].as_py() << 32
        starts, lengths, keys = self._anchored_runs(data, offsets)
        routed_keys = _repeat_per_tag(routes, "bucket") << 32 | unpack(
            routes, "tags", np.uint32
        )
        route_idx = pc.index_in(keys, pa.array(routed_keys)).fill_null(-1).to_numpy()
        starts, ends, route_idx = (
            starts[route_idx >= 0],
            (starts + lengths)[route_idx >= 0],
            route_idx[route_idx >= 0],
        )

        salt_bits = unpack(routes, "spreads", np.uint8)[route_idx].astype(np.int64)
        salts = arrays.hash_integers(block_start + starts // _SEGMENT_BYTES).view(
            np.int64
        )
        base_shards = unpack(routes, "homes", np.uint32)[route_idx]
        shards = (base_shards + (salts & (1 << salt_bits) - 1)) % self.n_shards
        is_start = np.ones(len(starts), bool)
        is_start[1:] = (
            (starts[1:] != ends[:-1]) | (np.diff(shards) != 0) | np.diff(salt_bits > 0)
        )
        starts = starts[is_start]
        ends = ends[np.roll(is_start, -1)] + self.min_length - 1
        text = (
            pa.LargeListViewArray.from_arrays(starts, ends - starts, data)
            .flatten()
            .to_numpy()
        )
        return pa.table(
            {
                "shard": shards[is_start],
                "is_spread": salt_bits[is_start] > 0,
                "doc": block["doc"].to_numpy()[
                    np.searchsorted(offsets, starts, "right") - 1
                ],
                "place": block_start + starts,
                "text": arrays.to_binary_array(
                    text, arrays.lengths_to_offsets(ends - starts)
                ),
            }
        )

    def search_shard(self, pieces: pa.Table) -> pa.Table:
        """Find duplicate spans within a shard and emit sorted windows for the cross-shard merge."""
        data, offsets = arrays.flatten_bytes(pieces["text"])
        order = build_suffix_array(data, self.min_length)
        window_ids = np.cumsum(
            build_lcp_array(data, order, self.min_length) < self.min_length
        )
        piece_idx = np.repeat(np.arange(len(pieces)), np.diff(offsets))[order]
        valid_idx = np.flatnonzero(order + self.min_length <= offsets[1:][piece_idx])
        order = order[valid_idx]
        window_ids = window_ids[valid_idx]
        piece_idx = piece_idx[valid_idx]
        doc_ids = pieces["doc"].to_numpy()[piece_idx]
        positions = (pieces["place"].to_numpy() - offsets[:-1])[piece_idx] + order
        is_duplicate = _has_smaller_doc_in_run(doc_ids, window_ids)

        starts, ends = self._covered(positions[is_duplicate])
        span_buckets = np.full(len(starts), pieces["shard"][0].as_py() % self.n_buckets)
        local_spans = pack("bucket", span_buckets, starts=starts, ends=ends)

        candidate_idx = np.flatnonzero(
            pieces["is_spread"].to_numpy()[piece_idx] & ~is_duplicate
        )
        run_starts, n_positions = find_runs(window_ids[candidate_idx])
        window_starts = order[candidate_idx[run_starts]]
        windows = np.lib.stride_tricks.sliding_window_view(data, self.min_length)[
            window_starts
        ]
        buckets = (
            self._keys(arrays.sliding_uint64(data), window_starts, self.min_length)
            >> 32
        )
        to_merge = pack(
            "bucket",
            buckets,
            windows=windows.view(f"S{self.min_length}").ravel(),
            docs=doc_ids[candidate_idx[run_starts]],
            n_places=n_positions,
        ) | pack(
            "bucket", np.repeat(buckets, n_positions), places=positions[candidate_idx]
        )
        return pa.concat_tables(
            [pa.table(local_spans), pa.table(to_merge)], promote_options="default"
        )

    def merge_shards(self, matches: pa.Table) -> pa.Table:
        """Find cross-shard duplicates, combine them with shard-local spans, and group by block."""
        data, offsets = arrays.flatten_bytes(matches["windows"])
        windows = data.view(f"S{self.min_length}")
        order = merge_sorted_runs(windows, np.unique(offsets) // self.min_length)
        doc_ids = unpack(matches, "docs", np.int64)
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = _has_smaller_doc_in_run(doc_ids[order], windows[order])
        is_duplicate = np.repeat(is_duplicate, unpack(matches, "n_places", np.int64))
        starts, ends = self._covered(unpack(matches, "places", np.int64)[is_duplicate])
        starts = np.concatenate([starts, unpack(matches, "starts", np.int64)])
        ends = np.concatenate([ends, unpack(matches, "ends", np.int64)])
        return pa.table(pack("block", starts >> 32, starts=starts, ends=ends))

    def _covered(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge runs of consecutive windows into spans, which never cross document boundaries."""
        starts, ends = arrays.merge_intervals(positions, positions + 1)
        return starts, ends + self.min_length - 1

    def remove_spans(self, block: pa.Table, spans: pa.Table) -> pa.Table:
        """Return a block's rows with their maximal removed spans and remaining bytes."""
        block, data, offsets = _flatten_block(block)
        starts = unpack(spans, "starts", np.int64) & _LOW_32_BITS_MASK
        ends = unpack(spans, "ends", np.int64) & _LOW_32_BITS_MASK
        # Put the row index in the high 32 bits so that spans of adjacent documents cannot merge.
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        starts, ends = arrays.merge_intervals(
            row_idx << 32 | starts, row_idx << 32 | ends
        )
        row_idx = starts >> 32
        starts = starts & _LOW_32_BITS_MASK
        ends = ends & _LOW_32_BITS_MASK
        if self.whole_characters:
            is_continuation = np.append(data & 0xC0 == 0x80, False)
            for _ in range(3):
                starts = starts + is_continuation[starts]
                ends = ends - is_continuation[ends]

        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        relative_spans = pa.StructArray.from_arrays(
            [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
        )
        return pa.table(
            {
                "text": block["text"],
                "row": block["row"],
                "kept_bytes": arrays.to_binary_array(kept_bytes, kept_offsets),
                "removed_spans": pa.ListArray.from_arrays(span_offsets, relative_spans),
            }
        )


def _has_smaller_doc_in_run(docs: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Flag entries whose document id is greater than the minimum in their run of equal keys."""
    run_starts, lengths = find_runs(keys)
    return docs > np.repeat(np.minimum.reduceat(docs, run_starts), lengths)
