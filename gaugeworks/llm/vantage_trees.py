"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

Each node splits its fingerprints at a radius around a vantage point (Yianilos, 1993). By the
triangle inequality, a fingerprint can only have neighbours across that boundary if it is itself
near the boundary. The top levels of a tree are built from a sample and partition the fingerprints
into shards: each fingerprint is a *resident* of one home shard and is replicated to the
higher-numbered shards that its search radius overlaps. Each shard then builds a subtree over its
residents and queries it with both residents and replicas.

Replication and search cost grow superlinearly with tree size, so larger inputs use more trees
rather than larger ones. Near fingerprints must match under at least one of a few bit masks, and
those that match go to the same tree. Each mask gains a bit whenever the input doubles, which keeps
the whole job linear.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, combinations, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm import arrays
from gaugeworks.llm.frames import per_group
from gaugeworks.operators.joins import join_lookup

_LEAF_SIZE = 128
_SAMPLES_PER_SHARD = 64
_MAX_PAIRS_PER_BATCH = 1 << 17
# `inner` is the index of the inner child, or 0 for a leaf. The outer child is at `inner + 1`.
_NODE_DTYPE = np.dtype([("vantage", "u8"), ("radius", "i1"), ("inner", "i4")])


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = 1 << 12,
    tree_size: int = 1 << 14,
) -> DataFrame:
    """Return all fingerprint pairs `a` < `b` within `max_distance` of each other.

    The `fingerprint` column must be distinct and non-null. `shard_size` and `tree_size` are the
    target number of fingerprints per shard and per tree, and do not affect the result.
    """
    shards = _build_shards(fingerprints, max_distance, shard_size, tree_size)
    return _search_shards(
        shards, partial(_find_shard_pairs, reach=max_distance)
    ).distinct()


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = 1 << 12,
    tree_size: int = 1 << 14,
) -> DataFrame:
    """Return sparse edges `a`, `b` with the same connected components as `find_near_pairs`."""
    shards = _build_shards(fingerprints, max_distance, shard_size, tree_size)
    return _search_shards(
        shards, partial(_find_shard_spanning_edges, reach=max_distance)
    )


def build_tree(points: np.ndarray, leaf_size: int) -> np.ndarray:
    """Build a tree's node array from distinct fingerprints, splitting as evenly as ties allow."""
    nodes, stack = [(0, 0, 0)], [(0, points)]
    while stack:
        node, members = stack.pop()
        if len(members) > leaf_size:
            vantage = members[np.argmin(arrays.hash_integers(members ^ node))]
            distances = np.bitwise_count(members ^ vantage)
            radius = np.argmin(
                abs(2 * np.cumsum(np.bincount(distances))[:-1] - len(members))
            )
            nodes[node] = (vantage, radius, len(nodes))
            for child_mask in (distances <= radius, distances > radius):
                stack.append((len(nodes), members[child_mask]))
                nodes.append((0, 0, 0))
    return np.array(nodes, _NODE_DTYPE)


def traverse_tree(
    tree: np.ndarray, points: np.ndarray, reach: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the indices of points that may be within `reach` of a point in it."""
    stack = [(0, np.arange(len(points)))]
    while stack:
        node, query_indices = stack.pop()
        vantage, radius, inner = tree[node].item()
        if not inner:
            yield node, query_indices
        elif len(query_indices):
            distances = np.bitwise_count(points[query_indices] ^ np.uint64(vantage))
            stack.append((inner, query_indices.compress(distances <= radius + reach)))
            stack.append(
                (inner + 1, query_indices.compress(distances > radius - reach))
            )


def _assign_leaves(tree: np.ndarray, points: np.ndarray) -> np.ndarray:
    leaf_ids = np.empty(len(points), np.int64)
    for leaf, members in traverse_tree(tree, points, 0):
        leaf_ids[members] = leaf
    return leaf_ids


def _forest_masks(n_points: int, max_distance: int, tree_size: int) -> list[int]:
    """Return bit masks with just enough bits to produce trees of the target size.

    Every near pair matches under at least one mask: with the bits split into `max_distance` + b
    blocks, at least b blocks are identical (pigeonhole principle).
    """
    n_bits = min((max(n_points - 1, 0) // tree_size).bit_length(), 32)
    for n_matching in count(1):
        n_blocks = max_distance + n_matching
        if n_matching * (63 // n_blocks) >= n_bits or n_blocks >= 16:
            break
    blocks = [range(first_bit, 63, n_blocks) for first_bit in range(n_blocks)]
    bit_sets = (
        islice(chain(*subset), n_bits) for subset in combinations(blocks, n_matching)
    )
    return sorted({sum(1 << bit for bit in bits) for bits in bit_sets})


def _build_shards(
    fingerprints: DataFrame, reach: int, shard_size: int, tree_size: int
) -> DataFrame:
    """Assign each fingerprint to every `tree` and `shard` where it is a resident or a replica."""
    masks = _forest_masks(fingerprints.count(), reach, tree_size)
    tree_ids = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    assignments = fingerprints.select(
        "fingerprint", F.explode(F.array(*tree_ids)).alias("tree")
    )
    stride = max(1, shard_size // _SAMPLES_PER_SHARD)

    def build_top_tree(sample: pa.Table) -> pa.Table:
        top_tree = build_tree(
            sample["fingerprint"].to_numpy().view(np.uint64), shard_size // stride
        )
        result = pa.table({"tree": sample["tree"][:1], "top": [top_tree.tobytes()]})
        return result if len(top_tree) > 1 else result[:0]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("tree")
            for start, length in zip(*arrays.find_runs(batch["tree"].to_numpy())):
                rows = batch.slice(start, length).select(["tree", "fingerprint"])
                top_tree = np.frombuffer(batch["top"][start].as_py(), _NODE_DTYPE)
                yield _replicate_to_shards(
                    rows,
                    top_tree,
                    reach,
                    nodes_per_party=max(2, 2 * tree_size // shard_size),
                )

    sample = assignments.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0)
    top_trees = per_group(sample, ["tree"], build_top_tree, "tree long, top binary")
    joined = join_lookup(assignments, top_trees, ["tree"], "left")
    schema = "tree long, fingerprint long, shard long, party long, is_resident boolean"
    sharded = joined.filter(F.col("top").isNotNull()).mapInArrow(assign_shards, schema)
    unsharded = joined.filter(F.col("top").isNull())
    return sharded.union(
        unsharded.select("tree", "fingerprint", F.lit(0), F.lit(0), F.lit(True))
    )


def _replicate_to_shards(
    rows: pa.RecordBatch, top_tree: np.ndarray, reach: int, nodes_per_party: int
) -> pa.RecordBatch:
    """Copy each row to its home shard and to the higher-numbered shards within `reach`.

    In a dense cluster, every point overlaps every shard. To limit skew, replicas are bucketed by
    `party`, each covering a bounded number of home shards. A shard's residents are copied to each
    bucket so that it can be searched as a separate group.
    """
    points = rows["fingerprint"].to_numpy().view(np.uint64)
    leaves, row_indices = zip(*traverse_tree(top_tree, points, reach))
    shards = np.repeat(leaves, list(map(len, row_indices)))
    row_indices = np.concatenate(row_indices)
    home_shards = _assign_leaves(top_tree, points)[row_indices]
    is_resident = shards == home_shards
    party = home_shards // nodes_per_party
    n_copies = np.where(is_resident, party + 1, shards > home_shards)
    return (
        rows.take(np.repeat(row_indices, n_copies))
        .append_column("shard", np.repeat(shards, n_copies))
        .append_column(
            "party", arrays.concat_ranges(np.where(is_resident, 0, party), n_copies)
        )
        .append_column("is_resident", np.repeat(is_resident, n_copies))
    )


def _search_shards(
    shards: DataFrame, find_pairs: Callable[..., Iterator[np.ndarray]]
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        points = shard["fingerprint"].to_numpy()
        pair_batches = find_pairs(
            points.view(np.uint64), shard["is_resident"].to_numpy()
        )
        pairs = points[np.hstack(list(pair_batches))]
        return pa.table({"a": pairs.min(axis=0), "b": pairs.max(axis=0)})

    return per_group(shards, ["tree", "shard", "party"], search_shard, "a long, b long")


def _find_shard_pairs(
    points: np.ndarray, is_resident: np.ndarray, reach: int
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs for all near pairs that include at least one resident."""
    tree = build_tree(points[is_resident], _LEAF_SIZE)
    residents = np.flatnonzero(is_resident)
    leaf_members = {
        leaf: residents[members]
        for leaf, members in traverse_tree(tree, points[residents], 0)
    }
    pairs, n_pairs = [np.empty((2, 0), np.int64)], 0
    for leaf, query_indices in traverse_tree(tree, points, reach):
        for start in range(0, len(query_indices), _MAX_PAIRS_PER_BATCH // _LEAF_SIZE):
            chunk = query_indices[start : start + _MAX_PAIRS_PER_BATCH // _LEAF_SIZE]
            is_near = (
                np.bitwise_count(points[leaf_members[leaf], None] ^ points[chunk])
                <= reach
            )
            member_idx, query_idx = np.divmod(np.flatnonzero(is_near), len(chunk))
            member_idx = leaf_members[leaf][member_idx]
            query_idx = chunk[query_idx]
            pairs.append(
                np.array([member_idx, query_idx])[
                    :, ~is_resident[query_idx] | (query_idx < member_idx)
                ]
            )
            n_pairs += len(member_idx)
            if n_pairs >= _MAX_PAIRS_PER_BATCH:
                yield np.hstack(pairs)
                pairs, n_pairs = pairs[:1], 0
    yield np.hstack(pairs)


def _find_shard_spanning_edges(
    points: np.ndarray, is_resident: np.ndarray, reach: int
) -> Iterator[np.ndarray]:
    """Link each point to the smallest point of its connected component within the shard."""
    sort_order = np.argsort(points.view(np.int64))
    root = np.arange(len(points))
    for edges in _find_shard_pairs(points[sort_order], is_resident[sort_order], reach):
        while (edges := root[edges][:, root[edges[0]] != root[edges[1]]]).size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while ((next_root := root[root]) != root).any():
                root = next_root
    non_roots = np.flatnonzero(root != np.arange(len(points)))
    yield sort_order[np.array([root[non_roots], non_roots])]
