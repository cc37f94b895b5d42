"""Test SimHash, vantage-point tree search and near-duplicate grouping against brute force."""

import random
import re
from itertools import combinations_with_replacement

import numpy as np
import pytest
import xxhash

from gaugeworks.llm import jobs
from gaugeworks.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from gaugeworks.llm.vantage_trees import (
    _forest_masks,
    traverse_tree,
    build_tree,
    find_near_pairs,
    find_spanning_edges,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    get_executed_plan,
    generate_text,
    read_stored_rows,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_near_pairs(values, max_distance):
    values = np.array(sorted(values))
    is_near = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    return {
        (int(values[i]), int(values[j])) for i, j in np.argwhere(np.triu(is_near, 1))
    }


def reference_component_labels(labels, edges):
    labels = dict(labels)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def clustered():
    """Return random fingerprints plus near-duplicates, a dense cluster and a long chain."""
    rng = random.Random(0)

    def flip_bits(value, n_bits, n_high_bits=64):
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64 - n_high_bits, 64), n_bits)
        )

    values = [rng.getrandbits(64) for _ in range(900)]
    values += [flip_bits(value, rng.randint(1, 6)) for value in values]
    values += [
        flip_bits(values[0], rng.randint(1, 4), n_high_bits=12) for _ in range(700)
    ]
    for _ in range(100):
        values.append(flip_bits(values[-1], 4))
    return sorted({to_signed_int64(value) for value in values} | {0, -1})


@pytest.mark.parametrize("distance, tree_size", [(4, 10**6), (4, 100), (7, 1), (0, 1)])
def test_sharded_forest_search_matches_brute_force(
    spark, clustered, distance, tree_size
):
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in clustered], "fingerprint long"
    )
    actual = find_near_pairs(
        fingerprints_df, distance, shard_size=200, tree_size=tree_size
    ).toArrow()
    assert sorted(zip(*actual.to_pydict().values())) == sorted(
        brute_force_near_pairs(clustered, distance)
    )


def test_spanning_edges_preserve_components_with_fewer_edges(spark, clustered):
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in clustered], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, 4, shard_size=400).collect()
    pairs = brute_force_near_pairs(clustered, 4)
    initial_labels = {value: value for value in clustered}
    assert reference_component_labels(
        initial_labels, edges
    ) == reference_component_labels(initial_labels, pairs)
    assert len(edges) < len(pairs) / 5


@pytest.mark.parametrize(
    "n_points, n_masks", [(0, 1), (10**5, 5), (10**7, 5), (10**10, 15)]
)
def test_forest_masks_bound_tree_size_and_tolerate_four_bit_flips(n_points, n_masks):
    masks = _forest_masks(n_points, 4, 2**14)
    assert len(masks) == n_masks and all(
        n_points >> mask.bit_count() <= 2**14 for mask in masks
    )
    masks_per_bit = {
        frozenset(mask for mask in masks if mask >> bit & 1) for bit in range(64)
    }
    for affected_mask_sets in combinations_with_replacement(masks_per_bit, 4):
        assert set(masks).difference(*affected_mask_sets)


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(0, 2**64, 4096, np.uint64)
    tree = build_tree(points, 8)
    leaf_visits = sum(len(queries) for _, queries in traverse_tree(tree, points, 4))
    assert leaf_visits < 0.3 * len(points) * (tree["inner"] == 0).sum()


def test_fingerprints_and_groups_edge_case_texts(spark):
    long_text = generate_text(0, 100_000)
    texts = [
        None,
        "",
        " \t\x0b",
        "One TWO",
        "one\r\ntwo",
        "É é\xa0x\x1cy",
        "a b c d e",
        long_text,
    ]
    rows = [
        *enumerate(texts),
        (8, long_text + " more"),
        (3, "One TWO"),
        (None, ""),
        (None, "alone"),
    ]
    groups = find_near_duplicate_groups(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).collect()
    components = [0, 0, 0, 3, 3, 5, 6, 7, 7, 3, 0, None]
    expected = [
        (i, to_signed_int64(reference_simhash(text)), c)
        for (i, text), c in zip(rows, components)
    ]
    assert sorted(map(tuple, groups), key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text, 1),
        (5, text, 1),
        (9, text + " x", 2),
        (None, text, 3),
        (None, "alone", 4),
    ]
    docs_df = spark.createDataFrame(
        [*rows, (7, None, 5), (8, "", 6)], f"{DOCUMENT_SCHEMA}, rank int"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.rank for row in deduplicated_df.collect()) == [1, 4, 5]
    assert (
        get_executed_plan(deduplicated_df)
        .split("Initial Plan")[0]
        .count("hashpartitioning(digest_high")
        == 2
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        find_near_duplicate_groups(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect()
        == []
    )


def test_job_matches_brute_force(spark, corpus_dir):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_stored_rows(corpus_dir, "documents")
    }
    labels = {
        to_signed_int64(value): doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    labels = reference_component_labels(labels, brute_force_near_pairs(labels, 4))
    expected = [
        (doc_id, f"{value:016x}", labels[to_signed_int64(value)])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(
        map(tuple, jobs.simhash_groups(spark, corpus_dir).collect())
    ) == sorted(expected)
