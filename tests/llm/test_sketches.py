"""Tests for bottom-k sketches, validated against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from gaugeworks.llm import sketches
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    get_executed_plan,
    generate_text,
    uses_python_workers,
)


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def compute_sketch_estimates(spark, pairs, k):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    sketches_df = pairs_df.select(
        *(
            sketches.compute_sketch(F.col(name), k).alias(name)
            for name in pairs_df.columns
        )
    )
    return sketches_df.select(
        sketches.estimate_distinct_count(sketches_df.one, k),
        sketches.estimate_jaccard(sketches_df.one, sketches_df.other, k),
        sketches.estimate_containment(sketches_df.one, sketches_df.other, k),
    ).collect()


def compute_exact_metrics(left, right):
    left, right = shingles(left), shingles(right)
    intersection_size = len(left & right)
    union_size = len(left | right)
    return (
        len(left),
        intersection_size / union_size if union_size else 1,
        intersection_size / len(left) if left else 1,
    )


def test_estimates_are_exact_for_short_texts(spark):
    text = generate_text(0, 40)
    pairs = [
        (text, text + " more words"),
        (text * 2, text),
        ("a b", "a\tb\n"),
        ("a b", "b a"),
    ]
    pairs += [(None, ""), (" ", "a"), ("a", None), ("a b c d e", "a b c d")]
    assert compute_sketch_estimates(spark, pairs, 128) == [
        pytest.approx(compute_exact_metrics(*pair)) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    words = generate_text(1, 120_000).split()
    slice_bounds = [
        (0, 60_000, 30_000, 90_000),
        (0, 5000, 0, 15_000),
        (0, 9000, 20_000, 120_000),
    ]
    pairs = [
        (" ".join(words[a:b]), " ".join(words[c:d])) for a, b, c, d in slice_bounds
    ]
    for pair, (count, *similarities) in zip(
        pairs, compute_sketch_estimates(spark, pairs, 1024)
    ):
        exact_count, *exact_similarities = compute_exact_metrics(*pair)
        assert count == pytest.approx(exact_count, rel=0.1)
        assert similarities == pytest.approx(exact_similarities, abs=0.05)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(2, 3000).split()
    rows = [(1, " ".join(words[start : start + 104])) for start in range(0, 3000, 100)]
    rows += [(None, " ".join(words)), (None, None), (2, None)]
    sketches_df = sketches.fingerprint_documents(
        spark.createDataFrame(rows, "hash long, text string")
    )
    merged = dict(sketches.merge_sketches(sketches_df, ["hash"]).collect())
    assert merged[1] == merged[None] and len(merged[1]) == 128 and merged[2] == []
    half_sketches = (
        sketches.compute_sketch(F.lit(" ".join(half)))
        for half in (words[:1504], words[1500:])
    )
    assert (
        spark.range(1).select(sketches.union_sketches(*half_sketches)).first()[0]
        == merged[1]
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    rows = [(1, "a b c d e f", "old")] * 2 + [(None, None, None)]
    docs_df = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, sketch string")
    result_df = sketches.fingerprint_documents(docs_df)
    first, second, null_row = result_df.select(
        sketches.sketch_to_hex(result_df.sketch), "n_shingles"
    ).collect()
    assert (
        first == second
        and (len(first[0]), first[1]) == (32, 2)
        and tuple(null_row) == ("", 0)
    )
    assert not uses_python_workers(result_df) and "Exchange" not in get_executed_plan(
        result_df
    )
    assert sketches.fingerprint_documents(docs_df.limit(0)).collect() == []
