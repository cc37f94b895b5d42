"""Test source mixing against iteratively redistributed targets and sort-based sampling."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gaugeworks.llm import jobs
from gaugeworks.llm.mixing import cycling_weights, mix_sources, explode_copies
from tests.llm.corpus import uses_python_workers, read_stored_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_redistributed_targets(sizes, weights, budget=1.0):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while pending_sources := [source for source in sizes if source not in targets]:
        rate = remaining_budget / sum(weights[source] for source in pending_sources)
        capped_targets = {
            s: 3 * sizes[s] for s in pending_sources if rate * weights[s] > 3 * sizes[s]
        }
        targets |= capped_targets or {
            source: rate * weights[source] for source in pending_sources
        }
        remaining_budget -= sum(capped_targets.values())
    return targets


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6000 + ["Zed"] * 900 + ["émile"] * 20 + [None] * 1500
    rows = [(i, "w\t" * rng.randint(1, 30), source) for i, source in enumerate(sources)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def test_threshold_sampling_matches_sorting_by_hash(skewed):
    hashed_df = skewed.withColumn(
        "order", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
    )
    mixed_df = mix_sources(hashed_df, cycling_weights(1, 2, 3))
    assert not uses_python_workers(mixed_df)
    groups = group_by_source(mixed_df.collect())
    sizes = {source: sum(row.size for row in rows) for source, rows in groups.items()}
    targets = compute_redistributed_targets(
        sizes, {"Zed": 1, "hot": 2, "émile": 3, None: 1}
    )
    assert targets["émile"] == 3 * sizes["émile"]
    for source, rows in groups.items():
        full_epochs, remaining_size = divmod(targets[source], sizes[source])
        for row in sorted(rows, key=lambda row: row.order):
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.copies == full_epochs + (2 * remaining_size > row.size)
            remaining_size -= row.size


def test_samples_are_nested_across_budgets_and_independent_of_partitioning(skewed):
    def get_copy_counts(docs_df, **options):
        rows = mix_sources(docs_df, {"hot": 1, "Zed": 1, None: 2}, **options).collect()
        return {(row.doc_id, row.budget): row.copies for row in rows}

    counts = get_copy_counts(skewed, budgets=[0.1, 0.5, 1.2])
    assert all(
        counts[i, 0.1] <= counts[i, 0.5] <= counts[i, 1.2] <= 3 for i in range(8420)
    )
    assert not any(counts[unweighted_id, 1.2] for unweighted_id in range(6900, 6920))
    assert (
        get_copy_counts(skewed.repartition(3), budgets=[0.5]).items() <= counts.items()
    )
    assert not get_copy_counts(skewed, budgets=[0.5], seed=1).items() <= counts.items()


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x y", "b"),
        (3, "x y", "b"),
        (None, "x\xa0y", "b"),
    ]
    rows += [(4, long_text, None), (5, " ", "b")]
    docs_df = spark.createDataFrame(
        [(*row, 7, 8) for row in rows], f"{DOCUMENT_SCHEMA}, hash int, SIZE int"
    )
    mixed_df = mix_sources(docs_df, cycling_weights(1, 2, 3))
    actual = [
        (row.doc_id, row.hash, row.size, row.target, row.copies)
        for row in mixed_df.collect()
    ]
    assert sorted(actual, key=str) == [
        (1, 7, 0, 0.0, 0),
        (2, 7, 0, 0.0, 0),
        (3, 7, 2, 15.0, 3),
        (3, 7, 2, 15.0, 3),
        (4, 7, 200_000, 199_990.0, 1),
        (5, 7, 0, 15.0, 3),
        (None, 7, 1, 15.0, 3),
    ]
    assert explode_copies(mixed_df).count() == 13


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], DOCUMENT_SCHEMA), {}).collect() == []


def test_job_meets_source_targets_within_tolerance(spark, corpus_dir):
    sizes = defaultdict(int)
    for doc in read_stored_rows(corpus_dir, "documents"):
        sizes[doc["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"]))
    targets = compute_redistributed_targets(
        sizes, {name: 1 + i % 3 for i, name in enumerate(sorted(sizes))}
    )
    for source, rows in group_by_source(
        jobs.source_mix(spark, corpus_dir).collect()
    ).items():
        assert rows[0].source_size == sizes[source]
        assert rows[0].target == pytest.approx(targets[source])
        abs_error = abs(sum(row.taken for row in rows) - targets[source])
        assert abs_error <= max(row.size for row in rows) / 2
