"""Test suffix arrays and passage deduplication against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm import jobs
from gaugeworks.llm.frames import per_group
from gaugeworks.llm.passages import remove_repeated_passages
from gaugeworks.llm.suffix_arrays import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    get_executed_plan,
    generate_text,
    read_stored_rows,
)

small_alphabet_bytes = st.lists(
    st.sampled_from([0, 1, 255]), min_size=1, max_size=400
).map(bytes)


def brute_force_removal(rows, min_length):
    """Return the expected (doc_id, removed_spans, kept_bytes) for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(encoded_docs):
        for start in range(len(data) - min_length + 1):
            min_id_by_window.setdefault(data[start : start + min_length], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if min_id_by_window[data[start : start + min_length]] < doc_id:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return sorted(results)


def run_passage_removal(spark, rows, **options):
    result_df = remove_repeated_passages(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), **options
    )
    return sorted(
        (row.doc_id, [tuple(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in result_df.collect()
    )


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 4), st.integers(1, 2000))
def test_suffix_and_lcp_arrays_match_brute_force(pattern, n_repeats, depth):
    text = pattern * n_repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == [0, *expected_lcp]


def test_sorts_shard_too_large_for_64_bit_keys():
    half = np.random.default_rng(0).integers(0, 4, 1_100_000, np.uint8)
    data = np.concatenate([half, half]) + 1
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, 19)), 20)
    prefixes = windows[build_suffix_array(data, 20)].view("S20").ravel()
    assert (prefixes[:-1] <= prefixes[1:]).all()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.binary(min_size=2, max_size=2)).map(sorted), min_size=1, max_size=9
    )
)
def test_merges_sorted_runs(sorted_runs):
    values = [value for run in sorted_runs for value in run]
    offsets = np.cumsum([0, *map(len, sorted_runs)])
    assert [
        values[i] for i in merge_sorted_runs(np.array(values, "S2"), offsets)
    ] == sorted(values)


@pytest.mark.parametrize(
    "length, copies_per_shard", [(50, 256), (50, 1), (10, 2), (23, 3)]
)
def test_matches_brute_force_regardless_of_sharding(spark, length, copies_per_shard):
    rng = random.Random(length)
    passages = [generate_text(seed, rng.randint(3, 40)) for seed in range(12)] + [
        "a" * 300,
        "ab\0" * 90,
    ]
    rows = [
        (doc_id, "".join(rng.choice(passages)[rng.randint(0, 9) :] for _ in range(5)))
        for doc_id in rng.sample(range(-500, 500), 150)
    ]
    options = {
        "min_length": length,
        "shard_bytes": 3000,
        "copies_per_shard": copies_per_shard,
    }
    assert run_passage_removal(spark, rows, **options) == brute_force_removal(
        rows, length
    )


def test_match_boundary_conditions(spark):
    passage = "".join(chr(48 + i) for i in range(50))
    unique_text = generate_text(1, 20)
    rows = [
        (1, passage),
        (2, f"~{passage[:49]}~"),
        (3, f"!{passage}!"),
        (4, passage * 2),
        (5, unique_text * 2),
    ]
    rows += [(6, passage[:25]), (7, passage[25:])]
    spans = [spans for _, spans, _ in run_passage_removal(spark, rows)]
    assert spans == [[], [], [(1, 51)], [(0, 100)], [], [], []]


def test_handles_null_empty_duplicate_and_long_texts(spark):
    long_text = generate_text(2, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, long_text[1000:] + "!"),
        (5, "z" * 200_000),
    ]
    rows += [(6, "z" * 70)]
    assert run_passage_removal(spark, rows, shard_bytes=200_000) == brute_force_removal(
        rows, 50
    )


def test_deduplicates_block_input_and_preserves_per_row_columns(spark, monkeypatch):
    def spy_per_group(df, keys, *args):
        if keys == ["block"]:
            block_input_counts.append(df.count())
        return per_group(df, keys, *args)

    block_input_counts = []
    monkeypatch.setattr("gaugeworks.llm.passages.per_group", spy_per_group)
    passage = generate_text(4, 30)
    expected_bytes = {
        (1, passage): passage.encode(),
        (2, f"<{passage}>"): b"<>",
        (None, passage): b"",
    }
    expected_bytes[None, None] = b""
    rows = [(*row, row_id) for row_id, row in enumerate(list(expected_bytes) * 200)]
    docs_df = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, digest_high int")
    result_rows = (
        remove_repeated_passages(docs_df, shard_bytes=3000)
        .orderBy("digest_high")
        .collect()
    )
    assert [row[:4] for row in result_rows] == [
        (*row, expected_bytes[row[:2]]) for row in rows
    ]
    assert block_input_counts == [len(expected_bytes)]


def test_ranks_null_id_last_and_preserves_other_columns(spark):
    text = generate_text(3, 30)
    schema = f"{DOCUMENT_SCHEMA}, block string, row int, `a.b` int, KEPT_BYTES int"
    docs_df = spark.createDataFrame(
        [(None, text, "x", 1, 2, 3), (9, text, None, 4, 5, 6)], schema
    )
    result_df = remove_repeated_passages(docs_df)
    assert result_df.columns == [*docs_df.columns[:-1], "kept_bytes", "removed_spans"]
    assert {row[:6] for row in result_df.collect()} == {
        (None, text, "x", 1, 2, b""),
        (9, text, None, 4, 5, text.encode()),
    }


def test_whole_characters_option_respects_utf8_boundaries(spark):
    passage = "x" * 60
    rows = [(1, f"é{passage}é"), (2, f"ũ{passage}è")]
    assert run_passage_removal(spark, rows)[1][2] == b"\xc5\xa8"
    assert run_passage_removal(spark, rows, whole_characters=True)[1][1:] == (
        [(2, 62)],
        "ũè".encode(),
    )


def test_handles_empty_input_and_all_null_text(spark):
    assert run_passage_removal(spark, []) == []
    assert run_passage_removal(spark, [(1, None)]) == [(1, [], b"")]


def test_job_matches_brute_force_and_shuffles_text_once(spark, corpus_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_stored_rows(corpus_dir, "documents")
    ]
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_removal(rows, 50)
    ]
    result_df = jobs.repeated_passages(spark, corpus_dir)
    assert sorted(map(tuple, result_df.collect())) == expected
    assert (
        get_executed_plan(result_df).split("Initial Plan")[0].count("ReusedExchange")
        == 2
    )
