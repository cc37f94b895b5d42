"""Test patience alignment and licence scanning on notices injected into synthetic text."""

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugeworks.llm import jobs
from gaugeworks.llm.license_texts import COMMON_LICENSES, LicenseTemplate
from gaugeworks.llm.licenses import patience_alignment, scan_licenses
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, read_stored_rows

MIT = COMMON_LICENSES[0].text


def notices(spark, texts, **options):
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    return [row.notices for row in scan_licenses(docs_df, **options).collect()]


@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_alignment_is_common_subsequence(text, template):
    pairs = patience_alignment(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a < b and c < d for (a, c), (b, d) in zip(pairs, pairs[1:]))
    assert len(patience_alignment(text, text)) == len(text)


@given(st.permutations("abcdefgh"))
def test_alignment_of_unique_words_is_longest_common_subsequence(text):
    common_lengths = (
        n
        for n in range(9)
        for subseq in combinations(text, n)
        if sorted(subseq) == [*subseq]
    )
    assert len(patience_alignment(text, "abcdefgh")) == max(common_lengths)


def test_aligns_repeated_words_between_anchors():
    pairs = patience_alignment(
        "the cat so the dog x the".split(), "the cat the dog the".split()
    )
    assert pairs == [(0, 0), (1, 1), (3, 2), (4, 3), (6, 4)]


def test_each_license_matches_only_its_own_template(spark):
    texts = [
        f"{generate_text(1, 30)}\n{template.text.upper()}\n{generate_text(2, 30)}"
        for template in COMMON_LICENSES
    ]
    actual = [
        [(n.license, n.coverage) for n in doc_notices]
        for doc_notices in notices(spark, texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in COMMON_LICENSES]


def test_matches_edited_notices_but_not_shuffled_truncated_or_unrelated_text(spark):
    # These notices are deliberately corrupted for the test.
    edited = MIT.replace("free of charge,", "").replace("merge", "blend and mix")
    shuffled = " ".join(random.Random(0).sample(MIT.split(), len(MIT.split())))
    negative_texts = [
        shuffled,
        MIT[: len(MIT) // 2],
        "Released under the Frobnitz License",
        "MIT campus",
    ]
    (notice,), *negative_results = notices(spark, [edited, *negative_texts])
    assert (notice.license, notice.n_words, notice.coverage) == (
        "MIT",
        83,
        pytest.approx(83 / 87),
    )
    assert negative_results == [[]] * len(negative_texts)


def test_locates_multiple_notices_in_long_text(spark):
    text = f"İ𝔘 {generate_text(3, 100_000)} {MIT} {MIT} Licensed under CC BY-NC 4.0. All rights reserved"
    (doc_notices,) = notices(spark, [text])
    expected = [
        MIT[:-1],
        MIT[:-1],
        "Licensed under CC BY-NC 4.0",
        "All rights reserved",
    ]
    assert [text[notice.start : notice.end] for notice in doc_notices] == expected


def test_handles_edge_case_rows_ties_and_empty_input(spark):
    rows = [
        (None, None, 1),
        (1, "", 2),
        (2, "use it freely", 3),
        (2, "use it freely", 3),
    ]
    docs_df = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, notices int")
    tied_templates = [
        LicenseTemplate("Z", "Use it freely"),
        LicenseTemplate("A", "Use it freely"),
    ]
    actual = [
        [tuple(n) for n in row.notices]
        for row in scan_licenses(docs_df, tied_templates).collect()
    ]
    assert actual == [[], [], [("Z", 1.0, 3, 0, 13)], [("Z", 1.0, 3, 0, 13)]]
    assert notices(spark, []) == []


def test_job_matches_substring_search(spark, corpus_dir):
    phrases_by_spdx = {
        "MIT": "under the MIT License",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    rows_by_doc_id = {
        row.doc_id: row for row in jobs.license_notices(spark, corpus_dir).collect()
    }
    for doc in read_stored_rows(corpus_dir, "documents"):
        row = rows_by_doc_id[doc["doc_id"]]
        expected = {
            spdx for spdx, phrase in phrases_by_spdx.items() if phrase in doc["text"]
        }
        assert {notice.license for notice in row.notices} == expected
        assert row.license in (expected or {None})
