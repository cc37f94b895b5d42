"""Test segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

import os
import struct
from collections import Counter
from math import exp

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from gaugeworks.llm import jobs
from gaugeworks.llm.arrays import lengths_to_offsets
from gaugeworks.llm.lattice import Lattice
from gaugeworks.llm.pieces import decode_pieces, sample_segmentations
from gaugeworks.llm.vocabulary import DEFAULT_MODEL, load_vocabulary
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text

ALPHA = 0.15
TEXT = b" then it"


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def processor():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def distribution(vocabulary):
    """Return the probability of every segmentation of TEXT."""
    piece_ids = {
        vocabulary.surfaces[piece_id]: piece_id
        for piece_id in vocabulary.trie_pieces
        if piece_id >= 0
    }

    def enumerate_segmentations(suffix):
        prefix_lengths = (
            n for n in range(1, len(suffix) + 1) if suffix[:n] in piece_ids
        )
        return (
            [
                (piece_ids[suffix[:n]], *seg)
                for n in prefix_lengths
                for seg in enumerate_segmentations(suffix[n:])
            ]
            if suffix
            else [()]
        )

    weights = {
        seg: exp(ALPHA * vocabulary.log_probs[list(seg)].sum())
        for seg in enumerate_segmentations(TEXT)
    }
    return {seg: weight / sum(weights.values()) for seg, weight in weights.items()}


def draw(vocabulary, n_trials, n_samples):
    data = np.frombuffer(TEXT * n_trials, np.uint8)
    lattice = Lattice(
        data, lengths_to_offsets([len(TEXT)] * n_trials), vocabulary, ALPHA
    )
    return lattice.sample(np.full(n_trials, n_samples), np.arange(n_trials))


def test_returns_all_segmentations_when_sample_size_exceeds_population(
    vocabulary, distribution
):
    for samples in draw(vocabulary, 3, 1000):
        assert len(samples) == len(distribution) > 30
        assert {tuple(s.piece_ids): exp(s.log_prob) for s in samples} == pytest.approx(
            distribution
        )
        assert all(sample.log_inclusion == 0 for sample in samples)


def test_distribution_matches_sampling_without_replacement(vocabulary, distribution):
    n_trials = 12_000
    trials = draw(vocabulary, n_trials, 3)
    probs = np.array(list(distribution.values()))
    pair_probs = np.outer(probs / (1 - probs), probs) * (1 - np.eye(len(probs)))
    pair_weights = pair_probs / (1 - probs[:, None] - probs)
    third_draw_probs = probs * (
        pair_weights.sum() - pair_weights.sum(axis=0) - pair_weights.sum(axis=1)
    )
    for position, expected in enumerate(
        [probs, pair_probs.sum(axis=0), third_draw_probs]
    ):
        observed = Counter(tuple(samples[position].piece_ids) for samples in trials)
        counts = np.array([observed[seg] for seg in distribution])
        chi_square = ((counts - n_trials * expected) ** 2 / (n_trials * expected)).sum()
        assert chi_square < len(probs) + 4 * (2 * len(probs)) ** 0.5

    weighted_lengths = (
        len(s.piece_ids) * exp(s.log_prob - s.log_inclusion)
        for samples in trials
        for s in samples
    )
    mean_length = sum(len(seg) * prob for seg, prob in distribution.items())
    assert sum(weighted_lengths) / n_trials == pytest.approx(mean_length, rel=0.02)


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a SentencePiece unigram model with byte fallback, serialized as protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(token: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, token.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{n:02X}>", 0, byte_type) for n in range(256)),
    ]
    pieces += [
        encode_piece(token, score, normal_type) for token, score in scores.items()
    ]
    model_type_field = b"\x18\x01"
    byte_fallback_field = b"\x98\x02\x01"
    return b"".join(pieces) + encode_field(2, model_type_field + byte_fallback_field)


def test_unigram_segmentations_and_probabilities_match_sentencepiece(tmp_path):
    # The pieces and scores are synthetic. No piece covers the "i" in TEXT, forcing byte fallback.
    tokens = "▁ t h e n ▁t th he en ▁th the hen ▁the ▁then".split()
    path = tmp_path / "unigram.model"
    path.write_bytes(
        make_unigram_model(
            {token: -1.5 - 0.37 * rank for rank, token in enumerate(tokens)}
        )
    )
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(path))
    [samples] = draw(load_vocabulary(str(path)), 1, 1000)
    text = TEXT.decode().lstrip()
    segmentations = tokenizer.nbest_encode_as_ids(text, 512)
    weights = {
        tuple(seg): exp(ALPHA * sum(map(tokenizer.get_score, seg)))
        for seg in segmentations
    }
    expected_probs = {
        seg: weight / sum(weights.values()) for seg, weight in weights.items()
    }
    assert len(samples) == len(segmentations) > 10
    assert {tuple(s.piece_ids): exp(s.log_prob) for s in samples} == pytest.approx(
        expected_probs
    )
    assert max(
        samples, key=lambda s: s.log_prob
    ).piece_ids.tolist() == tokenizer.encode(text)


def test_edge_case_texts_yield_distinct_samples_that_round_trip(
    spark, vocabulary, processor
):
    texts = [
        None,
        "",
        " ",
        "a",
        "  two  spaces \n\tand\0more ",
        "<s> 𝔘 梦 ﬁ",
        "x" * 3000,
    ]
    texts += [generate_text(0, 200_000), "a ▁ mark"]
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    rows = sample_segmentations(docs_df, vocabulary, 3).select(
        "doc_id", F.inline("samples")
    )
    rows = (
        rows.withColumn("decoded", decode_pieces(rows.piece_ids, vocabulary))
        .toArrow()
        .to_pylist()
    )
    distinct_counts = Counter(
        doc_id for doc_id, _ in {(r["doc_id"], tuple(r["piece_ids"])) for r in rows}
    )
    assert [distinct_counts[doc_id] for doc_id in range(len(texts))] == [
        1,
        1,
        2,
        2,
        3,
        2,
        3,
        3,
        3,
    ]
    assert len(rows) == distinct_counts.total()
    for row in rows:
        assert (
            row["decoded"]
            == processor.decode(row["piece_ids"])
            == (texts[row["doc_id"]] or "")
        )
        assert row["restores_text"] and -np.inf < row["log_inclusion"] <= 0


def test_sampling_is_deterministic_per_key_and_seed(spark, vocabulary):
    def collect_samples(rows, **options):
        docs_df = spark.createDataFrame(
            [(*row, 7) for row in rows], f"{DOCUMENT_SCHEMA}, samples int"
        )
        sampled_df = sample_segmentations(docs_df.coalesce(1), vocabulary, **options)
        return [row.samples for row in sampled_df.collect()]

    text = generate_text(1, 200)
    rows = [(0, generate_text(2, 500)), (1, text), (1, text), (2, text), (None, text)]
    _, baseline, same_key_samples, other_key_samples, null_key_samples = (
        collect_samples(rows)
    )
    assert (
        baseline == same_key_samples
        and baseline != other_key_samples != null_key_samples
    )
    assert collect_samples([(None, text), (1, text)]) == [null_key_samples, baseline]
    assert collect_samples([(1, text)], seed=1) != [baseline]
    assert (
        collect_samples([(1, text)], n_samples=F.lit(None)) == [[]]
        and collect_samples([]) == []
    )


def test_decodes_sentencepiece_ids_and_edge_case_ids(spark, vocabulary, processor):
    id_lists = [
        processor.encode(" Hello  wörld\n𝔘", add_bos=True),
        None,
        [],
        [None, -1, 10**6],
        [258],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    texts = [
        row[0] for row in ids_df.select(decode_pieces(ids_df.ids, vocabulary)).collect()
    ]
    assert texts == [" Hello  wörld\n𝔘", None, "", "⁇  ⁇  ⁇ ", "�"]


def test_job_yields_two_distinct_lossless_segmentations_per_document(spark, corpus_dir):
    result_df = jobs.sampled_segmentations(spark, corpus_dir)
    counts_df = result_df.agg(
        F.count_if("restores_text"), F.count_distinct("doc_id", "piece_ids")
    )
    assert tuple(counts_df.first()) == (2000, 2000)
