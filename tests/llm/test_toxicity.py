"""Tests for positive-unlabelled learning, evaluated on held-out data. All insults are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeworks.llm import jobs
from gaugeworks.llm.toxicity import (
    fit_from_labels,
    fit_toxicity,
    minimise_risk,
    score_toxicity,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, read_stored_rows


def text(seed, is_toxic):
    rng = random.Random(seed)
    insults = (
        rng.choice(["Grumbl", "snarf"]) + generate_text(rng.random(), 1)
        for _ in range(3)
    )
    return " ".join(
        [generate_text(seed, rng.randint(30, 150)), *(insults if is_toxic else [])]
    )


def make_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def scores(spark, texts, model):
    return np.array(
        [
            row.toxicity
            for row in score_toxicity(make_documents_df(spark, texts), model).collect()
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    toxic_df = make_documents_df(spark, [text(seed, True) for seed in range(80)])
    unlabelled_df = make_documents_df(
        spark, [text(seed, seed % 5 == 0) for seed in range(100, 2100)] + [None, ""]
    )
    return fit_toxicity(toxic_df, unlabelled_df, prior=0.2, max_unlabelled=1000)


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    labels = np.arange(300) % 4 == 0
    unseen_texts = [text(5000 + seed, is_toxic) for seed, is_toxic in enumerate(labels)]
    assert ((scores(spark, unseen_texts, model) >= 0.5) == labels).mean() > 0.98


def test_class_prior_corrects_for_unlabelled_positives():
    is_positive = np.arange(1050) < 50
    rows_with_feature = np.arange(350)
    weights, bias = minimise_risk(
        rows_with_feature, rows_with_feature * 0, np.ones(350), is_positive, 0.3, 1
    )
    assert bias < -2 and bias + weights[0] > 2


def test_negative_class_risk_stays_non_negative():
    is_positive = np.arange(400) < 40
    positive_indices = np.arange(40)
    weights, bias = minimise_risk(
        positive_indices, positive_indices, np.ones(40), is_positive, 0.3, 40
    )
    positive_scores, unlabelled_score = (
        1 / (1 + np.exp(-bias - w)) for w in (weights, 0)
    )
    assert unlabelled_score - 0.3 * positive_scores.mean() > -0.01


def test_scores_untruncated_texts_and_edge_case_rows(spark, model):
    long_text = generate_text(1, 100_000)
    null_score, empty_score, clean_score, toxic_suffix_score = scores(
        spark, [None, "", long_text, long_text + " snarfka" * 4000], model
    )
    assert 0 < null_score == empty_score <= clean_score < 0.5 < toxic_suffix_score
    docs_df = spark.createDataFrame(
        [(None, "snarfka", "old")] * 2, f"{DOCUMENT_SCHEMA}, toxicity string"
    )
    assert [row.toxicity > 0.5 for row in score_toxicity(docs_df, model).collect()] == [
        True,
        True,
    ]
    assert len(scores(spark, [], model)) == 0


@pytest.mark.parametrize("texts", [[], [None, ""], ["some words", "others"]])
def test_predicts_non_toxic_without_usable_training_data(spark, texts):
    label_rows = [
        (0, None),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (None, 1),
        (1 if None in texts else 9, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    assert (
        scores(
            spark,
            ["words"],
            fit_from_labels(make_documents_df(spark, texts), labels_df),
        )
        < 0.5
    ).all()


def test_job_has_high_precision_and_recall_on_held_out_split(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    labels_by_id = {
        label["doc_id"]: label["toxic"]
        for label in read_stored_rows(input_dir, "labels")
    }
    rows = jobs.toxicity_scores(spark, input_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    outcomes = [
        (labels_by_id[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels_by_id
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 9 * outcomes.count(
        (1, 0)
    ) and true_positives > 30 * outcomes.count((0, 1))


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    is_held_out = F.crc32(labels_df.doc_id.cast("string")) % 5 == 0
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - labels_df.toxic).otherwise(labels_df.toxic)
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    original_model, flipped_model = (
        jobs.train_toxicity_model(spark, input_dir)
        for input_dir in (corpus_dir, str(tmp_path))
    )
    assert (
        original_model.bias == flipped_model.bias
        and (original_model.weights == flipped_model.weights).all()
    )
