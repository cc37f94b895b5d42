"""Toxicity scoring with a positive-unlabelled (PU) classifier.

Training needs no negative labels. The negative-class risk is estimated as the risk on unlabelled
text minus the contribution of its toxic fraction, and is constrained to be non-negative to prevent
overfitting (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

Features are hashed words plus their prefixes and suffixes, which generalise to inflected forms.
The model is linear in the features that are most over-represented in the toxic examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm import arrays
from gaugeworks.llm.frames import text_or_empty
from gaugeworks.operators.joins import join_lookup
from gaugeworks.sources.scratch import materialize_to_parquet

_FEATURE_BITS = 24
_AFFIX_BYTES = range(3, 9)
_SLICE_BYTES = 256 * 1024
_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2
# L1 penalty per unit of weight, measured in false negatives.
_REGULARIZATION_STRENGTH = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier with feature hashes in ascending order, their weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score in [0, 1] for each text, where 0.5 or higher means likely toxic."""
        row_idx, col_idx, values = _build_feature_matrix(texts, self.features)
        return _sigmoid(
            np.bincount(row_idx, self.weights[col_idx] * values, len(texts)) + self.bias
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `toxicity` score in [0, 1], computed independently from each row's full text.

    Null or empty text gets the same score as text with no matching features. No shuffle is needed.
    """
    score_udf = F.arrow_udf(lambda texts: pa.array(model.scores(texts)), "double")
    return docs.withColumn(
        "toxicity", score_udf(F.make_valid_utf8(text_or_empty(text_col)))
    )


def fit_toxicity(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_toxic: int = 5_000,
    max_unlabelled: int = 20_000,
    max_features: int = 1024,
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on toxic and unlabelled texts, where `prior` is the toxic fraction of the latter.

    Training uses hash-based samples of about `max_toxic` and `max_unlabelled` distinct, untruncated
    texts. Only the values of the top `max_features` features are collected to the driver. Null text
    is treated as empty. If either sample is empty, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1.")
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    toxic_sample_df = _sample_texts(toxic_df, text_col, max_toxic).withColumn(
        "is_toxic", F.lit(True)
    )
    unlabelled_sample_df = _sample_texts(
        unlabelled_df, text_col, max_unlabelled
    ).withColumn("is_toxic", F.lit(False))
    train_df = materialize_to_parquet(
        toxic_sample_df.unionByName(unlabelled_sample_df).distinct(), "toxicity-sample"
    )
    n_toxic, n_unlabelled = train_df.agg(
        F.count_if("is_toxic"), F.count_if(~train_df.is_toxic)
    ).first()
    if min(n_toxic, n_unlabelled) == 0:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), _logit(prior))

    features = _select_features(train_df, n_toxic, n_unlabelled, max_features)

    def vectorise_batch(texts: pa.Array) -> pa.Array:
        row_idx, col_idx, values = _build_feature_matrix(texts, features)
        fields = [col_idx.astype(np.int32), values.astype(np.float32)]
        entries = pa.StructArray.from_arrays(fields, ["column", "value"])
        return pa.ListArray.from_arrays(
            np.searchsorted(row_idx, np.arange(len(texts) + 1)), entries
        )

    vectors = F.arrow_udf(vectorise_batch, "array<struct<column: int, value: float>>")(
        "text"
    )
    examples = train_df.select(
        "is_toxic", F.xxhash64("text").alias("key"), vectors.alias("cells")
    )
    examples = examples.toArrow().sort_by(
        [("is_toxic", "ascending"), ("key", "ascending")]
    )
    row_idx = pc.list_parent_indices(examples["cells"]).to_numpy()
    col_idx, values = (
        field.to_numpy() for field in pc.list_flatten(examples["cells"]).flatten()
    )
    is_toxic = examples["is_toxic"].to_numpy()
    weights, bias = minimise_risk(
        row_idx, col_idx, values, is_toxic, prior, len(features)
    )
    return ToxicityModel(features, weights, bias)


def fit_from_labels(
    docs: DataFrame, labels_df: DataFrame, **fit_kwargs: int
) -> ToxicityModel:
    """Fit a model with documents labelled `toxic` as positives and all documents as unlabelled.

    Labels of 0 are only used to estimate the prior. Null labels are ignored, and a document with
    multiple labels is toxic if any of them is positive. `fit_kwargs` are passed to `fit_toxicity`.
    """
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    toxic_ids_df = doc_labels_df.filter(F.col("toxic") == 1).select("doc_id")
    toxic_df = join_lookup(
        docs.select("doc_id", "text"), toxic_ids_df, ["doc_id"], "left_semi"
    )
    return fit_toxicity(
        toxic_df,
        docs,
        doc_labels_df.agg(F.avg("toxic")).first()[0] or 0.0,
        **fit_kwargs,
    )


def minimise_risk(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray,
    is_positive: np.ndarray,
    prior: float,
    n_features: int,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias on a sparse COO matrix by minimising non-negative sigmoid PU risk.

    Adam descends on the total risk while the estimated negative-class risk is at least zero, and
    otherwise ascends on that estimate alone. Weights are clipped at zero so that benign words
    cannot offset toxic ones.
    """
    pos_weights = is_positive * prior / is_positive.sum()
    neg_weights = ~is_positive / (~is_positive).sum() - pos_weights
    l1_penalty = _REGULARIZATION_STRENGTH * pos_weights.max()
    params = np.append(np.zeros(n_features), _logit(prior))
    first_moment, second_moment = np.zeros((2, n_features + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        logits = (
            np.bincount(row_idx, params[col_idx] * values, len(is_positive))
            + params[-1]
        )
        scores = _sigmoid(logits)
        score_grad = (
            neg_weights - pos_weights
            if (neg_weights * scores).sum() >= 0
            else -neg_weights
        )
        logit_grad = score_grad * scores * (1 - scores)
        weight_grad = (
            np.bincount(col_idx, logit_grad[row_idx] * values, n_features) + l1_penalty
        )
        gradient = np.append(weight_grad, logit_grad.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * update
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _sample_texts(docs: DataFrame, text_col: str, sample_size: int) -> DataFrame:
    texts_df = docs.select(F.make_valid_utf8(text_or_empty(text_col)).alias("text"))
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
    return texts_df.filter(hash_fraction * docs.count() < sample_size)


def _select_features(
    train_df: DataFrame, n_toxic: int, n_unlabelled: int, limit: int
) -> np.ndarray:
    """Select the features most over-represented in toxic texts, by log-likelihood ratio."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [
                _count_distinct_pairs(rows, hashes)[:2]
                for rows, hashes, _ in _extract_features(batch["text"])
            ]
            row_idx, features = (np.concatenate(part) for part in zip(*pairs))
            is_toxic = batch["is_toxic"].cast(pa.int64()).to_numpy()[row_idx]
            yield pa.record_batch(
                list(_count_distinct_pairs(is_toxic, features)),
                ["is_toxic", "feature", "n"],
            )

    counts_df = train_df.mapInArrow(
        count_doc_frequencies, "is_toxic long, feature long, n long"
    )
    counts_df = counts_df.groupBy("feature").agg(
        F.sum(F.col("is_toxic") * F.col("n")).alias("in_toxic"), F.sum("n").alias("n")
    )
    toxic_rate = F.col("in_toxic") / F.col("n")
    base_rate = n_toxic / (n_toxic + n_unlabelled)
    unlabelled_term = F.zeroifnull(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    llr = F.col("n") * (toxic_rate * F.log(toxic_rate / base_rate) + unlabelled_term)
    top_df = (
        counts_df.filter(toxic_rate > base_rate)
        .orderBy(llr.desc(), "feature")
        .limit(limit)
    )
    return np.sort(top_df.select("feature").toArrow()["feature"].to_numpy())


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (feature row indices, feature hashes, word row indices) for each slice of `texts`."""
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    for rows in arrays.bounded_slices(np.diff(offsets), _SLICE_BYTES):
        text = data[offsets[rows.start] : offsets[rows.stop]]
        word_bounds = np.flatnonzero(np.diff(_IS_WORD_BYTE.take(text), prepend=False))
        starts, ends = word_bounds[::2], word_bounds[1::2]
        row_idx = np.searchsorted(offsets, starts + offsets[rows.start], "right") - 1
        lengths = (ends - starts).view(np.uint64)
        windows = arrays.sliding_uint64(text)
        unused_bits = 64 - 8 * np.minimum(lengths, 8)
        prefixes = windows[starts]
        suffixes = windows[np.maximum(ends - 8, starts)] << unused_bits
        pairs = [
            (
                row_idx,
                arrays.hash_integers(prefixes << unused_bits) + suffixes + lengths,
            )
        ]
        for size in _AFFIX_BYTES:
            long_word_idx = np.flatnonzero(lengths > size)
            pairs.append(
                (row_idx[long_word_idx], prefixes[long_word_idx] << 64 - 8 * size)
            )
            pairs.append(
                (row_idx[long_word_idx], ~(suffixes[long_word_idx] >> 64 - 8 * size))
            )
        feature_rows, keys = (np.concatenate(part) for part in zip(*pairs))
        yield feature_rows, (arrays.hash_integers(keys) >> 64 - _FEATURE_BITS).view(
            np.int64
        ), row_idx


def _count_distinct_pairs(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, feature) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(rows << _FEATURE_BITS | features, return_counts=True)
    return pairs >> _FEATURE_BITS, pairs & (1 << _FEATURE_BITS) - 1, counts


def _build_feature_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a sparse COO matrix holding the square root of each feature's count per 100 words."""
    entries = [np.empty((3, 0), np.int64)]
    n_words = np.zeros(len(texts))
    is_selected = np.zeros(1 << _FEATURE_BITS, bool)
    is_selected[features] = True
    for rows, hashes, word_rows in _extract_features(texts):
        selected_idx = np.flatnonzero(is_selected[hashes])
        entries.append(
            np.array(_count_distinct_pairs(rows[selected_idx], hashes[selected_idx]))
        )
        n_words += np.bincount(word_rows, minlength=len(texts))
    row_idx, feature_hashes, counts = np.hstack(entries)
    return (
        row_idx,
        np.searchsorted(features, feature_hashes),
        np.sqrt(100 * counts / n_words[row_idx]),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
