"""Encode texts as sampled SentencePiece segmentations, and decode piece ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm import arrays
from gaugeworks.llm.frames import TEXT_BATCH_CONF, text_or_empty
from gaugeworks.llm.lattice import Lattice, Sample
from gaugeworks.llm.vocabulary import Vocabulary
from gaugeworks.session import set_defaults

_LATTICE_BYTES = 2 * 1024 * 1024
_SAMPLES_SCHEMA = (
    "array<struct<piece_ids: array<int>, log_prob: double, log_inclusion: double, "
    "restores_text: boolean>>"
)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_samples: int | Column = 2,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `samples`: distinct segmentations of each full text, sampled without replacement.

    A segmentation's probability is proportional to the product of its piece probabilities, raised
    to the power `alpha`; 0 samples uniformly. Each sample has `piece_ids`, `log_prob` and
    `log_inclusion`, its log inclusion probability conditional on the highest unsampled score.
    Weighting samples by `exp(log_prob - log_inclusion)` gives unbiased estimates of expectations.
    Each sample is also decoded in the same task, and `restores_text` is true if it round-trips.

    Sampling is deterministic given the seed, row key and text, so duplicate rows and task retries
    produce the same output; null is a valid key. A text with fewer than `n_samples` segmentations
    returns all of them, null or empty text returns one empty sample, and a null count returns no
    samples. Text is not normalised and out-of-vocabulary input uses byte fallback, so decoding is
    lossless.
    """

    def sample_batch(texts: pa.Array, counts: pa.Array, seeds: pa.Array) -> pa.Array:
        prefix = b" " if vocabulary.opens_with_space else b""
        prefixed = pc.binary_replace_slice(texts, 0, 0, prefix)
        data, offsets = arrays.flatten_bytes(
            pc.if_else(pc.equal(texts, b""), texts, prefixed)
        )
        samples_by_text = []
        for rows in arrays.bounded_slices(np.diff(offsets), _LATTICE_BYTES):
            bounds = offsets[rows.start : rows.stop + 1]
            lattice = Lattice(
                data[bounds[0] : bounds[-1]], bounds - bounds[0], vocabulary, alpha
            )
            samples_by_text += lattice.sample(
                counts.to_numpy()[rows], seeds.to_numpy()[rows]
            )
        return _samples_to_arrow(samples_by_text, texts, vocabulary)

    set_defaults(docs.sparkSession, TEXT_BATCH_CONF)
    text = text_or_empty(text_col).cast("binary")
    row_seed = F.xxhash64(F.lit(seed), key_col)
    count = F.zeroifnull(F.lit(n_samples).cast("long"))
    return docs.withColumn(
        "samples", F.arrow_udf(sample_batch, _SAMPLES_SCHEMA)(text, count, row_seed)
    )


def _samples_to_arrow(
    samples_by_text: list[list[Sample]], texts: pa.Array, vocabulary: Vocabulary
) -> pa.Array:
    samples = [sample for group in samples_by_text for sample in group]
    counts = list(map(len, samples_by_text))
    piece_ids = pa.array([sample.piece_ids for sample in samples], pa.list_(pa.int32()))
    source_texts = texts.take(np.repeat(np.arange(len(samples_by_text)), counts))
    fields = {
        "piece_ids": piece_ids,
        "log_prob": pa.array([sample.log_prob for sample in samples], pa.float64()),
        "log_inclusion": pa.array(
            [sample.log_inclusion for sample in samples], pa.float64()
        ),
        "restores_text": pc.equal(_decode_batch(piece_ids, vocabulary), source_texts),
    }
    sample_structs = pa.StructArray.from_arrays(fields.values(), list(fields))
    return pa.ListArray.from_arrays(arrays.lengths_to_offsets(counts), sample_structs)


def decode_pieces(piece_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces decode to an empty string, null or out-of-range ids map to the unknown piece,
    and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    decode_udf = F.arrow_udf(
        lambda id_lists: _decode_batch(id_lists, vocabulary), "binary"
    )
    return F.make_valid_utf8(decode_udf(piece_ids).cast("string"))


def _decode_batch(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = np.where(
        (ids >= 0) & (ids < len(surfaces)), ids, vocabulary.unknown_piece
    )
    data, offsets = arrays.flatten_bytes(surfaces.take(valid_ids))
    bounds = offsets[
        arrays.lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    texts = arrays.to_binary_array(data, bounds)
    if vocabulary.opens_with_space:
        stripped = pc.binary_replace_slice(texts, 0, 1, b"")
        texts = pc.if_else(pc.starts_with(texts, " "), stripped, texts)
    return pc.if_else(id_lists.is_valid(), texts, None)
