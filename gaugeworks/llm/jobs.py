"""Predefined jobs that run on the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm import (
    hamming_search,
    licenses,
    mixing,
    passages,
    pieces,
    simhash,
    toxicity,
    warc,
)
from gaugeworks.llm.frames import read_table, text_or_empty
from gaugeworks.llm.vocabulary import load_vocabulary
from gaugeworks.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = mixing.cycling_weights(1, 2, 3)
TOXICITY_THRESHOLD = 0.5


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct segmentations per document, with scores and a round-trip decoding check."""
    docs = read_table(spark, data_dir, "documents")
    sampled = pieces.sample_segmentations(docs, load_vocabulary(), n_samples=2)
    exploded = sampled.select(
        "doc_id", F.posexplode_outer("samples").alias("sample", "drawn")
    )
    return exploded.select("doc_id", "sample", "drawn.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing 50-byte substrings seen in earlier documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return passages.remove_repeated_passages(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are linked if their fingerprints differ by at most 4 bits.
    """
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's notices, plus the licence and coverage of the one matching most words."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    word_counts = F.col("notices.n_words")
    best_notice = F.get(
        "notices",
        F.array_position(word_counts, F.array_max(word_counts)).cast("int") - 1,
    )
    return scanned.select(
        "doc_id",
        best_notice["license"].alias("license"),
        best_notice["coverage"].alias("coverage"),
        F.size("notices").alias("n_notices"),
        "notices",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by sign-code Hamming distance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    encoded = embeddings.withColumn(
        "code", hamming_search.sign_code(F.col("embedding"))
    )
    return hamming_search.find_nearest_codes(
        encoded.filter(F.col("vec_id") % 20 == 0), encoded, k=10
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    records = warc.read_records(index, archive_dir)
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document in a corpus-sized mix with source weights cycling 1, 2, 3."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 20% holdout set."""
    model = train_toxicity_model(spark, data_dir)
    return toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a model on the stored documents and labels, excluding the 20% holdout set from both."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_from_labels(
        docs.filter(~_is_held_out()), labels.filter(~_is_held_out())
    )
