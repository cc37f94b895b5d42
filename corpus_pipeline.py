"""From raw documents to a tokenised training mix, in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm import jobs, mixing, passages, pieces, simhash, toxicity
from gaugeworks.llm.frames import pack_row, read_table, unpack_row
from gaugeworks.llm.vocabulary import load_vocabulary
from gaugeworks.sources.scratch import materialize_to_parquet

MAX_PASSES = 3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in `sf_dir`.

    Null and empty texts show no evidence of toxicity and are kept. Duplicate rows are either all
    kept or all dropped.
    """
    model = jobs.train_toxicity_model(spark, sf_dir)
    scored_df = toxicity.score_toxicity(docs.select(pack_row(docs), "text"), model)
    return unpack_row(scored_df.filter(F.col("toxicity") < jobs.TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the smallest id in each cluster.

    Clusters are connected components of SimHashes within a Hamming distance of 4. Null and blank
    texts form one cluster, and duplicate rows are collapsed to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a smaller id.

    Multi-byte characters are never split. Modified documents have `n_chars` recomputed and are
    dropped if they become blank. All others, including null and empty ones, pass through unchanged.
    """
    metadata = pack_row(docs).withField("text", F.lit("")).alias("row")
    deduped_df = passages.remove_repeated_passages(
        docs.select("doc_id", "text", metadata), min_length=50, whole_characters=True
    )
    is_modified = F.size("removed_spans") > 0
    deduped_text = deduped_df.kept_bytes.cast("string")
    row = deduped_df.row.withField(
        "text", F.when(is_modified, deduped_text).otherwise(deduped_df.text)
    )
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_modified, F.length(deduped_text)).otherwise(
                deduped_df.row.n_chars
            ),
        )
    return unpack_row(
        deduped_df.filter(~is_modified | deduped_text.rlike(r"\S")).select(
            row.alias("row")
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to split the total word count across sources by weight (cycling 1, 2, 3).

    Upsampled documents yield one row per copy. A null source is treated as its own source.
    """
    packed_df = docs.select(pack_row(docs), "doc_id", "text", "source")
    mixed_df = mixing.mix_sources(packed_df, jobs.SOURCE_WEIGHTS, max_passes=MAX_PASSES)
    return unpack_row(mixing.explode_copies(mixed_df))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as piece ids, with a different segmentation for each `copy` of a document.

    Segmentations are reused cyclically only if the text has too few, or if there are more than
    `MAX_PASSES` copies. Null and empty texts produce no pieces.
    """
    counts_df = docs.groupBy("doc_id", "source", "text").agg(
        F.count("*").alias("copies")
    )
    num_samples = F.least("copies", F.lit(MAX_PASSES))
    copies_df = mixing.explode_copies(
        pieces.sample_segmentations(counts_df, load_vocabulary(), num_samples)
    )
    segmentation = F.get("samples", (F.col("copy") % F.size("samples")).cast("int"))
    return copies_df.withColumn("drawn", segmentation).select(
        "doc_id",
        "source",
        "copy",
        F.size("drawn.piece_ids").alias("n_pieces"),
        "drawn.*",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenised mix")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
