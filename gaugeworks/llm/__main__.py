"""Command-line interface for the corpus jobs: `python -m gaugeworks.llm JOB DATA_DIR OUTPUT`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gaugeworks.llm import jobs

JOBS = {
    "segment": jobs.sampled_segmentations,
    "passages": jobs.repeated_passages,
    "near-duplicates": jobs.simhash_groups,
    "licenses": jobs.license_notices,
    "neighbours": jobs.nearest_embeddings,
    "archive": jobs.archived_pages,
    "mix": jobs.source_mix,
    "toxicity": jobs.toxicity_scores,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in a SparkSession configured by `spark-submit` or Spark's defaults."""
    summaries = (f"  {name}: {job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        prog="gaugeworks.llm",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("gaugeworks-corpus").getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
