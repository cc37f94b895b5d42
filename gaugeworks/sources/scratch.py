"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gaugeworks.session import is_local


def _get_scratch_root(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, initializing it if needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="gaugeworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch folder."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint eagerly to truncate lineage. Use for results that several steps read in full."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return checkpoint(rows.observe(observation, *metric_columns)), observation.get


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Write to Parquet and read back. Use for large results that later steps read only in part."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows within a block, keeping lineage. Use in streams, which must leave no files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
