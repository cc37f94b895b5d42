"""Keep task sizes bounded as a table of readings grows.

Spark sizes tasks by compressed bytes. A reading takes about 12 bytes in Parquet or a narrow
shuffle, but hundreds in each hash table or sort, so a default-sized task would need gigabytes.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.sources import files

# Session config key for the target shuffle bytes per task.
TASK_BYTES_KEY = "spark.gaugeworks.taskBytes"
_DEFAULT_TASK_BYTES = "4m"

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Assumed bytes per row, used to convert the task size to a target row count.
_ROW_BYTES = 8
# Repartitioning costs a shuffle, so allow scan tasks up to this multiple of the target row count.
_MAX_SHARES = 4
_BLOCKS_PER_SHARE = 128


def tune_task_size(spark: SparkSession, path: str) -> None:
    """Tune the session so task count, not task size, grows with the Parquet table at `path`.

    Settings are only ever adjusted towards smaller tasks. Adaptive query execution coalesces the
    partitions of shuffles that turn out to be small.
    """
    task_bytes = _get_task_bytes(spark)
    _cap_size_setting(spark, "spark.sql.files.maxPartitionBytes", 2 * task_bytes)
    _cap_size_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", task_bytes
    )
    _ensure_min_partitions(
        spark, math.ceil(files.get_total_bytes(spark, path) / task_bytes)
    )


def repartition_if_oversized(scan_df: DataFrame, path: str) -> DataFrame:
    """Repartition a scan of the Parquet table at `path` if any partition has too many rows.

    Row groups cannot be split, and a typical 128 MB one holds ten million readings. Counting rows
    reads no columns. Partitioning by file path and row index needs no sort, is deterministic
    across task retries, and avoids skew from heavily duplicated rows.

    The row count also sizes the session's later shuffles: a sorted or mostly zero-rainfall archive
    compresses so well that sizing by bytes alone would give too few partitions.
    """
    spark = scan_df.sparkSession
    task_bytes = _get_task_bytes(spark)
    if files.get_total_bytes(spark, path) <= 2 * task_bytes:
        return scan_df
    rows_per_task = math.ceil(task_bytes / _ROW_BYTES)
    partition_counts = scan_df.groupBy(F.spark_partition_id()).count()
    max_rows, total_rows = partition_counts.agg(F.max("count"), F.sum("count")).first()
    num_partitions = math.ceil((total_rows or 0) / rows_per_task)
    _ensure_min_partitions(spark, num_partitions)
    if (max_rows or 0) <= _MAX_SHARES * rows_per_task:
        return scan_df
    block_index = F.floor(
        F.col("_metadata.row_index") * _BLOCKS_PER_SHARE / rows_per_task
    )
    blocks = scan_df.withColumn("block", F.xxhash64("_metadata.file_path", block_index))
    return blocks.repartition(num_partitions, "block").drop("block")


def _get_task_bytes(spark: SparkSession) -> int:
    return _parse_bytes(spark, spark.conf.get(TASK_BYTES_KEY, _DEFAULT_TASK_BYTES))


def _ensure_min_partitions(spark: SparkSession, min_partitions: int) -> None:
    partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if min_partitions > int(partitions):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, str(min_partitions))


def _cap_size_setting(spark: SparkSession, key: str, limit_bytes: int) -> None:
    size = spark.conf.get(key, None)
    if size is None or _parse_bytes(spark, size) > limit_bytes:
        spark.conf.set(key, str(limit_bytes))


def _parse_bytes(spark: SparkSession, size: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
