"""Path and file utilities for any Hadoop-compatible file system."""

import re
import secrets
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from gaugeworks.session import overridden


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in ascending order."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and folders that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not finish writing {path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_partitioned(df: DataFrame, partition_column: str, path: str) -> None:
    """Write a DataFrame to a new Parquet folder, partitioned by a low-cardinality column.

    Each task keeps one writer open per partition value. By default it would first sort all its
    rows, which spill at several times their Parquet size.
    """
    with overridden(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "16"}
    ):
        df.write.partitionBy(partition_column).parquet(path)


def make_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer with an isolated staging directory.

    By default all jobs stage their files in `_temporary/0`, so a job also commits any files left
    there by a killed job. A random attempt ID gives each job its own staging directory.
    """
    attempt_id = 1 + secrets.randbits(30)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
