"""Helpers for starting streaming queries and writing their output to tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeworks.session import configure, is_local, overridden
from gaugeworks.sources import files
from gaugeworks.sources.keyed_table import KeyedTable, open_table

TRIGGER_INTERVAL = "10 seconds"


@dataclass(frozen=True)
class LiveTable:
    """A streaming query paired with a function that reads its current result."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result. Raises if the query failed."""
        self.query.awaitTermination()
        return self.read()


def table_path(folder: str) -> str:
    """Return the path of a job's result table."""
    return f"{folder}/table"


def checkpoint_path(folder: str) -> str:
    """Return a job's checkpoint location."""
    return f"{folder}/checkpoint"


def read_result(spark: SparkSession, folder: str) -> DataFrame:
    """Read any job's current result table from its folder. Safe to call while the job is running."""
    path = table_path(folder) if files.exists(spark, table_path(folder)) else folder
    keyed_table = open_table(configure(spark), path)
    return keyed_table.read() if keyed_table else spark.read.parquet(path)


def start_update_sink(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    checkpoint: str | None = None,
    trigger: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start an update-mode query that passes changed rows to `on_batch` or prints them untruncated."""
    writer = stream.writeStream.outputMode("update")
    if on_batch is None:
        writer = writer.format("console").option("truncate", False)
    else:
        writer = writer.foreachBatch(on_batch)
    return _start_query(stream.sparkSession, writer, checkpoint, trigger)


def append_to_table(
    stream: DataFrame, folder: str, trigger: str | None = TRIGGER_INTERVAL
) -> LiveTable:
    """Append a stream to Parquet. The sink's metadata log gives exactly-once output across restarts."""
    spark = stream.sparkSession
    path = table_path(folder)
    writer = stream.writeStream.format("parquet").option("path", path)
    query = _start_query(spark, writer, checkpoint_path(folder), trigger)
    return LiveTable(query, lambda: spark.read.schema(stream.schema).parquet(path))


def upsert_into_table(
    stream: DataFrame,
    table: KeyedTable,
    folder: str,
    trigger: str | None = TRIGGER_INTERVAL,
) -> LiveTable:
    """Upsert a streaming aggregate by key. Replaying a batch after a crash is idempotent."""
    query = start_update_sink(
        stream,
        lambda batch_df, _: table.upsert(batch_df),
        checkpoint_path(folder),
        trigger,
    )
    return LiveTable(query, table.read)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str | None,
    trigger: str | None,
) -> StreamingQuery:
    # No job waits for the watermark to emit results, so no-data micro-batches produce no output.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # State partitions are never coalesced, and the default of 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if checkpoint is not None:
        writer = writer.option("checkpointLocation", checkpoint)
    trigger_options = (
        {"availableNow": True} if trigger is None else {"processingTime": trigger}
    )
    with overridden(spark, settings):
        return writer.trigger(**trigger_options).start()
