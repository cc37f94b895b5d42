"""The producer: publish a CSV export, or repaired dead letters, to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.parsing import TIME_FORMAT
from gaugeworks.operators.messages import to_messages
from gaugeworks.operators.repair import repair_dead_letters
from gaugeworks.sources.csv_export import scan_csv
from gaugeworks.sources.topic import publish_to_topic


def publish_export(spark: SparkSession, path: str, topic: str) -> None:
    """Publish one JSON message per data line of the export at `path`.

    Raises before sending anything if the export is missing. Blocks until every message is
    written.
    """
    publish_to_topic(to_messages(scan_csv(spark, path)), topic)


def resend_repaired(dead_letters: DataFrame, topic: str) -> None:
    """Publish a valid message for each dead letter that can be repaired.

    Not idempotent: sent messages are not tracked, so pass each dead letter only once.
    """
    string_columns = {
        "observed_at": F.date_format("observed_at", TIME_FORMAT),
        "value": F.col("value").cast("string"),
    }
    repaired = repair_dead_letters(dead_letters).withColumns(string_columns)
    publish_to_topic(
        to_messages(repaired.withColumnRenamed("value", "observed_value")), topic
    )
