"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeworks.session import configure, set_defaults
from gaugeworks.sources.tables import table_path

# Text lengths vary by a factor of 1000, so limit Arrow batches by bytes as well as by row count.
TEXT_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1024 * 1024)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read a corpus table from `data_dir`."""
    set_defaults(configure(spark), TEXT_BATCH_CONF)
    return spark.read.parquet(table_path(data_dir, name))


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_columns`, replacing fields with the same name."""
    replaced_names = {name.lower() for name in extra_columns}
    row_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in row_fields), *extra_columns
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all uses in `body`; Spark would re-evaluate it inside lambdas."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as one Arrow table. The caller must bound the group size."""
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def apply_per_cogroup(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each cogroup. Both sides must be bounded in size, and either may be empty."""
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)
