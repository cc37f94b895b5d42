"""Type inference for text columns, and detection of codes that would lose their leading zeros."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Types that a CSV column can be read as, from the narrowest to the widest.
COLUMN_TYPES = ["int", "bigint", "double", "string"]
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = (
    r"(?i)^ *[+-]?(([0-9]++\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity) *\z"
)
_LEADING_ZERO_PATTERN = r"^0[0-9]+\z"


def narrowest_type(text: Column) -> Column:
    """Aggregate to the first of `COLUMN_TYPES` that fits every non-null value; string if none."""
    is_integer = text.rlike(_INTEGER_PATTERN)
    type_index = (
        F.when(is_integer & text.try_cast("int").isNotNull(), COLUMN_TYPES.index("int"))
        .when(
            is_integer & text.try_cast("bigint").isNotNull(),
            COLUMN_TYPES.index("bigint"),
        )
        .when(text.rlike(_DECIMAL_PATTERN), COLUMN_TYPES.index("double"))
        .when(text.isNotNull(), COLUMN_TYPES.index("string"))
    )
    return F.coalesce(F.get(F.lit(COLUMN_TYPES), F.max(type_index)), F.lit("string"))


def cast_to_inferred_types(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast text columns to their narrowest types, which takes one more pass over the rows.

    A column of digits becomes numeric, so the codes "0007" and "7" become indistinguishable.
    """
    types = rows.agg(
        *(narrowest_type(F.col(name)).alias(name) for name in columns)
    ).first()
    return rows.withColumns(
        {name: F.col(name).try_cast(types[name]) for name in columns}
    )


def infer_column_types(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-null fields, per export file and header column.

    `n_leading_zero` counts the codes that would lose leading zeros if read as numbers.
    """
    text = F.col("text")
    counts = {
        "n_filled": F.count(text),
        "n_missing": F.count_if(text.isNull()),
        "n_leading_zero": F.count_if(
            text.startswith("0") & text.rlike(_LEADING_ZERO_PATTERN)
        ),
    }
    profiles = (
        records.select("file_id", F.posexplode("fields").alias("index", "text"))
        .groupBy("file_id", "index")
        .agg(
            narrowest_type(text).alias("inferred_type"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    columns = headers.select(
        "file_id", F.posexplode("names").alias("index", "column_name")
    )
    position = (F.col("index") + 1).alias("position")
    return (
        columns.join(profiles, ["file_id", "index"], "left")
        .fillna({"inferred_type": "string"} | dict.fromkeys(counts, 0))
        .select("file_id", position, "column_name", "inferred_type", *counts)
    )
