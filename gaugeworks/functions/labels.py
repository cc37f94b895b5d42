"""Expressions for normalizing station codes and free-text labels."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sensor description substring that identifies a rain gauge, in accented or unaccented spelling.
PRECIPITATION = "PRECIPITACI"


def strip_leading_zeros(code: Column) -> Column:
    """Strip leading zeros from a code, as a numeric cast would. An all-zero code becomes "0"."""
    return F.regexp_replace(code, r"(?s)^0+(?=.)", "")


def _strip_accents_and_uppercase(labels: pd.Series) -> pd.Series:
    def normalize(label: str) -> str:
        return "".join(
            char for char in label if unicodedata.category(char)[0] != "M"
        ).upper()

    return labels.str.normalize("NFD").map(normalize, na_action="ignore")


def normalize_label(label: Column) -> Column:
    """Strip accents, convert to upper case, and collapse and trim whitespace.

    Spark has no Unicode decomposition, so this uses a pandas UDF. Apply it to distinct labels only.
    """
    return F.trim(
        F.regexp_replace(
            F.pandas_udf(_strip_accents_and_uppercase, "string")(label), r"\s+", " "
        )
    )
