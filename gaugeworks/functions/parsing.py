"""Parse strings into numbers and timestamps. Invalid input yields null regardless of ANSI mode."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp format of station readings, e.g. "2025 Dec 31 09:05:00 PM".
TIME_FORMAT = "yyyy MMM dd hh:mm:ss a"

# Spark's cast also accepts Java literals such as "12F", "3d" and "0x1p3"; these letters flag them.
_JAVA_LITERAL_LETTERS = "dDfFxX"
_INFINITY_PATTERN = r"(?i)^\s*[+-]?inf(inity)?\s*$"


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, so parsing and
    then filtering out failures would parse each row several times. Generators are never inlined,
    and predicates on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(expression))


def remove_commas(text: Column) -> Column:
    """Remove all commas from a string."""
    return F.replace(text, F.lit(","), F.lit(""))


def to_number(text: Column, ignore_commas: bool = False) -> Column:
    """Parse a decimal number, NaN or infinity as a double, ignoring surrounding whitespace."""
    numeric_text = remove_commas(text) if ignore_commas else text
    is_java_literal = reduce(
        or_, (text.contains(letter) for letter in _JAVA_LITERAL_LETTERS)
    )
    return F.when(
        ~is_java_literal | numeric_text.rlike(_INFINITY_PATTERN),
        numeric_text.try_cast("double"),
    )


def to_time(text: Column, fmt: str = TIME_FORMAT) -> Column:
    """Parse a valid timestamp that strictly matches `fmt`, ignoring case."""
    timestamp = F.try_to_timestamp(text, F.lit(fmt))
    # Spark's "yyyy" accepts signed years and the year 0, all of which sort before "0001".
    return F.when(text >= "0001", timestamp) if fmt.startswith("yyyy") else timestamp
