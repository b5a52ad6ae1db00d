"""Numeric expressions that tolerate dirty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept Java literals such as "1.5f" or "0x1p3".
DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
RANGE_EPSILON = 1e-12


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark orders above infinity). Returns null for null."""
    return (value > float("-inf")) & (value < float("inf"))


def parse_number(text: Column) -> Column:
    """Parse text as a double, returning null unless it is a finite decimal number."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Scale a value to the range [0, 1]. A constant series scales to 0."""
    return (value - min_value) / (max_value - min_value + RANGE_EPSILON)


def fraction_of_rows(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of all rows where the condition is true."""
    return F.try_divide(F.count_if(condition), F.count("*"))
