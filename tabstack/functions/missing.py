"""Normalize missing values to null.

In Spark, NaN equals itself, is greater than every number and propagates through a mean, so it is
converted to null before any aggregation or comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None))


def col_nan_as_null(df: DataFrame, column: str) -> Column:
    """Return the named column with NaN replaced by null. Accepts columns of any type."""
    can_be_nan = isinstance(df.schema[column].dataType, (DoubleType, FloatType))
    return nan_to_null(F.col(column)) if can_be_nan else F.col(column)


def sentinel_to_null(value: Column, sentinel: float | str) -> Column:
    """Replace a sentinel for 'unknown', such as a price of zero, with null."""
    return F.when(value != sentinel, value)
