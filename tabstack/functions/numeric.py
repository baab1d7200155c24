"""Numeric column expressions shared by the feature engineering steps."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate(value: Column) -> Column:
    """Truncate a number toward zero and return a bigint. Out-of-range values saturate."""
    return F.when(value < 0, F.ceil(value)).when(~F.isnan(value), F.floor(value))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def bin_index(value: Column, inner_edges: Sequence[float]) -> Column:
    """Return the number of ascending edges strictly below the value, or null if it is missing.

    The bins are right-closed, so a value on an edge falls in the lower bin. Spark's ``Bucketizer``
    and ``width_bucket`` put it in the upper bin.
    """
    if list(inner_edges) != sorted(inner_edges):
        raise ValueError(f"bin edges must ascend: {list(inner_edges)}")
    index = F.when(F.isnan(value), F.lit(None).cast("int"))
    for position, edge in enumerate(inner_edges):
        index = index.when(value <= edge, position)
    return index.when(value.isNotNull(), len(inner_edges))


def uniform_integer(key: Column, low: int, high: int, seed: int) -> Column:
    """Return a pseudorandom integer in ``[low, high)`` by hashing the seed and the key.

    Unlike ``rand``, this is deterministic across task retries, repartitioning and reruns.
    """
    return F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), key), F.lit(high - low)) + low
