"""Missing value imputation.

A fill strategy is fitted on one DataFrame, or constructed directly, and can then be applied to any
DataFrame through :func:`fill_missing` or :func:`replace_sentinel`.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.functions.categories import encode
from tabstack.functions.missing import col_nan_as_null
from tabstack.functions.numeric import uniform_integer
from tabstack.operators.lookup import LookupTable
from tabstack.operators.quantiles import group_medians, median

# Source labels for values that were not missing, and for values that no strategy could fill.
SOURCE_OWN = "own"
SOURCE_NONE = "none"

_REPLACEMENT_COLUMN = "_offer"
_MAX_INT = 2**31 - 1


class FillStrategy(Protocol):
    def offer(self, df: DataFrame, needs_fill: Column, output_column: str) -> DataFrame:
        """Add ``output_column`` with a replacement or null for at least the ``needs_fill`` rows."""


@dataclass(frozen=True)
class ConstantFill:
    """Fills with a constant. ``None``, as fitted on a column with no values, fills nothing."""

    value: float | str | None

    @classmethod
    def median_of(cls, df: DataFrame, column: str) -> "ConstantFill":
        return cls(median(df, column))

    @classmethod
    def mode_of(cls, df: DataFrame, column: str) -> "ConstantFill":
        """Fit on the most frequent value, choosing the smallest in a tie."""
        counts_df = (
            df.where(col_nan_as_null(df, column).isNotNull()).groupBy(column).count()
        )
        mode_row = counts_df.orderBy(F.desc("count"), column).first()
        return cls(mode_row and mode_row[0])

    def offer(self, df: DataFrame, needs_fill: Column, output_column: str) -> DataFrame:
        return df.withColumn(output_column, F.lit(self.value))


@dataclass(frozen=True)
class GroupConstantFill:
    """Fills with a per-group constant, looked up in ``values`` by the ``key`` column."""

    key: str
    values: Mapping

    def offer(self, df: DataFrame, needs_fill: Column, output_column: str) -> DataFrame:
        return df.withColumn(output_column, encode(F.col(self.key), self.values))


@dataclass(frozen=True)
class GroupMedianFill:
    """Fills with the fitted median of each row's group. The medians stay in a distributed table."""

    medians: LookupTable

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, group_keys: Sequence[str], exact: bool = True
    ) -> "GroupMedianFill":
        return cls(
            LookupTable.of_stored(
                group_medians(df, column, group_keys, exact), group_keys
            )
        )

    def offer(self, df: DataFrame, needs_fill: Column, output_column: str) -> DataFrame:
        medians_df = self.medians.table.withColumnRenamed("median", output_column)
        medians = self.medians.part(medians_df, self.medians.keys)
        if medians.can_broadcast:
            return medians.attach(df)
        # Shuffle only the few rows that need a replacement.
        joined_df = medians.attach(df.where(needs_fill))
        return joined_df.unionByName(df.where(~needs_fill), allowMissingColumns=True)


@dataclass(frozen=True)
class RandomFill:
    """Fills with a uniform random integer in ``[low, high)``, deterministic per seed and row key.

    Uses ``fallback`` if the range is empty or undefined.
    """

    key: str
    seed: int
    low: int | None
    high: int | None
    fallback: int | None

    @classmethod
    def fit(cls, df: DataFrame, column: str, key: str, seed: int = 0) -> "RandomFill":
        """Fit a range of one sample standard deviation around the mean, which is the fallback."""
        value = col_nan_as_null(df, column)
        mean, stddev = df.agg(F.avg(value), F.stddev_samp(value)).first()
        if stddev is None:
            return cls(
                key, seed, None, None, None if mean is None else _truncate_to_int(mean)
            )
        return cls(
            key,
            seed,
            _truncate_to_int(mean - stddev),
            _truncate_to_int(mean + stddev),
            _truncate_to_int(mean),
        )

    def offer(self, df: DataFrame, needs_fill: Column, output_column: str) -> DataFrame:
        if self.low is None or self.low >= self.high:
            return df.withColumn(output_column, F.lit(self.fallback))
        key = F.col(self.key)
        return df.withColumn(
            output_column, uniform_integer(key, self.low, self.high, self.seed)
        )


def fill_missing(df: DataFrame, column: str, strategy: FillStrategy) -> DataFrame:
    """Replace the null and NaN values of a column. Those that cannot be filled become null."""
    return fill_with_fallbacks(df, column, {"filled": strategy}, "_source").drop(
        "_source"
    )


def fill_with_fallbacks(
    df: DataFrame,
    column: str,
    strategies: Mapping[str, FillStrategy],
    source_column: str,
) -> DataFrame:
    """Fill each missing value using the first strategy that has a replacement for it.

    Adds ``source_column`` to record each value's origin: 'own', a strategy's name, or 'none'.
    """
    value = F.col(column)
    is_missing = F.col(column).isNull()
    filled_df = df.withColumn(column, col_nan_as_null(df, column))
    filled_df = filled_df.withColumn(
        source_column, F.when(is_missing, SOURCE_NONE).otherwise(SOURCE_OWN)
    )
    for name, strategy in strategies.items():
        should_replace = is_missing & F.col(_REPLACEMENT_COLUMN).isNotNull()
        updates = {
            column: F.coalesce(value, F.col(_REPLACEMENT_COLUMN)),
            source_column: F.when(should_replace, name).otherwise(F.col(source_column)),
        }
        filled_df = (
            strategy.offer(filled_df, is_missing, _REPLACEMENT_COLUMN)
            .withColumns(updates)
            .drop(_REPLACEMENT_COLUMN)
        )
    return filled_df.select(*df.columns, source_column)


def replace_sentinel(
    df: DataFrame, column: str, sentinel: float, strategy: FillStrategy
) -> DataFrame:
    """Replace a sentinel value that means 'unknown', and add a ``was_replaced`` flag.

    The sentinel is kept where the strategy has no replacement. Missing values stay missing.
    """
    is_sentinel = F.col(column).eqNullSafe(sentinel)
    should_replace = is_sentinel & F.col(_REPLACEMENT_COLUMN).isNotNull()
    updates = {
        column: F.when(should_replace, F.col(_REPLACEMENT_COLUMN)).otherwise(
            col_nan_as_null(df, column)
        ),
        "was_replaced": should_replace,
    }
    replacements_df = strategy.offer(df, is_sentinel, _REPLACEMENT_COLUMN)
    return replacements_df.withColumns(updates).select(*df.columns, "was_replaced")


def _truncate_to_int(value: float) -> int:
    """Truncate toward zero, clamping to the range of a 32-bit integer."""
    return math.trunc(max(-_MAX_INT, min(_MAX_INT, value)))
