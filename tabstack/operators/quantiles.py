"""Exact order statistics, quantiles and group medians, without sorting or collecting the values.

Spark's ``percentile`` and ``median`` hold every distinct value of a group in one task. This module
uses iterative histogram refinement instead. The first scan counts values in buckets about 1% wide
to locate the target rank. Each later scan splits only that bucket into thousands of sub-buckets,
until the value is resolved. This typically takes two or three scans, at most six for 64-bit values.

Every scan is a count with a map-side combine, and a group never produces more rows than there are
buckets, regardless of its size or skew. Missing values are ignored throughout.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F

from tabstack.functions.missing import col_nan_as_null
from tabstack.limits import BUCKETS_PER_SCAN
from tabstack.operators.lookup import LookupTable
from tabstack.workspace import stage_to_parquet

# The rank error of approximate quantiles is at most the row count divided by this value.
APPROXIMATE_ACCURACY = 10_000

_BUCKETS_PER_DOUBLING = 64
_SMALLEST_EXPONENT = -1075


class Bucket(NamedTuple):
    """A histogram bucket: its minimum, maximum, value count and the number of values below it."""

    least: float
    greatest: float
    n_inside: int
    n_below: int


def values_at_ranks(
    df: DataFrame, column: str, get_ranks: Callable[[int], Iterable[int]]
) -> tuple[int, dict[int, Bucket]]:
    """Select values from a numeric column by rank, preserving type so 64-bit IDs stay exact.

    ``get_ranks(n)`` gives the 0-based target ranks among n values. Returns n and a mapping from
    each in-range rank to the bucket of values equal to the value at that rank.
    """
    values_df = df.select(
        F.lit(0).alias("column"), col_nan_as_null(df, column).alias("value")
    )
    return _select_by_rank(values_df, 1, get_ranks)[0]


def quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], exact: bool = True
) -> list[float] | None:
    """Return the quantiles of a column, or ``None`` if it has no non-missing values.

    An exact quantile q is interpolated at position (n - 1) * q of the n sorted values. Approximate
    quantiles take a single scan and are always observed values; the min and max are still exact.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(
            f"probabilities must lie between 0 and 1: {list(probabilities)}"
        )
    if not exact:
        value = col_nan_as_null(df, column).cast("double")
        sketch = F.percentile_approx(
            value, list(map(float, probabilities)), APPROXIMATE_ACCURACY
        )
        return df.agg(sketch).first()[0]
    return _exact_quantiles(df, [column], probabilities)[0]


def median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of a column, averaging the two middle values for an even count."""
    return medians(df, [column])[column]


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, sharing scans across columns."""
    results = _exact_quantiles(df, columns, [0.5])
    return {column: result and result[0] for column, result in zip(columns, results)}


def group_medians(
    df: DataFrame, column: str, keys: Sequence[str], exact: bool = True
) -> DataFrame:
    """Return a materialized table of ``*keys`` and ``median`` for each group that has values.

    Supports any number and size of groups; null keys are excluded. Each scan after the first
    aggregates only the unresolved groups. An approximate median is always an observed value.
    """
    n_buckets = BUCKETS_PER_SCAN.of(df.sparkSession)
    value = F.col("value")
    values_df = df.select(
        *keys, col_nan_as_null(df, column).cast("double").alias("value")
    ).dropna()
    if not exact:
        sketch = F.percentile_approx(value, 0.5, APPROXIMATE_ACCURACY)
        return stage_to_parquet(values_df.groupBy(*keys).agg(sketch.alias("median")))

    initial_counts = {
        "n": _cumulative_count(Window.unboundedFollowing, keys),
        "n_below": F.lit(0),
    }
    histogram_df = _tally(
        values_df.groupBy(*keys, _log_bucket_index(value))
    ).withColumns(initial_counts)
    bucket_min = F.col("least")
    bucket_max = F.col("greatest")
    sub_bucket = _sub_bucket_index(
        value, bucket_min, bucket_max, F.col("n_inside"), n_buckets
    )
    resolved_dfs = []
    while True:
        medians_df = stage_to_parquet(_find_median_buckets(histogram_df, keys))
        resolved_dfs.append(
            medians_df.where(F.isnotnull("median")).select(*keys, "median")
        )
        unresolved = LookupTable.of_stored(
            medians_df.where(F.isnull("median")).drop("median"), keys
        )
        if not unresolved.n_rows:
            return reduce(DataFrame.unionByName, resolved_dfs)
        candidates_df = unresolved.attach(values_df, "inner").where(
            value.between(bucket_min, bucket_max)
        )
        histogram_df = _tally(candidates_df.groupBy(*keys, "n", "n_below", sub_bucket))


def _exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> list[list[float] | None]:
    def get_bounding_ranks(n: int) -> list[int]:
        return [
            round_fn((n - 1) * q)
            for q in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(rank_buckets: dict[int, Bucket], position: float) -> float:
        low = rank_buckets[math.floor(position)].least
        high = rank_buckets[math.ceil(position)].least
        fraction = position % 1
        return float(low if low == high else low * (1 - fraction) + high * fraction)

    value_array = F.array(
        *[col_nan_as_null(df, column).cast("double") for column in columns]
    )
    values_df = df.select(F.posexplode(value_array).alias("column", "value"))
    return [
        [interpolate(rank_buckets, (n - 1) * q) for q in probabilities] if n else None
        for n, rank_buckets in _select_by_rank(
            values_df, len(columns), get_bounding_ranks
        )
    ]


def _select_by_rank(
    values_df: DataFrame, n_columns: int, get_ranks: Callable[[int], Iterable[int]]
) -> list[tuple[int, dict[int, Bucket]]]:
    """Compute the :func:`values_at_ranks` result for each ``column`` index in long-format data."""
    values_df, counts, rank_buckets = values_df.dropna(), [], {}
    histogram = _tally(
        values_df.groupBy("column", _log_bucket_index(F.col("value")))
    ).collect()
    for column in range(n_columns):
        buckets = _build_sorted_buckets(
            [row for row in histogram if row.column == column], n_below=0
        )
        counts.append(n := sum(bucket.n_inside for bucket in buckets))
        rank_buckets |= {
            (column, rank): _find_bucket_for_rank(rank, buckets)
            for rank in get_ranks(n)
            if 0 <= rank < n
        }
    while unresolved := {
        (column, b) for (column, _), b in rank_buckets.items() if b.least < b.greatest
    }:
        sub_buckets = _split_buckets(values_df, sorted(unresolved))
        for (column, rank), bucket in rank_buckets.items():
            rank_buckets[column, rank] = _find_bucket_for_rank(
                rank, sub_buckets.get((column, bucket), [bucket])
            )
    return [
        (
            n,
            {
                rank: bucket
                for (bucket_column, rank), bucket in rank_buckets.items()
                if bucket_column == column
            },
        )
        for column, n in enumerate(counts)
    ]


def _log_bucket_index(value: Column) -> Column:
    """Return a monotonic bucket index, on a log scale so the value range need not be known."""
    shifted_exponent = F.log2(F.abs(value.cast("double"))) - _SMALLEST_EXPONENT
    return F.signum(value) * F.floor(shifted_exponent * _BUCKETS_PER_DOUBLING)


def _sub_bucket_index(
    value: Column,
    bucket_min: Column,
    bucket_max: Column,
    n_values: Column,
    n_buckets: int,
) -> Column:
    """Assign equal-width sub-buckets, or one per distinct value if ``n_values <= n_buckets``."""
    fraction = (value - bucket_min) / (bucket_max - bucket_min)
    return F.when(n_values <= n_buckets, fraction).otherwise(
        F.floor(fraction * n_buckets)
    )


def _split_buckets(
    values_df: DataFrame, parents: list[tuple[int, Bucket]]
) -> dict[tuple[int, Bucket], list[Bucket]]:
    """Split each column's parent buckets into sub-buckets, in one scan filtered to their ranges."""
    n_buckets = BUCKETS_PER_SCAN.of(values_df.sparkSession)
    value = F.col("value")
    predicates = [
        (F.col("column") == column) & value.between(b.least, b.greatest)
        for column, b in parents
    ]
    parent_index = F.coalesce(
        *[F.when(predicate, i) for i, predicate in enumerate(predicates)]
    )
    fields = zip(*[bucket for _, bucket in parents])
    bucket_min, bucket_max, n_values, _ = (
        F.get(F.lit(list(field)), "parent") for field in fields
    )
    sub_bucket = _sub_bucket_index(value, bucket_min, bucket_max, n_values, n_buckets)
    values_df = values_df.where(reduce(or_, predicates)).withColumn(
        "parent", parent_index
    )
    histogram = _tally(values_df.groupBy("parent", sub_bucket)).collect()
    return {
        (column, bucket): _build_sorted_buckets(
            [row for row in histogram if row.parent == i], bucket.n_below
        )
        for i, (column, bucket) in enumerate(parents)
    }


def _tally(buckets: GroupedData) -> DataFrame:
    return buckets.agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.count("*").alias("n_inside"),
    )


def _build_sorted_buckets(histogram: list[Row], n_below: int) -> list[Bucket]:
    buckets = []
    for row in sorted(histogram, key=lambda row: row.least):
        buckets.append(Bucket(row.least, row.greatest, row.n_inside, n_below))
        n_below += row.n_inside
    return buckets


def _find_bucket_for_rank(rank: int, buckets: list[Bucket]) -> Bucket:
    return buckets[bisect_right(buckets, rank, key=lambda bucket: bucket.n_below) - 1]


def _cumulative_count(window_end: int, keys: Sequence[str]) -> Column:
    """Sum the bucket counts in each group, from the first bucket through ``window_end``."""
    window = Window.partitionBy(*keys).orderBy("least")
    return F.sum("n_inside").over(
        window.rowsBetween(Window.unboundedPreceding, window_end)
    )


def _find_median_buckets(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``median`` if bucket bounds determine it, else the bucket to split next.

    Middle ranks in different buckets both lie on a bound, so an unresolved group has one bucket.
    """
    n_below = (
        F.col("n_below")
        + _cumulative_count(Window.currentRow, keys)
        - F.col("n_inside")
    )
    first_rank = F.col("n_below")
    last_rank = F.col("n_below") + F.col("n_inside") - 1
    lower_rank = F.shiftright(F.col("n") - 1, 1)
    upper_rank = F.shiftright("n", 1)

    def get_value_at_rank(rank: Column) -> Column:
        in_constant_bucket = (F.col("least") == F.col("greatest")) & rank.between(
            first_rank, last_rank
        )
        max_if_last = F.when(rank == last_rank, F.col("greatest"))
        return F.max(
            max_if_last.when((rank == first_rank) | in_constant_bucket, F.col("least"))
        )

    return (
        histogram_df.withColumn("n_below", n_below)
        .where((first_rank <= upper_rank) & (last_rank >= lower_rank))
        .groupBy(*keys)
        .agg(
            ((get_value_at_rank(lower_rank) + get_value_at_rank(upper_rank)) / 2).alias(
                "median"
            ),
            *[F.max(name).alias(name) for name in ("n", *Bucket._fields)],
        )
    )
