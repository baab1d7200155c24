"""Data profiling for tables and groups: counts, means, medians and ranges.

All statistics ignore missing values (null or NaN). Rows with a missing group key are excluded
from grouped results.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tabstack.functions.missing import col_nan_as_null
from tabstack.operators.quantiles import APPROXIMATE_ACCURACY, group_medians, medians


def column_profile(frame: DataFrame) -> DataFrame:
    """Return each column's data type and total, present and missing counts in a single scan."""

    def build_aggregates(column: str) -> dict[str, Column]:
        n_rows = F.count("*")
        n_present = F.count(col_nan_as_null(frame, column))
        return {
            "column_type": F.lit(frame.schema[column].dataType.simpleString()),
            "n_rows": n_rows,
            "n_present": n_present,
            "n_missing": n_rows - n_present,
        }

    return _aggregate_per_column(frame, frame.columns, build_aggregates)


def numeric_summary(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, exact median, min and max.

    All columns share the same few scans.
    """
    column_medians = medians(frame, columns)

    def build_aggregates(column: str) -> dict[str, Column]:
        value = col_nan_as_null(frame, column).cast("double")
        return {
            "n_present": F.count(value),
            "mean_value": F.avg(value),
            "std_value": F.stddev_samp(value),
            "median_value": F.lit(column_medians[column]).cast("double"),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return _aggregate_per_column(frame, columns, build_aggregates)


def approximate_quartiles(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_present`` and ``approx_value`` per column and ``quartile`` (1-3) in one scan."""

    def build_aggregates(column: str) -> dict[str, Column]:
        value = col_nan_as_null(frame, column).cast("double")
        sketch = F.percentile_approx(value, [0.25, 0.5, 0.75], APPROXIMATE_ACCURACY)
        return {"n_present": F.count(value), "sketch": sketch}

    sketches_df = _aggregate_per_column(frame, columns, build_aggregates)
    return sketches_df.withColumn("quartile", F.explode(F.lit([1, 2, 3]))).select(
        "column_name",
        "quartile",
        "n_present",
        F.element_at("sketch", F.col("quartile")).alias("approx_value"),
    )


def correlations(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in one scan, using rows where both values are present.

    Returns ``column_a``, ``column_b``, ``n_rows`` and ``correlation`` for every pair, even if the
    input is empty. The correlation is null if either column is constant over the rows used.
    """
    pairs = list(combinations(columns, 2))
    values_df = frame.select(
        *[col_nan_as_null(frame, name).cast("double").alias(name) for name in columns]
    )
    null_row_df = frame.sparkSession.range(1).select(
        *[F.lit(None).alias(name) for name in columns]
    )
    pair_structs = F.array(
        *[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs]
    )
    pairs_df = values_df.unionByName(null_row_df).select(
        F.posexplode(pair_structs).alias("pair", "both")
    )

    is_complete = F.isnotnull("both.a") & F.isnotnull("both.b")
    a = F.when(is_complete, F.col("both.a"))
    b = F.when(is_complete, F.col("both.b"))
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    correlation = F.when(
        has_variance, coefficient / F.greatest(F.abs(coefficient), F.lit(1.0))
    )
    column_a, column_b = (F.lit(list(names))[F.col("pair")] for names in zip(*pairs))
    return (
        pairs_df.groupBy("pair")
        .agg(F.count(a).alias("n_rows"), correlation.alias("correlation"))
        .select(
            column_a.alias("column_a"),
            column_b.alias("column_b"),
            "n_rows",
            "correlation",
        )
    )


def non_null_counts(frame: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and each column's non-missing count (``n_<column>``) per key."""
    counts = [
        F.count(col_nan_as_null(frame, column)).alias(f"n_{column}")
        for column in columns
    ]
    return group_by_non_null_keys(frame, [key]).agg(
        F.count("*").alias("n_rows"), *counts
    )


def group_means(frame: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and each column's mean (``mean_<column>``) per key."""
    means = [
        F.avg(col_nan_as_null(frame, column)).alias(f"mean_{column}")
        for column in columns
    ]
    return group_by_non_null_keys(frame, [key]).agg(
        F.count("*").alias("n_rows"), *means
    )


def group_summary(frame: DataFrame, key: str, column: str) -> DataFrame:
    """Return count ``n``, exact ``median``, ``max``, ``mean`` and ``min`` per key with values."""
    non_null_df = frame.where(col_nan_as_null(frame, column).isNotNull())
    stats_df = group_by_non_null_keys(non_null_df, [key]).agg(
        F.count("*").alias("n"),
        F.max(column).alias("max"),
        F.avg(column).alias("mean"),
        F.min(column).alias("min"),
    )
    medians_df = group_medians(non_null_df, column, [key])
    return stats_df.join(medians_df, key).select(
        key, "n", "median", "max", "mean", "min"
    )


def group_by_non_null_keys(frame: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys``, excluding rows where any key is null or NaN."""
    for key in keys:
        frame = frame.where(col_nan_as_null(frame, key).isNotNull())
    return frame.groupBy(*keys)


def _aggregate_per_column(
    frame: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute all aggregates in a single scan, then unpivot the result to one row per column."""
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            *[
                statistic.alias(name)
                for name, statistic in build_aggregates(column).items()
            ],
        )
        for column in columns
    ]
    return frame.agg(F.array(*column_stats).alias("rows")).select(F.inline("rows"))
