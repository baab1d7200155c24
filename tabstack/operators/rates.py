"""Target rates and crosstabs showing how a binary (0/1) label varies with other columns.

All aggregates are sums or counts, so they are combined map-side before the shuffle and skewed
groups add no extra cost. By default, rows with a missing group key are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.functions.missing import col_nan_as_null
from tabstack.operators.profile import group_by_non_null_keys


def target_rate(
    df: DataFrame, keys: Sequence[str], label: str, keep_missing_keys: bool = False
) -> DataFrame:
    """Compute ``n_rows``, ``n_labelled``, ``n_positive`` and ``rate`` (mean label) per group."""
    n_positive = F.count_if(F.col(label) == 1).alias("n_positive")
    grouped = (
        df.groupBy(*keys) if keep_missing_keys else group_by_non_null_keys(df, keys)
    )
    return grouped.agg(*_rate_aggregates(col_nan_as_null(df, label)), n_positive)


def target_rates_by_factor(
    df: DataFrame, factors: Sequence[str], label: str
) -> DataFrame:
    """Compute the target rate by each factor column in one scan of a batch or streaming DataFrame.

    Returns ``factor``, ``factor_value`` (as a string), ``n_rows``, ``n_labelled``, ``rate`` and
    ``report_order``, a sort key that orders factors as given and values by their original type.
    """
    values_df = df.select(
        *[col_nan_as_null(df, name).alias(name) for name in (*factors, label)]
    )
    rates_df = values_df.groupingSets([[name] for name in factors], *factors).agg(
        *_rate_aggregates(F.col(label))
    )
    factor_index = F.coalesce(
        *[F.when(F.col(name).isNotNull(), index) for index, name in enumerate(factors)]
    )
    return rates_df.where(factor_index.isNotNull()).select(
        F.lit(list(factors))[factor_index].alias("factor"),
        F.coalesce(*[F.col(name).cast("string") for name in factors]).alias(
            "factor_value"
        ),
        "n_rows",
        "n_labelled",
        "rate",
        F.struct(factor_index.alias("position"), *factors).alias("report_order"),
    )


def crosstab(
    df: DataFrame, row_col: str, pivot_col: str, values: Sequence | None = None
) -> DataFrame:
    """Build a contingency table of row counts, with one column per value of ``pivot_col``.

    Empty cells are 0. Passing ``values`` avoids an extra scan to find the distinct pivot values.
    """
    counts_df = group_by_non_null_keys(df, [row_col, pivot_col]).count()
    pivoted_df = (
        counts_df.groupBy(row_col)
        .pivot(pivot_col, values and list(values))
        .sum("count")
    )
    return pivoted_df.fillna(0)


def _rate_aggregates(label: Column) -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.count(label).alias("n_labelled"),
        F.avg(label).alias("rate"),
    ]
