"""Right-closed bins fitted to a column, and reports with one row per bin."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.functions.missing import col_nan_as_null
from tabstack.functions.numeric import bin_index
from tabstack.operators.quantiles import quantiles

# Extend the first equal-width bin by this fraction of the range so that it includes the minimum.
_MARGIN = 0.001


class EqualEdgesError(ValueError):
    """Raised when tied values produce duplicate quantile edges."""


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges, including both outer edges. Empty if the column has no values."""

    edges: Sequence[float] = ()

    def index(self, value: Column) -> Column:
        """Return the 0-based bin index. Out-of-range values fall in the first or last bin."""
        return (
            bin_index(value, self.edges[1:-1])
            if self.edges
            else F.lit(None).cast("int")
        )

    def distinct(self) -> "Bins":
        """Return these bins, or raise :class:`EqualEdgesError` if two edges are equal."""
        if len(set(self.edges)) < len(self.edges):
            raise EqualEdgesError(f"bin edges are not distinct: {list(self.edges)}")
        return self

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per bin with ``bin_index``, ``lower_edge`` and ``upper_edge``."""
        edges = F.lit(list(self.edges)).cast("array<double>")
        index = F.col("id").cast("int")
        return spark.range(0, len(self.edges[1:]), numPartitions=1).select(
            index.alias("bin_index"),
            edges[index].alias("lower_edge"),
            edges[index + 1].alias("upper_edge"),
        )


def fit_quantile_bins(
    df: DataFrame, column: str, n_bins: int, exact: bool = True
) -> Bins:
    """Fit equal-frequency bins, as far as ties allow; see :meth:`Bins.distinct`."""
    probabilities = [i / n_bins for i in range(n_bins + 1)]
    return Bins(tuple(quantiles(df, column, probabilities, exact) or ()))


def fit_equal_width_bins(df: DataFrame, column: str, n_bins: int) -> Bins:
    """Fit equal-width bins over the column's range, padding both sides if it is constant."""
    value = col_nan_as_null(df, column).cast("double")
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return Bins()
    if min_value == max_value:
        margin = _MARGIN * (abs(min_value) or 1)
        edges = np.linspace(min_value - margin, max_value + margin, n_bins + 1)
    else:
        edges = np.linspace(min_value, max_value, n_bins + 1)
        edges[0] -= _MARGIN * (max_value - min_value)
    return Bins(tuple(edges.tolist()))


def bin_report(
    df: DataFrame, column: str, bins: Bins, **aggregates: Column
) -> DataFrame:
    """Return one row per bin, in order, with its index, edges, ``n_rows`` and named aggregates.

    An empty bin is aggregated as one row of nulls, so its counts are 0 and its means are null.
    """
    binned_df = df.withColumn("bin_index", bins.index(F.col(column)))
    binned_df = binned_df.where(F.col("bin_index").isNotNull())
    return (
        binned_df.unionByName(bins.table(df.sparkSession), allowMissingColumns=True)
        .groupBy("bin_index")
        .agg(
            F.max("lower_edge").alias("lower_edge"),
            F.max("upper_edge").alias("upper_edge"),
            F.count(column).alias("n_rows"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .orderBy("bin_index")
    )
