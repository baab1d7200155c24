"""Global row numbers, cumulative sums and ranks that avoid a single-partition window.

Rows are range-partitioned. Each global value is the partition-local value plus an offset, the total
of all preceding partitions. Only the per-partition totals are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstack.operators.lookup import lookup
from tabstack.workspace import checkpoint_eagerly

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_NUMBER_BITS = 33


def first_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the first ``n`` rows ordered by a unique key, prepending a 0-based ``row_position``.

    The keys are collected first, so filter pushdown can limit reads of the other columns.
    """
    keys = [row[key] for row in df.select(key).orderBy(key).take(n)]
    position = (F.array_position(F.lit(keys), F.col(key)) - 1).cast("int")
    head_df = df.where(F.col(key).isin(keys)).orderBy(key).limit(n)
    return head_df.select(position.alias("row_position"), "*")


def with_row_position(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str = "row_position"
) -> DataFrame:
    """Add a 0-based global row number. The ordering should have no ties."""
    local_index = F.monotonically_increasing_id().bitwiseAND(
        (1 << _ROW_NUMBER_BITS) - 1
    )
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = checkpoint_eagerly(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), output_col: local_index}
        )
    )
    return _add_range_offsets(
        partitioned_df, partitioned_df.groupBy("_range").count(), output_col
    )


def with_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[str | Column], weight: str, output_col: str
) -> DataFrame:
    """Add the sum of an integer ``weight`` over all preceding rows, in an ordering with no ties."""
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = checkpoint_eagerly(partitioned_df)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumsum_df = partitioned_df.withColumn(
        output_col, F.sum(weight).over(window) - F.col(weight)
    )
    return _add_range_offsets(
        cumsum_df, partitioned_df.groupBy("_range").sum(weight), output_col
    )


def with_rank(df: DataFrame, score: str, output_col: str = "rank") -> DataFrame:
    """Add a rank: 1 plus the number of rows with a strictly higher score; null for null scores."""
    df = checkpoint_eagerly(df)
    counts_df = df.groupBy(score).agg(F.count("*").alias("_n_tied"))
    cumsum_df = with_exclusive_cumsum(
        counts_df, [F.col(score).desc()], "_n_tied", output_col
    )
    ranks_df = cumsum_df.select(score, (F.col(output_col) + 1).alias(output_col))
    return lookup(df, ranks_df, [score]).select(*df.columns, output_col)


def _add_range_offsets(
    df: DataFrame, partition_totals_df: DataFrame, column: str
) -> DataFrame:
    totals = dict(sorted(partition_totals_df.collect()))
    offsets = pa.table(
        {
            "_range": pa.array(list(totals), pa.int32()),
            "_offset": pa.array([0, *accumulate(totals.values())][:-1], pa.int64()),
        }
    )
    df = df.join(F.broadcast(df.sparkSession.createDataFrame(offsets)), "_range")
    return df.withColumn(column, F.col(column) + F.col("_offset")).drop(
        "_range", "_offset"
    )
