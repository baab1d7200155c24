"""Unshuffled cross-validation folds in key order.

With n rows and k folds, each fold has n // k rows and the first n % k folds have one more. Only
the k - 1 boundary keys are computed. Rows are assigned to folds by comparison with those keys,
which avoids sorting or shuffling them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.concurrency import run_concurrently
from tabstack.functions.numeric import flag
from tabstack.operators.quantiles import Bucket, values_at_ranks

FOLD = "fold"


def with_folds(frame: DataFrame, order: Sequence[str], n_folds: int) -> DataFrame:
    """Add a 0-based ``fold``. The ``order`` columns must form a unique, non-null numeric key."""
    return frame.withColumn(FOLD, _fit_fold_column(frame, order, n_folds))


def with_stratified_folds(
    frame: DataFrame, label: str, order: Sequence[str], n_folds: int
) -> DataFrame:
    """Assign folds separately for labels 0 and 1 to preserve class proportions in every fold.

    Rows with neither label are dropped.
    """
    fit_tasks = [
        partial(_fit_fold_column, frame.where(F.col(label) == y), order, n_folds)
        for y in (0, 1)
    ]
    negative_fold, positive_fold = run_concurrently(frame.sparkSession, fit_tasks)
    fold = F.when(F.col(label) == 1, positive_fold).otherwise(negative_fold)
    return frame.where(F.col(label).isin(0, 1)).withColumn(FOLD, fold)


def fold_of_position(position: Column, n_rows: int, n_folds: int) -> Column:
    """Return the fold of a row whose 0-based position is already known."""
    return sum(
        [flag(position >= start) for start in _fold_starts(n_folds, n_rows)], F.lit(0)
    )


def _fold_starts(n_folds: int, n_rows: int) -> list[int]:
    """Return the start position of every fold except the first."""
    if n_folds < 2:
        raise ValueError(f"at least two folds are needed, not {n_folds}")
    fold_size, remainder = divmod(n_rows, n_folds)
    return [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]


def _fit_fold_column(frame: DataFrame, order: Sequence[str], n_folds: int) -> Column:
    _, boundaries = values_at_ranks(frame, order[0], partial(_fold_starts, n_folds))
    return sum(
        [
            flag(_has_rank_at_least(frame, order, *boundary))
            for boundary in boundaries.items()
        ],
        F.lit(0),
    )


def _has_rank_at_least(
    frame: DataFrame, order: Sequence[str], rank: int, bucket: Bucket
) -> Column:
    """Return whether a row's rank is at least ``rank``, breaking ties by the next order column."""
    key = F.col(order[0])
    remaining_keys = order[1:]
    value = bucket.least
    tie_rank = rank - bucket.n_below
    if tie_rank == 0:
        return key >= value
    if not remaining_keys:
        raise ValueError(f"the fold order is not unique: {order[0]} = {value} repeats")
    ties_df = frame.where(key == value)
    _, tie_buckets = values_at_ranks(ties_df, remaining_keys[0], lambda _: [tie_rank])
    return (key > value) | (
        (key == value)
        & _has_rank_at_least(ties_df, remaining_keys, tie_rank, tie_buckets[tie_rank])
    )
