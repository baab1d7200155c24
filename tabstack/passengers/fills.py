"""Imputation strategies for passenger ages and fares."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabstack.concurrency import run_concurrently
from tabstack.functions.missing import col_nan_as_null
from tabstack.functions.numeric import truncate
from tabstack.operators.binning import Bins, fit_quantile_bins
from tabstack.operators.impute import (
    ConstantFill,
    FillStrategy,
    GroupMedianFill,
    RandomFill,
    fill_missing,
    replace_sentinel,
)
from tabstack.passengers import codes, derive
from tabstack.passengers.tables import KEY

N_FARE_BINS = 4


@dataclass(frozen=True)
class TrainStatistics:
    """Training set statistics shared by the reports and the feature pipeline."""

    fare_quartiles: Bins
    age_fill: RandomFill

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TrainStatistics":
        fit_tasks = [lambda: fare_quartiles(train_df), lambda: age_fill(train_df)]
        return cls(*run_concurrently(train_df.sparkSession, fit_tasks))


def fare_quartiles(train_df: DataFrame) -> Bins:
    return fit_quantile_bins(train_df, "fare", N_FARE_BINS)


def median_fare(quartiles: Bins) -> ConstantFill:
    return ConstantFill(quartiles.edges[N_FARE_BINS // 2] if quartiles.edges else None)


def age_fill(df: DataFrame) -> RandomFill:
    return RandomFill.fit(df, "age", KEY, codes.SEED)


def with_imputed_integer_ages(df: DataFrame, strategy: RandomFill) -> DataFrame:
    """Truncate known ages, randomly impute missing ones and flag imputed rows in ``age_filled``."""
    age = col_nan_as_null(df, "age")
    truncated_df = df.withColumns({"age": truncate(age), "age_filled": age.isNull()})
    return fill_missing(truncated_df, "age", strategy)


def median_age_fills(train_df: DataFrame) -> dict[str, FillStrategy]:
    """Fit median ages by canonical title and class ('group') and a global fallback ('overall')."""
    group_fill, overall_fill = run_concurrently(
        train_df.sparkSession,
        [
            lambda: GroupMedianFill.fit(
                derive.with_titles(train_df), "age", ["title", "pclass"]
            ),
            lambda: ConstantFill.median_of(train_df, "age"),
        ],
    )
    return {"group": group_fill, "overall": overall_fill}


def class_fare_fill(train_df: DataFrame, exact: bool = True) -> GroupMedianFill:
    """Fit the median fare per class, excluding unknown (zero) fares."""
    return GroupMedianFill.fit(
        derive.nullify_unknown_fares(train_df), "fare", ["pclass"], exact
    )


@dataclass(frozen=True)
class FareRepair:
    """Imputes zero fares with the class median and missing fares with the overall median."""

    by_class: GroupMedianFill
    overall: ConstantFill

    @classmethod
    def fit(cls, train_df: DataFrame) -> "FareRepair":
        fit_tasks = [
            lambda: class_fare_fill(train_df),
            lambda: ConstantFill.median_of(train_df, "fare"),
        ]
        return cls(*run_concurrently(train_df.sparkSession, fit_tasks))

    def transform(self, df: DataFrame) -> DataFrame:
        imputed_df = replace_sentinel(df, "fare", codes.UNKNOWN_FARE, self.by_class)
        return fill_missing(imputed_df, "fare", self.overall)
