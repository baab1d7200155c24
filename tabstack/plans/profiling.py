"""Data profiling for the passenger tables: summary statistics, missing and invalid values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.operators import profile, selection
from tabstack.operators.columns import nan_as_null
from tabstack.operators.ordering import first_rows
from tabstack.passengers import codes, derive
from tabstack.passengers.tables import (
    DATASET,
    KEY,
    LABEL,
    map_passenger_tables,
    read_both,
    read_train,
)
from tabstack.sources.tables import read_table

NUMERIC_COLUMNS = ("pclass", "age", "sibsp", "parch", "fare")
PREVIEW_ROWS = 3


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column types and missing-value counts for both tables."""
    return map_passenger_tables(spark, data_dir, profile.column_profile)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, stddev, exact median, min and max of each numeric column in both tables."""
    return map_passenger_tables(
        spark, data_dir, lambda df: profile.numeric_summary(df, NUMERIC_COLUMNS)
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of age and fare in a single scan of each table."""
    return map_passenger_tables(
        spark, data_dir, lambda df: profile.approximate_quartiles(df, ["age", "fare"])
    )


def preview_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows of each table, ordered by key."""
    preview_df = map_passenger_tables(
        spark, data_dir, lambda df: first_rows(df, KEY, PREVIEW_ROWS)
    )
    return nan_as_null(preview_df)


def locate_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers whose port, age or fare needs imputation, one row per missing value."""
    missing_df = selection.locate_missing(
        read_both(spark, data_dir),
        ["embarked", "age", "fare"],
        [DATASET, KEY, "pclass"],
    )
    return missing_df.select(DATASET, KEY, "column_name", "pclass")


def locate_zero_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers with a zero fare (the sentinel for unknown) and their count per table."""
    zero_fare_df = read_both(spark, data_dir).where(F.col("fare") == codes.UNKNOWN_FARE)
    counts_by_dataset = zero_fare_df.groupBy(DATASET).agg(F.count("*").alias("n_zero"))
    return zero_fare_df.select(DATASET, KEY, "pclass").join(
        F.broadcast(counts_by_dataset), DATASET
    )


def gather_listed_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training passengers on the review list, with the number of times each is listed."""
    review_df = read_table(spark, data_dir, "review_list")
    matched_df = selection.select_by_keys(read_train(spark, data_dir), review_df, KEY)
    return nan_as_null(
        matched_df.select(KEY, "pclass", "full_name", "fare", "embarked", "n_listed")
    )


def exclude_listed_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training passengers not on the review list, to avoid distorting fare statistics."""
    review_df = read_table(spark, data_dir, "review_list")
    unmatched_df = selection.exclude_by_keys(
        read_train(spark, data_dir), review_df, KEY
    )
    return nan_as_null(unmatched_df.select(KEY, LABEL, "pclass", "fare"))


def validate_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that would make the feature job reject a passenger, ahead of a long run."""

    def find_invalid_values(df: DataFrame) -> DataFrame:
        return selection.locate_invalid(df, derive.faults(df.columns), [KEY])

    return map_passenger_tables(spark, data_dir, find_invalid_values)
