"""Imputation queries for the passenger tables, with indicator columns for imputed values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.concurrency import run_concurrently
from tabstack.functions.missing import col_nan_as_null
from tabstack.operators.impute import (
    SOURCE_OWN,
    ConstantFill,
    GroupConstantFill,
    GroupMedianFill,
    RandomFill,
    fill_with_fallbacks,
    replace_sentinel,
)
from tabstack.operators.lookup import lookup
from tabstack.passengers import codes, derive
from tabstack.passengers.fills import (
    FareRepair,
    class_fare_fill,
    median_age_fills,
    with_imputed_integer_ages,
)
from tabstack.passengers.tables import (
    DATASET,
    KEY,
    map_passenger_tables,
    read_both,
    read_train,
)


def fill_fare_train_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares in train and test with the exact median training fare."""
    median_imputer = ConstantFill.median_of(read_train(spark, data_dir), "fare")
    return _fill_with_missing_indicator(
        read_both(spark, data_dir), "fare", median_imputer
    )


def fill_port_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ports in train and test with the most frequent training port."""
    mode_imputer = ConstantFill.mode_of(read_train(spark, data_dir), "embarked")
    return _fill_with_missing_indicator(
        read_both(spark, data_dir), "embarked", mode_imputer
    )


def fill_fare_class_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with a constant for each passenger class."""
    imputers = {"class": GroupConstantFill("pclass", codes.CLASS_FARES)}
    imputed_df = fill_with_fallbacks(
        read_both(spark, data_dir), "fare", imputers, "source"
    )
    return imputed_df.select(
        DATASET, KEY, "fare", (F.col("source") == "class").alias("was_filled")
    )


def fill_age_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ages with seeded random values within one standard deviation of each table's mean."""

    def impute_ages(df: DataFrame) -> DataFrame:
        imputer = RandomFill.fit(df, "age", KEY, codes.SEED)
        return with_imputed_integer_ages(df, imputer).select(
            KEY,
            F.col("age").cast("int"),
            F.col("age_filled").alias("was_missing"),
            F.lit(imputer.low).cast("int").alias("low_bound"),
            F.lit(imputer.high).cast("int").alias("high_bound"),
        )

    return map_passenger_tables(spark, data_dir, impute_ages)


def fill_zero_fare_class_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace zero fares in train and test with the median training fare of the same class."""
    return _replace_zero_fares(spark, data_dir, exact=True).drop("pclass")


def approx_class_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace zero fares with approximate class medians from a one-pass quantile sketch."""
    return _replace_zero_fares(spark, data_dir, exact=False)


def check_fare_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replaced, zero and missing fare counts and the minimum per dataset after repair."""
    repaired_df = FareRepair.fit(read_train(spark, data_dir)).transform(
        read_both(spark, data_dir)
    )
    return repaired_df.groupBy(DATASET).agg(
        F.count_if("was_replaced").alias("n_zero_replaced"),
        F.count_if(F.col("fare") == codes.UNKNOWN_FARE).alias("n_zero_left"),
        F.count_if(F.isnull("fare")).alias("n_missing_left"),
        F.min("fare").alias("min_fare"),
    )


def fill_fare_ticket_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute zero and missing fares with the ticket median, falling back to the class median."""
    train_df = derive.nullify_unknown_fares(read_train(spark, data_dir))
    passengers_df = derive.nullify_unknown_fares(read_both(spark, data_dir))

    def fit_ticket_imputer() -> GroupMedianFill:
        missing_fare_tickets_df = (
            passengers_df.where(col_nan_as_null(passengers_df, "fare").isNull())
            .select("ticket")
            .distinct()
        )
        matched_df = lookup(
            train_df.select(KEY, "ticket", "fare"),
            missing_fare_tickets_df,
            ["ticket"],
            "semi",
        )
        return GroupMedianFill.fit(matched_df, "fare", ["ticket"])

    ticket_imputer, class_imputer = run_concurrently(
        spark, [fit_ticket_imputer, lambda: class_fare_fill(train_df)]
    )
    imputers = {"ticket": ticket_imputer, "class": class_imputer}
    imputed_df = fill_with_fallbacks(passengers_df, "fare", imputers, "fare_source")
    return imputed_df.select(DATASET, KEY, "fare", "fare_source")


def fill_age_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ages with training medians by title and class, falling back to the overall median."""
    imputers = median_age_fills(read_train(spark, data_dir))
    passengers_df = derive.with_titles(read_both(spark, data_dir))
    imputed_df = fill_with_fallbacks(passengers_df, "age", imputers, "age_source")
    return imputed_df.select(DATASET, KEY, "age", "age_source")


def _fill_with_missing_indicator(
    df: DataFrame, column: str, imputer: ConstantFill
) -> DataFrame:
    imputed_df = fill_with_fallbacks(df, column, {"filled": imputer}, "source")
    return imputed_df.select(
        DATASET, KEY, column, (F.col("source") != SOURCE_OWN).alias("was_missing")
    )


def _replace_zero_fares(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    imputer = class_fare_fill(read_train(spark, data_dir), exact)
    imputed_df = replace_sentinel(
        read_both(spark, data_dir), "fare", codes.UNKNOWN_FARE, imputer
    )
    return imputed_df.select(DATASET, KEY, "pclass", "fare", "was_replaced")
