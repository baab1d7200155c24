"""Exploratory reports for identifying which columns are predictive of survival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.functions.missing import nan_to_null
from tabstack.functions.numeric import truncate
from tabstack.operators import binning, profile, rates
from tabstack.operators.impute import ConstantFill, fill_missing
from tabstack.passengers import codes, derive, reports
from tabstack.passengers.features import PassengerFeatures
from tabstack.passengers.fills import N_FARE_BINS
from tabstack.passengers.reports import PASSENGER_COLUMN_RENAMES
from tabstack.passengers.tables import LABEL, read_test, read_train
from tabstack.sources.sinks import write_table
from tabstack.sources.tables import read_table
from tabstack.workspace import output_folder

UNKNOWN_AGE_BAND = -1
CORRELATION_COLUMNS = "survived pclass sex_code age sibsp parch fare port_code is_alone title_code".split()


def survival_rate_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the survival rate by class, sex, relatives, family size, travelling alone and title.

    Writes survival_by_factor, with each factor's values sorted ascending (numerically for numbers).
    """
    output_path = output_folder(spark, output_dir, "survival_rate_report")
    report_df = reports.survival_by_factor(read_train(spark, data_dir))
    return write_table(report_df, f"{output_path}/survival_by_factor")


def survival_by_fare_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate per exact fare quartile, before and after fare imputation.

    A stage with duplicate quartile edges is skipped with a warning and produces no rows.
    """
    return reports.survival_by_fare_quartile(read_train(spark, data_dir))


def approx_fare_quartile_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate per approximate fare quartile, using a one-pass quantile sketch."""
    train_df = read_train(spark, data_dir)
    bins = binning.fit_quantile_bins(train_df, "fare", N_FARE_BINS, exact=False)
    return reports.survival_by_bin(train_df, "fare", bins)


def survival_by_age_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates in five equal-width age bins, before and after random imputation."""
    return reports.survival_by_age_interval(read_train(spark, data_dir))


def survival_by_year_of_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate by recorded age, truncated to whole years."""
    train_df = read_train(spark, data_dir).withColumn(
        "age_years", truncate(F.col("age")).cast("int")
    )
    return _survival_by(train_df, "age_years").orderBy("age_years")


def survival_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate per ticket, regardless of group size."""
    return _survival_by(read_train(spark, data_dir), "ticket")


def survival_by_feature_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate per feature combination, which bounds achievable accuracy.

    Passengers with a missing age are grouped separately, in age band -1.
    """
    train_df = read_train(spark, data_dir)
    features_df = PassengerFeatures(ownAgeRange=False).fit(train_df).transform(train_df)
    age_band = F.when(F.col("age_filled"), UNKNOWN_AGE_BAND).otherwise(
        F.col("age_band")
    )
    patterns_df = features_df.withColumn("age_band", age_band)
    report_df = rates.target_rate(
        patterns_df, codes.FEATURES, LABEL, keep_missing_keys=True
    )
    report_df = report_df.select(*codes.FEATURES, "n_rows", "n_positive", "rate")
    return report_df.withColumnsRenamed(PASSENGER_COLUMN_RENAMES)


def port_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers and the non-missing values in each remaining column, grouped by port."""
    return reports.port_column_counts(read_train(spark, data_dir))


def port_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean class, fare and family size per port, to help infer missing ports."""
    return reports.port_means(read_train(spark, data_dir))


def title_survival_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate titles extracted from names against survival, to decide which to merge."""
    return reports.title_crosstab(read_train(spark, data_dir))


def class_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, maximum, mean and minimum fare per class, excluding zero fares."""
    train_df = derive.nullify_unknown_fares(read_train(spark, data_dir))
    summary_df = profile.group_summary(train_df, "pclass", "fare").orderBy("pclass")
    return summary_df.toDF(
        "pclass", "n_fares", "median_fare", "max_fare", "mean_fare", "min_fare"
    )


def mean_fare_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean raw fare and the mean fare band after imputation, by survival outcome."""
    train_df = read_train(spark, data_dir)
    raw_fares_df = train_df.withColumn("recorded_fare", nan_to_null(F.col("fare")))
    median_imputer = ConstantFill.median_of(train_df, "fare")
    binned_df = derive.with_bands(fill_missing(raw_fares_df, "fare", median_imputer))
    means_df = profile.group_means(
        binned_df, LABEL, ["recorded_fare", "fare_band"]
    ).orderBy(LABEL)
    return means_df.toDF(LABEL, "n_passengers", "mean_fare", "mean_fare_band")


def mean_class_by_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean class per test fare after imputation, to show how well fare predicts class."""
    median_imputer = ConstantFill.median_of(read_train(spark, data_dir), "fare")
    imputed_df = fill_missing(read_test(spark, data_dir), "fare", median_imputer)
    return profile.group_means(imputed_df, "fare", ["pclass"]).withColumnsRenamed(
        PASSENGER_COLUMN_RENAMES
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the label and numeric features, without imputation."""
    return profile.correlations(
        derive.encode_without_imputation(read_train(spark, data_dir)),
        CORRELATION_COLUMNS,
    )


def lineitem_price_bin_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate of order line items per price quartile."""
    items_df = read_table(spark, data_dir, "lineitem")
    items_df = items_df.where(F.abs("l_extendedprice") < float("inf"))
    bins = binning.fit_quantile_bins(items_df, "l_extendedprice", 4)
    return_rate = F.avg((F.col("l_returnflag") == "R").cast("int"))
    return binning.bin_report(
        items_df,
        "l_extendedprice",
        reports.distinct_bins_or_empty(bins, "price quartiles"),
        return_rate=return_rate,
    )


def _survival_by(passengers_df: DataFrame, group_col: str) -> DataFrame:
    report_df = rates.target_rate(passengers_df, [group_col], LABEL).drop("n_positive")
    return report_df.withColumnsRenamed(PASSENGER_COLUMN_RENAMES)
