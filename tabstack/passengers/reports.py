"""The exploration reports on a table of labelled passengers, each in key order."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstack.concurrency import run_concurrently
from tabstack.functions.numeric import truncate
from tabstack.operators import binning, profile, rates
from tabstack.operators.impute import ConstantFill, RandomFill, fill_missing
from tabstack.passengers import derive, fills
from tabstack.passengers.tables import KEY, LABEL, TRAIN_SCHEMA
from tabstack.sources.sinks import write_table

log = logging.getLogger(__name__)

FACTORS = ("pclass", "sex", "sibsp", "parch", "family_size", "is_alone", "title")
N_AGE_BINS = 5

# What the operators' neutral column names are called in passenger reports.
PASSENGER_COLUMN_RENAMES = {
    "n_rows": "n_passengers",
    "n_positive": "n_survived",
    "rate": "survival_rate",
}


def survival_by_factor(train: DataFrame) -> DataFrame:
    """Survival rate by class, sex, relatives, family size, travelling alone and title."""
    report = rates.target_rates_by_factor(
        derive.with_titles(derive.with_family(train)), FACTORS, LABEL
    )
    return (
        report.orderBy("report_order")
        .drop("report_order")
        .withColumnsRenamed(PASSENGER_COLUMN_RENAMES)
    )


def survival_by_bin(train: DataFrame, column: str, bins: binning.Bins) -> DataFrame:
    report = binning.bin_report(train, column, bins, rate=F.avg(LABEL))
    return report.withColumnsRenamed(PASSENGER_COLUMN_RENAMES)


def survival_by_fare_quartile(
    train: DataFrame, raw_bins: binning.Bins | None = None
) -> DataFrame:
    """Survival rate per exact fare quartile, for the 'raw' fares and once gaps are 'filled'."""
    raw_bins = fills.fare_quartiles(train) if raw_bins is None else raw_bins
    filled = fill_missing(train, "fare", fills.median_fare(raw_bins))
    filled_bins = fills.fare_quartiles(filled)

    def stage(name: str, passengers: DataFrame, bins: binning.Bins) -> DataFrame:
        report = survival_by_bin(
            passengers, "fare", distinct_bins_or_empty(bins, f"{name} fare quartiles")
        )
        return report.select(F.lit(name).alias("stage"), "*")

    stages = stage("raw", train, raw_bins).unionByName(
        stage("filled", filled, filled_bins)
    )
    return stages.orderBy("stage", "bin_index")


def distinct_bins_or_empty(bins: binning.Bins, what: str) -> binning.Bins:
    """The bins; or, with a warning, no bins if two of their edges are equal."""
    try:
        return bins.distinct()
    except binning.EqualEdgesError as error:
        log.warning("%s refused: %s", what, error)
        return binning.Bins()


def age_intervals(train: DataFrame) -> binning.Bins:
    """Equally wide intervals over the recorded ages in whole years."""
    whole_years = train.select(truncate(F.col("age")).alias("age"))
    return binning.fit_equal_width_bins(whole_years, "age", N_AGE_BINS)


def survival_by_age_interval(
    train: DataFrame, age_fill: RandomFill | None = None
) -> DataFrame:
    """Survival rate per age interval, for the recorded ages and after the random fill."""
    bins, fill = run_concurrently(
        train.sparkSession,
        [lambda: age_intervals(train), lambda: age_fill or fills.age_fill(train)],
    )
    is_known = ~F.col("age_filled")
    return binning.bin_report(
        fills.with_imputed_integer_ages(train, fill),
        "age",
        bins,
        n_known=F.count_if(is_known),
        known_rate=F.avg(F.when(is_known, F.col(LABEL))),
        n_passengers=F.count("age"),
        survival_rate=F.avg(LABEL),
    ).drop("n_rows")


def port_column_counts(train: DataFrame) -> DataFrame:
    """Per port: its passengers, and the values that each other column has."""
    columns = [name for name in TRAIN_SCHEMA.names if name not in (KEY, "embarked")]
    counts = profile.non_null_counts(train, "embarked", columns)
    return counts.withColumnsRenamed(PASSENGER_COLUMN_RENAMES).orderBy("embarked")


def port_means(train: DataFrame, median_fare: ConstantFill | None = None) -> DataFrame:
    """Per port: the mean class, median-filled fare and family size."""
    median_fare = median_fare or ConstantFill.median_of(train, "fare")
    filled = fill_missing(derive.with_family(train), "fare", median_fare)
    means = profile.group_means(filled, "embarked", ["pclass", "fare", "family_size"])
    return means.withColumnsRenamed(PASSENGER_COLUMN_RENAMES).orderBy("embarked")


def title_crosstab(train: DataFrame) -> DataFrame:
    """Per title as it stands in the names: how many died and how many survived."""
    table = rates.crosstab(derive.with_titles(train), "raw_title", LABEL, [0, 1])
    return table.toDF("raw_title", "n_died", "n_survived").orderBy("raw_title")


def without_port(train: DataFrame) -> DataFrame:
    """The passengers whose port is not recorded."""
    return train.where(F.col("embarked").isNull()).orderBy(KEY)


def write_reports(
    train: DataFrame, statistics: fills.TrainStatistics, folder: str
) -> None:
    """Write every report to a table of its own name, without fitting the statistics again."""

    def write(report, *fitted) -> None:
        write_table(report(train, *fitted), f"{folder}/{report.__name__}")

    reports = [
        (survival_by_fare_quartile, statistics.fare_quartiles),
        (survival_by_age_interval, statistics.age_fill),
        (survival_by_factor,),
        (port_column_counts,),
        (port_means, fills.median_fare(statistics.fare_quartiles)),
        (title_crosstab,),
        (without_port,),
    ]
    run_concurrently(
        train.sparkSession, [partial(write, *report) for report in reports]
    )
