"""Encode raw passenger data as model features, in individual steps or end-to-end jobs."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.concurrency import run_concurrently
from tabstack.functions.numeric import truncate
from tabstack.functions.text import (
    ABBREVIATION_PATTERN,
    apply_text_function,
    first_abbreviation,
)
from tabstack.operators.codebook import Codebook
from tabstack.operators.columns import with_feature_vector
from tabstack.passengers import codes, derive, features, fills, reports
from tabstack.passengers.tables import (
    DATASET,
    KEY,
    LABEL,
    read_both,
    read_test,
    read_train,
    stack,
)
from tabstack.sources.tables import read_table
from tabstack.workspace import output_folder


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode both passenger tables into the seven model features.

    Writes features_train, features_test, and rejected_passengers with each rejection reason.
    """
    job_dir = output_folder(spark, output_dir, "prepare_features")
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    tables = features.build_feature_tables(train, test, job_dir)
    return stack(tables.train, tables.test)


def prepare_features_fitted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features using fitted imputers and bins instead of constants and random imputation.

    Writes features_train, features_test, and rejected_passengers with each rejection reason.
    """
    job_dir = output_folder(spark, output_dir, "prepare_features_fitted")
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    tables = features.build_fitted_feature_tables(train, test, job_dir)
    return stack(tables.train, tables.test)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each valid passenger's seven features into a vector, keeping the key and label."""
    train = read_train(spark, data_dir)
    model = features.PassengerFeatures().fit(train)
    encoded = stack(
        model.with_fitted_age_range().transform(train),
        model.transform(read_test(spark, data_dir)),
    )
    return with_feature_vector(encoded, codes.FEATURES).select(
        DATASET,
        KEY,
        "features",
        F.col(LABEL).cast("double").alias("label_value"),
        "age_filled",
    )


def family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each passenger's family size and whether they travel alone."""
    passengers = derive.with_family(read_both(spark, data_dir))
    return passengers.select(DATASET, KEY, "family_size", "is_alone")


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each name's title: raw, normalized (rare and foreign titles merged) and encoded."""
    passengers = derive.with_titles(read_both(spark, data_dir))
    return passengers.select(DATASET, KEY, "raw_title", "title", "title_code")


def apply_fixed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin observed fares and ages into the model's fixed, right-closed bands."""
    binned = derive.with_bands(read_both(spark, data_dir))
    return binned.select(DATASET, KEY, "fare_band", "age_band")


def apply_fitted_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin both tables using fare quartiles and equal-width age bins fitted on the training table.

    If the quartiles have duplicate edges, a warning is logged and every fare bin is null.
    """
    train = read_train(spark, data_dir)
    fare_bins, age_bins = run_concurrently(
        spark,
        [lambda: fills.fare_quartiles(train), lambda: reports.age_intervals(train)],
    )
    return read_both(spark, data_dir).select(
        DATASET,
        KEY,
        reports.distinct_bins_or_empty(fare_bins, "fare quartiles")
        .index(F.col("fare"))
        .alias("fare_bin"),
        age_bins.index(truncate(F.col("age"))).alias("age_bin"),
    )


def encode_with_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode sex, title and port using a user-supplied codebook table.

    An unknown sex maps to null, an unknown title to 0, and an unknown port sets ``refused``.
    """
    codebook = Codebook(read_table(spark, data_dir, "category_codes"))
    title = first_abbreviation(F.col("full_name"))
    port = F.coalesce("embarked", F.lit(codes.DEFAULT_PORT))
    encoded = codebook.encode(
        read_both(spark, data_dir), "sex", F.col("sex"), "sex_code"
    )
    encoded = codebook.encode(
        encoded, "title", title, "title_code", codes.OTHER_TITLE_CODE
    )
    encoded = codebook.encode(encoded, "embarked", port, "port_code")
    is_rejected = F.col("port_code").isNull().alias("refused")
    return encoded.select(
        DATASET, KEY, "sex_code", "title_code", "port_code", is_rejected
    )


def title_in(name: str) -> str:
    """Return the title in a name, or an empty string. Example of a user-defined text function."""
    return next((match[1] for match in re.finditer(ABBREVIATION_PATTERN, name)), "")


def apply_name_function(
    spark: SparkSession, data_dir: str, function: Callable[[str], str | None] = title_in
) -> DataFrame:
    """Derive a column by applying a Python text function to each passenger's name."""
    derived = apply_text_function(F.col("full_name"), function).alias("derived_value")
    return read_both(spark, data_dir).select(DATASET, KEY, derived)
