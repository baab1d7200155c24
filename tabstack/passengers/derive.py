"""Stateless derived columns and validation rules for passenger records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.functions.categories import encode, merge_categories
from tabstack.functions.evaluation import evaluate_once
from tabstack.functions.missing import sentinel_to_null
from tabstack.functions.numeric import bin_index, flag, truncate
from tabstack.functions.text import first_abbreviation
from tabstack.operators.selection import any_invalid
from tabstack.passengers import codes
from tabstack.passengers.tables import LABEL


def with_family(df: DataFrame) -> DataFrame:
    """Add ``family_size`` (including the passenger) and ``is_alone`` (0 when unknown)."""
    family_size = F.col("sibsp").cast("bigint") + F.col("parch") + 1
    return df.withColumns(
        {"family_size": family_size.try_cast("int"), "is_alone": flag(family_size == 1)}
    )


def with_titles(df: DataFrame) -> DataFrame:
    """Add ``raw_title`` extracted from the name, the canonical ``title`` and its ``title_code``."""
    return (
        df.withColumn(
            "raw_title", evaluate_once(first_abbreviation(F.col("full_name")))
        )
        .withColumn("title", merge_categories(F.col("raw_title"), codes.MERGED_TITLES))
        .withColumn(
            "title_code",
            encode(F.col("title"), codes.TITLE_CODES, codes.OTHER_TITLE_CODE),
        )
    )


def with_bands(df: DataFrame) -> DataFrame:
    """Add ``fare_band`` and ``age_band`` using fixed bin edges. Age is binned in whole years."""
    return df.withColumns(
        {
            "fare_band": bin_index(F.col("fare"), codes.FARE_EDGES),
            "age_band": bin_index(truncate(F.col("age")), codes.AGE_EDGES),
        }
    )


def with_features(df: DataFrame) -> DataFrame:
    """Add the remaining features. Expects title columns and imputed age, fare and port."""
    return with_bands(with_family(df)).withColumns(
        {
            "sex_code": encode(F.col("sex"), codes.SEX_CODES),
            "port_code": encode(F.col("embarked"), codes.PORT_CODES),
        }
    )


def encode_without_imputation(df: DataFrame) -> DataFrame:
    """Encode valid passengers without imputing or truncating the age and fare columns."""
    return with_features(
        with_titles(accepted(df)).fillna({"embarked": codes.DEFAULT_PORT})
    )


def nullify_unknown_fares(df: DataFrame) -> DataFrame:
    """Replace the unknown-fare sentinel with null."""
    return df.withColumn("fare", sentinel_to_null(F.col("fare"), codes.UNKNOWN_FARE))


def sex_rule() -> Column:
    """Return the baseline prediction: 1 (survived) for female passengers, otherwise 0."""
    return flag(F.col("sex") == "female")


def faults(columns: Sequence[str]) -> dict[str, Column]:
    """Return the rejection condition for each validated column, including the label if present."""

    def is_null_or_not_in(column: str, allowed_values) -> Column:
        return F.col(column).isNull() | ~F.col(column).isin(*allowed_values)

    rules = {
        "pclass": F.col("pclass").isNull(),
        "sex": is_null_or_not_in("sex", codes.SEX_CODES),
        "embarked": ~F.col("embarked").isin(*codes.PORT_CODES),
    }
    return (
        {LABEL: is_null_or_not_in(LABEL, (0, 1)), **rules}
        if LABEL in columns
        else rules
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the passengers that are valid for encoding and, if labelled, for training."""
    return df.where(~any_invalid(faults(df.columns)))


def rejected(df: DataFrame, **extra_rules: Column) -> DataFrame:
    """Return the passengers that fail validation, adding a ``reason`` listing invalid columns."""
    rules = {**extra_rules, **faults(df.columns)}
    reason = F.concat_ws(
        ",", *[F.when(is_invalid, name) for name, is_invalid in rules.items()]
    )
    return df.where(any_invalid(rules)).withColumn("reason", reason)
