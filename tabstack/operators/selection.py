"""Row selection by key list, missing values or validation rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.functions.missing import col_nan_as_null


def select_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose unique key is in ``keys_df``, once each, with match count ``n_listed``."""
    return df.join(keys_df.groupBy(key).agg(F.count("*").alias("n_listed")), key)


def exclude_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose unique key is not in ``keys_df``. Null keys in ``keys_df`` are ignored."""
    return df.join(keys_df.select(key).distinct(), key, "anti")


def locate_invalid(
    df: DataFrame, rules: Mapping[str, Column], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per invalid value: ``*keep_cols``, ``column_name`` and ``bad_value`` (string).

    ``rules`` maps each column name to a condition that is true when its value is invalid.
    """
    checks = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("bad_value"),
            is_invalid.alias("is_faulty"),
        )
        for column, is_invalid in rules.items()
    ]
    invalid_df = df.where(any_invalid(rules))
    return (
        invalid_df.select(*keep_cols, F.inline(F.array(*checks)))
        .where("is_faulty")
        .drop("is_faulty")
    )


def locate_missing(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per null or NaN value in ``columns``: ``*keep_cols`` and ``column_name``."""
    rules = {column: col_nan_as_null(df, column).isNull() for column in columns}
    return locate_invalid(df, rules, keep_cols).drop("bad_value")


def any_invalid(rules: Mapping[str, Column]) -> Column:
    """Return a non-null boolean column that is true if any condition in ``rules`` is true."""
    has_invalid = F.lit(False)
    for is_invalid in rules.values():
        has_invalid |= is_invalid
    return F.coalesce(has_invalid, F.lit(False))
