"""Helpers to validate, drop, clean and assemble DataFrame columns."""

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstack.functions.missing import col_nan_as_null


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Fail fast if required columns are missing, listing all of them in the error."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing_columns)}"
        )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising if any are missing so that a typo cannot cause label leakage."""
    require_columns(df, columns)
    return df.drop(*columns)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return df.select(
        *[col_nan_as_null(df, column).alias(column) for column in df.columns]
    )


def with_feature_vector(
    df: DataFrame,
    features: Sequence[str],
    output_column: str = "features",
    for_mllib: bool = False,
) -> DataFrame:
    """Assemble the features, in order and unscaled, into an array of doubles or an MLlib vector."""
    feature_array = F.array(*[F.col(feature).cast("double") for feature in features])
    return df.withColumn(
        output_column, array_to_vector(feature_array) if for_mllib else feature_array
    )
