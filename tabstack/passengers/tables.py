"""Passenger table schemas and helpers for reading the tables from a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tabstack.concurrency import run_concurrently
from tabstack.sources.tables import read_table

KEY = "passenger_id"
LABEL = "survived"

# The column that identifies each row's source table after a union, and its values.
DATASET = "dataset"
TRAIN = "train"
TEST = "test"

TRAIN_TABLE = "passengers_train"
TEST_TABLE = "passengers_test"
MANIFEST_TABLE = "manifest_lines"
FEED_TABLE = "passenger_feed"

TRAIN_SCHEMA = StructType(
    [
        StructField(KEY, LongType(), nullable=False),
        StructField(LABEL, IntegerType()),
        StructField("pclass", IntegerType()),
        StructField("full_name", StringType()),
        StructField("sex", StringType()),
        StructField("age", DoubleType()),
        StructField("sibsp", IntegerType()),
        StructField("parch", IntegerType()),
        StructField("ticket", StringType()),
        StructField("fare", DoubleType()),
        StructField("cabin", StringType()),
        StructField("embarked", StringType()),
    ]
)
TEST_SCHEMA = StructType([field for field in TRAIN_SCHEMA if field.name != LABEL])
FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType(), nullable=False),
        StructField("sent_at", TimestampType()),
        *TEST_SCHEMA.toNullable(),
    ]
)
MANIFEST_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField(DATASET, StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line_text", StringType()),
    ]
)


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAIN_TABLE)


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEST_TABLE)


def read_both(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack(read_train(spark, data_dir), read_test(spark, data_dir))


def stack(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union train and test by name with a leading ``dataset`` column. Missing columns are null."""
    train = train.select(F.lit(TRAIN).alias(DATASET), "*")
    test = test.select(F.lit(TEST).alias(DATASET), "*")
    return train.unionByName(test, allowMissingColumns=True)


def map_passenger_tables(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transformation to each passenger table separately and union the results."""
    tasks = [
        lambda: transform(read_train(spark, data_dir)),
        lambda: transform(read_test(spark, data_dir)),
    ]
    return stack(*run_concurrently(spark, tasks))
