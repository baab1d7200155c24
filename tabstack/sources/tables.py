"""Readers for Parquet tables and well-formed CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180: embedded quotes are doubled, and whitespace is part of the value.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with a header. Empty fields become null and malformed lines raise an error.

    If no schema is given it is inferred, which costs an extra pass over the files. To quarantine
    malformed lines instead of failing, use :mod:`tabstack.sources.csv_lines`.
    """
    reader = spark.read.options(**CSV_DIALECT, header=True, mode="FAILFAST")
    return reader.csv(path, schema=schema, inferSchema=schema is None)
