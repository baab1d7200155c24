"""Helpers for joining operator results back to input rows without column name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.operators.lookup import LookupTable

DOCUMENT_KEY = ("id_hash", "text_hash")


def document_key(id_column: str, text: str) -> dict[str, Column]:
    """Build a non-null composite key that distinguishes documents with null or duplicate ids."""
    hashes = F.xxhash64(id_column), F.xxhash64(
        F.col(text).cast("string"), F.isnull(text)
    )
    return dict(zip(DOCUMENT_KEY, hashes))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def pack_and_join(
    df: DataFrame, lookup: LookupTable, columns: Mapping[str, Column]
) -> DataFrame:
    """Pack each row into a ``row`` struct, add ``columns`` and left join ``lookup``.

    ``columns`` are evaluated against ``df`` and must include the lookup table's join keys.
    """
    return lookup.attach(df.select(F.struct("*").alias("row"), *alias_columns(columns)))


def unpack_rows(
    df: DataFrame, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct from :func:`pack_and_join`, adding or replacing ``columns``."""
    row = F.col("row")
    for name, column in (columns or {}).items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")
