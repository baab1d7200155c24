"""Categorical encoding from a codebook table, for mappings stored as data rather than code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.operators.lookup import LookupTable


class Codebook:
    """Category codes from a table of ``feature``, ``raw_value`` and ``category_code``.

    Entries are deduplicated by feature and raw value, keeping the smallest code, so joining to the
    codebook never duplicates rows.
    """

    def __init__(self, entries: DataFrame):
        keys = ["feature", "raw_value"]
        codes_df = entries.groupBy(*keys).agg(F.min("category_code").alias("code"))
        self._codes = LookupTable.of(codes_df, keys)

    def encode(
        self,
        df: DataFrame,
        feature: str,
        value: Column,
        output_column: str,
        default: int | None = None,
    ) -> DataFrame:
        """Add each value's code as ``output_column``. Unmatched values get ``default``, or null."""
        entries = self._codes.table.where(F.col("feature") == feature)
        entries = entries.select(
            F.col("raw_value").alias("_spelling"), F.col("code").alias(output_column)
        )
        keyed_df = df.withColumn("_spelling", value)
        encoded_df = (
            self._codes.part(entries, ["_spelling"]).attach(keyed_df).drop("_spelling")
        )
        return (
            encoded_df
            if default is None
            else encoded_df.fillna({output_column: default})
        )
