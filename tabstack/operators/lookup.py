"""Skew-tolerant joins to a lookup table of any size with one row per key."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, LongType, StringType

from tabstack.limits import BROADCAST_BYTES
from tabstack.workspace import checkpoint_eagerly

_SLOTS_PER_PARTITION = 32
_SALTS_PER_PARTITION = 4
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


@dataclass(frozen=True)
class LookupTable:
    """A materialised table with at most one row per key, broadcast in joins if small enough."""

    table: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    can_broadcast: bool

    @classmethod
    def of(cls, lookup_df: DataFrame, join_keys: Sequence[str]) -> "LookupTable":
        return cls.of_stored(checkpoint_eagerly(lookup_df), join_keys)

    @classmethod
    def of_stored(cls, lookup_df: DataFrame, join_keys: Sequence[str]) -> "LookupTable":
        """Create a lookup from an already written or checkpointed table that is cheap to reread."""
        n_rows, n_bytes = _measure(lookup_df)
        return cls(
            lookup_df,
            tuple(join_keys),
            n_rows,
            n_bytes <= BROADCAST_BYTES.of(lookup_df.sparkSession),
        )

    def part(self, lookup_df: DataFrame, join_keys: Sequence[str]) -> "LookupTable":
        """Create a lookup from a filtered or renamed ``self.table``, reusing its size estimate."""
        return replace(self, table=lookup_df, keys=tuple(join_keys))

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the table ('left', 'inner', 'semi' or 'anti'). Null keys never match."""
        if self.can_broadcast:
            return df.join(F.broadcast(self.table), list(self.keys), how)
        return _salted_join(df, self.table, list(self.keys), how)


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row of ``df`` to the row of ``lookup_df`` with the same join keys."""
    return LookupTable.of(lookup_df, join_keys).attach(df, how)


def _measure(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated hash table size in bytes."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast(
        "bigint"
    )
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            # A nested value's string length is an upper bound on its element count.
            as_string = F.col(field.name).cast("string")
            row_bytes += F.coalesce(F.octet_length(as_string), F.lit(0)) * _FIELD_BYTES
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return n_rows, n_bytes or 0


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting hot keys (including null) to spread them across partitions.

    Rows are first counted in a fixed number of hash slots, which needs very little shuffling. A
    slot is hot if it exceeds the average partition size, so there are fewer hot slots than
    partitions. Each gets salts in proportion to its size, and its lookup rows are replicated for
    every salt.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(lookup_df.schema[key].dataType) for key in join_keys]
    )
    slot = F.pmod(key_hash, F.lit(n_partitions * _SLOTS_PER_PARTITION))
    slot_sizes = dict(df.groupBy(slot).count().collect())
    avg_partition_size = sum(slot_sizes.values()) / n_partitions
    salt_counts = {
        hot_slot: math.ceil(_SALTS_PER_PARTITION * size / avg_partition_size)
        for hot_slot, size in slot_sizes.items()
        if size > avg_partition_size
    }
    if not salt_counts:
        return df.join(lookup_df, join_keys, how)
    hot_slots_df = spark.createDataFrame(
        pa.table({"_slot": [*salt_counts], "_n_salts": [*salt_counts.values()]})
    )

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        input_df = input_df.join(
            F.broadcast(hot_slots_df), slot == F.col("_slot"), "left"
        )
        return input_df.withColumn("_salt", salt).drop("_slot", "_n_salts")

    n_salts = F.coalesce("_n_salts", F.lit(1))
    # Derive the salt from ids rather than at random so that it is the same across task retries.
    id_columns = [
        field.name for field in df.schema if isinstance(field.dataType, LongType)
    ]
    salted_df = with_salt(
        df, F.pmod(F.xxhash64(F.spark_partition_id(), *id_columns), n_salts)
    )
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    # dropDuplicates tells Spark the keys are unique, so it can eliminate this join wherever the
    # lookup columns are unused, such as when a later lookup counts its slots.
    salted_keys = [*join_keys, "_salt"]
    return salted_df.join(
        replicated_df.dropDuplicates(salted_keys), salted_keys, how
    ).drop("_salt")
