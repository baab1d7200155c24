"""Shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. When shards
are added, rows move only to the new shards, and only as many as are needed to rebalance.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstack.llm.rows import pack_and_join, alias_columns, unpack_rows
from tabstack.operators.lookup import LookupTable
from tabstack.sources.sinks import publish

# The multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = np.uint64(2862933555777941757)
_RANGES_PER_PARTITION = 8


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each unsigned 64-bit key to a shard in about ln(n_shards) jumps."""
    shards = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        keys = keys * _MULTIPLIER + 1
        next_shards = (
            (shards[active] + 1.0) * (2.0**31 / ((keys >> 33) + 1))
        ).astype(np.int64)
        in_range = next_shards < n_shards
        active, keys = active[in_range], keys[in_range]
        shards[active] = next_shards[in_range]
    return shards


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the zero-based shard for ``key``. Keys are hashed as strings; null is a valid key."""
    if not 1 <= n_shards < 2**31:
        raise ValueError(f"the number of shards must be a positive int, not {n_shards}")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return jump_hash_udf(
        F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
    )


def assign_shards(
    df: DataFrame, key: str, n_shards: int, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and ``tie_breakers``, giving a deterministic shuffle. If
    keys are not unique, pass tie breakers to order and distribute rows that share a key. Rows that
    still tie, including exact duplicates, get adjacent slots. Null is a valid key, and empty input
    gives empty output. Existing ``shard`` and ``slot`` columns are replaced; others pass through.

    To avoid numbering an entire shard in one task, each shard is split into hash ranges. A row's
    slot is its index within its range plus the total row count of the preceding ranges.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = shard_for_key(key, n_shards)
    sort_hash = F.xxhash64(F.lit("slot"), key, *tie_breakers)
    n_bits = math.ceil(_RANGES_PER_PARTITION * n_partitions / n_shards).bit_length()
    range_key = {"shard": shard, "stretch": F.shiftright(sort_hash, 64 - n_bits)}

    sizes = df.select(alias_columns(range_key)).groupBy(*range_key).count()
    cumsum = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch"))
    offsets = LookupTable.of(
        sizes.select(*range_key, (cumsum - F.col("count")).alias("start")), range_key
    )

    row_index = F.row_number().over(Window.partitionBy(*range_key).orderBy("draw")) - 1
    indexed = pack_and_join(df, offsets, range_key | {"draw": sort_hash}).withColumn(
        "within", row_index
    )
    return unpack_rows(
        indexed, {"shard": F.col("shard"), "slot": F.col("start") + F.col("within")}
    )


def find_rows_to_move(
    df: DataFrame, key: str, n_shards: int, target_n_shards: int
) -> DataFrame:
    """Return the rows that move when scaling to ``target_n_shards``, with their new ``shard``."""
    resharded = df.withColumn("shard", shard_for_key(key, target_n_shards))
    return resharded.where(F.col("shard") >= n_shards)


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards`, partitioned by shard and sorted by slot."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    publish(df.sparkSession, ordered.write.partitionBy("shard").parquet, path)
