import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstack.llm import queries
from tabstack.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    shard_for_key,
    write_shards,
)
from tests.llm import corpus


def reference_jump_hash(key, n_shards):
    shard = next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_slots_are_contiguous(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected_slots)


@pytest.mark.parametrize("n_shards", [1, 2, 40, 100_000])
def test_vectorised_jump_hash_matches_reference(n_shards):
    keys = np.random.default_rng(0).integers(0, 2**64, 2000, np.uint64)
    expected = [reference_jump_hash(key, n_shards) for key in keys.tolist()]
    assert jump_hash(keys, n_shards).tolist() == expected


def test_adding_shards_moves_rows_only_to_new_shards(spark):
    df = spark.range(50_000).withColumn("before", shard_for_key("id", 8))
    resharded_df = df.withColumn("shard", shard_for_key(F.col("id").cast("string"), 10))
    assert all(
        4700 < size < 5300
        for _, size in resharded_df.groupBy("shard").count().collect()
    )
    assert corpus.row_multiset(
        find_rows_to_move(df, "id", 8, 10)
    ) == corpus.row_multiset(resharded_df.where("before != shard"))


def test_slots_are_independent_of_partitioning_with_skewed_key(spark, set_conf):
    df = spark.range(6000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    baseline = assign_shards(df, "key", 5, tie_breakers=["id"]).collect()
    assert_slots_are_contiguous(baseline)
    assert len({row.shard for row in baseline if row.key is None}) == 1
    set_conf("spark.sql.shuffle.partitions", 37)
    assert set(assign_shards(df.repartition(3), "key", 5, ["id"]).collect()) == set(
        baseline
    )


def test_write_shards_preserves_edge_case_rows(spark, awkward_docs, tmp_path):
    write_shards(assign_shards(awkward_docs, "doc_id", 3), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_slots_are_contiguous(written_df.collect())
    assert corpus.row_multiset(written_df.drop("shard", "slot")) == corpus.row_multiset(
        awkward_docs
    )


def test_shard_assignment_satisfies_invariants(spark, any_dir):
    rows = queries.shard_assignment(spark, any_dir).collect()
    assert_slots_are_contiguous(rows)
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in rows
    )
    documents = corpus.read_rows(any_dir, "documents", "doc_id", "text")
    payloads = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    expected = Counter(
        (doc_id, len(payload) + 16, zlib.crc32(payload), "key")
        for doc_id, payload in payloads
    )
    assert Counter(row[:4] for row in rows) == expected
