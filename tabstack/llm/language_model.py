"""Score texts with an n-gram language model of any size, trained on the corpus itself.

N-grams are not pruned, so the model grows with the corpus and is never collected or broadcast.
Instead, the texts are packed into blocks of bounded size, and for each n-gram order:

1. each block sends its distinct n-grams (64-bit keys and local counts) to key-partitioned shards;
2. each shard aggregates the counts and returns to each block the global counts of its keys.

Each block can then build its part of the :mod:`tabstack.llm.automaton` and score its texts locally.
A block emits each key once regardless of its frequency, which avoids skew across shards. All keys
from one block to one shard are shuffled as a single row, and the response contains only counts.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.llm.automaton import BackoffAutomaton, TokenTotals
from tabstack.llm.batches import (
    PACKED_PARQUET_OPTIONS,
    Ragged,
    iter_chunks,
    to_utf8_bytes,
)
from tabstack.llm.ngrams import NgramLevel, TextBlock
from tabstack.workspace import short_lived_shuffles, stage_to_parquet

BLOCK_BYTES = 6 * 1024 * 1024
KEYS_PER_SHARD = 2 * 1024 * 1024

_RESPONSE_PARQUET_OPTIONS = PACKED_PARQUET_OPTIONS | {"compression": "zstd"}
_REQUEST_SCHEMA = "block int, shard int, keys binary, counts binary"
_RESPONSE_SCHEMA = "block int, shard int, counts binary, n_seen long"
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``is_training`` is true (not null).

    Each text is tokenized into ASCII-lowercased words plus an end token. Null and empty texts have
    only the end token, and long texts are not truncated. Duplicate rows are counted and scored
    once per occurrence. With no training rows every score is 0, and an empty input gives an empty
    result. Other input columns are ignored. The output columns are:

    * ``doc_id``, which is passed through and may be null, and ``is_training``;
    * ``n_tokens`` and ``n_known``: the token count, and how many tokens occur in the training data;
    * ``base_score`` and ``score``: the log10 probability of the text under the unigram model and
      under the full model;
    * ``train_tokens``: the total number of tokens in the training data.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, not {order}")
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
        to_utf8_bytes(text).alias("text"),
    )
    blocks = stage_to_parquet(_blocks(texts, block_bytes), PACKED_PARQUET_OPTIONS)
    stats = blocks.agg(
        F.sum("n_tokens"), F.sum("n_training"), F.count("*"), F.max("turn")
    ).first()
    n_tokens, n_training, n_blocks, max_chunk_index = (stat or 0 for stat in stats)
    blocks = blocks.withColumn(
        "block", F.col("source") * (max_chunk_index + 1) + F.col("turn")
    )
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_tokens / KEYS_PER_SHARD)
    )
    with short_lived_shuffles(spark):
        responses_by_order = [
            stage_to_parquet(
                _corpus_counts(blocks, n, n_shards), _RESPONSE_PARQUET_OPTIONS
            )
            for n in range(1, order + 1)
        ]
    totals = TokenTotals(
        n_training, responses_by_order[0].agg(F.sum("n_seen")).first()[0] or 0
    )

    def score_block(block_table: pa.Table, block_responses: pa.Table) -> pa.Table:
        row = block_table.to_struct_array()[0]
        block, levels = _deserialize_block(row, order)
        block_responses = block_responses.sort_by("shard")
        counts = [
            _restore_key_order(
                block_responses.filter(block_responses["n"].to_numpy() == n),
                level,
                n_shards,
            )
            for n, level in enumerate(levels, 1)
        ]
        word_ids = block.words.values
        starts = block.words.offsets[:-1]
        unigram_log_probs = np.log10(totals.word_probability(counts[0]))
        return pa.table(
            {
                "doc_id": row["doc_ids"].values,
                "is_training": row["is_training"].values,
                "n_tokens": block.words.lengths,
                "n_known": np.add.reduceat(
                    (counts[0] > 0)[word_ids], starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(unigram_log_probs[word_ids], starts),
                "score": BackoffAutomaton.of(levels, counts, totals).score(block.words),
            }
        )

    responses = reduce(DataFrame.unionByName, responses_by_order).drop("n_seen")
    schema = f"doc_id {texts.schema[0].dataType.simpleString()}, is_training boolean, {_SCORE_SCHEMA}"
    grouped_blocks, responses = (
        df.repartitionById(max(1, n_blocks), "block").groupBy("block")
        for df in (blocks, responses)
    )
    scores = grouped_blocks.cogroup(responses).applyInArrow(score_block, schema)
    return scores.withColumn("train_tokens", F.lit(totals.n_tokens).cast("long"))


def _blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, keyed by partition id (``source``) and chunk index (``turn``)."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_index, chunk in enumerate(iter_chunks(batches, "text", block_bytes)):
            block = TextBlock.of(chunk["text"])
            offsets = [0, len(chunk)]
            words, keys = block.pack()
            yield pa.record_batch(
                {
                    "turn": pa.array([chunk_index], pa.int32()),
                    "doc_ids": pa.ListArray.from_arrays(offsets, chunk["doc_id"]),
                    "is_training": pa.ListArray.from_arrays(
                        offsets, chunk["is_training"]
                    ),
                    "n_tokens": [len(block.words.values)],
                    "n_training": [
                        block.words.lengths[np.asarray(chunk["is_training"])].sum()
                    ],
                    "words": [words],
                    "keys": [keys],
                }
            )

    schema = (
        f"turn int, doc_ids array<{texts.schema[0].dataType.simpleString()}>, "
        "is_training array<boolean>, n_tokens long, n_training long, words binary, keys binary"
    )
    return texts.mapInArrow(serialize_blocks, schema).withColumn(
        "source", F.spark_partition_id()
    )


def _deserialize_block(
    row: pa.StructScalar, order: int
) -> tuple[TextBlock, list[NgramLevel]]:
    block = TextBlock.unpack(
        *[row[name].as_py() for name in ("words", "keys", "n_tokens")]
    )
    return block, list(block.levels(np.asarray(row["is_training"].values), order))


def _corpus_counts(blocks: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Return the global training counts of each block's n-grams, one row per block and shard.

    Summing ``n_seen`` over all rows gives the number of distinct n-grams in the training data.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            level = _deserialize_block(row, n)[1][-1]
            shard_ids, sort_order = _route_to_shards(level.key, n_shards)
            target_shards, sizes = np.unique(shard_ids, return_counts=True)
            yield pa.record_batch(
                {
                    "block": np.full(
                        len(target_shards), row["block"].as_py(), np.int32
                    ),
                    "shard": target_shards.astype(np.int32),
                    "keys": Ragged.of_lengths(level.key[sort_order], sizes).to_binary(),
                    "counts": Ragged.of_lengths(
                        level.count[sort_order], sizes
                    ).to_binary(),
                }
            )

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        keys = Ragged.of_binary(requests["keys"].combine_chunks(), np.uint64)
        counts = Ragged.of_binary(requests["counts"].combine_chunks(), np.uint32)
        key_ids = np.unique(keys.values, return_inverse=True)[1]
        totals = np.bincount(key_ids, counts.values).astype(np.int64)
        n_seen = np.zeros(len(requests), np.int64)
        n_seen[0] = np.count_nonzero(totals)
        response = {
            "counts": Ragged(totals[key_ids], keys.offsets).to_binary(),
            "n_seen": n_seen,
        }
        return pa.table(
            {"block": requests["block"], "shard": requests["shard"], **response}
        )

    requests = blocks.drop("doc_ids").mapInArrow(build_requests, _REQUEST_SCHEMA)
    shards = requests.repartitionById(n_shards, "shard").groupBy("shard")
    return shards.applyInArrow(aggregate_shard, _RESPONSE_SCHEMA).withColumn(
        "n", F.lit(n)
    )


def _route_to_shards(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's shard id and the indices that stably sort the keys by shard."""
    shard_ids = (keys % n_shards).astype(np.min_scalar_type(n_shards))
    return shard_ids, np.argsort(shard_ids, kind="stable")


def _restore_key_order(
    responses: pa.Table, level: NgramLevel, n_shards: int
) -> np.ndarray:
    counts = np.empty(len(level.key), np.int64)
    shard_ordered_counts = Ragged.of_binary(
        responses["counts"].combine_chunks(), np.int64
    ).values
    counts[_route_to_shards(level.key, n_shards)[1]] = shard_ordered_counts
    return counts
