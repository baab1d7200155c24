"""Run a training algorithm over pattern counts on Spark.

Algorithms access the data only through aggregates over all patterns. The measured size of the
counts selects one of two execution strategies, which produce the same model:

* Up to ``spark.tabstack.patternsPerTask`` patterns (as with encoded features at any row count),
  each independent part of a model is trained in a single task, and a pass needs no Spark job.
* Above that limit, patterns are hash-partitioned into blocks of at most that size, which stay
  distributed. Each pass is then a Spark job that collects only bounded-size aggregates. Large
  aggregates are merged in a shuffle and pruned on the executors before being collected.
"""

import copy
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache, partial
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, StructType

from tabstack.concurrency import run_concurrently
from tabstack.learning.blocks import Block, FeatureBins, least_values, to_feature_matrix
from tabstack.learning.counts import PatternCounts, feature_value
from tabstack.limits import BUCKETS_PER_PASS, PATTERNS_PER_TASK
from tabstack.shipping import preserialize
from tabstack.workspace import cached, checkpoint_eagerly, short_lived_shuffles

# Maps a [feature, pattern] array to one score per pattern.
Scorer = Callable[[np.ndarray], np.ndarray]
# Returns arrays, or lists or tuples of arrays, whose size does not grow with the data.
BlockAggregator = Callable[[Block], Any]
# Combines a list of partial aggregates into one aggregate of the same type.
Merge = Callable[[list], Any]

_BLOCKS_PER_PARTITION = 32
_MIN_BLOCK_FRACTION = 1 / 8
_SCORERS_PER_CHECKPOINT = 16
_RESULTS_PER_MERGE = 16
_RESULT_SCHEMA = StructType().add("result", BinaryType())
_SHARD_SCHEMA = StructType().add("share", IntegerType()).add("result", BinaryType())


class ShardedPruner(NamedTuple):
    """Defines how to prune an aggregate without changing the decision based on it.

    ``deal(n, result)`` splits a result into n shards (at most ``n_shares``) that are merged
    independently. ``sift`` prunes a shard after it has been merged across all blocks.
    """

    n_shares: int
    deal: Callable[[int, Any], list]
    sift: Callable[[Any], Any]


class Passes(Protocol):
    """Data access interface for training algorithms."""

    bins: FeatureBins
    n_features: int
    n_patterns: int
    n_buckets: int

    def total(
        self,
        measure: BlockAggregator,
        merge: Merge = sum,
        pruner: ShardedPruner | None = None,
    ) -> Any:
        """Merge the results of ``measure`` over all blocks, pruning only when distributed."""

    def add_to_margin(self, scorer: Scorer) -> None:
        """Add the scorer's output to each pattern's margin."""

    def holding(self, statistics: BlockAggregator) -> AbstractContextManager["Passes"]:
        """Yield passes over blocks whose ``statistics`` are precomputed by the given function."""


class Trainer(Protocol):
    """Training algorithm whose model is a small table made of independently trained parts."""

    model_schema: pa.Schema
    n_parts: int

    def train(self, passes: Passes, part: int) -> pa.Table: ...


def run_training(trainer: Trainer, counts: PatternCounts) -> DataFrame:
    """Return the trained model as a DataFrame, which is empty if there is no training data."""
    if counts.fits_in_task:
        return _train_in_tasks(trainer, counts)
    spark = counts.table.sparkSession
    parts = [trainer.model_schema.empty_table()]
    if not counts.table.isEmpty():
        with ClusterPasses(counts) as passes:
            tasks = [
                partial(trainer.train, passes, part) for part in range(trainer.n_parts)
            ]
            parts += run_concurrently(spark, tasks)
    return spark.createDataFrame(pa.concat_tables(parts).combine_chunks())


def count_labels(passes: Passes) -> np.ndarray:
    """Return the negative and positive row counts."""
    return passes.total(lambda block: block.counts.sum(axis=1))


def _train_in_tasks(trainer: Trainer, counts: PatternCounts) -> DataFrame:
    train = _make_training_task(
        trainer, counts.features, BUCKETS_PER_PASS.of(counts.table.sparkSession)
    )

    def train_part(key: tuple, patterns: pa.Table) -> pa.Table:
        return train(patterns, key[0].as_py())

    part_id = F.explode(F.sequence(F.lit(0), F.lit(trainer.n_parts - 1)))
    parts_df = counts.table.withColumn("_part", part_id).repartitionById(
        trainer.n_parts, "_part"
    )
    return parts_df.groupBy("_part").applyInArrow(
        train_part, from_arrow_schema(trainer.model_schema)
    )


@lru_cache(maxsize=16)
def _make_training_task(
    trainer: Trainer, features: tuple[str, ...], n_buckets: int
) -> Callable:
    """Build a pre-serialized training function, cached for reuse across folds."""
    return preserialize(
        lambda patterns, part: trainer.train(
            TaskPasses(patterns, features, n_buckets), part
        )
    )


class TaskPasses:
    """Runs passes over a single in-memory block within one task."""

    def __init__(self, patterns: pa.Table, features: tuple[str, ...], n_buckets: int):
        self.bins = FeatureBins.of(
            least_values([to_feature_matrix(patterns, features)])
        )
        self._block = Block.of(patterns, features, self.bins)
        self.n_features, self.n_patterns = self._block.values.shape
        self.n_buckets = n_buckets

    def total(
        self,
        measure: BlockAggregator,
        merge: Merge = sum,
        pruner: ShardedPruner | None = None,
    ) -> Any:
        return measure(self._block)

    def add_to_margin(self, scorer: Scorer) -> None:
        self._block.margin += scorer(self._block.values)

    @contextmanager
    def holding(self, statistics: BlockAggregator) -> Iterator["TaskPasses"]:
        self._block.statistics = statistics(self._block)
        yield self


class ClusterPasses:
    """Runs passes over blocks that are cached across the cluster and backed by a checkpoint.

    Immutable data is checkpointed once. New margin terms are applied on the fly, and only the
    margins are checkpointed periodically, co-partitioned with the blocks. This keeps the cost of a
    pass stable during training, and losing an executor only requires rereading its blocks.
    """

    def __init__(self, counts: PatternCounts):
        spark = counts.table.sparkSession
        features = counts.features
        n_full_blocks = counts.n_patterns / PATTERNS_PER_TASK.of(spark)
        n_small_blocks = math.ceil(n_full_blocks / _MIN_BLOCK_FRACTION)
        self._n_partitions = max(
            min(n_small_blocks, spark.sparkContext.defaultParallelism),
            math.ceil(n_full_blocks / _BLOCKS_PER_PARTITION),
        )
        n_blocks = math.ceil(n_full_blocks / self._n_partitions) * self._n_partitions
        self.n_features = len(features)
        self.n_patterns = counts.n_patterns
        self.n_buckets = BUCKETS_PER_PASS.of(spark)

        def iter_bin_values(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[list[np.ndarray]]:
            return (
                least_values([to_feature_matrix(batch, features)]) for batch in batches
            )

        counts_df = counts.table.coalesce(self._n_partitions)
        self.bins = bins = FeatureBins.of(
            self._merged(counts_df, iter_bin_values, least_values)
        )

        def serialize_block(key: tuple, patterns: pa.Table) -> pa.Table:
            constants = pickle.dumps(Block.of(patterns, features, bins).constants)
            return pa.table({"_block": pa.array([key[0]]), "constants": [constants]})

        block_id = F.pmod(
            F.xxhash64(*map(feature_value, features)), F.lit(n_blocks)
        ).cast("int")
        grouped = self._by_block(counts.table.withColumn("_block", block_id)).groupBy(
            "_block"
        )
        blocks_df = checkpoint_eagerly(
            grouped.applyInArrow(serialize_block, "_block int, constants binary")
        )
        self._blocks = blocks_df.persist()
        self._constants = self._by_block(blocks_df)
        self._replaceable = blocks_df
        self._scorers: list[Scorer] = []
        self._has_small_tasks = n_full_blocks < self._n_partitions
        self._statistics: BlockAggregator | None = None

    def __enter__(self) -> "ClusterPasses":
        return self

    def __exit__(self, *_) -> None:
        self._replaceable.unpersist()
        self._constants.unpersist()

    def total(
        self,
        measure: BlockAggregator,
        merge: Merge = sum,
        pruner: ShardedPruner | None = None,
    ) -> Any:
        results_of = partial(
            _aggregate_blocks, preserialize(measure), self._statistics, self._scorers
        )
        if pruner:
            return self._sifted(results_of, merge, pruner)
        return self._merged(self._blocks, results_of, merge)

    def add_to_margin(self, scorer: Scorer) -> None:
        self._scorers = [*self._scorers, scorer]
        if len(self._scorers) == _SCORERS_PER_CHECKPOINT:
            margins_df = checkpoint_eagerly(
                self._derived("_block", "margin", lambda block: block.margin)
            )
            self._replaceable.unpersist()
            self._replaceable = margins_df = self._by_block(margins_df).persist()
            if not self._constants.is_cached:
                self._constants.persist()
            self._blocks = self._constants.join(
                margins_df.hint("shuffle_hash"), "_block"
            )
            self._scorers = []

    @contextmanager
    def holding(self, statistics: BlockAggregator) -> Iterator["ClusterPasses"]:
        """Yield a view with cached block statistics.

        With less than one full block per task, they are recomputed instead, as caching costs more.
        """
        view = copy.copy(self)
        if self._has_small_tasks:
            view._statistics = preserialize(statistics)
            yield view
            return
        with cached(
            self._derived("constants", "statistics", statistics)
        ) as view._blocks:
            view._scorers = []
            yield view

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_partitions, "_block")

    def _derived(self, kept: str, name: str, compute: BlockAggregator) -> DataFrame:
        """Return the passthrough column ``kept`` and a column ``name`` computed from each block."""
        derive = partial(
            _derive_column, kept, name, preserialize(compute), self._scorers
        )
        schema = StructType([self._blocks.schema[kept]]).add(name, BinaryType())
        return self._blocks.mapInArrow(preserialize(derive), schema)

    def _merged(
        self, df: DataFrame, results_of: Callable[..., Iterable], merge: Merge
    ) -> Any:
        """Merge results within each partition, then tree-reduce across partitions."""
        merge_fn = partial(preserialize(_merge_partition), preserialize(merge))
        partials_df = df.mapInArrow(
            partial(merge_fn, preserialize(results_of)), _RESULT_SCHEMA
        )
        n_partials = self._n_partitions
        while n_partials > _RESULTS_PER_MERGE:
            n_partials = math.ceil(n_partials / _RESULTS_PER_MERGE)
            partials_df = (
                partials_df.withColumn("source", F.spark_partition_id())
                .repartitionById(n_partials, "source")
                .sortWithinPartitions("source")
                .mapInArrow(partial(merge_fn, _deserialize_results), _RESULT_SCHEMA)
            )
        return merge([pickle.loads(row.result) for row in partials_df.collect()])

    def _sifted(
        self, results_of: Callable[..., Iterable], merge: Merge, pruner: ShardedPruner
    ) -> Any:
        """Shard each partition's result, then merge and prune each shard in its own task."""
        n_shards = min(pruner.n_shares, self._n_partitions)
        split_fn = partial(preserialize(pruner.deal), n_shards)
        shard_fn = partial(
            preserialize(_shard_partition),
            split_fn,
            preserialize(merge),
            preserialize(results_of),
        )
        prune_fn = partial(
            preserialize(_prune_shard), preserialize(pruner.sift), preserialize(merge)
        )
        with short_lived_shuffles(self._blocks.sparkSession):
            shards_df = (
                self._blocks.mapInArrow(shard_fn, _SHARD_SCHEMA)
                .withColumn("source", F.spark_partition_id())
                .repartitionById(n_shards, "share")
                .sortWithinPartitions("source")
                .mapInArrow(prune_fn, _RESULT_SCHEMA)
            )
            return merge([pickle.loads(row.result) for row in shards_df.collect()])


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _deserialize_block(row: pa.RecordBatch, scorers: list[Scorer]) -> Block:
    """Deserialize a block and apply the pending scorers to its margin."""
    fields = {
        col: pickle.loads(row[col][0].as_buffer())
        for col in row.column_names
        if col != "_block"
    }
    block = Block(*fields.pop("constants"), **fields)
    block.margin = sum((scorer(block.values) for scorer in scorers), block.margin)
    return block


def _aggregate_blocks(
    measure: BlockAggregator,
    statistics: BlockAggregator | None,
    scorers: list[Scorer],
    batches: Iterator[pa.RecordBatch],
) -> Iterator:
    for row in _iter_rows(batches):
        block = _deserialize_block(row, scorers)
        if statistics:
            block.statistics = statistics(block)
        yield measure(block)


def _derive_column(
    kept: str,
    name: str,
    compute: BlockAggregator,
    scorers: list[Scorer],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        result = pickle.dumps(compute(_deserialize_block(row, scorers)))
        yield pa.record_batch({kept: row[kept], name: [result]})


def _deserialize_results(batches: Iterator[pa.RecordBatch]) -> Iterator:
    return (pickle.loads(row["result"][0].as_buffer()) for row in _iter_rows(batches))


def _merge_partition(
    merge: Merge, results_of: Callable[..., Iterable], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (merged := _reduce_results(merge, results_of(batches))) is not None:
        yield pa.record_batch({"result": [pickle.dumps(merged)]})


def _shard_partition(
    deal: Callable[[Any], list],
    merge: Merge,
    results_of: Callable[..., Iterable],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (merged := _reduce_results(merge, results_of(batches))) is not None:
        shards = list(map(pickle.dumps, deal(merged)))
        yield pa.record_batch(
            {"share": np.arange(len(shards), dtype=np.int32), "result": shards}
        )


def _prune_shard(
    sift: Callable[[Any], Any], merge: Merge, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (merged := _reduce_results(merge, _deserialize_results(batches))) is not None:
        yield pa.record_batch({"result": [pickle.dumps(sift(merged))]})


def _reduce_results(merge: Merge, results: Iterable) -> Any:
    """Merge results incrementally, keeping only two in memory. Return ``None`` for empty input."""
    merged = None
    for result in results:
        merged = result if merged is None else merge([merged, result])
    return merged
