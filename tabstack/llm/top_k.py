"""Exact top-k search by inner product, for query and candidate sets of any size.

Candidates are bucketed by L2 norm, and each bucket is hash-partitioned by id into shards of bounded
size, so vectors with the same norm do not skew one task. An initial search over the highest-norm
candidates gives each query a lower bound on its top-k scores. Queries are then routed, in blocks of
bounded size, only to shards whose norms are large enough to reach that bound. Each task searches
one shard for one block with :mod:`tabstack.llm.norm_buckets` and emits at most k results per query.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstack.llm.batches import Ragged
from tabstack.llm.norm_buckets import NO_SCORE, Hits, Vectors, search
from tabstack.workspace import stage_to_parquet

# Norms within a bucket differ by less than this factor, so there are at most about 250 buckets.
_LENGTH_CLASS_RATIO = 1.25
_MAX_QUERIES_PER_SEARCH = 2048
_ROUNDING_TOLERANCE = 1e-9


class SearchLimits(NamedTuple):
    """Approximate size limits, in vector components, of a shard, query block and initial search."""

    shard: int = 4 * 1024 * 1024
    block: int = 4 * 1024 * 1024
    first_search: int = 256 * 1024


def quantise(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or not finite."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "vector",
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top k hits.

    Ids and components are integers (see :func:`quantise`), so scores are exact; scores that
    overflow 64 bits are clipped. Ties are broken by ascending id, and a query never matches its own
    id. Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping
    the minimum vector. Shorter vectors, including empty ones, are zero-padded. Other columns are
    ignored. A query with fewer than k candidates returns all of them, so an empty table on either
    side gives an empty result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries, candidates = (
        stage_to_parquet(_prepare_vectors(df, id_column, vector))
        for df in (queries, candidates)
    )
    n_queries, query_dim = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    bucket_stats_df = candidates.groupBy("class").agg(
        F.count("*").alias("n"),
        F.max("length").alias("length"),
        F.max(F.size("vector")).alias("width"),
    )
    buckets = sorted(bucket_stats_df.collect(), reverse=True)
    dim = max(1, query_dim or 0, *[bucket.width for bucket in buckets])

    n_initial = max(k + 1, limits.first_search // dim)
    initial_candidates = candidates.orderBy(F.desc("length"), "id").limit(n_initial)
    queries = _with_score_floor(
        queries, initial_candidates.select("id", "vector").toArrow(), k, dim
    )

    n_blocks = max(1, math.ceil(n_queries * dim / limits.block))
    n_tasks = queries.sparkSession.sparkContext.defaultParallelism
    rows_per_shard = min(
        limits.shard / dim, sum(bucket.n for bucket in buckets) * n_blocks / n_tasks
    )
    shards = _Shards.of(buckets, max(1, rows_per_shard))
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    query_block = F.pmod(F.xxhash64("id"), n_blocks).cast("int").alias("block")
    routed_queries = queries.select(
        query_block, shards.within_reach().alias("shard"), "id", "vector", "floor"
    )
    routed_candidates = candidates.select(
        all_blocks, shards.own().alias("shard"), "id", "vector"
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        min_scores = block["floor"].to_numpy()
        hits = _search_in_batches(
            _table_to_vectors(block, dim), _table_to_vectors(shard, dim), k, min_scores
        )
        return pa.table(
            [block["id"].take(hits.query), *hits[1:]], ["query_id", "vec_id", "score"]
        )

    cogrouped = routed_queries.groupBy("block", "shard").cogroup(
        routed_candidates.groupBy("block", "shard")
    )
    hits = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class _Shards(NamedTuple):
    """Shard layout of the buckets, by descending norm. Bucket i starts at shard ``edges[i]``."""

    classes: Column
    lengths: Column
    edges: Column

    @classmethod
    def of(cls, buckets: list, rows_per_shard: float) -> "_Shards":
        edges = np.cumsum(
            [0, *[math.ceil(bucket.n / rows_per_shard) for bucket in buckets]]
        ).tolist()
        return cls(
            F.lit([bucket["class"] for bucket in buckets]).cast("array<long>"),
            F.lit([bucket.length for bucket in buckets]).cast("array<double>"),
            F.lit(edges),
        )

    def own(self) -> Column:
        """Return the shard that a candidate is assigned to."""
        position = F.array_position(self.classes, F.col("class")).cast("int")
        first_shard = self.edges[position - 1]
        n_shards = self.edges[position] - self.edges[position - 1]
        return (first_shard + F.pmod(F.xxhash64("id"), n_shards)).cast("int")

    def within_reach(self) -> Column:
        """Explode a query into one row per shard whose maximum norm could reach its score floor."""
        query_norm = F.col("length") * (1 + _ROUNDING_TOLERANCE)
        eligible_norms = F.filter(
            self.lengths, lambda norm: norm * query_norm >= F.col("floor")
        )
        n_shards = self.edges[F.size(eligible_norms)]
        return F.explode(F.when(n_shards > 0, F.sequence(F.lit(0), n_shards - 1)))


def _prepare_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    df = df.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    df = df.groupBy("id").agg(F.min("vector").alias("vector"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    norm_bucket = F.floor(F.log(_LENGTH_CLASS_RATIO, F.col("length") + 1))
    return df.withColumn("length", F.sqrt(squared_norm)).withColumn(
        "class", norm_bucket
    )


def _with_score_floor(
    queries: DataFrame, initial_candidates: pa.Table, k: int, dim: int
) -> DataFrame:
    """Add ``floor``: each query's k-th best initial score, or ``NO_SCORE`` with under k hits."""
    broadcast_candidates = queries.sparkSession.sparkContext.broadcast(
        initial_candidates
    )

    def add_score_floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = _table_to_vectors(broadcast_candidates.value, dim)
        for batch in batches:
            min_scores = np.full(len(batch), NO_SCORE)
            hits = _search_in_batches(
                _table_to_vectors(pa.table(batch), dim), candidates, k, min_scores
            )
            n_hits = np.bincount(hits.query, minlength=len(batch))
            min_scores[n_hits == k] = hits.score[n_hits.cumsum()[n_hits == k] - 1]
            yield batch.append_column("floor", pa.array(min_scores))

    schema = "id long, vector array<long>, length double, floor long"
    return queries.select("id", "vector", "length").mapInArrow(add_score_floor, schema)


def _table_to_vectors(table: pa.Table, dim: int) -> Vectors:
    rows = Ragged.of_lists(table["vector"].combine_chunks())
    return Vectors.of(table["id"].to_numpy(), rows, dim)


def _search_in_batches(
    queries: Vectors, candidates: Vectors, k: int, min_scores: np.ndarray
) -> Hits:
    """Search in batches of queries to bound the size of the [query, candidate] arrays."""
    results = [Hits(*np.zeros((3, 0), np.int64))]
    for start in range(0, len(min_scores), _MAX_QUERIES_PER_SEARCH):
        batch_slice = slice(start, start + _MAX_QUERIES_PER_SEARCH)
        hits = search(queries.take(batch_slice), candidates, k, min_scores[batch_slice])
        results.append(hits._replace(query=start + hits.query))
    return Hits(*map(np.concatenate, zip(*results)))
