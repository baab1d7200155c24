"""Exact maximum inner product search using norm buckets (Teflioudi et al., 2015).

Candidates are sorted by descending norm and split into buckets, which are scanned in that order.
For a query q whose current k-th best score is t, a candidate in a bucket with maximum norm l needs
a cosine similarity of at least t / (|q| l). This local threshold selects the pruning strategy:

* above 1, skip this bucket and all remaining ones;
* if it is high, use coordinate pruning: a unit vector that close to q's must lie within an interval
  in each coordinate, and q's largest coordinates give the narrowest intervals;
* if it is low, those intervals would exclude little, so use length pruning, which keeps vectors
  with a norm of at least t / |q|.

The remaining candidates are verified with exact integer dot products. All bounds include a small
tolerance, so neither rounding errors nor ties can exclude a result.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

from tabstack.llm.batches import Ragged

BUCKET_SIZE = 512
NO_SCORE = np.iinfo(np.int64).min

# End a bucket early once norms drop below this fraction of its largest, subject to a minimum size.
_LENGTH_RATIO, _SMALLEST_BUCKET = 0.9, 32
_HIGH_COSINE = 0.75
_FOCUS_COORDINATES = 4
_PRUNING_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """Integer vectors as a [vector, coordinate] matrix, with their ids and Euclidean norms."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, rows: Ragged, width: int) -> "Vectors":
        """Build vectors from ragged rows, zero-padding each row to ``width``."""
        values = np.zeros((len(rows), max(width, 1)), np.int64)
        values[np.arange(values.shape[1]) < rows.lengths[:, None]] = rows.values
        return cls(ids, values, np.linalg.norm(values.astype(float), axis=1))

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(*[column[rows] for column in self])

    @property
    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


class Hits(NamedTuple):
    """Search results in long format; ``query`` is a row index into the queries."""

    query: np.ndarray
    candidate_id: np.ndarray
    score: np.ndarray


def search(
    queries: Vectors,
    candidates: Vectors,
    k: int,
    min_scores: np.ndarray,
    stats: Counter | None = None,
) -> Hits:
    """Return each query's top k candidates that score at least its entry in ``min_scores``.

    Candidates with the query's own id are excluded, and ties are broken by smallest id. ``stats``
    is updated with the number of dot products verified under each pruning method.
    """
    stats = Counter() if stats is None else stats
    candidates = candidates.take(np.argsort(-candidates.lengths, kind="stable"))
    top_hits = Hits(*np.zeros((3, 0), np.int64))
    min_scores = min_scores.copy()
    for bucket in map(candidates.take, _buckets(candidates.lengths)):
        cosine = (
            min_scores / np.maximum(queries.lengths * bucket.lengths[0], 0.5)
            - _PRUNING_TOLERANCE
        )
        is_low = cosine < _HIGH_COSINE
        is_high = ~is_low & (cosine <= 1)
        if not (is_low | is_high).any():
            break
        hit_batches = [top_hits]
        for method, rows, prune in (
            ("length", np.flatnonzero(is_low), _length_filter_mask),
            ("coordinate", np.flatnonzero(is_high), _angle_filter_mask),
        ):
            query_subset = queries.take(rows)
            pair_mask = prune(query_subset, bucket, cosine[rows])
            stats[method] += int(pair_mask.sum())
            hits = _verify_candidates(
                query_subset, bucket, pair_mask, min_scores[rows], k
            )
            hit_batches.append(hits._replace(query=rows[hits.query]))
        top_hits, is_kth = _top_k_hits(Hits(*map(np.concatenate, zip(*hit_batches))), k)
        min_scores[top_hits.query[is_kth]] = top_hits.score[is_kth]
    return top_hits


def _buckets(norms: np.ndarray) -> list[slice]:
    buckets, start, neg_norms = [], 0, -norms
    while start < len(norms):
        n_similar = (
            np.searchsorted(neg_norms, neg_norms[start] * _LENGTH_RATIO, "right")
            - start
        )
        buckets.append(
            slice(start, start + int(np.clip(n_similar, _SMALLEST_BUCKET, BUCKET_SIZE)))
        )
        start = buckets[-1].stop
    return buckets


def _length_filter_mask(
    queries: Vectors, bucket: Vectors, cosine: np.ndarray
) -> np.ndarray:
    """Return a [query, candidate] mask of pairs whose norms are large enough to qualify."""
    return bucket.lengths >= cosine[:, None] * bucket.lengths[0]


def _angle_filter_mask(
    queries: Vectors, bucket: Vectors, cosine: np.ndarray
) -> np.ndarray:
    """Return a [query, candidate] mask of pairs whose angles to the focus axes are close enough."""
    query_dirs = queries.directions
    bucket_dirs = bucket.directions.T
    max_angle = np.arccos(cosine - _PRUNING_TOLERANCE)
    pair_mask = np.ones((len(query_dirs), len(bucket.ids)), bool)
    for axis in np.argsort(-np.abs(query_dirs), axis=1).T[:_FOCUS_COORDINATES]:
        angle = np.arccos(query_dirs[np.arange(len(query_dirs)), axis].clip(-1, 1))
        low, high = np.cos(np.clip([angle + max_angle, angle - max_angle], 0, np.pi))[
            :, :, None
        ]
        pair_mask &= (bucket_dirs[axis] >= low - _PRUNING_TOLERANCE) & (
            bucket_dirs[axis] <= high + _PRUNING_TOLERANCE
        )
    return pair_mask


def _verify_candidates(
    queries: Vectors,
    bucket: Vectors,
    pair_mask: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> Hits:
    """Score the unpruned pairs and return each query's top k qualifying hits, including ties."""
    rows = np.flatnonzero(pair_mask.any(axis=1))
    columns = np.flatnonzero(pair_mask.any(axis=0))
    queries = queries.take(rows)
    bucket = bucket.take(columns)
    min_scores = min_scores[rows]
    scores = _dot_products(queries, bucket)
    is_hit = pair_mask[rows][:, columns] & (scores >= min_scores[:, None])
    is_hit &= queries.ids[:, None] != bucket.ids
    if len(rows_over_k := np.flatnonzero(is_hit.sum(axis=1) > k)):
        kth_score = np.partition(
            np.where(is_hit[rows_over_k], scores[rows_over_k], NO_SCORE), -k
        )[:, [-k]]
        is_hit[rows_over_k] &= scores[rows_over_k] >= kth_score
    row, column = np.nonzero(is_hit)
    return Hits(rows[row], bucket.ids[column], scores[row, column])


def _dot_products(queries: Vectors, candidates: Vectors) -> np.ndarray:
    """Compute dot products in the fastest dtype that keeps partial sums exact; clip to int64."""
    upper_bound = queries.lengths.max(initial=0) * candidates.lengths.max(initial=0)
    dtype = (
        float if upper_bound < 2**52 else np.int64 if upper_bound < 2**62 else object
    )
    products = queries.values.astype(dtype) @ candidates.values.astype(dtype).T
    if dtype is object:
        products = products.clip(NO_SCORE, np.iinfo(np.int64).max)
    return products.astype(np.int64)


def _top_k_hits(hits: Hits, k: int) -> tuple[Hits, np.ndarray]:
    """Return each query's top k hits in rank order, and a mask of the hits ranked k-th."""
    order = np.lexsort((hits.candidate_id, ~hits.score, hits.query))
    query = hits.query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return Hits(*[column[order[rank < k]] for column in hits]), rank[rank < k] == k - 1
