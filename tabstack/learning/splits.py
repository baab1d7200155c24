"""Exact best-split search for every node of a tree level. Results are indexed by [feature, node].

Low-cardinality features are aggregated by value, and their splits are scored from cumulative sums.
High-cardinality (wide) features are aggregated into buckets of adjacent values. Splits at bucket
boundaries are exact, and any bucket that could contain a better split is refined in another pass,
until none remain. Bucketing therefore only prunes the search: ``spark.tabstack.bucketsPerPass``
bounds the statistics aggregated per pass without changing any split.

Refined buckets are pruned on the executors that merge them. Consecutive buckets that cannot contain
the best split are collapsed into one, so little is collected besides the remaining candidates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabstack.learning.blocks import FeatureBins
from tabstack.learning.buckets import Buckets, Ranges
from tabstack.learning.counts import MISSING
from tabstack.learning.rules import SplitCriterion

_MIN_PARTS = 16
# Bucket statistics that use at most this fraction of the per-pass limit are not worth a shuffle.
_SMALL_BUCKET_STATS_FRACTION = 1 / 32


class NodeSplits(NamedTuple):
    """One split per node: its threshold and the left and right sums by [statistic, node]."""

    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray


class RangeContext(NamedTuple):
    """The prefix sums, suffix sums and best score needed to evaluate each range independently."""

    before: np.ndarray
    after: np.ndarray
    best: np.ndarray


@dataclass(frozen=True)
class CandidatePruner:
    """Prunes a pass's buckets to each range's split candidates, leaving the histogram unchanged."""

    rule: SplitCriterion

    def __call__(self, context: tuple, result: tuple) -> tuple:
        (before, after, best_scores), (histogram, bucket_stats) = context, result
        buckets = Buckets.completed(bucket_stats)
        candidates = []
        with np.errstate(all="ignore"):
            for i, range_buckets in buckets.by_range():
                segment = _Lane.of(
                    self.rule, range_buckets, before[:, [i]], after[:, [i]]
                )
                candidates.append(segment.contenders(self.rule, best_scores[i]))
        return histogram, tuple(Buckets.joined(candidates or [buckets]))


class HistogramSearch:
    """Searches a [statistic, bin, feature, node] histogram. Split b sends bins 0 to b left."""

    def __init__(
        self, criterion: SplitCriterion, bins: FeatureBins, histogram: np.ndarray
    ):
        self._rule, self._values = criterion, bins.values
        self._occupied = criterion.weight(histogram) > 0
        cumulative = histogram.cumsum(axis=1)
        self.total = cumulative[:, -1, 0]
        self._left = cumulative[:, :-1]
        self._right = histogram[:, :0:-1].cumsum(axis=1)[:, ::-1]

    def varying(self) -> np.ndarray:
        return self._occupied.sum(axis=0) > 1

    def ends(self) -> np.ndarray:
        """Return the minimum (possibly ``MISSING``), the non-missing minimum and the maximum."""
        values = self._values[:, :, None]
        masked_values = np.where(self._occupied, values, np.inf)
        max_value = np.where(self._occupied, values, -np.inf).max(axis=0)
        min_non_missing = masked_values.min(
            axis=0, where=masked_values > MISSING, initial=np.inf
        )
        return np.stack([masked_values.min(axis=0), min_non_missing, max_value])

    def best_merits(
        self, feature_mask: np.ndarray, random_thresholds: np.ndarray | None
    ) -> np.ndarray:
        """Return each eligible feature's best split score, at ``random_thresholds`` if given."""
        is_candidate = self._occupied[:-1]
        if random_thresholds is not None:
            is_candidate = (self._values[:-1, :, None] <= random_thresholds) & (
                random_thresholds < self._values[1:, :, None]
            )
        self._merit = _score_splits(
            self._rule, self._left, self._right, feature_mask & is_candidate
        )
        return self._merit.max(axis=0)

    def first_cuts(self, feature: np.ndarray, min_score: np.ndarray) -> NodeSplits:
        """Return each node's lowest split on ``feature`` that scores at least ``min_score``."""
        nodes = np.arange(len(feature))
        split_bin = (self._merit[:, feature, nodes] >= min_score).argmax(axis=0)
        right_mask = self._occupied[:, feature, nodes] & (
            np.arange(len(self._values))[:, None] > split_bin
        )
        threshold = _midpoint_threshold(
            self._values[split_bin, feature],
            self._values[right_mask.argmax(0), feature],
        )
        selected = np.s_[:, split_bin, feature, nodes]
        return NodeSplits(threshold, self._left[selected], self._right[selected])


def initial_ranges(
    feature_mask: np.ndarray, criterion: SplitCriterion, n_terms: int, n_buckets: int
) -> Ranges:
    """Build an unbounded range for each selected (feature, node) pair.

    ``n_terms`` is the total number of pattern contributions across those ranges.
    """
    feature, node = np.nonzero(feature_mask)
    n_parts = (
        np.inf if n_terms <= n_buckets else max(_MIN_PARTS, n_buckets // len(node))
    )
    return Ranges.of(
        feature, node, -np.inf, np.inf, 1 if criterion.random_thresholds else n_parts
    )


def initial_range_context(ranges: Ranges) -> RangeContext | None:
    """Return the context for :func:`initial_ranges` if every value has its own bucket, else None.

    These ranges are unbounded, so their prefix and suffix sums are zero.
    """
    if ranges.shift.any():
        return None
    zeros = np.zeros((1, len(ranges.node)))
    return RangeContext(zeros, zeros, np.full(len(ranges.node), -np.inf))


class BucketSearch(HistogramSearch):
    """Extends the search to wide features, starting from the buckets of :func:`initial_ranges`.

    Each initial range, or lane, covers one (feature, node) pair. In this class, a bucket's
    ``range_no`` is always its lane index.
    """

    def __init__(
        self,
        criterion: SplitCriterion,
        bins: FeatureBins,
        histogram: np.ndarray,
        ranges: Ranges,
        buckets: Buckets,
        aggregate_buckets: Callable[[Ranges, RangeContext | None], Buckets],
        n_buckets: int,
    ):
        super().__init__(criterion, bins, histogram)
        self._lanes = ranges
        self._buckets = buckets
        self._tally = aggregate_buckets
        self._n_buckets = n_buckets
        self._judged: dict[tuple[int, int], _Lane] = {}

    def varying(self) -> np.ndarray:
        min_value, _, max_value = self.ends()
        return min_value < max_value

    def ends(self) -> np.ndarray:
        bounds = super().ends()
        for (feature, node), buckets in self._each_lane():
            min_non_missing = buckets.least.min(
                where=buckets.least > MISSING, initial=np.inf
            )
            bounds[:, feature, node] = (
                buckets.least[0],
                min_non_missing,
                buckets.greatest[-1],
            )
        return bounds

    def best_merits(
        self, feature_mask: np.ndarray, random_thresholds: np.ndarray | None
    ) -> np.ndarray:
        scores = super().best_merits(feature_mask, random_thresholds)
        is_active = feature_mask[self._lanes[:2]]
        self._buckets = self._buckets.take(
            np.flatnonzero(is_active[self._buckets.range_no])
        )
        if random_thresholds is not None and is_active.any():
            self._cut_in_two(
                np.flatnonzero(is_active), random_thresholds[self._lanes[:2]][is_active]
            )
        while True:
            self._judged = {
                key: _Lane.of(self._rule, buckets) for key, buckets in self._each_lane()
            }
            for key, lane in self._judged.items():
                scores[key] = lane.merit.max(initial=-np.inf)
            if random_thresholds is not None or not self._cut_promising_buckets(
                scores.max(axis=0)
            ):
                return scores

    def first_cuts(self, feature: np.ndarray, min_score: np.ndarray) -> NodeSplits:
        splits = super().first_cuts(feature, min_score)
        for (lane_feature, node), lane in self._judged.items():
            if lane_feature == feature[node] and len(lane.merit):
                split_idx = (lane.merit >= min_score[node]).argmax()
                buckets = lane.buckets
                splits.threshold[node] = _midpoint_threshold(
                    buckets.greatest[split_idx], buckets.least[split_idx + 1]
                )
                splits.left[:, node] = lane.before[:, split_idx + 1]
                splits.right[:, node] = lane.after[:, split_idx]
        return splits

    def _each_lane(self) -> Iterator[tuple[tuple[int, int], Buckets]]:
        for lane_id, buckets in self._buckets.by_range():
            yield (self._lanes.feature[lane_id], self._lanes.node[lane_id]), buckets

    def _ranges(self, lane_ids: np.ndarray, *range_args) -> Ranges:
        return Ranges.of(
            self._lanes.feature[lane_ids], self._lanes.node[lane_ids], *range_args
        )

    def _cut_in_two(self, lane_ids: np.ndarray, threshold: np.ndarray) -> None:
        """Re-aggregate each given lane into two buckets, one on either side of its threshold."""
        infinity = np.full(len(lane_ids), np.inf)
        lower = np.column_stack([-infinity, np.nextafter(threshold, np.inf)]).ravel()
        upper = np.column_stack([threshold, infinity]).ravel()
        buckets = self._tally(self._ranges(lane_ids.repeat(2), lower, upper, 1), None)
        buckets = buckets._replace(part=np.zeros(len(buckets.part))).condensed()
        self._buckets = buckets._replace(range_no=lane_ids[buckets.range_no // 2])

    def _cut_promising_buckets(self, best_scores: np.ndarray) -> bool:
        """Refine as many candidate buckets as one pass allows. Return False if there are none."""
        max_improvement = [
            lane.promise(self._rule, best_scores[node])
            for (_, node), lane in self._judged.items()
        ]
        max_improvement = np.concatenate([[], *max_improvement])
        if not len(candidates := np.flatnonzero(max_improvement >= 0)):
            return False
        if self._buckets.n_patterns[candidates].sum() > self._n_buckets:
            max_candidates = max(1, self._n_buckets // _MIN_PARTS)
            candidates = np.sort(
                candidates[
                    np.argsort(-max_improvement[candidates], kind="stable")[
                        :max_candidates
                    ]
                ]
            )
        coarse = self._buckets.take(candidates)
        n_parts = self._n_buckets // len(candidates)
        is_small = (coarse.n_patterns <= n_parts) | (
            coarse.n_patterns.sum() <= self._n_buckets
        )
        n_parts = np.where(is_small, np.inf, max(2, n_parts))
        ranges = self._ranges(coarse.range_no, coarse.least, coarse.greatest, n_parts)
        refined = self._tally(
            ranges, self._surroundings(candidates, best_scores[ranges.node])
        )

        unchanged = self._buckets.take(
            np.delete(np.arange(len(max_improvement)), candidates)
        )
        buckets = Buckets.joined(
            [unchanged, refined._replace(range_no=coarse.range_no[refined.range_no])]
        )
        self._buckets = buckets.take(np.lexsort((buckets.least, buckets.range_no)))
        return True

    def _surroundings(
        self, indices: np.ndarray, best_scores: np.ndarray
    ) -> RangeContext | None:
        """Return the buckets' pruning context, or None if they are small enough to skip pruning."""
        if (
            self._buckets.n_patterns[indices].sum()
            <= _SMALL_BUCKET_STATS_FRACTION * self._n_buckets
        ):
            return None
        before = np.hstack([lane.before for lane in self._judged.values()])
        after = np.hstack([lane.after for lane in self._judged.values()])
        return RangeContext(before[:, indices], after[:, indices], best_scores)


class _Lane(NamedTuple):
    """The buckets of one (feature, node) pair, with prefix sums, suffix sums and split scores."""

    buckets: Buckets
    before: np.ndarray
    after: np.ndarray
    merit: np.ndarray

    @classmethod
    def of(
        cls,
        criterion: SplitCriterion,
        buckets: Buckets,
        prefix: np.ndarray | float = 0.0,
        suffix: np.ndarray | float = 0.0,
    ) -> "_Lane":
        """Score the splits between buckets.

        For a segment of a lane, ``prefix`` and ``suffix`` are the sums before and after it.
        """
        before, after = np.zeros((2, *buckets.sums.shape))
        before[:, 1:] = buckets.sums[:, :-1].cumsum(axis=1)
        after[:, :-1] = buckets.sums[:, :0:-1].cumsum(axis=1)[:, ::-1]
        before, after = before + prefix, after + suffix
        return cls(
            buckets,
            before,
            after,
            _score_splits(criterion, before[:, 1:], after[:, :-1], True),
        )

    @property
    def total(self) -> np.ndarray:
        return self.before[:, :1] + self.buckets.sums[:, :1] + self.after[:, :1]

    def contenders(self, criterion: SplitCriterion, best_score: float) -> Buckets:
        """Merge buckets that cannot yield the best split. Ties go to the lowest threshold."""
        running_max = np.maximum.accumulate(np.append(-np.inf, self.merit))
        best_score = max(best_score, running_max[-1])
        is_near_best = self.merit >= best_score - 2 * criterion.tie_margin(
            self.total, best_score
        )
        needs_refinement = self.promise(criterion, best_score) >= 0
        return self.buckets.settled(
            needs_refinement, is_near_best & (self.merit > running_max[:-1])
        )

    def promise(self, criterion: SplitCriterion, best_score: float) -> np.ndarray:
        """Return an upper bound on the improvement over ``best_score`` within each bucket.

        The result is negative if no split inside the bucket can match the best score.
        """
        max_improvement = np.full(len(self.buckets.part), -np.inf)
        has_multiple_values = self.buckets.least < self.buckets.greatest
        if len(
            splittable := np.flatnonzero(
                has_multiple_values & (self.buckets.n_patterns > 0)
            )
        ):
            outer_sums = self.before[:, splittable], self.after[:, splittable]
            upper_bound = self.buckets.take(splittable).best_possible(
                criterion, *outer_sums
            )
            improvement = (
                upper_bound
                - best_score
                + 2 * criterion.tie_margin(self.total, upper_bound)
            )
            can_split = criterion.should_split(
                self.total, upper_bound - criterion.merit(self.total)
            )
            max_improvement[splittable] = np.where(can_split, improvement, -np.inf)
        return max_improvement


def clamp_below(threshold: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Clamp ``threshold`` strictly below ``value`` so that the value goes to the right child."""
    return np.fmin(threshold, np.nextafter(value, -np.inf))


def _midpoint_threshold(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return clamp_below(low / 2 + high / 2, high)


def _score_splits(
    criterion: SplitCriterion, left: np.ndarray, right: np.ndarray, is_candidate
) -> np.ndarray:
    """Score candidate splits with enough weight in both children; all others get ``-inf``."""
    min_weight = np.minimum(criterion.weight(left), criterion.weight(right))
    is_valid = (
        is_candidate & (min_weight > 0) & (min_weight >= criterion.min_leaf_weight)
    )
    return np.where(is_valid, criterion.merit(left) + criterion.merit(right), -np.inf)
