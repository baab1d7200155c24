"""Bucket a high-cardinality feature within a tree node and bound each bucket's split score."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tabstack.learning.blocks import Block
from tabstack.learning.counts import MISSING
from tabstack.learning.rules import SplitCriterion


class Ranges(NamedTuple):
    """Value ranges ``[least, greatest]`` to aggregate in a pass, each for one feature and node.

    Each range is split into buckets that span 2^``shift`` representable doubles, so a shift of 0
    gives one bucket per value.
    """

    feature: np.ndarray
    node: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    shift: np.ndarray

    @classmethod
    def of(
        cls,
        feature: np.ndarray,
        node: np.ndarray,
        lower: np.ndarray | float,
        upper: np.ndarray | float,
        n_buckets: np.ndarray | float,
    ) -> "Ranges":
        """Build ranges of at most ``n_buckets`` (may be infinite), plus one for missing values."""
        lower = np.full(len(node), lower)
        upper = np.full(len(node), upper)
        span = (_float_to_ordinal(upper) - _float_to_ordinal(lower)).astype(float)
        shift = np.frexp(span / n_buckets)[1].clip(0, 63)
        return cls(feature, node, lower, upper, shift.astype(np.uint64))


class Buckets(NamedTuple):
    """Aggregates for the buckets that contain sampled rows, in order. The last axis is the bucket.

    ``lows`` and ``highs`` hold the minimum and maximum of the feature value and of the slope (the
    second statistic divided by the first). ``totals`` holds the pattern count, the sum of the
    positive terms of the second statistic, and then the sum of each statistic. A pruned (settled)
    bucket is known not to contain the best split and has a pattern count of zero.
    """

    range_no: np.ndarray
    part: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    totals: np.ndarray

    @classmethod
    def tally(cls, ranges: Ranges, block: Block, node_ids: np.ndarray) -> "Buckets":
        """Aggregate one block into buckets. ``node_ids`` is indexed by [tree, pattern]."""
        return cls.joined(
            [_tally(ranges, block, node_ids, i) for i in np.unique(ranges.feature)]
        )

    @classmethod
    def joined(cls, parts: Sequence[Sequence[np.ndarray]]) -> "Buckets":
        return cls(*[np.concatenate(fields, axis=-1) for fields in zip(*parts)])

    @classmethod
    def merged(cls, partials: Sequence[Sequence[np.ndarray]]) -> "Buckets":
        """Merge the partial aggregates of several blocks for the same ranges."""
        buckets = cls.joined(partials)
        # Complex numbers sort by their real part first, and a stable sort merges sorted runs.
        sort_key = buckets.range_no.astype(complex)
        sort_key.imag = buckets.part
        return buckets.take(sort_key.argsort(kind="stable")).condensed()

    @classmethod
    def completed(cls, fields: Sequence[np.ndarray]) -> "Buckets":
        """Restore bounds from ``part`` for single-value buckets, which are sent without them."""
        buckets = cls(*fields)
        if len(buckets.lows):
            return buckets
        bounds = np.stack([buckets.part, np.zeros(len(buckets.part))])
        return buckets._replace(lows=bounds, highs=bounds)

    @property
    def least(self) -> np.ndarray:
        return self.lows[0]

    @property
    def greatest(self) -> np.ndarray:
        return self.highs[0]

    @property
    def n_patterns(self) -> np.ndarray:
        return self.totals[0]

    @property
    def sums(self) -> np.ndarray:
        return self.totals[2:]

    def take(self, indices: np.ndarray | slice) -> "Buckets":
        if isinstance(indices, slice):
            return Buckets(*[field[..., indices] for field in self])
        return Buckets(*[field.take(indices, axis=-1) for field in self])

    def by_range(self) -> Iterator[tuple[int, "Buckets"]]:
        starts = np.flatnonzero(np.diff(self.range_no, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], None]):
            yield self.range_no[start], self.take(slice(start, stop))

    def settled(self, is_candidate: np.ndarray, is_boundary: np.ndarray) -> "Buckets":
        """Prune non-candidate buckets, merging adjacent ones unless a boundary separates them."""
        bucket_key = np.append(
            0.0, is_boundary | is_candidate[:-1] | is_candidate[1:]
        ).cumsum()
        totals = np.vstack([self.n_patterns * is_candidate, self.totals[1:]])
        return self._replace(part=bucket_key, totals=totals).condensed()

    def condensed(self) -> "Buckets":
        """Merge adjacent buckets that have the same ``range_no`` and ``part``."""
        is_first = np.ones(len(self.part), bool)
        is_first[1:] = (self.range_no[1:] != self.range_no[:-1]) | (
            self.part[1:] != self.part[:-1]
        )
        starts = np.flatnonzero(is_first)
        merged = self.take(starts)
        rest = self.take(np.flatnonzero(~is_first))
        target_indices = is_first.cumsum()[~is_first] - 1
        for ufunc, rows, updates in zip(
            (np.minimum, np.maximum, np.add), merged[2:], rest[2:]
        ):
            for row, update in zip(rows, updates):
                ufunc.at(row, target_indices, update)
        return merged

    def best_possible(
        self, criterion: SplitCriterion, prefix: np.ndarray, suffix: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the score (``merit``) of any split inside each bucket.

        ``prefix`` and ``suffix`` are the sums before and after the bucket. The cumulative sums
        within a bucket lie in a bounding box, and also in a parallelogram defined by its minimum
        and maximum slopes. The score is convex, so its maximum over each region is at a vertex.
        """

        def max_score(*vertices: tuple) -> np.ndarray:
            scores = []
            for x, y in vertices:
                left = criterion.merit(np.stack([prefix[0] + x, prefix[1] + y]))
                right = criterion.merit(
                    np.stack([suffix[0] + (sum_x - x), suffix[1] + (sum_y - y)])
                )
                scores.append(np.nan_to_num(left) + np.nan_to_num(right))
            return np.max(scores, axis=0)

        (max_y, sum_x, sum_y), min_slope, max_slope = (
            self.totals[1:4],
            self.lows[1],
            self.highs[1],
        )
        box_bound = max_score(
            *[(x, y) for x in (0, sum_x) for y in (sum_y - max_y, max_y)]
        )
        dx = np.nan_to_num((sum_y - min_slope * sum_x) / (max_slope - min_slope)).clip(
            0, sum_x
        )
        dy = max_slope * dx
        slope_bound = max_score(
            (0, 0), (dx, dy), (sum_x - dx, sum_y - dy), (sum_x, sum_y)
        )
        return np.where(
            np.isfinite(max_slope - min_slope),
            np.minimum(box_bound, slope_bound),
            box_bound,
        )


def _tally(ranges: Ranges, block: Block, node_ids: np.ndarray, feature: int) -> Buckets:
    # Sort by node and then by feature rank, so that each range is a contiguous slice.
    idx = np.flatnonzero(ranges.feature == feature)
    order = block.order[feature]
    n = len(order)
    values = block.values[feature, order]
    is_sampled = block.statistics.any(axis=0)[:, order]
    keys = np.sort((node_ids[:, order] * n + np.arange(n))[is_sampled])
    start, stop = (
        np.searchsorted(
            keys, ranges.node[idx] * n + np.searchsorted(values, bound[idx], side)
        )
        for bound, side in ((ranges.least, "left"), (ranges.greatest, "right"))
    )
    sizes = stop - start
    keys_in_range = keys[(stop - sizes.cumsum()).repeat(sizes) + np.arange(sizes.sum())]
    range_no, (node, rank) = idx.repeat(sizes), np.divmod(keys_in_range, n)

    tree = np.searchsorted(node_ids.min(axis=1), node, "right") - 1
    value = values[rank]
    stats = block.statistics[:, tree, order[rank]]
    totals = np.vstack([np.ones(len(value)), np.maximum(stats[1], 0), stats])
    if not ranges.shift.any():
        return Buckets(range_no, value, totals[:0], totals[:0], totals).condensed()
    shift = ranges.shift[range_no]
    bucket_key = (
        _float_to_ordinal(value) - _float_to_ordinal(ranges.least)[range_no]
    ) >> shift
    bucket_key = np.where((shift == 0) | (value == MISSING), value, bucket_key)
    with np.errstate(divide="ignore", over="ignore"):
        bounds = np.stack([value, stats[1] / stats[0]])
    return Buckets(range_no, bucket_key, bounds, bounds, totals).condensed()


def _float_to_ordinal(values: np.ndarray) -> np.ndarray:
    """Map each double to its uint64 rank among all representable doubles."""
    bits = values.view(np.uint64)
    return np.where(np.signbit(values), ~bits, bits | np.uint64(1 << 63))
