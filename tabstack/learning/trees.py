"""Level-wise decision tree growth, shared by all tree learners.

One pass aggregates pattern statistics by node and feature value, and
:mod:`tabstack.learning.splits` uses those sums to find the splits for the whole level. Learners
differ only in their :class:`tabstack.learning.rules.SplitCriterion`.

Missing values sort below all other values, so they go to the left child. A threshold of ``-inf``
separates missing from non-missing values.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabstack.learning.blocks import Block
from tabstack.learning.buckets import Buckets, Ranges
from tabstack.learning.counts import MISSING
from tabstack.learning.passes import Passes, ShardedPruner
from tabstack.learning.rules import SplitCriterion
from tabstack.learning.splits import (
    BucketSearch,
    HistogramSearch,
    CandidatePruner,
    RangeContext,
    clamp_below,
    initial_ranges,
    initial_range_context,
)

# One row per tree, with internal nodes in level order. A node that does not split has an infinite
# threshold, which sends every row left. A row goes right if its value exceeds the threshold.
TREE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "feature": pa.list_(pa.int32()),
        "threshold": pa.list_(pa.float64()),
        "gain": pa.list_(pa.float64()),
        "leaf": pa.list_(pa.float64()),
    }
)

_TREES_PER_STEP = 50

# One random generator per tree, so that a tree does not depend on the others in its batch.
_Generators = list[np.random.Generator]
# The features and thresholds of the completed levels. Passes accept and return only plain tuples.
_Splits = list[tuple[np.ndarray, np.ndarray]]


class Trees(NamedTuple):
    """Trees of equal depth, stored as [tree, node] arrays in the ``TREE_SCHEMA`` layout."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "Trees":
        table = table.select(["tree_no", *cls._fields]).sort_by("tree_no")
        arrays = [
            table[name].combine_chunks().flatten().to_numpy() for name in cls._fields
        ]
        return cls(
            *[nodes.reshape(len(table), -1 if len(table) else 0) for nodes in arrays]
        )

    def outputs(self, values: np.ndarray) -> np.ndarray:
        """Return the predicted leaf values, indexed by [tree, pattern]."""
        node = np.arange(len(self.leaf))[:, None]
        for depth in range(self.leaf.shape[1].bit_length() - 1):
            level = np.s_[:, 2**depth - 1 : 2 ** (depth + 1) - 1]
            node = _descend(node, self.feature[level], self.threshold[level], values)
        return self.leaf.take(node)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Sum the tree outputs in a fixed order, regardless of how patterns are batched."""
        total = np.zeros(values.shape[1])
        for start in range(0, len(self.leaf), _TREES_PER_STEP):
            batch = Trees(*[nodes[start : start + _TREES_PER_STEP] for nodes in self])
            total = sum(batch.outputs(values), total)
        return total


class GrownTrees(NamedTuple):
    """A batch of trained trees with their split gains and leaf statistics."""

    numbers: range
    trees: Trees
    gain: np.ndarray
    leaf_sums: np.ndarray


class _Level(NamedTuple):
    """Per-node splits for one level of all trees. Node i has children 2i and 2i + 1."""

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray


def grow_trees(
    passes: Passes, criterion: SplitCriterion, tree_ids: range
) -> GrownTrees:
    """Grow a batch of trees together, sharing each pass over the data."""
    n_trees = len(tree_ids)
    rngs = [np.random.default_rng([criterion.seed, tree_id]) for tree_id in tree_ids]
    feature_mask = np.ones((passes.n_features, n_trees), bool)
    if criterion.features_per_tree:
        feature_mask = _sample_features(feature_mask, criterion.features_per_tree, rngs)

    levels: list[_Level] = []
    # Empty nodes divide 0 by 0; their results are masked out.
    with passes.holding(
        partial(criterion.statistics, tree_ids)
    ) as stats_passes, np.errstate(all="ignore"):
        while len(levels) < criterion.max_depth and feature_mask.any():
            search = _start_search(stats_passes, criterion, levels, feature_mask)
            level, leaf_sums = _choose_splits(search, feature_mask, criterion, rngs)
            levels.append(level)
            feature_mask = (feature_mask & (level.threshold < np.inf)).repeat(2, axis=1)
        leaf = np.where(
            criterion.weight(leaf_sums) > 0, criterion.leaf_value(leaf_sums), 0
        )

    feature, threshold, gain = (
        np.concatenate([nodes.reshape(n_trees, -1) for nodes in by_level], axis=1)
        for by_level in zip(*levels)
    )
    return GrownTrees(
        tree_ids, Trees(feature, threshold, leaf.reshape(n_trees, -1)), gain, leaf_sums
    )


def trees_to_table(batches: Sequence[GrownTrees], depth: int) -> pa.Table:
    """Convert trees to a ``TREE_SCHEMA`` table, padding them all to the same depth."""
    tree_ids = [tree_id for batch in batches for tree_id in batch.numbers]
    shape = (len(tree_ids), 2**depth - 1)
    feature = np.zeros(shape, np.int32)
    threshold = np.full(shape, np.inf)
    gain = np.zeros(shape)
    leaves = []
    for batch in batches:
        batch_slice = np.s_[
            len(leaves) : len(leaves) + len(batch.numbers), : batch.gain.shape[1]
        ]
        feature[batch_slice], threshold[batch_slice], leaf = batch.trees
        gain[batch_slice] = batch.gain
        leaves.extend(leaf.repeat(2**depth // leaf.shape[1], axis=1))
    return pa.table(
        [tree_ids, [*feature], [*threshold], [*gain], leaves], schema=TREE_SCHEMA
    )


def _descend(
    node: np.ndarray, feature: np.ndarray, threshold: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Advance the [tree, pattern] node indices by one level."""
    n_patterns = values.shape[1]
    split_values = values.take(
        (feature.astype(np.intp) * n_patterns).take(node) + np.arange(n_patterns)
    )
    return 2 * node + (split_values > threshold.take(node))


def _start_search(
    passes: Passes,
    criterion: SplitCriterion,
    levels: list[_Level],
    feature_mask: np.ndarray,
) -> HistogramSearch:
    """Run the first aggregation pass for the next level and return its split search."""
    bins = passes.bins
    n_bins = len(passes.bins.values)
    splits = [level[:2] for level in levels]
    wide_mask = feature_mask & bins.is_wide[:, None]
    if not wide_mask.any():
        return HistogramSearch(
            criterion, bins, passes.total(partial(_compute_histogram, n_bins, splits))
        )

    def aggregate_stats(
        n_bins: int, ranges: Ranges, context: RangeContext | None
    ) -> tuple:
        pruner = context and ShardedPruner(
            len(ranges.node),
            _shard_split_stats,
            partial(CandidatePruner(criterion), tuple(context)),
        )
        map_fn = partial(_compute_split_stats, n_bins, tuple(ranges), splits)
        histogram, buckets = passes.total(map_fn, _merge_split_stats, pruner)
        return histogram, Buckets.completed(buckets)

    def aggregate_buckets(ranges: Ranges, context: RangeContext | None) -> Buckets:
        return aggregate_stats(0, ranges, context)[1]

    n_terms = (
        passes.n_patterns
        * wide_mask.any(axis=1).sum()
        * (wide_mask.shape[1] >> len(levels))
    )
    full_ranges = initial_ranges(wide_mask, criterion, n_terms, passes.n_buckets)
    histogram, buckets = aggregate_stats(
        n_bins, full_ranges, initial_range_context(full_ranges)
    )
    return BucketSearch(
        criterion,
        bins,
        histogram,
        full_ranges,
        buckets,
        aggregate_buckets,
        passes.n_buckets,
    )


def _assign_nodes(splits: _Splits, block: Block) -> np.ndarray:
    """Return the node reached after applying ``splits``, indexed by [tree, pattern]."""
    cache = block.memo
    if cache.get("statistics") is not block.statistics:
        _, n_trees, n_patterns = block.statistics.shape
        roots = np.arange(n_trees)[:, None].repeat(n_patterns, axis=1)
        cache.update(statistics=block.statistics, terms=None, node=roots, depth=0)
    for feature, threshold in splits[cache["depth"] :]:
        cache["node"] = _descend(cache["node"], feature, threshold, block.values)
    cache["depth"] = len(splits)
    return cache["node"]


def _compute_histogram(n_bins: int, splits: _Splits, block: Block) -> np.ndarray:
    """Aggregate a block into a [statistic, bin, feature, node] histogram."""
    cache = block.memo
    node = _assign_nodes(splits, block)
    n_features = len(block.values)
    if "cell" not in cache:
        cache["cell"] = (
            block.bins.astype(np.intp) * n_features + np.arange(n_features)[:, None]
        )
    if cache["terms"] is None:
        cache["terms"] = np.tile(block.statistics.reshape(-1, node.size), n_features)

    n_nodes = len(node) << len(splits)
    indices = ((cache["cell"] * n_nodes)[:, None] + node).ravel()
    sums = [
        np.bincount(indices, terms, n_bins * n_features * n_nodes)
        for terms in cache["terms"]
    ]
    return np.concatenate(sums).reshape(-1, n_bins, n_features, n_nodes)


def _compute_split_stats(
    n_bins: int, ranges: tuple, splits: _Splits, block: Block
) -> tuple:
    """Return a block's histogram (0 if ``n_bins`` is 0) and bucket statistics for ``ranges``."""
    histogram = _compute_histogram(n_bins, splits, block) if n_bins else 0
    return histogram, tuple(
        Buckets.tally(Ranges(*ranges), block, _assign_nodes(splits, block))
    )


def _merge_split_stats(results: Sequence[tuple]) -> tuple:
    histograms, bucket_stats = zip(*results)
    return sum(histograms), tuple(Buckets.merged(bucket_stats))


def _shard_split_stats(n_shares: int, result: tuple) -> list[tuple]:
    """Shard the bucket statistics by range index, assigning the histogram to the first shard."""
    histogram = result[0]
    buckets = Buckets(*result[1])
    shard_ids = buckets.range_no % n_shares
    shards = [
        tuple(buckets.take(np.flatnonzero(shard_ids == i))) for i in range(n_shares)
    ]
    return [(0 if i else histogram, shard) for i, shard in enumerate(shards)]


def _choose_splits(
    search: HistogramSearch,
    feature_mask: np.ndarray,
    criterion: SplitCriterion,
    rngs: _Generators,
) -> tuple[_Level, np.ndarray]:
    """Return each node's best split and the summed statistics of its two children.

    Ties are broken by lowest feature index, then lowest threshold. The threshold is either randomly
    drawn or the midpoint between adjacent values present in the node.
    """
    if criterion.features_per_node:
        feature_mask = _sample_features(
            feature_mask & search.varying(), criterion.features_per_node, rngs
        )
    random_thresholds = (
        _draw_thresholds(*search.ends(), rngs) if criterion.random_thresholds else None
    )
    scores = search.best_merits(feature_mask, random_thresholds)
    total = search.total
    best_scores = scores.max(axis=0)
    min_score = best_scores - criterion.tie_margin(total, best_scores)
    feature = (scores >= min_score).argmax(axis=0)
    threshold, left, right = search.first_cuts(feature, min_score)
    if random_thresholds is not None:
        threshold = random_thresholds[feature, np.arange(len(feature))]
    gain = best_scores - criterion.merit(total)
    should_split = np.isfinite(best_scores) & criterion.should_split(total, gain)

    child_sums = np.empty((len(total), 2 * len(feature)))
    child_sums[:, 0::2] = np.where(should_split, left, total)
    child_sums[:, 1::2] = np.where(should_split, right, 0)
    gain = np.where(should_split, np.maximum(gain, 0), 0)
    return _Level(feature, np.where(should_split, threshold, np.inf), gain), child_sums


def _uniform(rngs: _Generators, shape: tuple[int, int]) -> np.ndarray:
    """Draw a [feature, node] array of uniform samples, using each tree's own generator."""
    return np.concatenate(
        [rng.random((shape[0], shape[1] // len(rngs))) for rng in rngs], axis=1
    )


def _sample_features(feature_mask: np.ndarray, n: int, rngs: _Generators) -> np.ndarray:
    """Randomly select up to ``n`` of each node's eligible features."""
    priority = np.where(feature_mask, _uniform(rngs, feature_mask.shape), np.inf)
    return feature_mask & (
        priority <= np.sort(priority, axis=0)[min(n, len(feature_mask)) - 1]
    )


def _draw_thresholds(
    min_value: np.ndarray,
    min_non_missing: np.ndarray,
    max_value: np.ndarray,
    rngs: _Generators,
) -> np.ndarray:
    """Draw a threshold per [feature, node], uniformly over the node's non-missing value range.

    If the node has missing values, half of the draws split missing from non-missing instead.
    """
    fraction = _uniform(rngs, min_value.shape)
    fraction = np.where(min_value == MISSING, 2 * fraction - 1, fraction)
    thresholds = clamp_below(
        min_non_missing * (1 - fraction) + max_value * fraction, max_value
    )
    return np.where(
        (fraction >= 0) & (min_non_missing < max_value),
        np.fmax(thresholds, min_non_missing),
        MISSING,
    )
