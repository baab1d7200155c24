"""The split criterion interface that each tree learner implements."""

from dataclasses import dataclass

import numpy as np

from tabstack.learning.blocks import Block

MAX_DEPTH = 12

# Relative tolerance for tied split scores, so floating-point summation order cannot pick the split.
TIE_TOLERANCE = 1e-12


@dataclass(frozen=True, kw_only=True)
class SplitCriterion:
    """Defines the statistics a learner aggregates and how it scores splits from them.

    The first axis of ``sums`` indexes the statistic.
    """

    n_trees: int
    max_depth: int
    seed: int = 0
    min_leaf_weight: float = 0
    features_per_tree: int | None = None
    features_per_node: int | None = None
    random_thresholds: bool = False

    def __post_init__(self):
        if self.n_trees < 1:
            raise ValueError(f"at least one tree is needed, not {self.n_trees}")
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"the depth must be between 1 and {MAX_DEPTH}, not {self.max_depth}"
            )

    def statistics(self, tree_ids: range, block: Block) -> np.ndarray:
        """Return per-pattern statistics for the given trees, shaped [statistic, tree, pattern]."""
        raise NotImplementedError

    def weight(self, sums: np.ndarray) -> np.ndarray:
        """Return the weight checked against ``min_leaf_weight``; unsampled rows contribute 0."""
        return sums[0]

    def merit(self, sums: np.ndarray) -> np.ndarray:
        """Score a node as a leaf. Split gain is the children's total score minus the parent's.

        The score must be convex in the first two statistics, of which the first is never negative.
        """
        raise NotImplementedError

    def tie_margin(self, sums: np.ndarray, best_score: np.ndarray) -> np.ndarray:
        """Return the absolute tolerance within which a split ties with the best score."""
        return TIE_TOLERANCE * abs(best_score)

    def should_split(self, sums: np.ndarray, gain: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def leaf_value(self, sums: np.ndarray) -> np.ndarray:
        raise NotImplementedError
