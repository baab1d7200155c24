"""Gini decision trees, random forests (Breiman, 2001) and extra trees (Geurts et al., 2006)."""

import math
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.learning.base import PatternLearner
from tabstack.learning.blocks import Block
from tabstack.learning.counts import MISSING, PatternCounts
from tabstack.learning.ensembles import (
    HasFeaturesPerSplit,
    HasMaxDepth,
    HasMinRowsPerLeaf,
    TreeEnsemble,
    TreeEnsembleModel,
)
from tabstack.learning.passes import Passes
from tabstack.learning.rules import TIE_TOLERANCE, SplitCriterion
from tabstack.learning.sampling import make_sampling_keys, poisson_bootstrap
from tabstack.learning.trees import TREE_SCHEMA, grow_trees, trees_to_table

# The trees of a forest are independent, so it is trained in parts. Each pass handles a batch of
# trees, sized to bound task memory by limiting both total histogram cells and cells per pattern.
_TREES_PER_PART = 125
_MAX_HISTOGRAM_CELLS = 1_000_000
_MAX_CELLS_PER_PATTERN = 100


@dataclass(frozen=True, kw_only=True)
class _ForestTrainer(SplitCriterion):
    """Trains trees using Gini impurity. Leaf values are ``(positive rate - 0.5) / n_trees``.

    The statistics are negative and positive row counts, plus distinct rows when bootstrapping.
    """

    model_schema = TREE_SCHEMA

    bootstrap: bool

    @property
    def n_parts(self) -> int:
        return math.ceil(self.n_trees / _TREES_PER_PART)

    def train(self, passes: Passes, part: int) -> pa.Table:
        tree_ids = range(part, self.n_trees, self.n_parts)
        cells_per_tree = passes.bins.values.size << (self.max_depth - 1)
        limits = (
            _MAX_HISTOGRAM_CELLS // cells_per_tree,
            _MAX_CELLS_PER_PATTERN // passes.n_features,
        )
        batch_size = max(1, min(limits))
        batches = [
            tree_ids[i : i + batch_size] for i in range(0, len(tree_ids), batch_size)
        ]
        return trees_to_table(
            [grow_trees(passes, self, batch) for batch in batches], self.max_depth
        )

    def statistics(self, tree_ids: range, block: Block) -> np.ndarray:
        counts = block.counts[:, None].repeat(len(tree_ids), axis=1)
        if not self.bootstrap:
            return counts.astype(float)
        n_sampled, n_distinct = poisson_bootstrap(
            counts, make_sampling_keys(block.values, self.seed, tree_ids)
        )
        return np.array([*n_sampled, n_distinct.sum(axis=0)], float)

    def weight(self, sums: np.ndarray) -> np.ndarray:
        return sums[2] if self.bootstrap else sums[0] + sums[1]

    def merit(self, sums: np.ndarray) -> np.ndarray:
        negatives, positives = sums[:2]
        return -2 * negatives * positives / (negatives + positives)

    def tie_margin(self, sums: np.ndarray, best_score: np.ndarray) -> np.ndarray:
        """Scale the tie tolerance so that it applies to the per-row mean of p(1 - p)."""
        return 2 * TIE_TOLERANCE * (sums[0] + sums[1])

    def should_split(self, sums: np.ndarray, gain: np.ndarray) -> np.ndarray:
        return self.merit(sums) < 0

    def leaf_value(self, sums: np.ndarray) -> np.ndarray:
        negatives, positives = sums[:2]
        return (positives / (negatives + positives) - 0.5) / self.n_trees


@dataclass(frozen=True, kw_only=True)
class _SingleTreeTrainer(_ForestTrainer):
    """Trains one tree and records the label counts of all nodes and leaves in level order."""

    model_schema = pa.schema(
        [
            *TREE_SCHEMA,
            ("negatives", pa.list_(pa.int64())),
            ("positives", pa.list_(pa.int64())),
        ]
    )

    def train(self, passes: Passes, part: int) -> pa.Table:
        tree = grow_trees(passes, self, range(1))
        leaf_counts = tree.leaf_sums.astype(np.int64)
        depths = range(leaf_counts.shape[1].bit_length())
        node_counts = np.hstack(
            [leaf_counts.reshape(2, 2**depth, -1).sum(axis=2) for depth in depths]
        )
        columns = *trees_to_table([tree], self.max_depth).columns, *[
            [counts] for counts in node_counts
        ]
        return pa.table(list(columns), schema=self.model_schema)


class ForestModel(TreeEnsembleModel):
    """Predicts probability as the positive rate of the row's leaf, averaged over all trees."""

    def probability(self, score: Column) -> Column:
        return F.greatest(F.lit(0.0), F.least(score + 0.5, F.lit(1.0)))


class _Forest(HasMaxDepth, HasMinRowsPerLeaf, HasFeaturesPerSplit, TreeEnsemble):
    """Base class for forests. Each node considers sqrt(n_features) features by default."""

    model_type = ForestModel
    extremely_randomized: ClassVar[bool]

    defaults = {"maxDepth": 6}

    def trainer(self) -> _ForestTrainer:
        n_features = len(self.get("inputCols"))
        return _ForestTrainer(
            n_trees=self.get("numTrees"),
            max_depth=self.get("maxDepth"),
            min_leaf_weight=self.get("minRowsPerLeaf"),
            features_per_node=self.get("featuresPerSplit") or math.isqrt(n_features),
            bootstrap=not self.extremely_randomized,
            random_thresholds=self.extremely_randomized,
            seed=self.get("seed"),
        )


class RandomForest(_Forest):
    """Fits trees on bootstrap samples, using the best Gini split of a random feature subset.

    Each row is sampled Poisson(1) times, so the sample size varies slightly.
    ``minRowsPerLeaf`` counts distinct rows.
    """

    extremely_randomized = False


class ExtraTrees(_Forest):
    """Fits extremely randomized trees on all rows.

    Each node samples a feature subset, draws one threshold per feature and uses the best split.
    """

    extremely_randomized = True


class DecisionTree(HasMaxDepth, HasMinRowsPerLeaf, PatternLearner):
    """Fits one tree on all rows, using the best Gini split over all features and thresholds."""

    model_type = ForestModel
    defaults = {"maxDepth": 6}

    def trainer(self) -> _SingleTreeTrainer:
        return _SingleTreeTrainer(
            n_trees=1,
            max_depth=self.get("maxDepth"),
            min_leaf_weight=self.get("minRowsPerLeaf"),
            bootstrap=False,
        )

    def nodes(self, counts: PatternCounts) -> DataFrame:
        """Train the tree and return one row per node.

        The columns are ``node_id``, ``n_rows``, ``n_positive``, ``feature`` and ``threshold``.
        The root is node 1. Node k routes missing values and values <= its threshold to node 2k,
        and all others to node 2k + 1. A null threshold splits missing from non-missing values.
        For leaves, both the threshold and the feature are null.
        """
        sizes = F.posexplode(F.arrays_zip("negatives", "positives")).alias(
            "place", "size"
        )
        node_id = F.col("place") + 1
        threshold = F.get("threshold", "place")
        is_parent_split = F.get("threshold", F.shiftright(node_id, 1) - 1) < math.inf
        feature = F.lit(self.get("inputCols"))[F.get("feature", "place")]
        nodes_df = self.train(counts).select("feature", "threshold", sizes)
        return nodes_df.where((node_id == 1) | is_parent_split).select(
            node_id.alias("node_id"),
            (F.col("size.negatives") + F.col("size.positives")).alias("n_rows"),
            F.col("size.positives").alias("n_positive"),
            F.when(threshold < math.inf, feature).alias("feature"),
            F.when((threshold > MISSING) & (threshold < math.inf), threshold).alias(
                "threshold"
            ),
        )
