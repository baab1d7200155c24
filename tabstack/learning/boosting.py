"""AdaBoost, gradient boosting and Newton boosting. Each tree fits the errors of earlier trees."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.param import TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.learning.blocks import Block
from tabstack.learning.counts import PatternCounts
from tabstack.learning.ensembles import (
    HasFeaturesPerSplit,
    HasMaxDepth,
    HasMinRowsPerLeaf,
    TreeEnsemble,
    TreeEnsembleModel,
)
from tabstack.learning.passes import Passes, count_labels
from tabstack.learning.rules import SplitCriterion
from tabstack.learning.sampling import binomial, make_sampling_keys
from tabstack.learning.trees import TREE_SCHEMA, GrownTrees, grow_trees, trees_to_table
from tabstack.params import Stage, param

# Probabilities are clipped this far from 0 and 1 to keep their log-odds finite.
_PROBABILITY_EPSILON = 1e-15
_MAX_EXPONENT = 300
_ROUNDING_ERROR = 1e-12
_DRAWS_PER_BATCH = 65_536


def _log_odds(probability: np.ndarray) -> np.ndarray:
    probability = np.clip(probability, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)
    return np.log(probability / (1 - probability))


def _clipped_exp(exponent: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(np.minimum(exponent, _MAX_EXPONENT), -_MAX_EXPONENT))


def _log_loss_derivatives(
    counts: np.ndarray, margin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals y - p and hessians p(1 - p), summed over each pattern's rows."""
    odds = _clipped_exp(margin)
    p, q = odds / (1 + odds), 1 / (1 + odds)
    return counts[1] * q - counts[0] * p, (counts[0] + counts[1]) * p * q


@dataclass(frozen=True, kw_only=True)
class _Booster(SplitCriterion):
    model_schema = TREE_SCHEMA
    n_parts = 1

    learning_rate: float

    def next_tree(self, passes: Passes, tree_no: int) -> GrownTrees:
        fitted = grow_trees(passes, self, range(tree_no, tree_no + 1))
        passes.add_to_margin(fitted.trees.score)
        return fitted


@dataclass(frozen=True, kw_only=True)
class _AdaBooster(_Booster):
    """AdaBoost trainer. Divides weights by their mean, ``exp(log_loss)``, to avoid underflow."""

    model_schema = TREE_SCHEMA.append(pa.field("exp_loss", pa.float64()))

    log_loss: float = 0.0

    def train(self, passes: Passes, part: int) -> pa.Table:
        stumps, losses, booster = [], [], self
        for tree_no in range(self.n_trees):
            stump = booster.next_tree(passes, tree_no)
            if np.isposinf(stump.trees.threshold).all():
                break
            negative, positive = leaf_weights = stump.leaf_sums
            factor = np.exp(self.learning_rate * stump.trees.leaf[0])
            loss_ratio = min(
                1.0, (negative * factor + positive / factor).sum() / leaf_weights.sum()
            )
            booster = replace(booster, log_loss=booster.log_loss + math.log(loss_ratio))
            stumps.append(stump)
            losses.append(math.exp(booster.log_loss))
        table = trees_to_table(stumps, self.max_depth)
        return table.append_column("exp_loss", pa.array(losses, pa.float64()))

    def statistics(self, tree_ids: range, block: Block) -> np.ndarray:
        negative = block.counts[0] * _clipped_exp(
            self.learning_rate * block.margin - self.log_loss
        )
        positive = block.counts[1] * _clipped_exp(
            -self.learning_rate * block.margin - self.log_loss
        )
        return np.array([[negative], [positive]])

    def weight(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] + sums[1]

    def merit(self, sums: np.ndarray) -> np.ndarray:
        negative, positive = sums
        return -2 * negative * positive / (negative + positive)

    def should_split(self, sums: np.ndarray, gain: np.ndarray) -> np.ndarray:
        return np.isfinite(gain)

    def leaf_value(self, sums: np.ndarray) -> np.ndarray:
        negative, positive = sums
        return _log_odds(positive / (negative + positive)) / 2


@dataclass(frozen=True, kw_only=True)
class _GradientBooster(_Booster):
    """Gradient boosting trainer. Adds the initial log-odds to the leaves of the first tree."""

    def train(self, passes: Passes, part: int) -> pa.Table:
        negatives, positives = count_labels(passes)
        base_margin = _log_odds(positives / (negatives + positives))
        passes.add_to_margin(lambda values: base_margin)
        ensemble = [self.next_tree(passes, tree_no) for tree_no in range(self.n_trees)]
        ensemble[0].trees.leaf[:] += base_margin
        return trees_to_table(ensemble, self.max_depth)

    def statistics(self, tree_ids: range, block: Block) -> np.ndarray:
        residual, hessian = _log_loss_derivatives(block.counts, block.margin)
        return np.array([[block.counts[0] + block.counts[1]], [residual], [hessian]])

    def merit(self, sums: np.ndarray) -> np.ndarray:
        n_rows, residual = sums[:2]
        return residual**2 / n_rows

    def should_split(self, sums: np.ndarray, gain: np.ndarray) -> np.ndarray:
        return gain > _ROUNDING_ERROR * self.merit(sums)

    def leaf_value(self, sums: np.ndarray) -> np.ndarray:
        _, residual, hessian = sums
        return self.learning_rate * residual / hessian


@dataclass(frozen=True, kw_only=True)
class _NewtonBooster(_Booster):
    l2_penalty: float
    min_split_gain: float
    row_sampling: float
    positive_weight: float

    def train(self, passes: Passes, part: int) -> pa.Table:
        ensemble = [self.next_tree(passes, tree_no) for tree_no in range(self.n_trees)]
        return trees_to_table(ensemble, self.max_depth)

    def statistics(self, tree_ids: range, block: Block) -> np.ndarray:
        residual, hessian = _log_loss_derivatives(
            self._sampled(block, tree_ids[0]), block.margin
        )
        return np.array([[hessian], [residual]])

    def _sampled(self, block: Block, tree_no: int) -> np.ndarray:
        """Return the weighted counts of the sampled rows, indexed by [label, pattern].

        If the block stays in the same task, samples for later trees are precomputed and cached.
        """
        if tree_no not in (cached := block.memo.get("samples", ())):
            n_prefetch = min(2 * len(cached), _DRAWS_PER_BATCH // block.counts.shape[1])
            tree_ids = range(tree_no, tree_no + 1 + n_prefetch)
            keys = make_sampling_keys(block.values, self.seed, tree_ids)
            counts = np.broadcast_to(block.counts[:, None], keys.shape)
            samples = binomial(counts, self.row_sampling, keys).swapaxes(0, 1)
            block.memo["samples"] = dict(
                zip(tree_ids, samples * [[1], [self.positive_weight]])
            )
        return block.memo["samples"][tree_no]

    def merit(self, sums: np.ndarray) -> np.ndarray:
        hessian, residual = sums
        return residual**2 / (hessian + self.l2_penalty)

    def should_split(self, sums: np.ndarray, gain: np.ndarray) -> np.ndarray:
        return gain > self.min_split_gain

    def leaf_value(self, sums: np.ndarray) -> np.ndarray:
        hessian, residual = sums
        return self.learning_rate * residual / (hessian + self.l2_penalty)


class _HasLearningRate(Stage):
    learningRate = param(
        "learningRate", "how much of each step is taken", TypeConverters.toFloat
    )


class AdaBoostModel(_HasLearningRate, TreeEnsembleModel):
    """The score is the unweighted sum of the stumps. Log-odds are ``2 * learningRate * score``."""

    def probability(self, score: Column) -> Column:
        return super().probability(2 * self.get("learningRate") * score)


class AdaBoost(_HasLearningRate, TreeEnsemble):
    """Real AdaBoost on decision stumps (Friedman, Hastie and Tibshirani, 2000).

    Each row has weight ``exp(-learningRate * y * F)``, where y is the label as -1 or 1 and F is the
    sum of the earlier stumps. Each stump minimizes weighted Gini impurity, and each leaf value is
    half the log-odds of the leaf's weighted positive rate.
    """

    model_type = AdaBoostModel
    defaults = {"learningRate": 1.0}

    def trainer(self) -> _AdaBooster:
        return _AdaBooster(
            n_trees=self.get("numTrees"),
            learning_rate=self.get("learningRate"),
            max_depth=1,
        )

    def stumps(self, counts: PatternCounts) -> DataFrame:
        """Train and return each round's stump and the resulting mean row weight, ``exp_loss``."""
        return self.train(counts).select(
            (F.col("tree_no") + 1).alias("round_no"),
            F.lit(self.get("inputCols"))[F.col("feature")[0]].alias("feature"),
            F.col("threshold")[0].alias("threshold"),
            F.col("leaf")[0].alias("left_score"),
            F.col("leaf")[1].alias("right_score"),
            "exp_loss",
        )


class GradientBoosting(
    _HasLearningRate, HasMaxDepth, HasMinRowsPerLeaf, HasFeaturesPerSplit, TreeEnsemble
):
    """Gradient boosting for log loss (Friedman, 2001).

    The initial prediction is the log-odds of the labels. Each tree is a least-squares fit to the
    residuals, with one Newton step per leaf. By default, every split considers all features.
    """

    defaults = {"learningRate": 0.1, "maxDepth": 3}

    def trainer(self) -> _GradientBooster:
        return _GradientBooster(
            n_trees=self.get("numTrees"),
            learning_rate=self.get("learningRate"),
            max_depth=self.get("maxDepth"),
            min_leaf_weight=self.get("minRowsPerLeaf"),
            features_per_node=self.get("featuresPerSplit"),
            seed=self.get("seed"),
        )


class NewtonBoosting(_HasLearningRate, HasMaxDepth, TreeEnsemble):
    """Regularized second-order boosting for log loss (Chen and Guestrin, 2016).

    The initial probability is 0.5. Given a node's summed residuals G and hessians H, the leaf
    value is G / (H + l2Penalty), and the split gain is the increase in G^2 / (H + l2Penalty).
    """

    l2Penalty = param(
        "l2Penalty", "the penalty on squared leaf values", TypeConverters.toFloat
    )
    minSplitGain = param(
        "minSplitGain", "the gain a split must exceed", TypeConverters.toFloat
    )
    minChildWeight = param(
        "minChildWeight", "the least H in a leaf", TypeConverters.toFloat
    )
    rowSampling = param(
        "rowSampling", "the share of rows per tree", TypeConverters.toFloat
    )
    featureSampling = param(
        "featureSampling",
        "the share of features per tree, rounded down",
        TypeConverters.toFloat,
    )
    positiveWeight = param(
        "positiveWeight", "the weight of label 1", TypeConverters.toFloat
    )
    defaults = {
        "learningRate": 0.1,
        "maxDepth": 3,
        "l2Penalty": 1.0,
        "minSplitGain": 0.0,
        "minChildWeight": 1.0,
        "rowSampling": 1.0,
        "featureSampling": 1.0,
        "positiveWeight": 1.0,
    }

    def trainer(self) -> _NewtonBooster:
        n_features = len(self.get("inputCols"))
        return _NewtonBooster(
            n_trees=self.get("numTrees"),
            learning_rate=self.get("learningRate"),
            max_depth=self.get("maxDepth"),
            l2_penalty=self.get("l2Penalty"),
            min_split_gain=self.get("minSplitGain"),
            min_leaf_weight=self.get("minChildWeight"),
            row_sampling=self.get("rowSampling"),
            features_per_tree=max(1, int(self.get("featureSampling") * n_features)),
            positive_weight=self.get("positiveWeight"),
            seed=self.get("seed"),
        )
