"""Shared tree ensemble components: the model, feature importances and the training curve."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.param import TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.learning.base import PatternLearner, PatternModel
from tabstack.learning.counts import NEGATIVES, POSITIVES, PatternCounts, feature_value
from tabstack.learning.passes import Scorer
from tabstack.learning.scoring import apply_matrix_function
from tabstack.learning.trees import Trees
from tabstack.params import Stage, param

_SCORES_PER_CURVE_TASK = 4_000_000


class HasMaxDepth(Stage):
    maxDepth = param(
        "maxDepth", "the most splits from root to leaf", TypeConverters.toInt
    )


class HasMinRowsPerLeaf(Stage):
    minRowsPerLeaf = param(
        "minRowsPerLeaf", "the fewest rows in a leaf", TypeConverters.toInt
    )
    defaults = {"minRowsPerLeaf": 1}


class HasFeaturesPerSplit(Stage):
    featuresPerSplit = param(
        "featuresPerSplit",
        "how many of its varying features a node draws; 0 for the learner's usual number",
        TypeConverters.toInt,
    )
    defaults = {"featuresPerSplit": 0}


class TreeEnsembleModel(PatternModel):
    """Tree ensemble whose score is the sum of its leaf values, treated as log-odds by default."""

    def scorer(self) -> Scorer:
        return Trees.from_table(self.rows).score

    def probability(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-score))

    def outputs(self, score: Column) -> dict[str, Column]:
        probability = self.probability(score)
        return {
            self.get("scoreCol"): score,
            self.get("probabilityCol"): probability,
            self.get("predictionCol"): (probability > 0.5).cast("int"),
        }

    def importances(self, spark: SparkSession) -> DataFrame:
        return feature_importances(
            spark.createDataFrame(self.rows), self.get("inputCols")
        )


class TreeEnsemble(PatternLearner):
    model_type = TreeEnsembleModel

    numTrees = param("numTrees", "the number of trees", TypeConverters.toInt)
    seed = param(
        "seed", "the seed of all random draws, not negative", TypeConverters.toInt
    )
    defaults = {"numTrees": 100, "seed": 0}


def feature_importances(trees_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the ``importance`` of each ``feature`` in a table of trees.

    Importance is the feature's fraction of a tree's total impurity decrease, averaged over the
    trees where that total is positive.
    """
    tree_gain = F.aggregate("gain", F.lit(0.0), lambda acc, gain: acc + gain)
    gains_df = trees_df.withColumn("tree_gain", tree_gain).where(F.col("tree_gain") > 0)
    splits_df = gains_df.select("tree_gain", F.inline(F.arrays_zip("feature", "gain")))
    normalized_gain = F.col("gain") / F.col("tree_gain")

    def importance(feature_idx: int) -> Column:
        feature_gain = F.sum(F.when(F.col("feature") == feature_idx, normalized_gain))
        return F.coalesce(feature_gain / F.sum(normalized_gain), F.lit(0.0))

    wide_df = splits_df.agg(
        *[importance(i).alias(name) for i, name in enumerate(features)]
    )
    return wide_df.unpivot([], list(features), "feature", "importance")


def training_curve(model: TreeEnsembleModel, counts: PatternCounts) -> DataFrame:
    """Evaluate the first ``round_no`` trees of a log-odds model on ``counts``, for every round.

    The output columns are ``round_no`` (1-based), ``n_rows``, ``log_loss`` and ``accuracy``.
    """
    trees = Trees.from_table(model.rows)

    def cumulative_scores(values: np.ndarray) -> np.ndarray:
        return trees.outputs(values).reshape(-1, values.shape[1]).cumsum(axis=0)

    n_tasks = max(
        counts.n_patterns * len(model.rows) // _SCORES_PER_CURVE_TASK,
        counts.table.sparkSession.sparkContext.defaultParallelism,
    )
    feature_cols = list(map(feature_value, counts.features))
    scores_df = counts.table.repartition(n_tasks, *counts.features).select(
        NEGATIVES,
        POSITIVES,
        apply_matrix_function(cumulative_scores, feature_cols).alias("scores"),
    )
    rounds_df = scores_df.select(
        NEGATIVES, POSITIVES, F.posexplode_outer("scores").alias("i", "score")
    )
    score = F.col("score")
    negatives = F.col(NEGATIVES)
    positives = F.col(POSITIVES)
    n_rows = F.sum(negatives + positives)
    loss = F.sum(negatives * _softplus(score) + positives * _softplus(-score))
    n_correct = F.sum(F.when(score > 0, positives).otherwise(negatives))
    curve_df = rounds_df.groupBy((F.col("i") + 1).alias("round_no")).agg(
        n_rows.alias("n_rows"),
        (loss / n_rows).alias("log_loss"),
        (n_correct / n_rows).alias("accuracy"),
    )
    return curve_df.dropna(subset="log_loss")


def _softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
