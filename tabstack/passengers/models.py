"""Survival classifiers and their hyperparameters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator

from tabstack.learning.base import PatternLearner
from tabstack.learning.boosting import AdaBoost, GradientBoosting, NewtonBoosting
from tabstack.learning.forests import ExtraTrees, RandomForest
from tabstack.learning.majority import GroupMajorityClassifier
from tabstack.learning.stacking import StackingClassifier
from tabstack.learning.svm import LinearSvm
from tabstack.passengers.codes import FEATURES, N_FOLDS, SEED
from tabstack.passengers.tables import KEY, LABEL

# The level-two feature columns, in order.
BASE_LEARNERS = ("et", "rf", "ada", "gb", "svc")


def base_learners() -> dict[str, PatternLearner]:
    """Return the ensemble's base learners, keyed by level-two column name."""
    column_params = {"inputCols": list(FEATURES), "labelCol": LABEL}
    tree_params = {**column_params, "numTrees": 500, "seed": SEED}
    return {
        "et": ExtraTrees(**tree_params, maxDepth=8, minRowsPerLeaf=2),
        "rf": RandomForest(**tree_params, maxDepth=6, minRowsPerLeaf=2),
        "ada": AdaBoost(**tree_params, learningRate=0.75),
        "gb": GradientBoosting(
            **tree_params, maxDepth=5, minRowsPerLeaf=2, learningRate=0.1
        ),
        # A band is null if all ages or all fares are missing. Encode it as one below the lowest band.
        "svc": LinearSvm(**column_params, cost=0.025, missingValue=-1.0),
    }


def boosted_trees(
    input_cols: Sequence[str] = FEATURES, n_trees: int = 2000
) -> NewtonBoosting:
    """Build the final learner, which takes the original features or other models' predictions."""
    return NewtonBoosting(
        inputCols=list(input_cols),
        labelCol=LABEL,
        numTrees=n_trees,
        maxDepth=4,
        learningRate=0.1,
        l2Penalty=1.0,
        minSplitGain=0.9,
        minChildWeight=2.0,
        rowSampling=0.8,
        featureSampling=0.8,
        positiveWeight=1.0,
        seed=SEED,
    )


@dataclass(frozen=True)
class Design:
    """Configuration for a stacking job.

    ``learners`` defaults to :func:`base_learners`, and ``final`` to :func:`boosted_trees` on their
    predictions. ``seed`` applies to all learners; random age imputation uses its own seed.
    Folds are contiguous in key order, within each label if ``stratified``.
    """

    seed: int = SEED
    n_folds: int = N_FOLDS
    stratified: bool = False
    learners: Mapping[str, Estimator] | None = None
    final: PatternLearner | None = None

    def stack(
        self, order_by: Sequence[str] = (KEY,), store: str | None = None
    ) -> StackingClassifier:
        learners = self.learners or base_learners()
        final = self.final or boosted_trees(list(learners))
        stratify_by = LABEL if self.stratified else None
        return StackingClassifier(
            learners, final, order_by, self.n_folds, self.seed, store, stratify_by
        )


def ticket_aware_config() -> Design:
    """Configure a small ensemble: two tree learners plus a majority vote of other ticket holders."""
    defaults = base_learners()
    learners = {
        "et": defaults["et"].copy({defaults["et"].featuresPerSplit: 3}),
        "gb": defaults["gb"].copy({defaults["gb"].featuresPerSplit: 1}),
        "own": GroupMajorityClassifier(groupCol="ticket", labelCol=LABEL),
    }
    return Design(seed=7, n_folds=3, stratified=True, learners=learners)


def boosted_candidates() -> list[NewtonBoosting]:
    """Build a grid of final learners over two learning rates and two minimum split gains."""
    baseline = boosted_trees()
    return [
        baseline.copy({baseline.learningRate: rate, baseline.minSplitGain: gain})
        for rate in (0.1, 0.02)
        for gain in (0.9, 1.0)
    ]
