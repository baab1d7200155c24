"""Test that tree splits are exact and row sampling is consistent regardless of partitioning."""

import math
import pickle

import numpy as np
import pyarrow as pa
import pytest

from tabstack.learning import blocks
from tabstack.learning.boosting import AdaBoost, GradientBoosting, NewtonBoosting
from tabstack.learning.counts import NEGATIVES, POSITIVES
from tabstack.learning.forests import DecisionTree, ExtraTrees, RandomForest
from tabstack.learning.passes import TaskPasses
from tabstack.learning.sampling import binomial, make_sampling_keys, poisson_bootstrap
from tabstack.learning.trees import Trees
from tests import brute_force

FEATURES = ("skewed", "coded", "signed")
INPUT_PARAMS = {"inputCols": list(FEATURES)}
KEYS = make_sampling_keys(np.arange(100_000.0)[None], seed=3, trees=[0]).ravel()


def make_continuous_rows(n=1500):
    rng = np.random.default_rng(5)
    x = np.column_stack(
        [rng.lognormal(0, 3, n), rng.integers(0, 3, n), rng.normal(size=n)]
    )
    x[:, 2] = x[:, 2].round(2)
    positive_prob = 0.2 + 0.4 * (x[:, 0] > 1 + x[:, 1]) + 0.3 * (x[:, 2] < -0.5)
    return x, (rng.random(n) < positive_prob).astype(int)


def train_trees(learner, x, y, n_buckets):
    patterns = pa.table(
        {**dict(zip(FEATURES, x.T.copy())), NEGATIVES: 1 - y, POSITIVES: y}
    )
    return Trees.from_table(
        learner.trainer().train(TaskPasses(patterns, FEATURES, n_buckets), 0)
    )


@pytest.mark.parametrize(
    ("learner", "plain_version"),
    [
        (
            GradientBoosting(**INPUT_PARAMS, numTrees=3, minRowsPerLeaf=5),
            lambda x, y: brute_force.gradient_boosting(x, y, 3, 3, 0.1, 5),
        ),
        (
            NewtonBoosting(
                **INPUT_PARAMS, numTrees=3, minSplitGain=0.9, minChildWeight=2.1
            ),
            lambda x, y: brute_force.newton_boosting(x, y, 3, 3, 0.1, 1.0, 0.9, 2.1),
        ),
    ],
    ids=["gradient", "newton"],
)
def test_splits_match_brute_force_for_any_bucket_count(learner, plain_version):
    x, y = make_continuous_rows()
    expected = plain_version(x, y)
    for n_buckets in (8, 300, 100_000):
        actual = train_trees(learner, x, y, n_buckets).score(x.T)
        np.testing.assert_allclose(actual, expected, atol=1e-9)


@pytest.mark.parametrize(
    "learner",
    [
        DecisionTree(**INPUT_PARAMS, minRowsPerLeaf=2),
        RandomForest(
            **INPUT_PARAMS, numTrees=5, maxDepth=4, minRowsPerLeaf=3, featuresPerSplit=2
        ),
        ExtraTrees(**INPUT_PARAMS, numTrees=5, maxDepth=5, featuresPerSplit=2),
        AdaBoost(**INPUT_PARAMS, numTrees=10),
        GradientBoosting(**INPUT_PARAMS, numTrees=5, featuresPerSplit=1),
        NewtonBoosting(
            **INPUT_PARAMS, numTrees=5, rowSampling=0.8, featureSampling=0.7
        ),
    ],
    ids=lambda learner: type(learner).__name__,
)
def test_buckets_and_histograms_produce_identical_trees(learner, monkeypatch):
    x, y = make_continuous_rows()
    x[:, 0], x[:, 2] = np.exp(np.log(x[:, 0]).round(1)), x[:, 2].round(1)
    x[::7, 0], x[y * (x[:, 1] == 1) > 0, 2], x[1, 2], x[2, 2] = (
        np.nan,
        np.nan,
        np.inf,
        -np.inf,
    )
    histogram_trees = train_trees(learner, x, y, 100_000)
    monkeypatch.setattr(blocks, "MAX_LISTED_VALUES", 3)
    for n_buckets in (40, 100_000):
        bucketed_trees = train_trees(learner, x, y, n_buckets)
        np.testing.assert_array_equal(
            bucketed_trees.threshold, histogram_trees.threshold
        )
        np.testing.assert_allclose(bucketed_trees.leaf, histogram_trees.leaf, atol=1e-9)


@pytest.mark.parametrize(
    "learner",
    [
        DecisionTree(**INPUT_PARAMS, minRowsPerLeaf=2),
        RandomForest(
            **INPUT_PARAMS,
            numTrees=5,
            maxDepth=4,
            minRowsPerLeaf=30,
            featuresPerSplit=1,
        ),
        ExtraTrees(**INPUT_PARAMS, numTrees=5, maxDepth=5, featuresPerSplit=2),
        AdaBoost(**INPUT_PARAMS, numTrees=10),
        GradientBoosting(**INPUT_PARAMS, numTrees=5, featuresPerSplit=2),
        NewtonBoosting(**INPUT_PARAMS, numTrees=5, rowSampling=0.8, minSplitGain=0.9),
    ],
    ids=lambda learner: type(learner).__name__,
)
def test_filtering_split_statistics_does_not_change_trees(learner, monkeypatch):
    x, y = make_continuous_rows()
    x[::7, 0], x[1, 2], x[2, 2], y[x[:, 2] > 1] = np.nan, np.inf, -np.inf, 1
    expected_trees = train_trees(learner, x, y, 100_000)
    original_total = TaskPasses.total

    def total_with_filtering(passes, measure, merge=sum, sieve=None):
        result = original_total(passes, measure, merge)
        return merge(list(map(sieve.sift, sieve.deal(3, result)))) if sieve else result

    monkeypatch.setattr(TaskPasses, "total", total_with_filtering)
    for n_buckets in (8, 300, 100_000):
        actual_trees = train_trees(learner, x, y, n_buckets)
        np.testing.assert_array_equal(actual_trees.threshold, expected_trees.threshold)
        np.testing.assert_allclose(
            actual_trees.score(x.T), expected_trees.score(x.T), atol=1e-9
        )


@pytest.mark.parametrize("kind", [NewtonBoosting, GradientBoosting, RandomForest])
def test_tail_split_is_exact_with_bounded_pass_count_and_result_size(kind, monkeypatch):
    x = np.column_stack([np.arange(100_000.0), np.zeros((100_000, 2))])
    y = (x[:, 0] >= 99_850).astype(int)
    result_sizes = []
    original_total = TaskPasses.total

    def record_result_size(*args):
        result_sizes.append(len(pickle.dumps(result := original_total(*args))))
        return result

    monkeypatch.setattr(TaskPasses, "total", record_result_size)
    trees = train_trees(
        kind(**INPUT_PARAMS, numTrees=1, maxDepth=2), x, y, n_buckets=1000
    )
    assert (trees.score(x.T) > 0).sum() == pytest.approx(
        150, abs=3 * (kind is RandomForest)
    )
    assert len(result_sizes) <= 12 and max(result_sizes) < 100_000


def test_random_forest_leaves_have_at_least_two_distinct_rows():
    x, y = make_continuous_rows(300)
    trees = train_trees(
        RandomForest(**INPUT_PARAMS, numTrees=40, maxDepth=8, minRowsPerLeaf=2),
        x,
        y,
        10_000,
    )
    trees_with_leaf_ids = trees._replace(
        leaf=np.arange(trees.leaf.size).reshape(trees.leaf.shape)
    )
    assert np.unique(trees_with_leaf_ids.outputs(x.T), return_counts=True)[1].min() == 2


@pytest.mark.parametrize(
    ("n", "chance"), [(1, 0.8), (7, 0.3), (49, 0.8), (21, 0.5), (400, 0.8)]
)
def test_samples_follow_binomial_distribution(n, chance):
    observed = np.bincount(
        binomial(np.full(len(KEYS), n), chance, KEYS), minlength=n + 1
    )
    pmf = [math.comb(n, k) * chance**k * (1 - chance) ** (n - k) for k in range(n + 1)]
    expected = len(KEYS) * np.array(pmf)
    assert (abs(observed - expected) <= 4.5 * np.sqrt(expected) + 2).all()


@pytest.mark.parametrize("n", [1, 30, 10**13])
def test_bootstrap_counts_match_poisson_moments(n):
    sample_counts, distinct_counts = poisson_bootstrap(np.full(len(KEYS), n), KEYS)
    assert (
        (distinct_counts <= np.minimum(sample_counts, n))
        & ((distinct_counts > 0) == (sample_counts > 0))
    ).all()
    assert (sample_counts - n).mean() == pytest.approx(0, abs=0.01 * math.sqrt(n))
    assert (sample_counts - n).var() == pytest.approx(n, rel=0.02)
    assert distinct_counts.mean() == pytest.approx(
        n * (1 - 1 / math.e), abs=0.01 * math.sqrt(n)
    )
