"""Test the learners against brute-force reference implementations on small synthetic tables."""

import pickle

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabstack import limits
from tabstack.learning.boosting import AdaBoost, GradientBoosting, NewtonBoosting
from tabstack.learning.ensembles import training_curve
from tabstack.learning.forests import ExtraTrees, RandomForest
from tabstack.learning.passes import ClusterPasses
from tabstack.learning.svm import LinearSvm
from tests import brute_force
from tests.support import column, get_physical_plan
from tests.test_exact_splits import make_continuous_rows

FEATURES = ["a", "b", "c", "constant"]
INPUT_PARAMS = {"inputCols": FEATURES}

RANDOM_FOREST = RandomForest(**INPUT_PARAMS, numTrees=30, maxDepth=4)
EXTRA_TREES = ExtraTrees(**INPUT_PARAMS, numTrees=30, maxDepth=5)
ADABOOST = AdaBoost(**INPUT_PARAMS, numTrees=20, learningRate=0.75)
GRADIENT_BOOSTING = GradientBoosting(
    **INPUT_PARAMS, numTrees=6, maxDepth=3, learningRate=0.5
)
NEWTON_BOOSTING = NewtonBoosting(
    **INPUT_PARAMS, numTrees=6, maxDepth=3, learningRate=0.5
)
SVM = LinearSvm(**INPUT_PARAMS, cost=0.5)


def parametrize_learners(*learners):
    return pytest.mark.parametrize(
        "learner", learners, ids=lambda learner: type(learner).__name__
    )


parametrize_all_learners = parametrize_learners(
    RANDOM_FOREST, EXTRA_TREES, ADABOOST, GRADIENT_BOOSTING, NEWTON_BOOSTING, SVM
)


def table(spark, x, y):
    pdf = pd.DataFrame(x, columns=FEATURES).assign(label=y, id=range(len(y)))
    return spark.createDataFrame(pdf)


def scores(model, df, column_name="score"):
    return np.array(column(model.transform(df).orderBy("id"), column_name))


@pytest.fixture(scope="module")
def noisy():
    """Return (x, y) with many duplicate feature vectors, conflicting labels and a feature interaction."""
    rng = np.random.default_rng(1)
    x = np.column_stack(
        [rng.integers(0, n, 400) for n in (2, 3, 6)] + [np.full(400, 7)]
    )
    probability = 0.15 + 0.5 * (x[:, 0] == (x[:, 1] > 1)) + 0.06 * x[:, 2]
    return x.astype(float), (rng.random(400) < probability).astype(int)


@pytest.fixture(scope="module")
def frame(spark, noisy):
    return table(spark, *noisy)


def test_gradient_boosting_matches_brute_force(frame, noisy):
    model = GradientBoosting(
        **INPUT_PARAMS, numTrees=15, maxDepth=3, minRowsPerLeaf=20
    ).fit(frame)
    expected = brute_force.gradient_boosting(
        *noisy, n_trees=15, depth=3, rate=0.1, min_rows=20
    )
    np.testing.assert_allclose(scores(model, frame), expected, atol=1e-9)


@pytest.mark.parametrize("positive_weight", [1.0, 2.5])
def test_newton_boosting_matches_brute_force(frame, noisy, positive_weight):
    params = {
        "minSplitGain": 0.9,
        "minChildWeight": 4.1,
        "positiveWeight": positive_weight,
    }
    model = NewtonBoosting(**INPUT_PARAMS, numTrees=25, maxDepth=4, **params).fit(frame)
    expected = brute_force.newton_boosting(
        *noisy, 25, 4, 0.1, 1.0, 0.9, 4.1, positive_weight
    )
    np.testing.assert_allclose(
        scores(model, frame, "probability"), brute_force.sigmoid(expected)
    )


def test_adaboost_selects_best_stump_each_round(frame, noisy):
    learner = AdaBoost(**INPUT_PARAMS, numTrees=40, learningRate=0.75)
    stumps = learner.stumps(learner.count(frame)).collect()
    expected = brute_force.replay_stumps(*noisy, FEATURES, stumps, rate=0.75)
    assert len(stumps) == 40
    np.testing.assert_allclose(scores(learner.fit(frame), frame), expected, atol=1e-9)


def test_adaboost_scores_stay_finite_on_separable_data(frame):
    learner = AdaBoost(**INPUT_PARAMS, numTrees=200, learningRate=0.75)
    stumps = learner.stumps(
        learner.count(frame.withColumn("label", F.col("a")))
    ).toPandas()
    assert len(stumps) == 200 and set(stumps.feature) == {"a"}
    assert (
        stumps.left_score.between(-17.3, -17.2).all()
        and stumps.exp_loss.is_monotonic_decreasing
    )


def test_adaboost_fits_no_stumps_on_constant_features(frame):
    learner = AdaBoost(inputCols=["constant"])
    assert learner.stumps(learner.count(frame)).count() == 0


@pytest.mark.parametrize("cost", [0.001, 0.025, 2.0])
def test_svm_objective_reaches_dual_bound(frame, noisy, cost):
    learner = LinearSvm(**INPUT_PARAMS, cost=cost)
    counts = learner.count(frame)
    summary = learner.fit_counts(counts).summarize(counts).first()
    objective = brute_force.svm_objective(
        *noisy, summary.weights, summary.intercept, cost
    )
    assert summary.objective == pytest.approx(objective)
    assert objective == pytest.approx(
        brute_force.svm_lower_bound(*noisy, cost), rel=1e-4
    )


@pytest.mark.parametrize("cost", [1e3, 1e9])
def test_svm_finds_max_margin_with_large_cost(frame, cost):
    model = LinearSvm(**INPUT_PARAMS, cost=cost).fit(
        frame.withColumn("label", F.col("a"))
    )
    weights, intercept = model.coefficients()
    np.testing.assert_allclose([*weights, intercept], [2, 0, 0, 0, -1], atol=1e-2)


def test_extra_trees_respect_min_leaf_size_and_predict_leaf_means(frame, noisy):
    x, y = noisy
    model = ExtraTrees(**INPUT_PARAMS, numTrees=20, maxDepth=5, minRowsPerLeaf=15).fit(
        frame
    )
    expected, thresholds = np.zeros(len(y)), set()
    for tree in model.rows.to_pylist():
        leaves = np.array([find_leaf(tree, row) for row in x])
        for leaf in set(leaves):
            assert (leaves == leaf).sum() >= 15
            expected[leaves == leaf] += y[leaves == leaf].mean() / 20
        thresholds.add(tree["threshold"][0])
    assert len(thresholds) == 20
    np.testing.assert_allclose(scores(model, frame, "probability"), expected)


def find_leaf(tree, row):
    node = 0
    while node < len(tree["feature"]):
        node = 2 * node + 1 + int(row[tree["feature"][node]] > tree["threshold"][node])
    return node


def test_bootstrap_variance_matches_row_resampling(frame, noisy):
    _, y = noisy
    model = RandomForest(inputCols=["constant"], numTrees=500, maxDepth=1).fit(frame)
    positive_rates = np.array(
        [leaves[0] * 500 + 0.5 for leaves in model.rows["leaf"].to_pylist()]
    )
    assert positive_rates.mean() == pytest.approx(y.mean(), abs=0.005)
    assert positive_rates.std() == pytest.approx(y.std() / np.sqrt(len(y)), rel=0.15)


def test_random_forest_without_feature_sampling_selects_best_split(frame):
    learner = RandomForest(**INPUT_PARAMS, numTrees=10, maxDepth=3, featuresPerSplit=4)
    model = learner.fit(frame.withColumn("label", (F.col("c") > 3).cast("int")))
    for tree in model.rows.to_pylist():
        assert (tree["feature"][0], tree["threshold"]) == (2, [3.5] + [np.inf] * 6)


def test_feature_sampling_limits_features_per_tree(frame):
    model = NewtonBoosting(
        **INPUT_PARAMS, numTrees=30, maxDepth=4, featureSampling=0.5
    ).fit(frame)
    features_per_tree = [
        frozenset(np.array(tree["feature"])[np.isfinite(tree["threshold"])])
        for tree in model.rows.to_pylist()
    ]
    assert max(map(len, features_per_tree)) == 2 and len(set(features_per_tree)) > 3


@parametrize_learners(RANDOM_FOREST, EXTRA_TREES, GRADIENT_BOOSTING, NEWTON_BOOSTING)
def test_deep_trees_learn_xor(spark, learner):
    x = np.repeat(
        [[a, b, 0, 0] for a in (0, 1) for b in (0, 1)], [50, 30, 20, 15], axis=0
    )
    xor_df = table(spark, x, x[:, 0] ^ x[:, 1])
    assert (
        scores(learner.fit(xor_df), xor_df, "prediction").tolist()
        == (x[:, 0] ^ x[:, 1]).tolist()
    )


@parametrize_all_learners
def test_model_is_independent_of_partitioning_and_row_order(frame, learner):
    shuffled_df = frame.orderBy(F.desc("id")).repartition(5)
    assert (
        scores(learner.fit(frame), frame) == scores(learner.fit(shuffled_df), frame)
    ).all()


@parametrize_learners(EXTRA_TREES, ADABOOST, GRADIENT_BOOSTING, SVM)
def test_distributed_training_matches_single_task(frame, set_limit, learner):
    single_task_scores = scores(learner.fit(frame), frame)
    set_limit(limits.PATTERNS_PER_TASK, 10)
    assert not learner.count(frame).fits_in_task
    np.testing.assert_allclose(
        scores(learner.fit(frame), frame), single_task_scores, atol=1e-6
    )


@parametrize_learners(
    RandomForest(**INPUT_PARAMS, numTrees=130, maxDepth=2, minRowsPerLeaf=2),
    NewtonBoosting(
        **INPUT_PARAMS,
        numTrees=6,
        learningRate=0.5,
        rowSampling=0.8,
        featureSampling=0.8,
    ),
)
def test_seeded_model_is_independent_of_task_size(frame, set_limit, learner):
    single_task_scores = scores(learner.fit(frame), frame)
    for patterns_per_task in (30, 3):
        set_limit(limits.PATTERNS_PER_TASK, patterns_per_task)
        np.testing.assert_allclose(
            scores(learner.fit(frame), frame), single_task_scores, atol=1e-12
        )


def test_only_margins_are_recheckpointed_and_gradients_are_computed_once_per_tree(
    frame, set_limit, monkeypatch
):
    single_task_scores = scores(NEWTON_BOOSTING.fit(frame), frame)
    calls = []
    original_derived = ClusterPasses._derived
    set_limit(limits.PATTERNS_PER_TASK, 3)
    monkeypatch.setattr("tabstack.learning.passes._SCORERS_PER_CHECKPOINT", 2)

    def spy_derived(passes, retained_col, output_col, compute):
        calls.append((retained_col, output_col))
        return original_derived(passes, retained_col, output_col, compute)

    monkeypatch.setattr(ClusterPasses, "_derived", spy_derived)
    np.testing.assert_allclose(
        scores(NEWTON_BOOSTING.fit(frame), frame), single_task_scores
    )
    assert calls == ([("constants", "statistics")] * 2 + [("_block", "margin")]) * 3


def test_shuffle_reduce_of_partition_sums_matches_single_task(
    frame, set_limit, monkeypatch
):
    learner = NewtonBoosting(**INPUT_PARAMS, numTrees=2)
    single_task_scores = scores(learner.fit(frame), frame)
    set_limit(limits.PATTERNS_PER_TASK, 1)
    monkeypatch.setattr("tabstack.learning.passes._RESULTS_PER_MERGE", 3)
    np.testing.assert_allclose(scores(learner.fit(frame), frame), single_task_scores)


def test_training_tolerates_cache_eviction(spark, frame, set_limit, monkeypatch):
    set_limit(limits.PATTERNS_PER_TASK, 10)
    learner = NewtonBoosting(**INPUT_PARAMS, numTrees=3, rowSampling=0.5)
    original_total = ClusterPasses.total
    baseline_scores = scores(learner.fit(frame), frame)

    def clear_cache_and_total(*args):
        spark.catalog.clearCache()
        return original_total(*args)

    monkeypatch.setattr(ClusterPasses, "total", clear_cache_and_total)
    np.testing.assert_allclose(scores(learner.fit(frame), frame), baseline_scores)


def test_distributed_training_with_row_sampling_is_reproducible(frame, set_limit):
    set_limit(limits.PATTERNS_PER_TASK, 10)
    learner = NewtonBoosting(**INPUT_PARAMS, numTrees=3, rowSampling=0.5)
    baseline_scores = scores(learner.fit(frame), frame)
    np.testing.assert_allclose(
        scores(learner.fit(frame.repartition(3)), frame), baseline_scores
    )
    assert not np.allclose(
        scores(learner.fit(frame, {learner.seed: 1}), frame), baseline_scores
    )


@pytest.mark.parametrize(
    ("patterns_per_task", "n_buckets"), [(30_000, 30_000), (2000, 1500)]
)
def test_splits_are_exact_on_high_cardinality_features(
    spark, set_limit, patterns_per_task, n_buckets
):
    set_limit(limits.PATTERNS_PER_TASK, patterns_per_task)
    set_limit(limits.BUCKETS_PER_PASS, n_buckets)
    x, y = make_continuous_rows(3000)
    df = table(spark, np.column_stack([x, np.zeros(len(y))]), y)
    model = NewtonBoosting(**INPUT_PARAMS, numTrees=2, learningRate=0.5).fit(df)
    expected = brute_force.newton_boosting(x, y, 2, 3, 0.5, 1.0, 0.0, 1.0)
    np.testing.assert_allclose(scores(model, df), expected, atol=1e-9)


@pytest.mark.parametrize(
    "n_buckets", [100_000, 8192], ids=["every_value", "refined_buckets"]
)
def test_only_top_split_candidates_are_collected_to_driver(
    spark, set_limit, monkeypatch, n_buckets
):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.uniform(16, 32, 40_000), np.zeros((40_000, 3))])
    df = table(spark, x, (rng.random(len(x)) < x[:, 0] / 48).astype(int))
    learner = NewtonBoosting(**INPUT_PARAMS, numTrees=1, maxDepth=2)
    set_limit(limits.PATTERNS_PER_TASK, len(x))
    single_task_model = learner.fit(df)
    collected_bytes = []
    original_collect = type(df).collect

    def spy_collect(result_df):
        collected_bytes.append(len(pickle.dumps(rows := original_collect(result_df))))
        return rows

    set_limit(limits.PATTERNS_PER_TASK, 10_000)
    set_limit(limits.BUCKETS_PER_PASS, n_buckets)
    monkeypatch.setattr(type(df), "collect", spy_collect)
    model = learner.fit(df)
    assert sum(collected_bytes) < 60_000
    assert (
        model.rows["threshold"].to_pylist()
        == single_task_model.rows["threshold"].to_pylist()
    )
    np.testing.assert_allclose(
        model.scorer()(x.T), single_task_model.scorer()(x.T), atol=1e-12
    )


def test_distributed_training_splits_upper_tail_of_high_cardinality_feature(spark):
    df = spark.range(100_000).withColumn("label", (F.col("id") >= 99_850).cast("int"))
    scored_df = NewtonBoosting(inputCols=["id"], numTrees=1).fit(df).transform(df)
    assert sorted(column(scored_df.where("prediction = 1"), "id")) == list(
        range(99_850, 100_000)
    )


@parametrize_all_learners
def test_save_and_load_preserves_scores(frame, tmp_path, learner):
    model = learner.fit(frame)
    model.save(str(tmp_path / "model"))
    loaded = type(model).load(str(tmp_path / "model"))
    assert sorted(loaded.transform(frame).collect()) == sorted(
        model.transform(frame).collect()
    )


@parametrize_all_learners
def test_single_class_or_empty_input_yields_constant_model(frame, learner):
    assert set(scores(learner.fit(frame.where("label = 1")), frame, "prediction")) == {
        1
    }
    assert set(scores(learner.fit(frame.where("id < 0")), frame, "prediction")) == {0}


@pytest.fixture(scope="module")
def with_gaps(spark):
    values = [None, float("nan"), -1.0, float("-inf")]
    rows = [(i, values[i % 4], int(i % 4 < 2)) for i in range(80)]
    return spark.createDataFrame(rows, "id int, a double, label int")


@pytest.mark.parametrize("kind", [NewtonBoosting, AdaBoost, RandomForest, ExtraTrees])
def test_trees_separate_missing_from_non_missing_values(with_gaps, kind):
    model = kind(inputCols=["a"], numTrees=9).fit(with_gaps)
    assert scores(model, with_gaps, "prediction").tolist() == column(with_gaps, "label")


def test_svm_rejects_missing_features_unless_fill_value_is_set(with_gaps):
    no_inf_df = with_gaps.where("id % 4 < 3")
    svm = LinearSvm(inputCols=["a"])
    with pytest.raises(Exception, match="cannot weigh a missing feature"):
        svm.fit(no_inf_df)
    with pytest.raises(Exception, match="cannot weigh a missing feature"):
        svm.fit(no_inf_df.fillna(5)).transform(no_inf_df).collect()
    model = svm.fit(no_inf_df, {svm.missingValue: 5.0})
    assert scores(model, no_inf_df, "prediction").tolist() == column(no_inf_df, "label")


@pytest.mark.parametrize("label", [None, 2])
def test_non_binary_labels_are_rejected(frame, label):
    invalid_df = frame.withColumn(
        "label", F.when(F.col("id") == 3, label).otherwise(F.col("label"))
    )
    with pytest.raises(Exception, match="must be 0 or 1"):
        RANDOM_FOREST.fit(invalid_df)


def test_scoring_uses_broadcast_join_with_shuffle_free_fallback(frame, set_limit):
    model = NEWTON_BOOSTING.fit(frame)
    broadcast_scores = scores(model, frame)
    assert "BroadcastHashJoin" in get_physical_plan(model.transform(frame))
    set_limit(limits.BROADCAST_BYTES, 100)
    assert "Exchange" not in get_physical_plan(model.transform(frame))
    assert (scores(model, frame) == broadcast_scores).all()


def test_feature_importances_equal_mean_normalized_gain(spark, frame):
    model = RANDOM_FOREST.fit(frame)
    normalized_gains = [
        np.bincount(tree["feature"], tree["gain"], len(FEATURES)) / sum(tree["gain"])
        for tree in model.rows.to_pylist()
    ]
    importances = dict(model.importances(spark).collect())
    assert importances == pytest.approx(
        dict(zip(FEATURES, np.mean(normalized_gains, axis=0)))
    )
    assert importances["constant"] == 0
    constant_model = RANDOM_FOREST.fit(frame.where("label = 1"))
    assert column(constant_model.importances(spark), "importance") == [0.0] * 4


def test_training_curve_matches_brute_force_each_round(frame, noisy):
    x, y = noisy
    learner = NewtonBoosting(**INPUT_PARAMS, numTrees=4)
    counts = learner.count(frame)
    curve = training_curve(learner.fit_counts(counts), counts).collect()
    assert sorted(row.round_no for row in curve) == [1, 2, 3, 4]
    for row in curve:
        p = brute_force.sigmoid(
            brute_force.newton_boosting(x, y, row.round_no, 3, 0.1, 1, 0, 1)
        )
        assert row.log_loss == pytest.approx(-np.log(np.where(y, p, 1 - p)).mean())
        assert (row.n_rows, row.accuracy) == (
            len(y),
            pytest.approx(((p > 0.5) == y).mean()),
        )
