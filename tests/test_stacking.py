"""Tests for out-of-fold prediction and stacking: label leakage, independent fits and resuming."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from tabstack.learning.base import PatternLearner
from tabstack.learning.boosting import AdaBoost, NewtonBoosting
from tabstack.learning.forests import RandomForest
from tabstack.learning.majority import GroupMajorityClassifier
from tabstack.learning.out_of_fold import fit_fold_models
from tabstack.learning.stacking import StackingClassifier
from tabstack.learning.svm import LinearSvm
from tabstack.operators.columns import with_feature_vector
from tabstack.operators.folds import with_folds
from tabstack.operators.metrics import MisalignedError
from tabstack.passengers.training import validate_out_of_fold_votes
from tests.support import assert_same_rows, column

INPUT_PARAMS = {"inputCols": ["a", "b"]}
N_FOLDS = 3


def learners():
    return {
        "rf": RandomForest(**INPUT_PARAMS, numTrees=10, maxDepth=4),
        "ada": AdaBoost(**INPUT_PARAMS, numTrees=10),
        "svm": LinearSvm(inputCols=["a"]),
    }


def make_synthetic_df(spark, n_rows, first_id=0):
    rng = np.random.default_rng(first_id)
    a, b = rng.integers(0, 4, (2, n_rows))
    label = (rng.random(n_rows) < np.where(a + b > 3, 0.9, 0.1)).astype(int)
    return spark.createDataFrame(
        pd.DataFrame(
            {"id": first_id + np.arange(n_rows), "a": a, "b": b, "label": label}
        )
    )


@pytest.fixture(scope="module")
def folded(spark):
    return with_folds(make_synthetic_df(spark, 200), ["id"], N_FOLDS)


@pytest.fixture(scope="module")
def unseen(spark):
    return make_synthetic_df(spark, 300, first_id=1000)


def flip_fold_labels(df, fold):
    flipped = F.when(F.col("fold") == fold, 1 - F.col("label")).otherwise(
        F.col("label")
    )
    return df.withColumn("label", flipped)


@pytest.mark.parametrize(
    "make_learner",
    [
        lambda: learners()["rf"],
        lambda: GroupMajorityClassifier(groupCol="a"),
        lambda: DecisionTreeClassifier(maxDepth=2, predictionCol="guess", seed=0),
    ],
    ids=["own", "custom", "mllib"],
)
def test_fold_predictions_match_separately_fitted_models(folded, unseen, make_learner):
    folded, unseen = (
        with_feature_vector(df, ["a", "b"], for_mllib=True) for df in (folded, unseen)
    )
    learner = make_learner()

    def predict_labels(model, df):
        scored_df = model.transform(df).withColumnRenamed("guess", "prediction")
        return column(scored_df.orderBy("id"), "prediction")

    models = [
        learner.fit(folded.where(F.col("fold") != fold)) for fold in range(N_FOLDS)
    ]
    oof_preds = [
        predict_labels(model, folded.where(F.col("fold") == k))
        for k, model in enumerate(models)
    ]
    mean_preds = np.mean([predict_labels(model, unseen) for model in models], axis=0)

    fold_models = fit_fold_models({"vote": learner}, folded, N_FOLDS)
    assert column(fold_models.vote(folded).orderBy("id"), "vote") == sum(oof_preds, [])
    for predictions_df in (
        fold_models.vote(unseen, fold=None),
        fold_models.vote(unseen.withColumn("fold", F.when(F.col("a") > 1, N_FOLDS))),
    ):
        assert column(predictions_df.orderBy("id"), "vote") == pytest.approx(mean_preds)


def test_oof_predictions_have_no_label_leakage(folded):
    base_learners = {**learners(), "group": GroupMajorityClassifier(groupCol="a")}
    before, after = (
        fit_fold_models(base_learners, df, N_FOLDS)
        .vote(folded)
        .orderBy("id")
        .toPandas()
        for df in (folded, flip_fold_labels(folded, 1))
    )
    assert before[before.fold == 1].equals(after[after.fold == 1])
    assert not before[before.fold == 0].equals(after[after.fold == 0])


def test_seed_propagates_to_fits_without_mutating_learners(folded):
    base_learners = {"rf": learners()["rf"]}
    trees = [
        fit_fold_models(base_learners, folded, N_FOLDS, seed).by_learner["rf"][0].rows
        for seed in (1, 1, 2)
    ]
    assert trees[0].equals(trees[1]) and not trees[0].equals(trees[2])
    assert not base_learners["rf"].isSet("seed")


def test_interrupted_run_resumes_without_repeating_completed_fits(
    folded, tmp_path, monkeypatch
):
    trained_types = []
    failing_types = {LinearSvm}
    original_train = PatternLearner.train

    def train_spy(learner, counts):
        if type(learner) in failing_types:
            raise InterruptedError
        trained_types.append(type(learner))
        return original_train(learner, counts)

    def fit_and_predict(df, base_learners):
        trained_types.clear()
        return (
            fit_fold_models(base_learners, df, N_FOLDS, store=str(tmp_path))
            .vote(folded)
            .collect()
        )

    expected = fit_fold_models(learners(), folded, N_FOLDS).vote(folded).collect()
    monkeypatch.setattr(PatternLearner, "train", train_spy)
    with pytest.raises(InterruptedError):
        fit_and_predict(folded, learners())
    failing_types.clear()
    # Simulate a model that was written but not committed when the job failed.
    next(tmp_path.glob("ada-*/without_fold_1/_SUCCESS")).unlink()

    assert_same_rows(fit_and_predict(folded, learners()), expected)
    assert sorted(trained_types, key=str) == [AdaBoost] + [LinearSvm] * N_FOLDS
    fit_and_predict(
        folded, {**learners(), "ada": AdaBoost(**INPUT_PARAMS, numTrees=11)}
    )
    assert trained_types == [AdaBoost] * N_FOLDS
    fit_and_predict(flip_fold_labels(folded, 0), learners())
    assert len(trained_types) == 3 * N_FOLDS


@pytest.mark.parametrize(
    "more", [{}, {"own": GroupMajorityClassifier(groupCol="a")}], ids=["counts", "rows"]
)
def test_stack_predicts_unseen_rows_before_and_after_reload(
    folded, unseen, tmp_path, more
):
    base = learners() | more
    stack = StackingClassifier(
        base, NewtonBoosting(inputCols=list(base), numTrees=20), ["id"], N_FOLDS, seed=4
    )
    model = Pipeline(stages=[stack]).fit(folded.drop("fold"))
    expected_meta_model = stack.final.fit(model.stages[0].base.vote(folded))
    assert expected_meta_model.rows.equals(model.stages[0].final.rows)
    scored_df = model.transform(unseen)
    assert scored_df.where("prediction = label").count() > 0.8 * 300
    model.save(str(tmp_path / "stack"))
    loaded = PipelineModel.load(str(tmp_path / "stack"))
    assert sorted(loaded.transform(unseen).collect()) == sorted(scored_df.collect())
    assert (
        loaded.stages[0].design["base"]["rf"]["seed"]
        == loaded.stages[0].design["seed"]
        == 4
    )


@pytest.mark.parametrize(
    "votes",
    [[(1, 0.0)], [(1, 0.0), (1, 1.0)], [(1, 0.0), (2, None)], [(1, 0.0), (2, 0.4)]],
    ids=["lost", "doubled", "null", "fraction"],
)
def test_oof_validation_requires_one_binary_prediction_per_row(spark, votes):
    train_df = spark.createDataFrame([(1, 1.0), (2, 0.0)], "id bigint, rf double")
    validate_out_of_fold_votes(train_df, train_df, ["id"], ["rf"])
    with pytest.raises(MisalignedError):
        validate_out_of_fold_votes(
            spark.createDataFrame(votes, train_df.schema), train_df, ["id"], ["rf"]
        )
