"""Model evaluation queries: out-of-fold predictions, accuracy and model diagnostics."""

from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.concurrency import run_concurrently
from tabstack.functions.numeric import flag
from tabstack.learning.counts import PatternCounts
from tabstack.learning.ensembles import (
    TreeEnsemble,
    feature_importances,
    training_curve,
)
from tabstack.learning.forests import DecisionTree
from tabstack.learning.majority import GroupMajorityClassifier
from tabstack.learning.out_of_fold import fit_fold_models
from tabstack.learning.stacking import StackingClassifier
from tabstack.operators.folds import FOLD, with_folds
from tabstack.operators.metrics import accuracy_by_model, majority_label
from tabstack.passengers import derive
from tabstack.passengers.codes import FEATURES, N_FOLDS, SEED
from tabstack.passengers.features import PassengerFeatures
from tabstack.passengers.models import BASE_LEARNERS, base_learners, boosted_trees
from tabstack.passengers.reports import PASSENGER_COLUMN_RENAMES
from tabstack.passengers.tables import DATASET, KEY, LABEL, read_test, read_train
from tabstack.passengers.training import out_of_fold_votes
from tabstack.workspace import stage_to_parquet

UNBANDED_FEATURES = (
    "pclass",
    "sex_code",
    "age",
    "fare",
    "port_code",
    "is_alone",
    "title_code",
)
UNBANDED_TREES = 30

_TRAINING_COLUMN_RENAMES = {"n_rows": "n_train", "accuracy": "training_accuracy"}


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the sex-based (women survive) and majority-class baselines."""
    train_df = read_train(spark, data_dir)
    baselines = {
        "sex": derive.sex_rule(),
        "majority": F.lit(majority_label(train_df, LABEL)),
    }
    metrics_df = accuracy_by_model(train_df, baselines, LABEL).drop("accuracy_rank")
    return metrics_df.toDF(
        "rule_name", "n_labelled", "n_predicted_survivors", "n_correct", "accuracy"
    )


def oof_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions: out-of-fold for train, fold-averaged for test."""
    return _base_learner_votes(spark, data_dir, "rf").drop("score")


def oof_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extra-trees predictions: out-of-fold for train, fold-averaged for test."""
    return _base_learner_votes(spark, data_dir, "et").drop("score")


def oof_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gradient boosting predictions: out-of-fold for train, fold-averaged for test."""
    return _base_learner_votes(spark, data_dir, "gb").drop("score")


def oof_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AdaBoost predictions and scores: out-of-fold for train, fold-averaged for test."""
    return _base_learner_votes(spark, data_dir, "ada")


def oof_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear SVM predictions and scores: out-of-fold for train, fold-averaged for test."""
    return _base_learner_votes(spark, data_dir, "svc")


def oof_custom_learner(
    spark: SparkSession,
    data_dir: str,
    learner: Estimator | None = None,
    seed: int = SEED,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Generate out-of-fold predictions for any estimator, using the raw passenger columns.

    The default estimator predicts the majority label for each ticket.
    """
    learner = learner or GroupMajorityClassifier(groupCol="ticket", labelCol=LABEL)
    train_df = read_train(spark, data_dir).dropna(subset=LABEL)
    test_df = read_test(spark, data_dir)
    predictions_df = out_of_fold_votes(
        {"vote": learner}, train_df, test_df, seed, n_folds
    )
    return predictions_df.select(DATASET, KEY, FOLD, F.col("vote").alias("prediction"))


def compare_base_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five base learners by out-of-fold accuracy on the same folds."""
    features_df = _folded_features(spark, data_dir, FEATURES)
    oof_df = fit_fold_models(base_learners(), features_df, N_FOLDS, SEED).vote(
        features_df
    )
    metrics_df = accuracy_by_model(
        oof_df, {name: F.col(name) for name in BASE_LEARNERS}, LABEL
    )
    metrics_df = metrics_df.drop("n_predicted_positive")
    return metrics_df.withColumnsRenamed(
        {"n_rows": "n_train", "accuracy": "oof_accuracy"}
    )


def stack_versus_flat_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout accuracy for stacking, plain boosted trees and the sex-based baseline."""
    train_df, holdout_df = _hold_out_last_fold(
        _folded_features(spark, data_dir, FEATURES)
    )
    stack = StackingClassifier(
        base_learners(), boosted_trees(BASE_LEARNERS), [KEY], N_FOLDS, SEED
    )
    stacked_df, flat_model, n_train = run_concurrently(
        spark,
        [
            lambda: stack.fit(train_df).transform(holdout_df),
            lambda: boosted_trees().fit(train_df),
            train_df.count,
        ],
    )
    predictions = {
        "flat": F.col("prediction"),
        "stacked": F.col("stacked"),
        "sex_rule": flag(F.col("sex_code") == 0),
    }
    scored_df = flat_model.transform(
        stacked_df.withColumnRenamed("prediction", "stacked")
    )
    return accuracy_by_model(scored_df, predictions, LABEL).select(
        "model_name",
        F.lit(n_train).cast("bigint").alias("n_fitted"),
        F.col("n_rows").alias("n_holdout"),
        "n_correct",
        F.col("accuracy").alias("holdout_accuracy"),
    )


def boosted_unbanded_holdout(
    spark: SparkSession, data_dir: str, n_trees: int = UNBANDED_TREES
) -> DataFrame:
    """Score a holdout fold with boosted trees on unbinned ages and fares, to evaluate binning."""
    train_df, holdout_df = _hold_out_last_fold(
        _folded_features(spark, data_dir, UNBANDED_FEATURES)
    )
    model = boosted_trees(UNBANDED_FEATURES, n_trees).fit(train_df)
    return model.transform(holdout_df).select(KEY, LABEL, "probability", "prediction")


def survival_tree_rules(
    spark: SparkSession, data_dir: str, max_depth: int = 6
) -> DataFrame:
    """Return the nodes of a decision tree fitted on raw ages and fares, to check the bin edges.

    See :meth:`tabstack.learning.forests.DecisionTree.nodes` for the output format.
    """
    tree = DecisionTree(
        inputCols=list(UNBANDED_FEATURES),
        labelCol=LABEL,
        maxDepth=max_depth,
        minRowsPerLeaf=2,
    )
    nodes_df = tree.nodes(
        tree.count(derive.encode_without_imputation(read_train(spark, data_dir)))
    )
    return nodes_df.withColumnsRenamed(PASSENGER_COLUMN_RENAMES)


def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for each of the four tree ensembles."""
    counts = _training_counts(spark, data_dir)
    importances = [
        feature_importances(learner.train(counts), FEATURES).withColumn(
            "model_name", F.lit(name)
        )
        for name, learner in base_learners().items()
        if isinstance(learner, TreeEnsemble)
    ]
    return reduce(DataFrame.unionByName, importances).select(
        "model_name", "feature", "importance"
    )


def linear_svm_full_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear SVM on all training rows; return weights, objective and training accuracy."""
    counts = _training_counts(spark, data_dir)
    summary_df = base_learners()["svc"].fit_counts(counts).summarize(counts)
    return summary_df.withColumnsRenamed(_TRAINING_COLUMN_RENAMES)


def adaboost_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit AdaBoost on all training rows and return its 500 stumps with the loss after each."""
    return base_learners()["ada"].stumps(_training_counts(spark, data_dir))


def boosted_training_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted model's training accuracy, an optimistic estimate of test accuracy."""
    counts = _training_counts(spark, data_dir)
    metrics_df = boosted_trees().fit_counts(counts).accuracy_on(counts)
    return metrics_df.withColumnsRenamed(_TRAINING_COLUMN_RENAMES)


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training loss and accuracy for all 2000 boosting rounds, to tune the tree count."""
    counts = _training_counts(spark, data_dir)
    curve_df = training_curve(boosted_trees().fit_counts(counts), counts).orderBy(
        "round_no"
    )
    return curve_df.withColumnsRenamed(_TRAINING_COLUMN_RENAMES)


def _training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = read_train(spark, data_dir)
    return PassengerFeatures(ownAgeRange=False).fit(train_df).transform(train_df)


def _training_counts(spark: SparkSession, data_dir: str) -> PatternCounts:
    return PatternCounts.of(_training_features(spark, data_dir), FEATURES, LABEL)


def _folded_features(
    spark: SparkSession, data_dir: str, feature_cols: tuple[str, ...]
) -> DataFrame:
    train_df = stage_to_parquet(
        _training_features(spark, data_dir).select(KEY, LABEL, *feature_cols)
    )
    return with_folds(train_df, [KEY], N_FOLDS)


def _hold_out_last_fold(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_holdout = F.col(FOLD) == N_FOLDS - 1
    return df.where(~is_holdout).drop(FOLD), df.where(is_holdout).drop(FOLD)


def _base_learner_votes(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    train_df = read_train(spark, data_dir)
    test_df = read_test(spark, data_dir)
    featurizer = PassengerFeatures().fit(train_df)
    train_featurizer = featurizer.with_fitted_age_range()
    feature_dfs = run_concurrently(
        spark,
        [
            lambda: stage_to_parquet(
                train_featurizer.transform(train_df).select(KEY, LABEL, *FEATURES)
            ),
            lambda: stage_to_parquet(
                featurizer.transform(test_df).select(KEY, *FEATURES)
            ),
        ],
    )
    predictions_df = out_of_fold_votes({name: base_learners()[name]}, *feature_dfs)
    output_cols = [
        F.col(name).alias("prediction"),
        F.col(f"{name}_score").alias("score"),
    ]
    return predictions_df.select(DATASET, KEY, FOLD, *output_cols)
