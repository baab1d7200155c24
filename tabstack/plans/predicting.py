"""End-to-end jobs that train models on the passenger tables and write predictions."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.concurrency import run_concurrently
from tabstack.learning.ensembles import TreeEnsemble
from tabstack.learning.out_of_fold import copy_with_seed
from tabstack.learning.tuning import tune
from tabstack.operators.folds import FOLD, with_folds
from tabstack.passengers import derive, manifests, training
from tabstack.passengers.codes import FEATURES, N_FOLDS, SEED
from tabstack.passengers.features import (
    FeatureTables,
    PassengerFeatures,
    build_feature_tables,
)
from tabstack.passengers.models import (
    Design,
    boosted_candidates,
    boosted_trees,
    ticket_aware_config,
)
from tabstack.passengers.submission import check_submission, write_submission
from tabstack.passengers.tables import (
    DATASET,
    KEY,
    LABEL,
    MANIFEST_TABLE,
    TEST,
    map_passenger_tables,
    read_test,
    read_train,
    stack,
)
from tabstack.sources.sinks import write_model, write_table
from tabstack.sources.tables import read_table
from tabstack.workspace import output_folder, stage_to_parquet


def train_from_manifests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: Design = Design(),
) -> DataFrame:
    """Load the manifests, write reports, train, predict, and return the training accuracy.

    See :func:`tabstack.passengers.training.train_from_lines` for the outputs. Use
    ``train_from_csv`` in that module to run the same job on train and test CSV paths.
    """
    job_dir = output_folder(spark, output_dir, "train_from_manifests")
    return training.train_from_lines(_parse_manifests(spark, data_dir), job_dir, design)


def submission_from_manifests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: TreeEnsemble | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train and save a model from raw CSV manifests, and write one prediction per test passenger.

    See :func:`tabstack.passengers.training.predict_from_lines`. Uses boosted trees by default.
    """
    job_dir = output_folder(spark, output_dir, "submission_from_manifests")
    learner = copy_with_seed(learner or boosted_trees(), seed)
    return training.predict_from_lines(
        _parse_manifests(spark, data_dir), job_dir, learner
    )


def build_level_two_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: Design = Design(),
) -> DataFrame:
    """Fit the first stacking level: five base learners on five folds, one prediction column each.

    Writes the feature tables, level_two_train and level_two_test. Rerun with the same
    ``output_dir`` to resume; completed fits are skipped.
    """
    job_dir = output_folder(spark, output_dir, "build_level_two_tables")
    features = _feature_tables(spark, data_dir, job_dir)
    level_two = training.FirstLevel.fit(features, design, job_dir).write(job_dir)
    return stack(level_two.train, level_two.test)


def stacked_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: Design = Design(),
) -> DataFrame:
    """Predict with boosted trees trained on the five base learners' out-of-fold predictions.

    Writes the feature and level-two tables, predictions, and the submission CSV directory.
    """
    job_dir = output_folder(spark, output_dir, "stacked_submission")
    meta_learner = design.stack().final
    first_level = training.FirstLevel.fit(
        _feature_tables(spark, data_dir, job_dir), design, job_dir
    )
    level_two, model = run_concurrently(
        spark,
        [
            lambda: first_level.write(job_dir),
            lambda: meta_learner.fit_counts(
                first_level.count_votes(meta_learner.get("inputCols"))
            ),
        ],
    )
    return _submit(model.transform(level_two.test), job_dir, *first_level.learners)


def configured_stack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: Design = ticket_aware_config(),
    raw_columns: Sequence[str] = ("ticket",),
) -> DataFrame:
    """Train, save and apply a stacked model with a custom seed, folds, learners and parameters.

    The learners use the seven features plus ``raw_columns``. Writes the feature tables, the model
    directory, scores, and the submission CSV directory. All scores come from the reloaded model:
    base predictions are out-of-fold for training rows and averaged across folds for test rows.
    """
    job_dir = output_folder(spark, output_dir, "configured_stack")
    train_df = read_train(spark, data_dir)
    test_df = read_test(spark, data_dir)
    feature_model = PassengerFeatures().fit(train_df)
    estimator = design.stack(store=f"{job_dir}/fold_fits")
    features = build_feature_tables(
        train_df, test_df, job_dir, (KEY, *raw_columns), feature_model
    )
    folds_df = estimator.with_folds(features.train)
    write_model(
        spark,
        PipelineModel([feature_model, estimator.fit_folded(folds_df)]),
        f"{job_dir}/model",
    )

    loaded_model = PipelineModel.load(f"{job_dir}/model").stages[-1]
    scores = loaded_model.out_of_fold(stack(folds_df, features.test))
    scores = scores.select(
        DATASET, KEY, FOLD, LABEL, *estimator.base, "probability", "prediction"
    )
    scores = write_table(scores, f"{job_dir}/scores")
    predictions = scores.where(F.col(DATASET) == TEST).withColumn(
        LABEL, F.col("prediction")
    )
    write_submission(predictions, job_dir)
    return scores


def boosted_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: TreeEnsemble | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Train boosted trees on the seven features and return predictions for the test passengers.

    Writes the feature tables, predictions, and the submission CSV directory.
    """
    job_dir = output_folder(spark, output_dir, "boosted_submission")
    features = _feature_tables(spark, data_dir, job_dir)
    model = copy_with_seed(learner or boosted_trees(), seed).fit(features.train)
    return _submit(model.transform(features.test), job_dir)


def tune_boosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[TreeEnsemble] | None = None,
    seed: int = SEED,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Tune boosting hyperparameters by cross-validation, then refit and save the best model.

    Writes held_out_predictions, tuning_report and the model directory. Returns each candidate's
    held-out probability for every training row, with its accuracy and whether it was selected.
    """
    job_dir = output_folder(spark, output_dir, "tune_boosted_model")
    train_df = read_train(spark, data_dir)
    feature_model = PassengerFeatures().fit(train_df)
    features = stage_to_parquet(
        feature_model.with_fitted_age_range()
        .transform(train_df)
        .select(KEY, LABEL, *FEATURES)
    )
    folds_df = with_folds(features, [KEY], n_folds)
    tuning = tune(
        candidates or boosted_candidates(), folds_df, n_folds, [KEY], job_dir, seed
    )
    write_model(
        spark, PipelineModel([feature_model, tuning.best_model]), f"{job_dir}/model"
    )
    return tuning.held_out.join(
        F.broadcast(tuning.report.drop("settings")), "candidate"
    )


def sex_rule_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a baseline submission that predicts survival if and only if a passenger is female.

    Writes the submission CSV directory, overwriting it on a rerun.
    """
    predictions = read_test(spark, data_dir).withColumn(LABEL, derive.sex_rule())
    return write_submission(
        predictions, output_folder(spark, output_dir, "sex_rule_submission")
    )


def validate_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that a draft submission has one label per test passenger and return any violations.

    Writes submission_faults, and submission_verdict with the number of rows missing an ID.
    """
    job_dir = output_folder(spark, output_dir, "validate_submission")
    draft_df = read_table(spark, data_dir, "draft_submission")
    return check_submission(draft_df, read_test(spark, data_dir), job_dir).faults


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the feature and boosted-tree pipeline, then score both raw tables.

    Writes the model directory and the scores table. ``fitted_probability`` comes from the pipeline
    before it was saved, to verify that the save/load round trip preserves predictions.
    """
    job_dir = output_folder(spark, output_dir, "score_with_saved_model")
    train_df = read_train(spark, data_dir)
    model_dir = f"{job_dir}/model"
    model = Pipeline(stages=[PassengerFeatures(), boosted_trees()]).fit(train_df)
    write_model(spark, model, model_dir)
    original_scores, scores = run_concurrently(
        spark,
        [
            lambda: map_passenger_tables(spark, data_dir, model.transform),
            lambda: score_tables(spark, data_dir, model_dir),
        ],
    )
    original_scores = original_scores.select(
        DATASET, KEY, F.col("probability").alias("fitted_probability")
    )
    output_cols = [
        DATASET,
        KEY,
        LABEL,
        "fitted_probability",
        "probability",
        "prediction",
    ]
    return write_table(
        scores.join(original_scores, [DATASET, KEY]).select(*output_cols),
        f"{job_dir}/scores",
    )


def score_tables(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score both raw passenger tables with a saved model, without refitting it."""
    scored_df = map_passenger_tables(
        spark, data_dir, PipelineModel.load(model_dir).transform
    )
    return scored_df.select(DATASET, KEY, LABEL, *FEATURES, "probability", "prediction")


def _parse_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.parse_lines(read_table(spark, data_dir, MANIFEST_TABLE))


def _feature_tables(spark: SparkSession, data_dir: str, folder: str) -> FeatureTables:
    return build_feature_tables(
        read_train(spark, data_dir), read_test(spark, data_dir), folder
    )


def _submit(scored_df: DataFrame, folder: str, *input_cols: str) -> DataFrame:
    predictions = scored_df.select(
        KEY, *input_cols, "probability", F.col("prediction").alias(LABEL)
    )
    predictions = write_table(predictions, f"{folder}/predictions")
    write_submission(predictions, folder)
    return predictions
