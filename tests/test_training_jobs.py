"""Model quality tests for the training jobs, run with their full-size hyperparameters.

The accuracy threshold comes from a baseline that predicts the majority label for each passenger
class, sex and port, minus a margin for sampling error.
"""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from tabstack import cli
from tabstack.learning.boosting import AdaBoost
from tabstack.passengers.codes import FEATURES
from tabstack.passengers.models import BASE_LEARNERS, Design, boosted_trees
from tabstack.plans import evaluating, outside_votes, predicting
from tabstack.plans.encoding_sql import PREPARE_FEATURES
from tabstack.plans.ingestion_sql import INGEST_MANIFESTS
from tabstack.plans.outside_votes_sql import VOTES_TO_LEVEL_TWO
from tests import brute_force, sample_tables
from tests.support import register_drawn_ages, connect_duckdb

GROUP = ["pclass", "sex_code", "port_code"]
ADDITIVE_LEARNERS = ("ada", "svc")
FOLD_VOTE_FRACTIONS = {step / 5 for step in range(6)}


def run_duckdb_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


@pytest.fixture(scope="module")
def features(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        register_drawn_ages(connection, spark, data_dir)
        return connection.sql(f"{PREPARE_FEATURES} ORDER BY passenger_id").df()


@pytest.fixture(scope="module")
def train(features):
    pdf = features[features.dataset == "train"].astype({"survived": int})
    fold_sizes = [len(indices) for indices in np.array_split(range(len(pdf)), 5)]
    return pdf.assign(fold=np.repeat(range(5), fold_sizes)).set_index("passenger_id")


@pytest.fixture(scope="module")
def test(features):
    return (
        features[features.dataset == "test"]
        .drop(columns="survived")
        .set_index("passenger_id")
    )


@pytest.fixture(scope="module")
def job_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("stack")


@pytest.fixture(scope="module")
def level_two(spark, data_dir, job_dir):
    return split_by_dataset(
        predicting.build_level_two_tables(spark, data_dir, str(job_dir))
    )


def index_by_passenger(df):
    return df.toPandas().set_index("passenger_id", verify_integrity=True).sort_index()


def split_by_dataset(df):
    pdf = df.toPandas().set_index(["dataset", "passenger_id"], verify_integrity=True)
    return pdf.loc["train"].sort_index(), pdf.loc["test"].sort_index()


def margin(pdf):
    return 0.01 + 1 / np.sqrt(len(pdf))


def group_baseline_threshold(train_pdf, eval_pdf):
    majority = (
        (train_pdf.groupby(GROUP).survived.mean() > 0.5).astype(int).rename("guess")
    )
    return (
        eval_pdf.join(majority, GROUP).guess.fillna(0) == eval_pdf.survived
    ).mean() - margin(eval_pdf)


def sex_baseline_accuracy(pdf):
    return (1 - pdf.sex_code == pdf.survived).mean()


def assert_depends_only_on(values, inputs):
    assert values.groupby([inputs[name] for name in inputs]).nunique().max() == 1


def assert_labels_follow_probabilities(labels, probabilities):
    assert probabilities.between(0, 1).all() and (labels == (probabilities > 0.5)).all()


def read_submission(output_dir):
    submission = pd.concat(
        map(pd.read_csv, Path(output_dir, "submission").glob("*.csv"))
    )
    assert list(submission.columns) == ["PassengerId", "Survived"]
    return submission.set_index("PassengerId").sort_index().Survived


def test_level_two_tables_have_one_valid_prediction_per_learner(level_two, train, test):
    train_preds, test_preds = level_two
    assert train_preds.index.equals(train.index) and test_preds.index.equals(test.index)
    assert (train_preds.fold == train.fold).all() and test_preds.fold.isna().all()
    for name in BASE_LEARNERS:
        min_accuracy = group_baseline_threshold(train, train)
        if name in ADDITIVE_LEARNERS:
            min_accuracy = sex_baseline_accuracy(train) - margin(train)
        assert (train_preds[name] == train.survived).mean() >= min_accuracy
        assert (
            set(train_preds[name]) <= {0, 1}
            and set(test_preds[name]) <= FOLD_VOTE_FRACTIONS
        )
        assert_depends_only_on(train_preds[name], train[[*FEATURES, "fold"]])


@pytest.mark.parametrize(
    ("name", "query"),
    [
        ("et", evaluating.oof_extra_trees),
        ("rf", evaluating.oof_random_forest),
        ("ada", evaluating.oof_adaboost),
        ("gb", evaluating.oof_gradient_boosting),
        ("svc", evaluating.oof_linear_svm),
    ],
)
def test_learner_predictions_match_standalone_and_in_stack(
    spark, data_dir, level_two, name, query
):
    standalone = split_by_dataset(query(spark, data_dir))
    for standalone_preds, stacked_preds in zip(standalone, level_two):
        assert standalone_preds.prediction.equals(stacked_preds[name])
    if name in ADDITIVE_LEARNERS:
        assert ((standalone[0].score > 0) == standalone[0].prediction).all()


def test_learners_are_ranked_by_oof_accuracy(spark, data_dir, level_two, train):
    result = (
        evaluating.compare_base_learners(spark, data_dir)
        .toPandas()
        .set_index("model_name")
    )
    n_correct = level_two[0][list(BASE_LEARNERS)].eq(train.survived, axis=0).sum()
    assert (result.n_correct == n_correct).all() and (
        result.n_train == len(train)
    ).all()
    assert (result.accuracy_rank == n_correct.rank(method="min", ascending=False)).all()
    assert np.allclose(result.oof_accuracy, n_correct / len(train))


def test_stacked_submission_reuses_saved_fold_models(
    spark, data_dir, job_dir, level_two, train, test
):
    mtimes = {
        path: path.stat().st_mtime_ns for path in job_dir.glob("fold_fits/*/*/_SUCCESS")
    }
    result = index_by_passenger(
        predicting.stacked_submission(spark, data_dir, str(job_dir))
    )
    assert len(mtimes) == 25 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )
    prediction_cols = list(BASE_LEARNERS)
    assert result[prediction_cols].equals(level_two[1][prediction_cols])
    assert_depends_only_on(result.probability, result[prediction_cols])
    assert_labels_follow_probabilities(result.survived, result.probability)
    assert (read_submission(job_dir) == result.survived).all()
    for survival_rate, group_pdf in find_large_groups(train, test.join(result)):
        if not 0.35 <= survival_rate <= 0.65:
            assert (group_pdf.survived == round(survival_rate)).mean() > 0.5


def find_large_groups(train, scored):
    train_groups = dict(list(train.groupby(GROUP)))
    large_groups = [
        (train_groups[key].survived.mean(), group_pdf)
        for key, group_pdf in scored.groupby(GROUP)
        if min(len(group_pdf), len(train_groups.get(key, ()))) >= 50
    ]
    assert large_groups
    return large_groups


def test_boosted_probabilities_match_training_survival_rates(
    spark, data_dir, tmp_path, train, test
):
    result = index_by_passenger(
        predicting.boosted_submission(spark, data_dir, str(tmp_path))
    )
    assert (
        result.index.equals(test.index)
        and (read_submission(tmp_path) == result.survived).all()
    )
    assert_labels_follow_probabilities(result.survived, result.probability)
    assert_depends_only_on(result.probability, test[list(FEATURES)])
    for survival_rate, group_pdf in find_large_groups(train, test.join(result)):
        assert abs(group_pdf.probability.mean() - survival_rate) <= 0.03 + 1 / np.sqrt(
            len(group_pdf)
        )


def test_loaded_model_scores_match_fitted_model(spark, data_dir, tmp_path, train, test):
    scores_df = predicting.score_with_saved_model(spark, data_dir, str(tmp_path))
    scored_train, scored_test = split_by_dataset(scores_df)
    assert scored_train.index.equals(train.index) and scored_test.index.equals(
        test.index
    )
    scored = pd.concat([scored_train, scored_test])
    assert scored.probability.equals(scored.fitted_probability)
    assert_depends_only_on(scored.probability, pd.concat([train, test])[list(FEATURES)])
    is_correct = scored_train.prediction == train.survived
    assert is_correct.mean() >= group_baseline_threshold(train, train)
    [metrics] = evaluating.boosted_training_accuracy(spark, data_dir).collect()
    assert metrics == (len(train), is_correct.sum(), is_correct.mean())

    path_args = ["--model", f"{tmp_path}/model", "--output", f"{tmp_path}/later"]
    cli.main(["score", "--data", data_dir, *path_args])
    cli_scores = pd.read_parquet(tmp_path / "later/scores").set_index("passenger_id")
    assert cli_scores.probability.sort_index().equals(scored.probability.sort_index())


def test_corrupted_fare_median_changes_loaded_model_scores(
    spark, data_dir, monkeypatch
):
    original_load = PipelineModel.load

    def load_corrupted(path):
        feature_model, classifier = original_load(path).stages
        return PipelineModel(
            [feature_model.copy({feature_model.fareMedian: 9999.0}), classifier]
        )

    monkeypatch.setattr(PipelineModel, "load", load_corrupted)
    monkeypatch.setattr(predicting, "boosted_trees", lambda: boosted_trees(n_trees=50))
    scores_df = predicting.score_with_saved_model(spark, data_dir)
    assert (
        0
        < scores_df.where("probability != fitted_probability").count()
        < scores_df.count() / 20
    )


def test_stacked_and_flat_models_meet_baseline_on_holdout(spark, data_dir, train):
    result = (
        evaluating.stack_versus_flat_holdout(spark, data_dir)
        .toPandas()
        .set_index("model_name")
    )
    train_pdf = train[train.fold < 4]
    holdout_pdf = train[train.fold == 4]
    assert (result.n_fitted == len(train_pdf)).all() and (
        result.n_holdout == len(holdout_pdf)
    ).all()
    assert result.holdout_accuracy["sex_rule"] == pytest.approx(
        sex_baseline_accuracy(holdout_pdf)
    )
    assert result.holdout_accuracy[
        ["flat", "stacked"]
    ].min() >= group_baseline_threshold(train_pdf, holdout_pdf)


def test_unbanded_model_meets_baseline_on_holdout(spark, data_dir, train):
    result = index_by_passenger(evaluating.boosted_unbanded_holdout(spark, data_dir))
    train_pdf = train[train.fold < 4]
    holdout_pdf = train[train.fold == 4]
    assert (result.survived == holdout_pdf.survived).all()
    assert_labels_follow_probabilities(result.prediction, result.probability)
    assert (result.prediction == result.survived).mean() >= group_baseline_threshold(
        train_pdf, holdout_pdf
    )


def test_holdout_labels_do_not_leak_into_unbanded_model(
    spark, data_dir, tmp_path, train
):
    holdout_ids = set(train.index[train.fold == 4])
    flipped = [
        (
            {**row, "survived": 1 - row["survived"]}
            if row["passenger_id"] in holdout_ids
            else row
        )
        for row in pq.read_table(f"{data_dir}/passengers_train.parquet").to_pylist()
    ]
    before, after = (
        index_by_passenger(evaluating.boosted_unbanded_holdout(spark, input_dir))
        for input_dir in (
            data_dir,
            sample_tables.write(tmp_path, {"passengers_train": flipped}),
        )
    )
    assert before.probability.equals(after.probability)
    assert (before.survived != after.survived).all()


def test_stack_scores_every_valid_passenger_in_edge_case_tables(spark, odd_dir):
    result = index_by_passenger(predicting.stacked_submission(spark, odd_dir))
    assert result.index.tolist() == [11, 21, 24]
    assert set(result[list(BASE_LEARNERS)].to_numpy().ravel()) <= FOLD_VOTE_FRACTIONS
    assert_labels_follow_probabilities(result.survived, result.probability)


def test_stacking_external_predictions_without_labels_returns_nulls(spark, tmp_path):
    input_dir = sample_tables.write(
        tmp_path, {**sample_tables.EDGE_CASE_TABLES, "passengers_train": []}
    )
    result_df = outside_votes.stack_outside_votes(spark, input_dir)
    assert result_df.collect() == [("test", 20, None, None, None)]


def test_all_500_stumps_are_optimal_for_their_sample_weights(spark, data_dir, train):
    stumps = evaluating.adaboost_rounds(spark, data_dir).collect()
    assert sorted(stump.round_no for stump in stumps) == list(range(1, 501))
    x = train[list(FEATURES)].to_numpy(float)
    y = train.survived.to_numpy()
    brute_force.replay_stumps(x, y, FEATURES, stumps, rate=0.75)


def test_full_svm_fit_is_optimal(spark, data_dir, train):
    [result] = evaluating.linear_svm_full_fit(spark, data_dir).collect()
    x = train[list(FEATURES)].to_numpy(float)
    y = train.survived.to_numpy()
    objective = brute_force.svm_objective(x, y, result.weights, result.intercept, 0.025)
    assert result.n_train == len(y) and result.objective == pytest.approx(objective)
    assert objective <= 1.001 * brute_force.svm_lower_bound(x, y, 0.025)
    is_correct = (x @ result.weights + result.intercept > 0) == y
    assert result.training_accuracy == pytest.approx(is_correct.mean())


def test_log_loss_converges_near_lower_bound(spark, data_dir, train):
    def compute_group_mean_log_loss(keys):
        survival_rate = train.groupby(list(keys)).survived.transform("mean")
        return -np.log(
            np.where(train.survived, survival_rate, 1 - survival_rate)
        ).mean()

    curve = evaluating.boosting_loss_curve(spark, data_dir).toPandas()
    assert (
        curve.round_no.tolist() == list(range(1, 2001))
        and (curve.n_train == len(train)).all()
    )
    assert (
        0.59 <= curve.log_loss.iloc[0] <= 0.70 and curve.log_loss.diff().max() <= 0.005
    )
    assert curve.log_loss.min() >= compute_group_mean_log_loss(FEATURES)
    assert curve.log_loss.iloc[-1] <= compute_group_mean_log_loss(GROUP) + 0.005


def test_sex_and_title_have_high_feature_importance_in_forests(spark, data_dir):
    result = evaluating.tree_feature_importances(spark, data_dir).toPandas()
    wide = result.pivot(index="model_name", columns="feature", values="importance")
    assert set(wide.index) == {"et", "rf", "ada", "gb"} and set(wide.columns) == set(
        FEATURES
    )
    assert np.allclose(wide.sum(axis=1), 1) and (result.importance >= 0).all()
    assert (wide.sex_code + wide.title_code > 2 * wide.is_alone)[["et", "rf"]].all()


def test_stacked_external_predictions_match_best_single_model_accuracy(spark, data_dir):
    models = list(outside_votes.EXTERNAL_MODELS)
    preds = (
        run_duckdb_query(data_dir, VOTES_TO_LEVEL_TWO)
        .dropna(subset=models)
        .set_index("passenger_id")
    )
    result = index_by_passenger(
        outside_votes.stack_outside_votes(spark, data_dir)
    ).join(preds[models])
    assert set(result.index) == set(preds.index)
    assert_depends_only_on(result.probability, result[models])
    train_pdf = result.dropna(subset="survived")
    best_accuracy = max(
        ((train_pdf[model] > 0.5) == train_pdf.survived).mean() for model in models
    )
    assert (
        train_pdf.prediction == train_pdf.survived
    ).mean() >= best_accuracy - margin(train_pdf)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_end_to_end_job_accounts_for_every_manifest_row(
    spark, request, tmp_path, tables
):
    input_dir = request.getfixturevalue(tables)
    [summary] = predicting.train_from_manifests(
        spark, input_dir, str(tmp_path)
    ).collect()
    ingested = run_duckdb_query(
        input_dir, f"{INGEST_MANIFESTS} ORDER BY passenger_id, line_id"
    )
    ingested = ingested.assign(
        sex_code=ingested.sex, port_code=ingested.embarked.fillna("C")
    )
    valid = ingested.dropna(subset="pclass")
    valid = valid[
        valid.sex.isin(["female", "male"]) & valid.port_code.isin(["S", "Q", "C"])
    ]
    train = valid[(valid.dataset == "train") & valid.survived.isin([0, 1])]
    n_test = (valid.dataset == "test").sum()
    assert summary[:3] == (len(train), n_test, len(ingested) - len(train) - n_test)
    assert summary.training_accuracy == summary.n_correct / len(train)
    assert summary.training_accuracy >= group_baseline_threshold(train, train)

    level_two = pd.read_parquet(tmp_path / "level_two_train").set_index("line_id")
    assert (
        len(level_two) == len(train)
        and level_two.fold[train.line_id].is_monotonic_increasing
    )
    missing_port = ingested[(ingested.dataset == "train") & ingested.embarked.isna()]
    assert set(pd.read_parquet(tmp_path / "reports/without_port").line_id) == set(
        missing_port.line_id
    )
    assert len(list(tmp_path.glob("reports/*/_SUCCESS"))) == 7

    latest_line_ids = (
        ingested[ingested.dataset == "test"].groupby("passenger_id").line_id.max()
    )
    scorable = latest_line_ids[latest_line_ids.isin(valid.line_id)]
    assert read_submission(tmp_path).index.tolist() == scorable.index.tolist()


def test_submission_uses_latest_parsed_line_per_passenger(spark, tmp_path):
    # These passenger records are synthetic.
    def make_line(key, sex, label=""):
        return f'{key},{label}3,"Vorn, Dr. Al",{sex},30,0,0,T,8,,S'

    train = [make_line(key, "female", "1,") for key in range(30)] + [
        make_line(99, "male", "0,")
    ] * 30
    test = [
        make_line(1, "male"),
        make_line(1, "female"),
        make_line(2, "female"),
        make_line(2, "?"),
    ]
    test += [make_line(3, "male"), "3,cut short"]
    tables = {
        "manifest_lines": sample_tables.make_manifest_rows(train=train, test=test)
    }
    work_dir = sample_tables.write(tmp_path, tables)
    learner = boosted_trees(n_trees=10)
    result_df = predicting.submission_from_manifests(
        spark, work_dir, work_dir, learner, seed=3
    )
    expected = [(1, 62, True, 1), (2, 64, False, None), (3, 65, True, 0)]
    assert sorted(result_df.drop("probability").collect()) == expected
    assert read_submission(work_dir).to_dict() == {1: 1, 3: 0}
    feature_model, classifier = PipelineModel.load(f"{work_dir}/model").stages
    assert (feature_model.get("fareMedian"), len(classifier.rows)) == (8.0, 10)

    tables = {"manifest_lines": sample_tables.make_manifest_rows(test=test)}
    work_dir = sample_tables.write(tmp_path / "unlabelled", tables)
    unscored_rows = predicting.submission_from_manifests(spark, work_dir).collect()
    assert [row[2:] for row in unscored_rows] == [(False, None, None)] * 3


def test_configured_stack_is_saved_with_custom_learner(
    spark, data_dir, tmp_path, train
):
    scored_train, scored_test = split_by_dataset(
        predicting.configured_stack(spark, data_dir, str(tmp_path))
    )
    for _, group_pdf in scored_train.groupby("survived"):
        assert group_pdf.fold.is_monotonic_increasing
        assert np.ptp(group_pdf.fold.value_counts()[[0, 1, 2]]) <= 1
    for name in ("et", "gb", "prediction"):
        assert (
            scored_train[name] == train.survived
        ).mean() >= group_baseline_threshold(train, train)
    assert_depends_only_on(scored_test.probability, scored_test[["et", "gb", "own"]])
    assert (read_submission(tmp_path) == scored_test.prediction).all()

    raw = pd.read_parquet(f"{data_dir}/passengers_train.parquet").set_index(
        "passenger_id"
    )
    train_pdf, holdout_pdf = (
        pdf.join(raw.ticket) for _, pdf in scored_train.groupby(scored_train.fold == 0)
    )
    survival_rate = holdout_pdf.ticket.map(
        train_pdf.groupby("ticket").survived.mean()
    ).replace(0.5, np.nan)
    assert (
        holdout_pdf.own == (survival_rate.fillna(train_pdf.survived.mean()) > 0.5)
    ).all()
    config = PipelineModel.load(f"{tmp_path}/model").stages[-1].design
    assert (config["seed"], config["base"]["gb"]["featuresPerSplit"]) == (7, 1)


def test_stacking_jobs_accept_custom_seed_folds_and_learners(spark, data_dir):
    learners = {
        "stumps": AdaBoost(inputCols=list(FEATURES), labelCol="survived", numTrees=5)
    }
    config = Design(
        seed=5, n_folds=2, learners=learners, final=boosted_trees(["stumps"], 5)
    )
    result = predicting.stacked_submission(spark, data_dir, design=config).toPandas()
    assert list(result.columns) == ["passenger_id", "stumps", "probability", "survived"]
    assert {0, 1} <= set(result.stumps) <= {0, 0.5, 1}


def test_tuning_selects_first_candidate_with_highest_accuracy(
    spark, data_dir, tmp_path, train
):
    best_learner = boosted_trees(n_trees=40)
    candidates = [
        best_learner.copy({best_learner.minSplitGain: 1e9}),
        best_learner,
        best_learner,
    ]
    result = predicting.tune_boosted_model(
        spark, data_dir, str(tmp_path), candidates
    ).toPandas()
    for candidate_id, pdf in result.groupby("candidate"):
        pdf = pdf.set_index("passenger_id").sort_index()
        assert (pdf.fold == train.fold).all() and (
            pdf.is_best == (candidate_id == 2)
        ).all()
        assert np.allclose(
            pdf.oof_accuracy, ((pdf.probability > 0.5) == train.survived).mean()
        )
    report = pd.read_parquet(tmp_path / "tuning_report")
    assert (
        report.oof_accuracy[1]
        == report.oof_accuracy[2]
        >= group_baseline_threshold(train, train)
    )
    saved_model = PipelineModel.load(f"{tmp_path}/model").stages[-1]
    refitted_model = best_learner.fit(
        spark.createDataFrame(train[[*FEATURES, "survived"]])
    )
    assert (
        saved_model.rows.sort_by("tree_no").to_pylist()
        == refitted_model.rows.to_pylist()
    )


def test_decision_tree_rules_match_brute_force_reference(spark, data_dir, train):
    raw = pd.read_parquet(f"{data_dir}/passengers_train.parquet").set_index(
        "passenger_id"
    )
    feature_cols = evaluating.UNBANDED_FEATURES
    x = train.join(raw[["age", "fare"]])[list(feature_cols)].to_numpy(float)
    expected = brute_force.gini_nodes(
        x, train.survived.to_numpy(), feature_cols, depth=6, min_rows=2
    )
    assert sorted(evaluating.survival_tree_rules(spark, data_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (predicting.train_from_manifests, [(0, 0, 0, 0, None)]),
        (predicting.stacked_submission, []),
        (predicting.configured_stack, []),
        (predicting.tune_boosted_model, []),
        (evaluating.survival_tree_rules, []),
        (predicting.score_with_saved_model, []),
        (evaluating.adaboost_rounds, []),
        (evaluating.boosting_loss_curve, []),
        (evaluating.linear_svm_full_fit, []),
        (evaluating.boosted_unbanded_holdout, []),
        (
            evaluating.compare_base_learners,
            [(name, 0, 0, None, 1) for name in BASE_LEARNERS],
        ),
        (outside_votes.stack_outside_votes, []),
    ],
)
def test_empty_tables_give_empty_or_null_results(spark, empty_dir, query, expected):
    assert query(spark, empty_dir).collect() == expected
