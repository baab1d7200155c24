"""Tests for batch job side effects (output files and logs) and the CLI."""

import pandas as pd
import pytest

from tabstack import cli
from tabstack.operators import profile
from tabstack.operators.columns import MissingColumnsError
from tabstack.passengers import manifests
from tabstack.passengers.features import build_feature_tables
from tabstack.passengers.submission import check_submission
from tabstack.passengers.tables import read_test, read_train
from tabstack.plans import (
    encoding,
    encoding_sql,
    evaluating,
    exploration,
    exploration_sql,
    ingestion,
    predicting,
    profiling,
)
from tabstack.plans.ingestion_sql import MANIFEST_REJECTS
from tabstack.sources.csv_headers import HeaderError
from tests import sample_tables
from tests.sample_tables import passenger
from tests.support import (
    assert_matches_sql,
    column,
    connect_duckdb,
    count_scans,
    get_physical_plan,
)


def test_survival_report_sorts_numeric_values_numerically(spark, odd_dir, tmp_path):
    exploration.survival_rate_report(spark, odd_dir, str(tmp_path))
    report = pd.read_parquet(tmp_path / "survival_by_factor")
    assert report.factor_value[report.factor == "family_size"].tolist() == [
        "1",
        "3",
        "11",
    ]
    assert report.factor_value[report.factor == "title"].is_monotonic_increasing


@pytest.mark.parametrize(
    "job", [encoding.prepare_features, encoding.prepare_features_fitted]
)
def test_every_passenger_is_encoded_or_quarantined_with_reasons(
    spark, odd_dir, tmp_path, job
):
    job(spark, odd_dir, str(tmp_path))
    train, test, rejected = (
        pd.read_parquet(tmp_path / name)
        for name in ("features_train", "features_test", "rejected_passengers")
    )
    n_passengers = (
        read_train(spark, odd_dir).count() + read_test(spark, odd_dir).count()
    )
    assert len(train) + len(test) + len(rejected) == n_passengers
    reasons = rejected.assign(reason=rejected.reason.str.split(",")).explode("reason")
    violations = {
        row[:3] for row in profiling.validate_passengers(spark, odd_dir).collect()
    }
    assert set(zip(reasons.dataset, reasons.passenger_id, reasons.reason)) == violations


def test_missing_columns_fail_fast_with_column_names(spark, odd_dir, tmp_path):
    test_df = read_test(spark, odd_dir).drop("age", "fare")
    with pytest.raises(
        MissingColumnsError, match="test table lacks the columns age, fare"
    ):
        build_feature_tables(read_train(spark, odd_dir), test_df, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_duplicate_quartile_edges_are_rejected_and_logged(spark, tmp_path, caplog):
    rows = [
        passenger(i, fare=fare)
        for i, fare in enumerate([1.0, 2.0, 3.0, 10.0] + [None] * 9)
    ]
    input_dir = sample_tables.write(tmp_path / "gaps", {"passengers_train": rows})
    assert (
        column(exploration.survival_by_fare_quartile(spark, input_dir), "stage")
        == ["raw"] * 4
    )
    assert "filled fare quartiles refused" in caplog.text

    caplog.clear()
    input_dir = sample_tables.write(
        tmp_path / "ties", {"passengers_train": map(passenger, range(3))}
    )
    assert (
        column(encoding.apply_fitted_bins(spark, input_dir), "fare_bin") == [None] * 3
    )
    assert "fare quartiles refused" in caplog.text


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (encoding.prepare_features, encoding_sql.PREPARE_FEATURES),
        (encoding.prepare_features_fitted, encoding_sql.PREPARE_FEATURES_FITTED),
        (
            exploration.survival_by_feature_pattern,
            exploration_sql.SURVIVAL_BY_FEATURE_PATTERN,
        ),
    ],
    ids=["standard", "fitted", "patterns"],
)
def test_values_that_cannot_be_imputed_stay_null(spark, tmp_path, query, sql):
    null_fields = {"age": None, "fare": None, "embarked": None}
    tables = {
        "passengers_train": [passenger(1, **null_fields), passenger(2, **null_fields)],
        "passengers_test": [passenger(3, **null_fields), passenger(4)],
    }
    input_dir = sample_tables.write(tmp_path, tables)
    assert_matches_sql(query(spark, input_dir), sql, input_dir)


def test_rerun_overwrites_submission_file(spark, data_dir, odd_dir, tmp_path):
    predicting.sex_rule_submission(spark, data_dir, str(tmp_path))
    submission_df = predicting.sex_rule_submission(spark, odd_dir, str(tmp_path))
    [csv_path] = tmp_path.glob("submission/*.csv")
    assert (
        csv_path.read_text()
        == "PassengerId,Survived\n11,1\n20,0\n21,0\n22,0\n23,0\n24,1\n"
    )
    assert not check_submission(
        submission_df, read_test(spark, odd_dir), str(tmp_path)
    ).is_refused


def test_null_ids_alone_fail_submission_validation(spark, tmp_path, caplog):
    tables = {
        "passengers_test": [passenger(1)],
        "draft_submission": [(1, 0), (None, 1), (None, 0)],
    }
    table_dir = sample_tables.write(tmp_path, tables)
    assert predicting.validate_submission(spark, table_dir, table_dir).count() == 0
    assert pd.read_parquet(tmp_path / "submission_verdict").values.tolist() == [
        [0, 2, True]
    ]
    assert "refused: 0 faults, 2 rows without an id" in caplog.text


@pytest.mark.parametrize(
    "query",
    [
        encoding.assemble_feature_vectors,
        encoding.apply_fitted_bins,
        encoding.extract_titles,
        profiling.validate_passengers,
    ],
)
def test_feature_transforms_avoid_shuffles_and_python_udfs(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert "Exchange" not in plan and "Python" not in plan and "cabin" not in plan


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "stacked_submission" in capsys.readouterr().out
    cli.main(["run", "family_features", "--data", odd_dir, "--output", str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "family_features")) == 23
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", "--data", odd_dir])


def test_cli_trains_from_csv_files(spark, data_dir, tmp_path):
    lines = pd.read_parquet(f"{data_dir}/manifest_lines.parquet").sort_values("line_no")
    for file_name, file_lines in lines.groupby("file_name"):
        (tmp_path / file_name).write_bytes("\n".join(file_lines.line_text).encode())
    input_args = [
        "--train-csv",
        f"{tmp_path}/train*.csv",
        "--test-csv",
        f"{tmp_path}/test*.csv",
    ]
    cli.main(["train", *input_args, "--output", f"{tmp_path}/out"])

    assert (
        pd.read_parquet(tmp_path / "out/training_summary").training_accuracy[0] > 0.75
    )
    assert (
        list(tmp_path.glob("out/submission/*.csv"))
        and (tmp_path / "out/model").exists()
    )
    malformed = pd.read_parquet(tmp_path / "out/malformed_lines")
    with connect_duckdb(data_dir) as connection:
        expected = [row[1:] for row in connection.sql(MANIFEST_REJECTS).fetchall()]
    file_names = malformed.file_name.str.rpartition("/")[2]
    assert sorted(
        zip(file_names, malformed.line_no, malformed.reason, malformed.line_text)
    ) == sorted(expected)


def write_csv_inputs(input_dir, **texts):
    """Write CSV files of synthetic passengers and return the train and test glob patterns.

    File names must start with 'train' or 'test'.
    """
    for name, text in texts.items():
        (input_dir / f"{name} [1].csv").write_bytes(text.encode())
    return f"{input_dir}/train*.csv", f"{input_dir}/test*.csv"


STANDARD_CSV = (
    f'{manifests.TRAIN_HEADER}\n1,0,3,"Vorn, Mr. Abe",male,22,4,5,T,7.25,,S\n'
)
SWAPPED_COLUMNS_CSV = (
    STANDARD_CSV.replace("SibSp,Parch", "Parch,SibSp")
    .replace("4,5", "5,4")
    .replace("\n", "\r\n")
)
REVERSED_COLUMNS_CSV = '\ufeff"Embarked",Cabin,Fare,Ticket,Parch,SibSp,Age,Sex,Name,Pclass,PassengerId,Note\n'


def test_training_maps_columns_by_name_and_rejects_invalid_headers(spark, tmp_path):
    test_text = f"{REVERSED_COLUMNS_CSV}Q,,9,T,5,4,,female,Ash,2,7,x\nQ,,9,T,5,4,,female,Ash,2,8\n"
    paths = write_csv_inputs(
        tmp_path,
        train_usual=STANDARD_CSV,
        train_swapped=SWAPPED_COLUMNS_CSV,
        test=test_text,
    )
    tables = manifests.ManifestTables.of(manifests.parse_files(spark, *paths))
    for df, passenger_id, n_rows in ((tables.train, 1, 2), (tables.test, 7, 1)):
        assert (
            df.select("passenger_id", "sibsp", "parch").collect()
            == [(passenger_id, 4, 5)] * n_rows
        )
    assert tables.malformed.select("line_no", "reason").collect() == [
        (3, "field_count")
    ]

    write_csv_inputs(tmp_path, train_bad=STANDARD_CSV.replace("Parch", "SibSp"))
    with pytest.raises(HeaderError, match="train_bad.*lacks Parch, repeats SibSp"):
        cli.main(
            [
                "train",
                "--train-csv",
                paths[0],
                "--test-csv",
                paths[1],
                "--output",
                "unused",
            ]
        )


def test_cli_ingests_any_column_order_and_reports_invalid_files(spark, tmp_path):
    name = ' É "x",\\\n y\r\n '
    escaped_name = name.replace('"', '""')
    test_text = f'{REVERSED_COLUMNS_CSV},"",9,T,5,4,,female,"{escaped_name}",2,7,x\nQ,,9,T,5,4,3O,male,Al,2,8,x\nQ,,9\n'
    texts = {
        "train_usual": STANDARD_CSV,
        "train_swapped": SWAPPED_COLUMNS_CSV,
        "train_bad": "Name,Name\na,b\n",
    }
    train_csv, test_csv = write_csv_inputs(tmp_path, **texts, test=test_text)
    output_dir = f"{tmp_path}/out"
    cli.main(
        [
            "ingest",
            "--train-csv",
            train_csv,
            "--test-csv",
            test_csv,
            "--output",
            output_dir,
        ]
    )

    train_df = read_train(spark, output_dir)
    test_text = read_test(spark, output_dir)
    assert train_df.select("sibsp", "parch", "embarked").collect() == [(4, 5, "S")] * 2
    assert test_text.select("full_name", "sibsp", "cabin").collect() == [
        (name, 4, None)
    ]
    [reason] = pd.read_parquet(f"{output_dir}/refused_files").reason
    assert "lacks Age" in reason and "repeats Name" in reason
    assert len(pd.read_parquet(f"{output_dir}/malformed_records")) == 2


def test_numeric_summary_scan_count_does_not_grow_with_columns(spark, data_dir):
    def count_summary_scans(*columns):
        train_df = read_train(spark, data_dir)
        return count_scans(
            spark, lambda: profile.numeric_summary(train_df, columns).collect(), "Scan"
        )

    single_column_scans = max(count_summary_scans("fare"), count_summary_scans("age"))
    assert (
        2
        <= count_summary_scans("fare", "age", "pclass", "sibsp", "parch")
        <= single_column_scans
    )


@pytest.mark.parametrize(
    ("job", "work", "expected"),
    [
        (ingestion.ingest_manifests, "manifest_lines.parquet", 1),
        (evaluating.oof_custom_learner, "hashpartitioning(ticket", 1),
        (predicting.train_from_manifests, "stddev_samp", 2),
    ],
    ids=[
        "lines are judged once",
        "one aggregation for all folds",
        "age moments once per table",
    ],
)
def test_jobs_avoid_recomputation(spark, odd_dir, job, work, expected):
    assert count_scans(spark, lambda: job(spark, odd_dir).collect(), work) == expected
