"""Check queries on edge-case tables against hand-computed rows, and random imputation for uniformity."""

import numpy as np
import pandas as pd
import pytest

from tabstack.plans import encoding, filling, ingestion, outside_votes
from tests import sample_tables
from tests.sample_tables import passenger
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            outside_votes.mean_fold_votes,
            [(20, model, 5, 5, 0.4, True) for model in ("m1", "m3", "m4", "m5")]
            + [(20, "m2", 6, 5, 0.5, False), (21, "m1", 5, 5, 1.0, False)]
            + [(11, "m3", 1, 1, 1.0, False)],
        ),
        (
            outside_votes.votes_to_level_two,
            [
                ("train", 3, None, 1.0, None, None, None, None),
                ("train", 5, 1, 0.5, 1.0, 1.0, 1.0, 1.0),
                ("train", 11, 0, None, None, 1.0, None, None),
                ("test", 11, None, None, None, 1.0, None, None),
                ("test", 20, None, 0.4, 0.5, 0.4, 0.4, 0.4),
                ("test", 21, None, 1.0, None, None, None, None),
            ],
        ),
        (
            outside_votes.align_votes_with_labels,
            [
                ("m1", 1, 15, 3, 0, 1, False),
                ("m2", 1, 15, 1, 0, 0, False),
                ("m3", 2, 14, 1, 0, 0, False),
                ("m4", 1, 15, 1, 1, 0, False),
                ("m5", 1, 15, 1, 0, 0, False),
                ("M1", 1, 15, 0, 0, 0, False),
                ("trial", 1, 15, 0, 0, 0, False),
                ("stranger", 0, 16, 0, 1, 0, False),
            ],
        ),
        (
            outside_votes.vote_accuracy_by_model,
            [(model, 1, 1, 1.0, 1) for model in ("m4", "m5", "M1", "trial")]
            + [("m2", 2, 2, 1.0, 1), ("m1", 2, 1, 0.5, 6), ("m3", 2, 1, 0.5, 6)],
        ),
    ],
    ids=lambda param: getattr(param, "__name__", ""),
)
def test_outside_votes(spark, odd_dir, query, expected):
    assert_same_rows(query(spark, odd_dir).collect(), expected)


def test_codebook_encoding_uses_min_code_or_default_or_rejects_row(spark, odd_dir):
    encoded_df = (
        encoding.encode_with_codebook(spark, odd_dir)
        .where("dataset = 'train'")
        .drop("dataset")
    )
    assert_same_rows(
        encoded_df.where("passenger_id IN (1, 2, 5, 10, 11)").collect(),
        [
            (1, 20, 0, 1, False),
            (2, None, 7, None, True),
            (5, None, 0, 1, False),
            (10, 20, 10, 1, False),
            (11, 20, 10, None, True),
        ],
    )


def test_schema_inference_uses_all_values_in_file(spark, tmp_path):
    lines = [
        '1,2,"A",x,3,,0,99999999999999999999,7,,Q',
        '2,"-3",4,x,3.5,,0,1,1e3,,',
        "3,too,few",
    ]
    input_dir = sample_tables.write(
        tmp_path, {"manifest_lines": sample_tables.make_manifest_rows(test=lines)}
    )
    schema_rows = ingestion.infer_manifest_schema(spark, input_dir).collect()
    assert {row.column_name: row[3:] for row in schema_rows} == {
        **dict.fromkeys(["passenger_id", "pclass", "parch"], ("bigint", 2, 0)),
        **dict.fromkeys(["age", "ticket"], ("double", 2, 0)),
        **dict.fromkeys(["full_name", "sex", "fare"], ("string", 2, 0)),
        **dict.fromkeys(["sibsp", "cabin"], (None, 0, 2)),
        "embarked": ("string", 1, 1),
    }


def test_imputed_ages_are_uniform_and_deterministic_per_id(spark, tmp_path):
    # These ages have a mean of 30.5 and a sample standard deviation of 10.
    with_age = [
        passenger(-1, age=20.5),
        passenger(-2, age=30.5),
        passenger(-3, age=40.5),
    ]
    without_age = [passenger(key**2, age=None) for key in range(20_000)]
    tables = {
        "passengers_train": with_age + without_age,
        "passengers_test": without_age[::-7] + with_age,
    }
    imputed = filling.fill_age_random(
        spark, sample_tables.write(tmp_path, tables)
    ).toPandas()

    assert set(zip(imputed.low_bound, imputed.high_bound)) == {(20, 40)}
    assert set(imputed.age[~imputed.was_missing]) == {20, 30, 40}
    counts = pd.crosstab(imputed.age[imputed.was_missing], imputed.dataset)
    assert counts.index.tolist() == list(range(20, 40))
    assert (abs(counts - counts.mean()) <= 4 * np.sqrt(counts.mean())).all(axis=None)
    assert imputed.groupby("passenger_id").age.nunique().max() == 1
