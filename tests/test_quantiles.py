"""Test exact order statistics, binning and fold assignment against NumPy and pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabstack import limits
from tabstack.operators.binning import (
    EqualEdgesError,
    fit_equal_width_bins,
    fit_quantile_bins,
)
from tabstack.operators.folds import with_folds, with_stratified_folds
from tabstack.operators.ordering import (
    with_rank,
    with_row_position,
    with_exclusive_cumsum,
)
from tabstack.operators.quantiles import group_medians, quantiles, values_at_ranks
from tabstack.plans import exploration, filling, profiling
from tests.support import assert_same_rows, column

QUARTILES = [0, 0.25, 0.5, 0.75, 1]
few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@few_examples
@given(values=st.lists(st.floats(allow_nan=False), min_size=1, max_size=25))
@example(
    values=[
        5e-324,
        1e-323,
        -5e-324,
        0.0,
        -0.0,
        1.0,
        1 + 2**-52,
        1.797e308,
        np.inf,
        -np.inf,
    ]
)
def test_values_at_ranks_matches_sorted_order_for_any_doubles(spark, values):
    n, values_by_rank = values_at_ranks(
        table(spark, x=[*values, None, np.nan]), "x", range
    )
    assert [values_by_rank[rank].least for rank in range(n)] == sorted(values)


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(0).lognormal(size=5000) - 1,
        1e9 + np.random.default_rng(0).random(5000) ** 8,
        np.concatenate([np.full(3000, 7.25), np.linspace(7.2, 7.3, 2001)]),
    ],
    ids=["skewed", "narrow", "one hot value"],
)
def test_multi_scan_quantiles_match_numpy(spark, set_limit, values):
    set_limit(limits.BUCKETS_PER_SCAN, 16)
    probabilities = [0, 0.1, 0.25, 0.5, 0.9, 1]
    actual = quantiles(table(spark, x=values), "x", probabilities)
    assert actual == pytest.approx(np.quantile(values, probabilities), rel=1e-15)


def test_group_medians_with_skewed_keys(spark, set_limit):
    set_limit(limits.BUCKETS_PER_SCAN, 16)
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"key": rng.zipf(1.4, 6000).astype(str), "x": 1000 + rng.random(6000)}
    )
    pdf.loc[::7, "x"], pdf.loc[::5, "x"], pdf.loc[::11, "key"] = np.nan, 1000.5, None
    medians_df = group_medians(spark.createDataFrame(pdf), "x", ["key"])
    assert (
        dict(medians_df.collect()) == pdf.groupby("key").x.median().dropna().to_dict()
    )


@few_examples
@given(values=st.lists(st.integers(-20, 20), min_size=2, max_size=30))
@example(values=[1, 2, 3, 10])
@example(values=[1, 1, 1, 1, 2])
def test_quantile_bins_match_pandas(spark, values):
    df = table(spark, x=values)
    bins = fit_quantile_bins(df, "x", 4)
    if len(set(np.quantile(values, QUARTILES))) < 5:
        with pytest.raises(EqualEdgesError):
            bins.distinct()
    else:
        assert_bins_equal(
            df, bins.distinct(), *pd.qcut(values, 4, labels=False, retbins=True)
        )


@few_examples
@given(values=st.lists(st.integers(-90, 90), min_size=1, max_size=30))
@example(values=[0, 16, 17, 32, 80])
@example(values=[5, 5])
@example(values=[0])
def test_equal_width_bins_match_pandas(spark, values):
    df = table(spark, x=values)
    expected = pd.cut(values, 5, labels=False, retbins=True)
    assert_bins_equal(df, fit_equal_width_bins(df, "x", 5), *expected)


def assert_bins_equal(df, bins, expected_indexes, expected_edges):
    assert bins.edges == pytest.approx(expected_edges)
    assert (
        column(df.select(bins.index(F.col("x")).alias("bin")), "bin")
        == expected_indexes.tolist()
    )


def expected_folds(n_rows):
    return np.repeat(
        range(5), [len(fold) for fold in np.array_split(range(n_rows), 5)]
    ).tolist()


@pytest.mark.parametrize(
    "ids",
    [
        [3],
        [9, 4, 6],
        range(13),
        range(891, 0, -1),
        [-(2**63), *range(2**63 - 5000, 2**63)],
    ],
    ids=["one", "fewer than folds", "uneven", "descending", "beyond double precision"],
)
def test_folds_are_contiguous_in_key_order(spark, ids):
    folds_df = with_folds(table(spark, id=list(ids)), ["id"], 5)
    assert column(folds_df.orderBy("id"), "fold") == expected_folds(len(ids))


def test_duplicate_keys_spanning_folds_require_tiebreaker_column(spark):
    df = table(spark, id=[1] * 10 + [2] * 80 + [3] * 13, line=list(range(103, 0, -1)))
    folds_df = with_folds(df, ["id", "line"], 5)
    assert column(folds_df.orderBy("id", "line"), "fold") == expected_folds(103)
    with pytest.raises(ValueError, match="not unique"):
        with_folds(df, ["id"], 5)


def test_stratified_folds_are_assigned_per_label(spark):
    df = table(spark, id=list(range(40)), y=[0, 0, 1, None] * 7 + [0] * 12)
    folds_df = with_stratified_folds(df, "y", ["id"], 5).orderBy("y", "id")
    assert column(folds_df, "fold") == expected_folds(26) + expected_folds(7)


def test_row_position_cumsum_and_rank_are_global_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"id": rng.permutation(500) ** 3, "n": rng.integers(0, 40, 500)})
    df = with_row_position(spark.createDataFrame(pdf), ["id"])
    df = with_rank(with_exclusive_cumsum(df, ["id"], "n", "before"), "n")
    pdf = pdf.sort_values("id").assign(
        position=range(500),
        before=lambda sorted_pdf: sorted_pdf.n.cumsum() - sorted_pdf.n,
        rank=lambda sorted_pdf: sorted_pdf.n.rank(method="min", ascending=False).astype(
            int
        ),
    )
    assert_same_rows(df.collect(), pdf.values.tolist())


def assert_near_quantile(actual, values, q):
    n = len(values)
    assert actual in set(values)
    assert (values < actual).sum() <= (q + 0.001) * n + 1
    assert (values <= actual).sum() >= (q - 0.001) * n - 1


@pytest.fixture(scope="module")
def many_values_dir(tmp_path_factory):
    """Write tables with far more distinct values than a quantile sketch retains."""
    input_dir = tmp_path_factory.mktemp("many_values")
    rng = np.random.default_rng(7)
    n = 250_000
    pdf = pd.DataFrame({"passenger_id": range(n), "pclass": 1 + (rng.random(n) < 0.1)})
    pdf = pdf.assign(
        age=rng.gamma(4, 7, n), fare=rng.lognormal(3, 1, n) * (rng.random(n) > 0.01)
    )
    pdf.assign(survived=rng.integers(0, 2, n)).to_parquet(
        input_dir / "passengers_train.parquet"
    )
    pdf.to_parquet(input_dir / "passengers_test.parquet")
    return str(input_dir)


@pytest.mark.parametrize("tables", ["many_values_dir", "data_dir", "odd_dir"])
def test_approximate_quantiles_stay_within_rank_error_bound(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    datasets = {
        name: pd.read_parquet(f"{input_dir}/passengers_{name}.parquet")
        for name in ("train", "test")
    }
    quartiles = profiling.approx_numeric_quartiles(spark, input_dir).collect()
    assert len(quartiles) == 12
    for row in quartiles:
        values = datasets[row.dataset][row.column_name].dropna()
        assert row.n_present == len(values)
        assert_near_quantile(row.approx_value, values, row.quartile / 4)

    train = datasets["train"].dropna(subset="fare")
    bins = exploration.approx_fare_quartile_rates(spark, input_dir).collect()
    assert (bins[0].lower_edge, bins[3].upper_edge) == (
        train.fare.min(),
        train.fare.max(),
    )
    for row in bins:
        assert_near_quantile(row.upper_edge, train.fare, (row.bin_index + 1) / 4)
        rows_in_bin = train[
            sum(train.fare > fare_bin.upper_edge for fare_bin in bins[:3])
            == row.bin_index
        ]
        assert row[3:] == (len(rows_in_bin), pytest.approx(rows_in_bin.survived.mean()))

    imputed_df = filling.approx_class_median_fill(spark, input_dir).where(
        "was_replaced"
    )
    fill_values = imputed_df.select("pclass", "fare").distinct().collect()
    assert len(fill_values) == len(dict(fill_values)) > 0
    for pclass, fare in fill_values:
        assert_near_quantile(
            fare, train.fare[(train.pclass == pclass) & (train.fare != 0)], 0.5
        )
