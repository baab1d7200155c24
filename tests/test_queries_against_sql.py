"""Check that every query with reference SQL returns the same result as DuckDB."""

import importlib
import pkgutil
from functools import partial

import pytest

from tabstack import limits, plans
from tabstack.concurrency import run_concurrently
from tests.support import assert_matches_sql


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name.endswith("_sql") and module_info.name != "shared_sql":
            sql_module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            query_module = importlib.import_module(
                sql_module.__name__.removesuffix("_sql")
            )
            for name, sql in vars(sql_module).items():
                if name.isupper() and hasattr(query_module, name.lower()):
                    yield pytest.param(
                        getattr(query_module, name.lower()), sql, id=name.lower()
                    )


CASES = list(discover_queries_with_sql())

SIZE_DEPENDENT = {
    "class_fare_summary",
    "encode_with_codebook",
    "fill_age_group_median",
    "fill_fare_ticket_median",
    "lineitem_price_bin_return_rate",
    "numeric_summary",
    "oof_custom_learner",
    "prepare_features_fitted",
    "stratified_folds",
    "survival_by_fare_quartile",
    "vote_accuracy_by_model",
}


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, data_dir, odd_dir, empty_dir, query, sql):
    def check(input_dir):
        assert_matches_sql(query(spark, input_dir), sql, input_dir)

    run_concurrently(
        spark,
        [partial(check, input_dir) for input_dir in (data_dir, odd_dir, empty_dir)],
    )


@pytest.mark.parametrize(
    ("query", "sql"), [case for case in CASES if case.id in SIZE_DEPENDENT]
)
def test_large_table_code_paths_match_reference_sql(
    spark, data_dir, set_limit, query, sql
):
    set_limit(limits.BROADCAST_BYTES, 0)
    set_limit(limits.BUCKETS_PER_SCAN, 4)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
