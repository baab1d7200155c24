"""Helpers for comparing Spark results with SQL and Python reference implementations."""

import math
from itertools import takewhile
from pathlib import Path

import duckdb

from tabstack.plans.filling import fill_age_random


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def register_drawn_ages(connection, spark, data_dir):
    """Register the randomly imputed ages in DuckDB; ``test_hand_worked`` verifies their values."""
    ages_df = fill_age_random(spark, data_dir).select("dataset", "passenger_id", "age")
    connection.register(
        "drawn_ages", ages_df.withColumnRenamed("age", "drawn_age").toArrow()
    )


def assert_matches_sql(df, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        if "drawn_ages" in sql:
            register_drawn_ages(connection, df.sparkSession, data_dir)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall(), data_dir)


def assert_same_rows(actual, expected, context=""):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), context
    for actual_row, expected_row in zip(actual, expected):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert is_equal, f"{actual_row} is not {expected_row} {context}"


def column(df, name):
    return [row[name] for row in df.collect()]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scans(spark, action, source):
    """Run ``action`` and count its SQL executions whose physical plan contains ``source``."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return map(executions.apply, reversed(range(executions.size())))

    spark.range(1).collect()
    baseline_id = next(get_executions_newest_first()).executionId()
    action()
    new_executions = takewhile(
        lambda execution: execution.executionId() > baseline_id,
        get_executions_newest_first(),
    )
    return sum(
        source in execution.physicalPlanDescription() for execution in new_executions
    )


def _sort_key(row):
    rounded = [round(value, 6) if isinstance(value, float) else value for value in row]
    return [(value is None, value) for value in rounded]


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted and type(found) is type(wanted)
