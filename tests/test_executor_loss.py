"""Test that jobs return the same results after losing shuffle output and cached blocks."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tabstack import limits
from tabstack.plans import evaluating, filling, splitting
from tests.support import assert_same_rows

# Spark aborts a stage after four failed attempts, so fewer losses cannot fail a correct job.
N_EXECUTOR_LOSSES = 3


def simulate_executor_loss(spark):
    """Remove shuffle output and cached RDD blocks as if the executor had been lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def distributed_boosting(spark, data_dir):
    return evaluating.boosted_unbanded_holdout(spark, data_dir, n_trees=3)


@pytest.mark.parametrize(
    "query",
    [splitting.contiguous_folds, filling.fill_fare_ticket_median, distributed_boosting],
)
def test_query_recovers_from_executor_loss(spark, data_dir, set_limit, query):
    set_limit(limits.BROADCAST_BYTES, 0)
    set_limit(limits.PATTERNS_PER_TASK, 400)
    assert_recovers_from_executor_loss(spark, data_dir, query)


def assert_recovers_from_executor_loss(spark, data_dir, query):
    start = time.monotonic()
    result_df = query(spark, data_dir)
    expected = result_df.collect()
    interval_seconds = (time.monotonic() - start) / (N_EXECUTOR_LOSSES + 2)

    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: query(spark, data_dir).collect())
        for _ in range(N_EXECUTOR_LOSSES):
            time.sleep(interval_seconds)
            simulate_executor_loss(spark)
        assert_same_rows(future.result(), expected)
