"""Tests that workspace helpers restore the Spark session configuration."""

from contextlib import ExitStack

from tabstack.workspace import short_lived_shuffles

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(
    spark, set_conf
):
    set_conf(SHUFFLE_CLEANUP_KEY, "false")
    with ExitStack() as first_context:
        first_context.enter_context(short_lived_shuffles(spark))
        with short_lived_shuffles(spark):
            first_context.close()
            assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
