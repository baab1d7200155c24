import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabstack import limits
from tabstack.operators import metrics, rates
from tabstack.operators.columns import MissingColumnsError, drop_columns
from tabstack.operators.impute import ConstantFill, RandomFill, fill_missing
from tabstack.operators.lookup import LookupTable, lookup
from tests.support import assert_same_rows, column, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return rows with a skewed join key: a third share a hot key, a third are null, the rest are unique."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 30_000, numPartitions=24).withColumn("key", key)


@pytest.fixture
def prices(spark):
    return spark.range(0, 30_000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("price")
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(skewed, prices, set_limit, how):
    set_limit(limits.BROADCAST_BYTES, 0)
    actual_df = lookup(skewed, prices, ["key"], how)
    expected_df = skewed.join(prices, "key", how)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_salted_lookup_distributes_hot_and_null_keys_across_partitions(
    skewed, prices, set_limit, set_conf
):
    set_limit(limits.BROADCAST_BYTES, 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", 64)
    df = skewed.coalesce(1)
    for name in ("first", "second", "third"):
        df = lookup(df, prices.withColumnRenamed("price", name), ["key"])
        partition_sizes = (
            df.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()
        )
        assert partition_sizes.max() < 30_000 / 10


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, skewed, set_limit, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_limit(limits.BROADCAST_BYTES, 10_000)
    small_df, large_df = (
        spark.createDataFrame([(0, "x" * n)], "key long, t string") for n in (9, 10_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(lookup(skewed, small_df, ["key"]))
    assert not LookupTable.of(large_df, ["key"]).can_broadcast


def test_random_fills_are_uniform_and_depend_only_on_seed_and_key(spark):
    ages_df = spark.range(28_000).withColumn("age", F.lit(None).cast("int"))

    def impute_ages(df, seed):
        filled_df = fill_missing(df, "age", RandomFill("id", seed, 16, 44, fallback=30))
        return column(filled_df.orderBy("id"), "age")

    baseline = impute_ages(ages_df, seed=0)
    values, counts = np.unique(baseline, return_counts=True)
    assert values.tolist() == list(range(16, 44)) and abs(
        counts - 1000
    ).max() < 5 * np.sqrt(1000)
    assert (
        impute_ages(ages_df.repartition(5), seed=0)
        == baseline
        != impute_ages(ages_df, seed=1)
    )


@pytest.mark.parametrize(
    ("ages", "expected"),
    [([], None), ([20.9], 20), ([20.4, 20.6], 20), ([-0.6, -0.4], 0)],
)
def test_random_fill_with_empty_range_falls_back_to_truncated_mean(
    spark, ages, expected
):
    df = spark.createDataFrame(enumerate([None, *ages]), "id long, age double")
    filled_df = fill_missing(df, "age", RandomFill.fit(df, "age", "id"))
    assert column(filled_df, "age") == [expected, *ages]


def test_mode_ignores_nulls_and_breaks_ties_by_code_point(spark):
    ports_df = spark.createDataFrame(
        zip([None, None, None, "b", "b", "C", "C"]), "p string"
    )
    assert ConstantFill.mode_of(ports_df, "p").value == "C"


def test_crosstab_infers_pivot_values(spark):
    pdf = pd.DataFrame(
        {"a": ["x", "x", "y", None, "z"], "b": ["p", "q", "q", "p", None]}
    )
    actual = (
        rates.crosstab(spark.createDataFrame(pdf), "a", "b").orderBy("a").toPandas()
    )
    assert actual.set_index("a").to_dict() == pd.crosstab(pdf.a, pdf.b).to_dict()


def test_drop_columns_raises_on_unknown_column(spark):
    df = spark.range(1).withColumn("label", F.lit(1))
    assert drop_columns(df, ["label"]).columns == ["id"]
    with pytest.raises(MissingColumnsError, match="lable"):
        drop_columns(df, ["lable"])


def test_evaluation_requires_predictions_aligned_with_labels(spark):
    labels_df = spark.createDataFrame(
        [(1, 0), (2, 1), (3, 1), (4, None)], "id int, label int"
    )
    predictions_df = spark.createDataFrame(
        [(4, 1), (3, 0), (2, 1), (1, 0)], "id int, guess int"
    )
    joined_df = metrics.join_with_labels(predictions_df, labels_df, "id", "guess")
    assert metrics.accuracy(joined_df, "guess", "label").collect() == [(3, 2, 2 / 3)]
    assert metrics.accuracy(joined_df.limit(0), "guess", "label").collect() == [
        (0, 0, None)
    ]
    with pytest.raises(metrics.MisalignedError, match="'missing': 1"):
        metrics.join_with_labels(
            predictions_df.where("id > 1"), labels_df, "id", "guess"
        )
