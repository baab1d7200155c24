"""Queries that validate, evaluate and stack per-fold predictions (votes) from external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.operators import votes
from tabstack.passengers.codes import N_FOLDS
from tabstack.passengers.models import boosted_trees
from tabstack.passengers.tables import (
    DATASET,
    KEY,
    LABEL,
    read_both,
    read_test,
    read_train,
)
from tabstack.sources.tables import read_table
from tabstack.workspace import stage_to_parquet

VOTES_TABLE = "outside_votes"
EXTERNAL_MODELS = ("m1", "m2", "m3", "m4", "m5")


def mean_fold_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average predictions per model and test passenger; flag whether each fold has exactly one."""
    means_df = votes.mean_over_folds(
        read_table(spark, data_dir, VOTES_TABLE), KEY, N_FOLDS
    )
    return means_df.join(read_test(spark, data_dir), KEY, "semi")


def votes_to_level_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the five models' mean predictions into meta-features for train and test passengers."""
    pivoted_df = votes.pivot_votes_by_model(
        read_table(spark, data_dir, VOTES_TABLE), KEY, EXTERNAL_MODELS
    )
    meta_features_df = read_both(spark, data_dir).join(pivoted_df, KEY)
    return meta_features_df.select(DATASET, KEY, LABEL, *EXTERNAL_MODELS)


def align_votes_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's prediction coverage against the labels. Run this before evaluation."""
    predictions_df = read_table(spark, data_dir, VOTES_TABLE)
    return votes.vote_coverage(predictions_df, read_both(spark, data_dir), KEY, LABEL)


def vote_accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the external models by out-of-fold accuracy."""
    predictions_df = read_table(spark, data_dir, VOTES_TABLE)
    ranked_df = votes.vote_accuracy(
        predictions_df, read_train(spark, data_dir), KEY, LABEL
    )
    return ranked_df.withColumn("accuracy_rank", F.col("accuracy_rank").cast("int"))


def stack_outside_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit only the meta-learner on external predictions and score passengers covered by all models.

    If none of those passengers is labelled, probability and prediction are null.
    """
    meta_features_df = stage_to_parquet(
        votes_to_level_two(spark, data_dir).dropna(subset=list(EXTERNAL_MODELS))
    )
    labelled_df = meta_features_df.dropna(subset=LABEL)
    if labelled_df.isEmpty():
        null_cols = {
            "probability": F.lit(None).cast("double"),
            "prediction": F.lit(None).cast("int"),
        }
        scored_df = meta_features_df.withColumns(null_cols)
    else:
        scored_df = (
            boosted_trees(EXTERNAL_MODELS).fit(labelled_df).transform(meta_features_df)
        )
    return scored_df.select(DATASET, KEY, LABEL, "probability", "prediction")
