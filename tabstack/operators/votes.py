"""Operators for per-fold votes in long format: row key, ``model_name``, ``fold`` and 0/1 ``vote``.

Votes are aggregated per key before any join, so repeated votes for a key do not cause join skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstack.operators.ordering import with_rank


def valid_votes(votes_df: DataFrame, key: str) -> DataFrame:
    """Return the rows with no missing fields and a vote of 0 or 1."""
    return (
        votes_df.select(key, "model_name", "fold", "vote")
        .dropna()
        .where(F.col("vote").isin(0, 1))
    )


def mean_over_folds(votes_df: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Compute ``n_votes``, ``n_folds``, ``mean_vote`` and ``is_complete`` per key and model.

    Duplicate rows are counted once. ``is_complete`` requires exactly one vote from each fold.
    """
    by_fold = valid_votes(votes_df, key).groupBy(key, "model_name", "fold")
    by_fold = by_fold.agg(F.max("vote").alias("yes"), (1 - F.min("vote")).alias("no"))
    n_votes = F.sum(F.col("yes") + F.col("no"))
    n_observed_folds = F.count("*")
    folds_in_range = F.bool_and(F.col("fold").between(0, n_folds - 1))
    return by_fold.groupBy(key, "model_name").agg(
        n_votes.alias("n_votes"),
        n_observed_folds.alias("n_folds"),
        (F.sum("yes") / n_votes).alias("mean_vote"),
        ((n_votes == n_folds) & (n_observed_folds == n_folds) & folds_in_range).alias(
            "is_complete"
        ),
    )


def pivot_votes_by_model(
    votes_df: DataFrame, key: str, models: Sequence[str]
) -> DataFrame:
    """Pivot votes from ``models`` to one row per key, with each model's mean (null if no votes)."""
    deduped_df = (
        valid_votes(votes_df, key).where(F.col("model_name").isin(*models)).distinct()
    )
    means = [
        F.avg(F.when(F.col("model_name") == model, F.col("vote"))).alias(model)
        for model in models
    ]
    return deduped_df.groupBy(key).agg(*means)


def vote_coverage(
    votes_df: DataFrame, population_df: DataFrame, key: str, label: str
) -> DataFrame:
    """Reconcile the keys each model voted on against the labelled keys in the population.

    The counts are ``n_paired`` (labelled), ``n_unvoted`` (labelled, but without a vote),
    ``n_unlabelled``, ``n_unknown`` (not in the population) and ``n_conflicting`` (paired, with
    both 0 and 1 votes). ``is_aligned`` indicates whether the votes can be scored as is.
    """
    keys_df = population_df.groupBy(key).agg((F.count(label) > 0).alias("is_labelled"))
    by_key_and_model = valid_votes(votes_df, key).groupBy(key, "model_name")
    by_key_and_model = by_key_and_model.agg(
        (F.min("vote") != F.max("vote")).alias("is_conflicting")
    )
    is_labelled = F.col("is_labelled")
    counts_df = (
        by_key_and_model.join(keys_df, key, "left")
        .groupBy("model_name")
        .agg(
            F.count_if(is_labelled).alias("n_paired"),
            F.count_if(~is_labelled).alias("n_unlabelled"),
            F.count_if(is_labelled.isNull()).alias("n_unknown"),
            F.count_if(is_labelled & F.col("is_conflicting")).alias("n_conflicting"),
        )
    )
    n_unvoted = population_df.agg(F.count(label)).scalar() - F.col("n_paired")
    is_aligned = F.col("n_unvoted") + F.col("n_unknown") + F.col("n_conflicting") == 0
    return counts_df.select(
        "model_name",
        "n_paired",
        n_unvoted.alias("n_unvoted"),
        "n_unlabelled",
        "n_unknown",
        "n_conflicting",
    ).withColumn("is_aligned", is_aligned)


def vote_accuracy(
    votes_df: DataFrame, labels_df: DataFrame, key: str, label: str
) -> DataFrame:
    """Score vote-label pairs per model: ``n_pairs``, ``n_correct``, ``accuracy``, ``accuracy_rank``."""
    pairs_df = (
        valid_votes(votes_df, key)
        .distinct()
        .join(labels_df.select(key, label).dropna(), key)
    )
    metrics_df = pairs_df.groupBy("model_name").agg(
        F.count("*").alias("n_pairs"),
        F.count_if(F.col("vote") == F.col(label)).alias("n_correct"),
    )
    metrics_df = metrics_df.withColumn(
        "accuracy", F.col("n_correct") / F.col("n_pairs")
    )
    return with_rank(metrics_df, "accuracy", "accuracy_rank")
