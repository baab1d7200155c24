"""Evaluation metrics for binary (0/1) predictions. Unlabelled rows are excluded from scoring."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MisalignedError(ValueError):
    """Raised when predictions and labels do not match one-to-one."""


def accuracy_by_model(
    df: DataFrame, predictions: Mapping[str, Column], label: str
) -> DataFrame:
    """Compute accuracy metrics in a single scan, returning one row per model.

    The output columns are ``model_name``, ``n_rows``, ``n_predicted_positive``, ``n_correct``,
    ``accuracy`` (null if no rows are labelled) and ``accuracy_rank`` (ties share a rank).
    """
    model_metrics = [
        F.struct(
            F.lit(name).alias("model_name"),
            F.count("*").alias("n_rows"),
            F.count_if(prediction == 1).alias("n_predicted_positive"),
            F.count_if(prediction == F.col(label)).alias("n_correct"),
        )
        for name, prediction in predictions.items()
    ]
    totals_df = df.where(F.col(label).isNotNull()).agg(
        F.array(*model_metrics).alias("models")
    )
    better_models = F.filter(
        "models", lambda model: model.n_correct > F.col("n_correct")
    )
    return (
        totals_df.select(F.inline("models"), "models")
        .withColumn("accuracy", F.try_divide("n_correct", "n_rows"))
        .withColumn("accuracy_rank", F.size(better_models) + 1)
        .drop("models")
    )


def accuracy(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """Return one row with ``n_rows``, ``n_correct`` and ``accuracy`` (null if ``n_rows`` is 0)."""
    metrics_df = accuracy_by_model(df, {prediction: F.col(prediction)}, label)
    return metrics_df.select("n_rows", "n_correct", "accuracy")


def majority_label(df: DataFrame, label: str) -> int:
    """Return the majority class (0 or 1). Ties resolve to 0."""
    margin = F.count_if(F.col(label) == 1) - F.count_if(F.col(label) == 0)
    return int(df.agg(margin).first()[0] > 0)


def find_prediction_errors(
    predictions_df: DataFrame, expected_df: DataFrame, key: str, prediction: str
) -> DataFrame:
    """Check for exactly one 0/1 prediction per expected key. Expected keys must be unique.

    Returns one row per key and ``fault`` ('missing', 'unknown', 'repeated' or 'bad_label'), with
    the prediction count in ``n_rows``. Null keys are aggregated into a single 'no_key' row.
    """
    is_valid_label = F.coalesce(F.col(prediction).isin(0, 1), F.lit(False))
    counts_df = predictions_df.groupBy(key).agg(
        F.count("*").alias("n_rows"), F.bool_and(is_valid_label).alias("all_labels")
    )
    joined_df = counts_df.join(
        expected_df.select(key, F.lit(True).alias("is_expected")), key, "full"
    )
    errors = F.array(
        F.when(F.col("n_rows").isNull(), "missing"),
        F.when(F.col("is_expected").isNull(), "unknown"),
        F.when(F.col("n_rows") > 1, "repeated"),
        F.when(~F.col("all_labels"), "bad_label"),
    )
    errors = F.when(F.col(key).isNull(), F.array(F.lit("no_key"))).otherwise(errors)
    n_rows = F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    return joined_df.select(key, F.explode(errors).alias("fault"), n_rows).dropna(
        subset="fault"
    )


def join_with_labels(
    predictions_df: DataFrame, labels_df: DataFrame, key: str, prediction: str
) -> DataFrame:
    """Join 0/1 predictions to labels by key, raising ``MisalignedError`` unless one-to-one."""
    errors_df = (
        find_prediction_errors(predictions_df, labels_df, key, prediction)
        .groupBy("fault")
        .count()
    )
    error_counts = dict(errors_df.collect())
    if error_counts:
        raise MisalignedError(
            f"predictions do not line up with the labels: {error_counts}"
        )
    return labels_df.join(predictions_df.select(key, prediction), key)
