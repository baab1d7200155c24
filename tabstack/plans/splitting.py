"""Cross-validation fold assignment for the training passengers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.operators.folds import FOLD, fold_of_position, with_stratified_folds
from tabstack.operators.ordering import with_row_position
from tabstack.passengers.codes import N_FOLDS
from tabstack.passengers.tables import KEY, LABEL, read_train


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training passenger a row index in key order and one of five contiguous folds."""
    keys = read_train(spark, data_dir).select(KEY)
    fold = fold_of_position(F.col("row_position"), keys.count(), N_FOLDS)
    return with_row_position(keys, [KEY]).withColumn(FOLD, fold)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled passengers into five folds, stratified by survival."""
    labels = read_train(spark, data_dir).select(KEY, LABEL)
    return with_stratified_folds(labels, LABEL, [KEY], N_FOLDS)
