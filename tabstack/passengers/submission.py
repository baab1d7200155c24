"""Write and validate the submission file: one row per test passenger, with an ID and 0/1 label."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstack.operators.metrics import find_prediction_errors
from tabstack.passengers.tables import KEY, LABEL
from tabstack.sources.sinks import write_csv, write_table

log = logging.getLogger(__name__)

HEADER = ("PassengerId", "Survived")


@dataclass(frozen=True)
class SubmissionCheck:
    """Per-passenger validation errors and the overall result for a submission."""

    faults: DataFrame
    n_faults: int
    n_rows_without_id: int
    is_refused: bool


def write_submission(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write the 'submission' CSV directory, overwriting any existing one, and read it back."""
    return write_csv(predictions.select(KEY, LABEL), f"{output_dir}/submission", HEADER)


def check_submission(
    submission: DataFrame, test: DataFrame, output_dir: str
) -> SubmissionCheck:
    """Write submission_faults and submission_verdict. Any error or null ID fails validation."""
    errors = find_prediction_errors(submission, test, KEY, LABEL)
    errors = write_table(errors, f"{output_dir}/submission_faults")
    has_id = F.col(KEY).isNotNull()
    summary = errors.agg(
        F.count_if(has_id).alias("n_faults"),
        F.coalesce(F.sum(F.when(~has_id, F.col("n_rows"))), F.lit(0)).alias(
            "n_rows_without_id"
        ),
        (F.count("*") > 0).alias("is_refused"),
    )
    summary = write_table(summary, f"{output_dir}/submission_verdict")
    result = SubmissionCheck(errors.where(has_id), *summary.first())
    log.log(
        logging.WARNING if result.is_refused else logging.INFO,
        "prediction file %s: %d faults, %d rows without an id",
        "refused" if result.is_refused else "accepted",
        result.n_faults,
        result.n_rows_without_id,
    )
    return result
