"""Tables maintained by the streaming jobs, located under each job's directory.

Any application can read them at any time, e.g. ``predictions(job_dir).read(spark)``.
"""

from tabstack.passengers.manifests import FILE_KEYS
from tabstack.passengers.tables import KEY
from tabstack.streaming.tables import UpsertTable, sum_by_key, keep_latest


def predictions(job_dir: str) -> UpsertTable:
    """Return the table of predictions for each passenger's most recently sent record."""
    return UpsertTable(
        f"{job_dir}/current_predictions",
        "passenger_id bigint, message_id bigint, sent_at timestamp, "
        "is_scored boolean, probability double, prediction int",
        keep_latest([KEY], ["sent_at", "message_id"]),
    )


def load_report(job_dir: str) -> UpsertTable:
    """Return the table of cumulative line counts by load status for each manifest file."""
    return UpsertTable(
        f"{job_dir}/load_report",
        "dataset string, file_name string, "
        "n_lines bigint, n_skipped bigint, n_malformed bigint, n_loaded bigint",
        sum_by_key(FILE_KEYS),
    )


def survival_rates(job_dir: str) -> UpsertTable:
    """Return the table of survival rates by factor and value, with each row's latest batch ID."""
    return UpsertTable(
        f"{job_dir}/survival_rates",
        "factor string, factor_value string, "
        "n_passengers bigint, n_labelled bigint, survival_rate double, batch_id bigint",
        keep_latest(["factor", "factor_value"], ["batch_id"]),
    )


def daily_missing_counts(job_dir: str) -> UpsertTable:
    """Return the table of missing-value counts by send date, with each row's latest batch ID."""
    return UpsertTable(
        f"{job_dir}/daily_missing_counts",
        "sent_day date, n_messages bigint, n_missing_age bigint, n_missing_fare bigint, "
        "n_zero_fare bigint, n_missing_port bigint, batch_id bigint",
        keep_latest(["sent_day"], ["batch_id"]),
    )
