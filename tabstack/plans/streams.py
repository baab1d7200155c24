"""Structured Streaming jobs.

Each call processes the data added to its input directory since the last call with the same
``output_dir`` and returns the current output table. If ``every`` sets a trigger interval, the job
runs until it is stopped. Each job stores its tables, checkpoint and model in
``<output_dir>/<job name>``.

Messages can arrive arbitrarily late, so no job uses a watermark, which would drop late data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.concurrency import run_concurrently
from tabstack.functions.missing import nan_to_null
from tabstack.operators.rates import target_rates_by_factor
from tabstack.passengers import codes, derive, live_tables, manifests, tables
from tabstack.passengers.features import REQUIRED_COLUMNS, PassengerFeatures
from tabstack.passengers.models import boosted_trees
from tabstack.passengers.reports import PASSENGER_COLUMN_RENAMES
from tabstack.passengers.tables import KEY, LABEL
from tabstack.sources.tables import table_path
from tabstack.streaming.runner import (
    deduplicate_stream,
    load_or_fit_model,
    read_stream,
    run_stream,
)
from tabstack.streaming.tables import AppendTable, UpsertTable
from tabstack.workspace import cached, output_folder

RUNNING_FACTORS = ("pclass", "sex", "family_size", "is_alone")

_SECONDS_PER_DAY = 86_400


def stream_ingest_manifests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest manifest lines incrementally and maintain a cumulative load report per file.

    Appends to manifest_train, manifest_test and malformed_lines, and upserts into load_report.
    """
    job_dir = _stream_job_folder(spark, output_dir, "stream_ingest_manifests")
    report_table = live_tables.load_report(job_dir)

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(manifests.parse_lines(lines)) as parsed_df:
            report_table.upsert(manifests.load_report(lines, parsed_df), batch_id)
            append_tasks = [
                partial(
                    AppendTable(f"{job_dir}/{name}", df.schema).append, df, batch_id
                )
                for name, df in manifests.ManifestTables.of(parsed_df).by_name().items()
            ]
            run_concurrently(lines.sparkSession, append_tasks)

    source_path = table_path(data_dir, tables.MANIFEST_TABLE)
    run_stream(
        read_stream(spark, source_path, tables.MANIFEST_SCHEMA),
        ingest_batch,
        job_dir,
        every,
    )
    return report_table.read(spark)


def stream_prepare_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply the feature pipeline fitted on the training set to incoming passenger records.

    Appends each message once, either to features or to rejected_messages with a rejection reason.
    The state store holds one ID per message.
    """
    job_dir = _stream_job_folder(spark, output_dir, "stream_prepare_features")
    train_df = tables.read_train(spark, data_dir)
    feature_model = load_or_fit_model(
        [PassengerFeatures(ownAgeRange=False)], train_df, job_dir
    )

    # Encode before deduplicating so that raw text columns are shuffled only for rejected messages.
    feed = _read_feed(spark, data_dir)
    encoded_df = feature_model.transform(feed.dropna(subset=KEY))
    encoded_df = encoded_df.select("message_id", KEY, *codes.FEATURES, "age_filled")
    rejected_df = derive.rejected(feed, passenger_id=F.col(KEY).isNull())
    rejected_structs = rejected_df.select("message_id", F.struct("*").alias("refused"))
    deduped_df = deduplicate_stream(
        encoded_df.unionByName(rejected_structs, allowMissingColumns=True), "message_id"
    )
    features_table = AppendTable(f"{job_dir}/features", encoded_df.schema)
    rejected_table = AppendTable(f"{job_dir}/rejected_messages", rejected_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as messages:
            features_table.append(
                messages.where(F.isnull("refused")).drop("refused"), batch_id
            )
            rejected_table.append(
                messages.dropna(subset="refused").select("refused.*"), batch_id
            )

    run_stream(deduped_df, write_batch, job_dir, every)
    return features_table.read(spark)


def stream_score_passengers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming passenger records and keep the latest prediction for each passenger.

    Upserts into current_predictions. The latest record is chosen by send time, so corrections apply
    and stale, late-arriving records do not. If that record cannot be encoded, it is not scored.
    """
    job_dir = _stream_job_folder(spark, output_dir, "stream_score_passengers")
    train_df = tables.read_train(spark, data_dir)
    model = load_or_fit_model(
        [PassengerFeatures(ownAgeRange=False), boosted_trees()], train_df, job_dir
    )
    predictions_table = live_tables.predictions(job_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        message_cols = [KEY, "message_id", "sent_at"]
        keyed_df = batch_df.select("message_id", "sent_at", *REQUIRED_COLUMNS).dropna(
            subset=KEY
        )
        with cached(predictions_table.merge(keyed_df)) as records:
            scored_df = model.transform(records).withColumn("is_scored", F.lit(True))
            scored_df = scored_df.select(
                *message_cols, "is_scored", "probability", "prediction"
            )
            unscored_df = derive.rejected(records).select(
                *message_cols, F.lit(False).alias("is_scored")
            )
            predictions_table.upsert(
                scored_df.unionByName(unscored_df, allowMissingColumns=True), batch_id
            )

    run_stream(_read_feed(spark, data_dir), score_batch, job_dir, every)
    return predictions_table.read(spark).drop("sent_at")


def stream_survival_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running survival rates by class, sex, family size and ``is_alone``.

    Upserts into survival_rates after each micro-batch of labelled passengers.
    """
    job_dir = _stream_job_folder(spark, output_dir, "stream_survival_rates")
    passengers = read_stream(
        spark, table_path(data_dir, tables.TRAIN_TABLE), tables.TRAIN_SCHEMA
    )
    rates = target_rates_by_factor(
        derive.with_family(passengers), RUNNING_FACTORS, LABEL
    )
    rates = rates.drop("report_order").withColumnsRenamed(PASSENGER_COLUMN_RENAMES)
    return _upsert_aggregates(
        live_tables.survival_rates(job_dir), rates, job_dir, every
    )


def stream_daily_missing_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count incoming records whose age, fare or port needs imputation, per UTC day.

    Upserts into daily_missing_counts. Each message counts once, on its send date, even if it is
    late or redelivered. The state store holds one ID per message and one row per day.
    """
    job_dir = _stream_job_folder(spark, output_dir, "stream_daily_missing_counts")
    days_since_epoch = F.floor(F.unix_seconds("sent_at") / _SECONDS_PER_DAY).cast("int")
    feed = _read_feed(spark, data_dir).select(
        "message_id", "sent_at", "age", "fare", "embarked"
    )
    counts = (
        deduplicate_stream(feed.dropna(subset="sent_at"), "message_id")
        .groupBy(F.date_from_unix_date(days_since_epoch).alias("sent_day"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(nan_to_null(F.col("age")).isNull()).alias("n_missing_age"),
            F.count_if(nan_to_null(F.col("fare")).isNull()).alias("n_missing_fare"),
            F.count_if(F.col("fare") == codes.UNKNOWN_FARE).alias("n_zero_fare"),
            F.count_if(F.col("embarked").isNull()).alias("n_missing_port"),
        )
    )
    return _upsert_aggregates(
        live_tables.daily_missing_counts(job_dir), counts, job_dir, every
    )


def _stream_job_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return a per-job directory, since streams must not share a checkpoint or a model."""
    return output_folder(spark, output_dir and f"{output_dir}/{job_name}", job_name)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, tables.FEED_TABLE), tables.FEED_SCHEMA
    )


def _upsert_aggregates(
    target_table: UpsertTable, aggregated_df: DataFrame, job_dir: str, every: str | None
) -> DataFrame:
    """Upsert each micro-batch's updated groups into the target table and return its contents."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        target_table.upsert(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    run_stream(aggregated_df, upsert_batch, job_dir, every, mode="update")
    return target_table.read(aggregated_df.sparkSession).drop("batch_id")
