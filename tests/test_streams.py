"""Tests for streaming jobs: multiple micro-batches, late and duplicate data, and failure recovery."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tabstack import limits
from tabstack.passengers import live_tables
from tabstack.passengers.codes import FEATURES
from tabstack.passengers.features import PassengerFeatures
from tabstack.passengers.models import boosted_trees
from tabstack.passengers.tables import read_train
from tabstack.plans import streams, streams_sql
from tabstack.sources.tables import read_table
from tabstack.streaming import tables
from tabstack.streaming.tables import UpsertTable, sum_by_key
from tests import sample_tables
from tests.sample_tables import make_message, passenger
from tests.support import assert_matches_sql, assert_same_rows, column, connect_duckdb


class MicroBatchSource:
    """A file source that delivers a table's rows out of order, one part file per micro-batch."""

    def __init__(self, base_dir, data_dir, table, n_parts=3):
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        self.parts = [
            rows.take(list(range(i, len(rows), n_parts))) for i in range(n_parts)
        ]
        self.data_dir = str(base_dir / "in")
        self.output_dir = str(base_dir / "out")
        self.table_dir = base_dir / "in" / f"{table}.parquet"
        self.table_dir.mkdir(parents=True)
        if table == "passenger_feed":
            shutil.copy(f"{data_dir}/passengers_train.parquet", self.data_dir)

    def deliver(self, n_parts):
        for _ in range(n_parts):
            staging_path = self.table_dir / "_arriving"
            pq.write_table(self.parts.pop(), staging_path)
            staging_path.rename(self.table_dir / f"{len(self.parts)}.parquet")


@pytest.fixture
def run_with_a_stop(spark, tmp_path, data_dir, set_limit, monkeypatch):
    """Return a runner that processes one batch, fails after a write in the second, then restarts."""
    set_limit(limits.FILES_PER_BATCH, 1)
    original_write_table = tables.write_table

    def write_and_fail(df, path):
        original_write_table(df, path)
        raise InterruptedError("stopped before the batch was committed")

    def run(job, table):
        source = MicroBatchSource(tmp_path, data_dir, table)
        source.deliver(1)
        job(spark, source.data_dir, source.output_dir)
        source.deliver(2)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped before"
        ):
            patch.setattr(tables, "write_table", write_and_fail)
            job(spark, source.data_dir, source.output_dir)
        return job(spark, source.data_dir, source.output_dir)

    return run


def compute_batch_features(spark, data_dir):
    feature_model = PassengerFeatures(ownAgeRange=False).fit(
        read_train(spark, data_dir)
    )
    feed_df = (
        read_table(spark, data_dir, "passenger_feed")
        .distinct()
        .dropna(subset="passenger_id")
    )
    return feature_model, feature_model.transform(feed_df)


def test_manifest_lines_are_loaded_exactly_once(
    run_with_a_stop, spark, data_dir, tmp_path
):
    report_df = run_with_a_stop(streams.stream_ingest_manifests, "manifest_lines")
    assert_matches_sql(report_df, streams_sql.STREAM_INGEST_MANIFESTS, data_dir)
    train, test, malformed = (
        spark.read.parquet(
            str(tmp_path / "out/stream_ingest_manifests" / name)
        ).toPandas()
        for name in ("manifest_train", "manifest_test", "malformed_lines")
    )
    totals = report_df.toPandas()
    assert len(train) + len(test) == totals.n_loaded.sum()
    assert len(malformed) == totals.n_malformed.sum()
    assert pd.concat([train.line_id, test.line_id, malformed.line_id]).is_unique


def test_survival_rates_count_every_row_once(run_with_a_stop, data_dir):
    report_df = run_with_a_stop(streams.stream_survival_rates, "passengers_train")
    assert_matches_sql(report_df, streams_sql.STREAM_SURVIVAL_RATES, data_dir)


def test_late_messages_update_earlier_days_in_any_time_zone(
    run_with_a_stop, set_conf, data_dir
):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    report_df = run_with_a_stop(streams.stream_daily_missing_counts, "passenger_feed")
    assert_matches_sql(report_df, streams_sql.STREAM_DAILY_MISSING_COUNTS, data_dir)


def test_each_message_is_processed_or_quarantined_once(
    run_with_a_stop, spark, data_dir, tmp_path
):
    result_df = run_with_a_stop(streams.stream_prepare_features, "passenger_feed")
    _, expected_df = compute_batch_features(spark, data_dir)
    assert result_df.columns == ["message_id", "passenger_id", *FEATURES, "age_filled"]
    assert_same_rows(
        result_df.collect(), expected_df.select(*result_df.columns).collect()
    )
    n_messages = read_table(spark, data_dir, "passenger_feed").distinct().count()
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out/stream_prepare_features/rejected_messages")
    )
    assert (
        quarantine_df.where("reason != ''").count()
        == n_messages - result_df.count()
        > 0
    )


def test_predictions_use_latest_record_per_passenger(run_with_a_stop, spark, data_dir):
    result_df = run_with_a_stop(streams.stream_score_passengers, "passenger_feed")
    feature_model, features_df = compute_batch_features(spark, data_dir)
    model = boosted_trees().fit(feature_model.transform(read_train(spark, data_dir)))
    scores = {
        row.message_id: (True, row.probability, row.prediction)
        for row in model.transform(features_df).collect()
    }
    with connect_duckdb(data_dir) as connection:
        latest_keys = connection.sql(
            """SELECT DISTINCT ON (passenger_id) passenger_id, message_id FROM passenger_feed
            WHERE passenger_id NOTNULL ORDER BY sent_at DESC NULLS LAST, message_id DESC"""
        ).fetchall()
    expected = [(*key, *scores.get(key[1], (False, None, None))) for key in latest_keys]
    assert_same_rows(result_df.collect(), expected)


def test_late_records_do_not_overwrite_newer_records(spark, tmp_path, odd_dir):
    shutil.copy(f"{odd_dir}/passengers_train.parquet", tmp_path)
    batches = [
        [
            make_message(5, 1, day=2),
            make_message(6, 2),
            make_message(7, 3),
            make_message(9, 4),
            make_message(1, 5, sex="?"),
        ],
        [
            make_message(8, 1),
            make_message(10, 2, day=None),
            make_message(11, 3, sex="?"),
            make_message(2, 4),
        ]
        + [make_message(3, 5, day=3), make_message(12, None)],
    ]
    for batch_id, messages in enumerate(batches):
        part_path = tmp_path / "passenger_feed.parquet" / f"{batch_id}.parquet"
        sample_tables.write_rows(part_path, "passenger_feed", messages)
        streams.stream_score_passengers(spark, str(tmp_path), str(tmp_path / "out"))
    result_df = live_tables.predictions(f"{tmp_path}/out/stream_score_passengers").read(
        spark
    )
    expected = [(1, 5, True), (2, 6, True), (3, 11, False), (4, 9, True), (5, 3, True)]
    assert (
        sorted(result_df.select("passenger_id", "message_id", "is_scored").collect())
        == expected
    )


def test_restart_reuses_feature_statistics_from_first_run(spark, tmp_path):
    for batch_id, train_fare in enumerate([5.0, 500.0]):
        train = [passenger(1, fare=train_fare)]
        sample_tables.write_rows(
            tmp_path / "passengers_train.parquet", "passengers_train", train
        )
        part_path = tmp_path / "passenger_feed.parquet" / f"{batch_id}.parquet"
        sample_tables.write_rows(
            part_path, "passenger_feed", [make_message(batch_id, 1, fare=None)]
        )
        result_df = streams.stream_prepare_features(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert column(result_df, "fare_band") == [0, 0]
    offset_log = tmp_path / "out/stream_prepare_features/_checkpoint/offsets/1"
    assert "RocksDBStateStoreProvider" in offset_log.read_text()


def test_running_stream_updates_report_after_each_batch(spark, tmp_path, data_dir):
    source = MicroBatchSource(tmp_path, data_dir, "passengers_train", n_parts=2)
    report = live_tables.survival_rates(f"{source.output_dir}/stream_survival_rates")
    job = partial(
        streams.stream_survival_rates, spark, source.data_dir, source.output_dir
    )

    def count_reported_passengers():
        return sum(
            column(report.read(spark).where("factor = 'is_alone'"), "n_passengers")
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, every="100 milliseconds")
        deadline = time.monotonic() + 120
        try:
            while source.parts:
                expected = count_reported_passengers() + len(source.parts[-1])
                source.deliver(1)
                while count_reported_passengers() < expected:
                    assert not future.done() and time.monotonic() < deadline
        finally:
            for query in spark.streams.active:
                query.stop()
    rates_df = report.read(spark).drop("batch_id")
    assert_matches_sql(rates_df, streams_sql.STREAM_SURVIVAL_RATES, data_dir)


def test_upsert_is_idempotent_on_batch_replay(spark, tmp_path):
    table = UpsertTable(str(tmp_path), "id bigint, n bigint", sum_by_key(["id"]))
    for batch_id in (0, 0, 1, 2, 2, 3, 3, 4):
        table.upsert(
            spark.createDataFrame([(-1, 1), (batch_id, 1)], table.schema), batch_id
        )
        expected = {-1: batch_id + 1} | dict.fromkeys(range(batch_id + 1), 1)
        assert dict(table.read(spark).collect()) == expected
    assert 1 < len(list(tmp_path.glob("*-snapshot"))) < 5


def test_upsert_file_listing_does_not_grow_with_table_history(
    spark, tmp_path, monkeypatch
):
    table = UpsertTable(str(tmp_path), "id bigint, n bigint", sum_by_key(["id"]))
    n_listed = []

    def make_listing_spy(list_fn):
        def wrapper(*args):
            n_listed[-1] += len(names := list_fn(*args))
            return names

        return wrapper

    for name in ("complete_subfolders", "names_in"):
        monkeypatch.setattr(
            tables.files, name, make_listing_spy(getattr(tables.files, name))
        )
    for batch_id in range(20):
        n_listed.append(0)
        table.upsert(
            spark.range(1, numPartitions=1).selectExpr("id", "1L AS n"), batch_id
        )
    assert max(n_listed[10:]) <= max(n_listed[:10]) <= 4
    assert table.read(spark).collect() == [(0, 20)]
