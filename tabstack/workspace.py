"""Helpers for keeping intermediate results on shared storage so they survive executor loss."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabstack.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

log = logging.getLogger(__name__)
_shared_folder_lock = threading.Lock()
_shuffle_cleanup_lock = threading.Lock()
# Per-session stack of previous cleanup config values, with one entry per active context.
_previous_cleanup_settings: dict[SparkSession, list[str]] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, setting up checkpointing if needed.

    The config is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if folder is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            folder = tempfile.mkdtemp(prefix="tabstack-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/tabstack/{spark.sparkContext.applicationId}"


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return the job's output directory: ``output_dir`` if given, otherwise a new unique path."""
    folder = output_dir or f"{_application_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job_name, folder)
    return folder.rstrip("/")


def checkpoint_eagerly(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage, preserving partitions and row order."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage_to_parquet(
    frame: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Materialize the DataFrame as Parquet, for large results that several steps read subsets of.

    The table is deleted when the application exits. ``options`` are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    path = f"{files.make_scratch_folder(spark, _application_folder(spark))}/table"
    frame.write.options(**options or {}).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within this context for reuse across writes. Lineage is preserved."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action instead of waiting for garbage collection.

    Safe to use from concurrent threads; the last to exit restores the session's original config.
    """
    with _shuffle_cleanup_lock:
        previous_values = _previous_cleanup_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_values.pop())
            if not previous_values:
                del _previous_cleanup_settings[spark]
