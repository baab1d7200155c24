"""Helpers for starting a streaming query or resuming it from its checkpoint."""

import re
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabstack.limits import FILES_PER_BATCH
from tabstack.sources import files
from tabstack.sources.sinks import write_model

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_stream_start_lock = threading.Lock()


def read_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so wrap the file name in a brace glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", FILES_PER_BATCH.of(spark)
    )
    return reader.parquet(path)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on a non-null integer key. There is no watermark, so all keys stay in state.

    Streaming deduplication has no map-side step, so each task first deduplicates its own Arrow
    batches. Otherwise all duplicates of a hot key would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def load_or_fit_model(
    stages: Sequence[Estimator], train_df: DataFrame, output_dir: str
) -> PipelineModel:
    """Fit and save the stream's model on the first run, and load it on subsequent runs.

    This ensures all rows are processed by the same model, even if the training table changes.
    """
    spark = train_df.sparkSession
    path = f"{output_dir}/model"
    if files.exists(spark, path):
        return PipelineModel.load(path)
    model = Pipeline(stages=list(stages)).fit(train_df)
    write_model(spark, model, path)
    return model


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None = None,
    mode: str = "append",
) -> None:
    """Process all input that has arrived since the last run in ``output_dir``, then return.

    If ``every`` is a trigger interval such as '30 seconds', keep polling for input until stopped.

    Offsets and state are stored in ``<output_dir>/_checkpoint``. On restart, an unfinished batch is
    replayed with the same batch ID, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{output_dir}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, so their state can exceed executor memory.

    An explicitly configured state store takes precedence. The session config is restored on exit.
    """
    with _stream_start_lock, ExitStack() as cleanup:
        if spark.conf.get(_STATE_STORE_SETTING, None) is None:
            spark.conf.set(_STATE_STORE_SETTING, _ON_DISK_STATE_STORE)
            cleanup.callback(spark.conf.unset, _STATE_STORE_SETTING)
        yield
