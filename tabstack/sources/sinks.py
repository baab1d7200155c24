"""Writers for Parquet tables, CSV files and models.

Writing to an existing path overwrites it. The new output is fully staged before it is swapped in,
and the previous output is backed up to a sibling ``_replaced`` directory. A failed rerun therefore
leaves the previous output intact, and a mistyped path causes no data loss.
"""

import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tabstack.sources import files
from tabstack.sources.tables import CSV_DIALECT, read_csv

# Resumed jobs detect completed tables by their _SUCCESS marker, which some clusters disable.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def write_table(
    frame: DataFrame, path: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write Parquet and return the written table, so downstream steps avoid recomputing it."""
    spark = frame.sparkSession
    publish(
        spark,
        frame.write.options(**_SUCCESS_MARKER_OPTIONS, **options or {}).parquet,
        path,
    )
    return spark.read.schema(frame.schema).parquet(path)


def write_csv(
    frame: DataFrame, path: str, header: Sequence[str] | None = None
) -> DataFrame:
    """Write CSV and return the output read back with the DataFrame's original column names.

    Each task writes one file with a header row; ``header`` overrides the column names in that row.
    """
    spark = frame.sparkSession
    renamed_df = frame.toDF(*header) if header else frame
    publish(
        spark,
        renamed_df.write.options(
            **_SUCCESS_MARKER_OPTIONS, **CSV_DIALECT, header=True
        ).csv,
        path,
    )
    return read_csv(spark, path, renamed_df.schema).toDF(*frame.columns)


def write_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save a fitted ``pyspark.ml`` model. The directory appears only once it is fully written."""
    _save_and_swap(spark, model.save, path)


def publish(spark: SparkSession, save: Callable[[str], None], path: str) -> None:
    """Call ``save`` to write to ``path``, using a staging directory if the path already exists."""
    if files.exists(spark, path):
        _save_and_swap(spark, save, path)
    else:
        save(path)


def _save_and_swap(spark: SparkSession, save: Callable[[str], None], path: str) -> None:
    parent, name = posixpath.split(path.rstrip("/"))
    attempt_id = uuid.uuid4().hex
    staging_path = posixpath.join(parent, "_incoming", attempt_id)
    save(staging_path)
    if files.exists(spark, path):
        files.move(spark, path, posixpath.join(parent, "_replaced", attempt_id, name))
    files.move(spark, staging_path, path)
