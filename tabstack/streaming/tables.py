"""Parquet tables maintained by a streaming query through ``foreachBatch``.

Each micro-batch writes one directory named after its ID, and readers see only committed writes.
A replayed batch overwrites its own directory, so a restart neither loses nor duplicates rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabstack.sources import files
from tabstack.sources.sinks import write_table

# Reduces rows to one per key. Must be associative: incremental merges must equal a single merge.
Merge = Callable[[DataFrame], DataFrame]

_MAX_CHANGE_FOLDERS = 100


@dataclass(frozen=True)
class AppendTable:
    """An append-only table."""

    path: str
    schema: StructType | str

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch and return the written rows."""
        return write_table(batch_df, f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return _read(
            spark, self.path, files.complete_subfolders(spark, self.path), self.schema
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key, as determined by ``merge``.

    Each batch writes only its changes, which readers merge with the latest full snapshot. Once the
    changes reach the snapshot's size or span 100 directories, a batch compacts them into a new
    snapshot. Each snapshot has its own changes directory, and the single entry in ``_current``
    points to the latest snapshot, so a batch never lists the table's history. Directories older
    than the second-latest snapshot are never read and can be deleted.
    """

    path: str
    schema: StructType | str
    merge: Merge

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must have at most one row per key."""
        spark = changes_df.sparkSession
        batch_name = f"{batch_id:012d}"
        snapshot = self._last_snapshot(spark)
        if snapshot == batch_name:
            return
        batch_dir = f"{snapshot}-changes/{batch_name}"
        prior_dirs = [
            name for name in self._folders_since(spark, snapshot) if name != batch_dir
        ]
        if prior_dirs and not self._is_due_for_snapshot(spark, prior_dirs):
            write_table(changes_df, f"{self.path}/{batch_dir}")
            return
        if prior_dirs:
            changes_df = self.merge(
                _read(spark, self.path, prior_dirs, self.schema).unionByName(changes_df)
            )
        write_table(changes_df, f"{self.path}/{batch_name}-snapshot")
        self._mark_as_current(spark, batch_name)

    def read(self, spark: SparkSession) -> DataFrame:
        folders = self._folders_since(spark, self._last_snapshot(spark))
        df = _read(spark, self.path, folders, self.schema)
        return self.merge(df) if len(folders) > 1 else df

    def _last_snapshot(self, spark: SparkSession) -> str | None:
        """Return the latest snapshot ID, or None if there is no snapshot.

        Lists the history only if the ``_current`` pointer is missing: initially, or mid-rename.
        """
        names = files.names_in(spark, f"{self.path}/_current")
        names = names or files.complete_subfolders(spark, self.path)
        return names[-1].removesuffix("-snapshot") if names else None

    def _mark_as_current(self, spark: SparkSession, snapshot: str) -> None:
        pointer_dir = f"{self.path}/_current"
        if names := files.names_in(spark, pointer_dir):
            files.move(spark, f"{pointer_dir}/{names[-1]}", f"{pointer_dir}/{snapshot}")
        else:
            files.make_folder(spark, f"{pointer_dir}/{snapshot}")

    def _folders_since(self, spark: SparkSession, snapshot: str | None) -> list[str]:
        """Return the snapshot directory followed by its committed change directories."""
        if snapshot is None:
            return []
        batches = files.complete_subfolders(spark, f"{self.path}/{snapshot}-changes")
        return [
            f"{snapshot}-snapshot",
            *[f"{snapshot}-changes/{batch}" for batch in batches],
        ]

    def _is_due_for_snapshot(self, spark: SparkSession, folders: list[str]) -> bool:
        snapshot_size, *change_sizes = [
            files.size_in_bytes(spark, f"{self.path}/{f}") for f in folders
        ]
        return (
            sum(change_sizes) >= snapshot_size
            or len(change_sizes) >= _MAX_CHANGE_FOLDERS
        )


def keep_latest(keys: Sequence[str], version_cols: Sequence[str]) -> Merge:
    """Return a merge that keeps each key's latest row by ``version_cols``; null sorts as oldest."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        latest_row = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias(
            "_newest"
        )
        return (
            df.groupBy(*keys)
            .agg(latest_row)
            .select(*keys, "_newest.*")
            .select(*df.columns)
        )

    return merge


def sum_by_key(keys: Sequence[str]) -> Merge:
    """Return a merge that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sum_exprs).select(*df.columns)

    return merge


def _read(
    spark: SparkSession, path: str, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(
        *[f"{path}/{folder}" for folder in folders]
    )
