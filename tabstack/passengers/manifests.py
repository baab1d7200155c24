"""Parse CSV manifest lines or files into typed passenger tables and quarantine malformed lines.

Raw lines are a table of ``line_id``, ``dataset``, ``file_name``, ``line_no`` and ``line_text``.
Only lines in the 'train' dataset include the label.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.concurrency import run_concurrently
from tabstack.passengers.tables import (
    DATASET,
    LABEL,
    TEST,
    TEST_SCHEMA,
    TRAIN,
    TRAIN_SCHEMA,
    stack,
)
from tabstack.sources.csv_headers import (
    Columns,
    HeaderError,
    schema_from_header,
    header_names,
    read_by_header,
)
from tabstack.sources.csv_lines import CsvLayout, read_lines
from tabstack.sources.sinks import write_table
from tabstack.workspace import stage_to_parquet

log = logging.getLogger(__name__)

# CSV header names for the training table's columns, in the default order.
TRAIN_HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)
TRAIN_COLUMNS = dict(zip(TRAIN_HEADER.split(","), TRAIN_SCHEMA))
TEST_COLUMNS = {
    name: field for name, field in TRAIN_COLUMNS.items() if field.name != LABEL
}

HEADER_PREFIX = "PassengerId,"
TRAIN_LAYOUT = CsvLayout(TRAIN_SCHEMA, HEADER_PREFIX)
TEST_LAYOUT = CsvLayout(TEST_SCHEMA, HEADER_PREFIX)

FILE_KEYS = [DATASET, "file_name"]


@dataclass(frozen=True)
class ManifestTables:
    """Typed train and test rows with source metadata, plus the malformed lines."""

    train: DataFrame
    test: DataFrame
    malformed: DataFrame

    @classmethod
    def of(cls, parsed: DataFrame) -> "ManifestTables":
        """Split the result of :func:`parse_lines` or :func:`parse_files`."""
        is_loaded = F.isnull("reason")
        is_labelled = F.col(DATASET) == TRAIN
        return cls(
            parsed.where(is_loaded & is_labelled).select(
                "line_id", *FILE_KEYS, *TRAIN_SCHEMA.names
            ),
            parsed.where(is_loaded & ~is_labelled).select(
                "line_id", *FILE_KEYS, *TEST_SCHEMA.names
            ),
            _as_quarantine(parsed.where(~is_loaded)),
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by output table name."""
        return {
            "manifest_train": self.train,
            "manifest_test": self.test,
            "malformed_lines": self.malformed,
        }


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed fields by position. Malformed lines get a ``reason``."""
    train, test = _split_by_layout(lines)
    return _union_parsed_lines([TRAIN_LAYOUT.judge(train), TEST_LAYOUT.judge(test)])


def parse_files(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Parse two CSV files, directories or globs like :func:`parse_lines`, matching columns by name.

    Unknown columns are ignored. A missing or duplicate required column raises ``HeaderError``.
    Training lines get even IDs.
    """

    def parse_dataset(
        dataset: str, path: str, columns: Columns, default_layout: CsvLayout
    ) -> list[DataFrame]:
        line_id = 2 * F.col("line_id") + int(dataset == TEST)
        lines = read_lines(spark, path).withColumns(
            {DATASET: F.lit(dataset), "line_id": line_id}
        )
        headers = (
            lines.where(F.col("line_no") == 1)
            .groupBy("first_line")
            .agg(F.min("file_name"))
        )
        parts = [default_layout.judge(lines.limit(0))]
        for header, sample_file in headers.collect():
            try:
                schema = schema_from_header(header_names(header), columns)
            except HeaderError as error:
                raise HeaderError(f"{sample_file}: {error}") from None
            layout = (
                default_layout
                if schema == default_layout.schema
                else CsvLayout(schema, header.rstrip("\r"))
            )
            uses_layout = (F.col("first_line") == header) & (F.col("line_no") > 1)
            parts.append(layout.judge(lines.where(uses_layout)))
        return parts

    train, test = run_concurrently(
        spark,
        [
            lambda: parse_dataset(TRAIN, train_path, TRAIN_COLUMNS, TRAIN_LAYOUT),
            lambda: parse_dataset(TEST, test_path, TEST_COLUMNS, TEST_LAYOUT),
        ],
    )
    return _union_parsed_lines([*train, *test])


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return only the malformed lines, avoiding the cost of splitting valid lines into fields."""
    train, test = _split_by_layout(lines)
    return _as_quarantine(
        TRAIN_LAYOUT.reject(train).unionByName(TEST_LAYOUT.reject(test))
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer each field's data type from its values, per file."""
    train, test = _split_by_layout(lines)
    return TRAIN_LAYOUT.infer_types(train, FILE_KEYS).unionByName(
        TEST_LAYOUT.infer_types(test, FILE_KEYS)
    )


def load_report(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count the total, skipped, malformed and loaded lines per file."""
    statuses = parsed.select(*FILE_KEYS, F.isnull("reason").alias("is_loaded"))
    combined = statuses.unionByName(lines.select(*FILE_KEYS), allowMissingColumns=True)
    n_lines = F.count_if(F.isnull("is_loaded"))
    return combined.groupBy(*FILE_KEYS).agg(
        n_lines.alias("n_lines"),
        (n_lines - F.count("is_loaded")).alias("n_skipped"),
        F.count_if(~F.col("is_loaded")).alias("n_malformed"),
        F.count_if("is_loaded").alias("n_loaded"),
    )


def ingest(parsed: DataFrame, output_dir: str) -> ManifestTables:
    """Write manifest_train, manifest_test and malformed_lines, and return the written tables."""
    tables = ManifestTables.of(stage_to_parquet(parsed)).by_name()
    writes = [
        partial(write_table, table, f"{output_dir}/{name}")
        for name, table in tables.items()
    ]
    return ManifestTables(*run_concurrently(parsed.sparkSession, writes))


def ingest_by_header(
    spark: SparkSession, train_path: str, test_path: str, output_dir: str
) -> DataFrame:
    """Ingest two CSV inputs, allowing multiline values, into a data directory for all other jobs.

    Writes passengers_train.parquet and passengers_test.parquet, and returns their union with each
    row's ``file_header``. Files with missing or duplicate required columns are reported in
    refused_files, and records that do not match the schema in malformed_records.
    """
    sources = [(train_path, TRAIN_COLUMNS), (test_path, TEST_COLUMNS)]
    train, test = run_concurrently(
        spark, [partial(read_by_header, spark, *source) for source in sources]
    )
    records = stage_to_parquet(stack(train.records, test.records))
    valid = records.where(F.isnull("malformed")).drop("file_name", "malformed")
    tables = {
        "passengers_train.parquet": valid.where(F.col(DATASET) == TRAIN).drop(DATASET),
        "passengers_test.parquet": valid.where(F.col(DATASET) == TEST).drop(
            DATASET, LABEL
        ),
        "refused_files": stack(train.refused, test.refused),
        "malformed_records": records.dropna(subset="malformed").select(
            *FILE_KEYS, "malformed"
        ),
    }
    writes = [
        partial(write_table, table, f"{output_dir}/{name}")
        for name, table in tables.items()
    ]
    *passenger_tables, rejected_files, _ = run_concurrently(spark, writes)
    if n_rejected := rejected_files.count():
        log.warning(
            "%d files have a bad header: see %s/refused_files", n_rejected, output_dir
        )
    return stack(*passenger_tables)


def _split_by_layout(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_labelled = F.col(DATASET) == TRAIN
    return lines.where(is_labelled), lines.where(~is_labelled)


def _union_parsed_lines(parts: Sequence[DataFrame]) -> DataFrame:
    parsed = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    return parsed.select(
        "line_id", *FILE_KEYS, "line_no", "reason", "line_text", *TRAIN_SCHEMA.names
    )


def _as_quarantine(malformed: DataFrame) -> DataFrame:
    return malformed.select("line_id", "file_name", "line_no", "reason", "line_text")
