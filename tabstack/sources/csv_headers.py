"""Read CSV files with different column orders by resolving columns from each file's header."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabstack.sources.tables import CSV_DIALECT

# Required columns, keyed by header name.
Columns = Mapping[str, StructField]

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class HeaderError(ValueError):
    """Raised when a required column is missing or duplicated in a header."""


@dataclass(frozen=True)
class CsvFiles:
    """Records from files with valid headers, plus ``file_name`` and ``reason`` for rejected files.

    Each record has the required columns, ``file_name`` and ``file_header``. If it has the wrong
    number of fields or a value that cannot be cast to its type, ``malformed`` holds its text.
    """

    records: DataFrame
    refused: DataFrame


def header_names(line: str) -> list[str]:
    """Parse a header line into unquoted column names."""
    return next(
        csv.reader([line.removeprefix(_BYTE_ORDER_MARK).partition("\r")[0]]), []
    )


def schema_from_header(header: Sequence[str], columns: Columns) -> StructType:
    """Build a schema from a header. Names must match exactly; extra columns are read as strings."""
    errors = [f"lacks {name}" for name in columns if name not in header]
    errors += [f"repeats {name}" for name in columns if header.count(name) > 1]
    if errors:
        raise HeaderError(f"the header {', '.join(errors)}")
    placeholders = [
        StructField(f"_spare_{index}", StringType()) for index in range(len(header))
    ]
    return StructType(list(map(columns.get, header, placeholders)))


def read_by_header(spark: SparkSession, path: str, columns: Columns) -> CsvFiles:
    """Read UTF-8 CSV data from a file, directory or glob. Empty fields become null.

    Quoted values may span lines, so a file is never split across tasks. Only file names and headers
    are collected to the driver; files that share a header are then read in a single scan.
    """
    files_by_header = defaultdict(list)
    rejected_files = []
    for file_name, line in _first_lines(spark, path).collect():
        files_by_header[tuple(header_names(line))].append(file_name)

    metadata_fields = [
        StructField(name, StringType())
        for name in ("file_name", "file_header", "malformed")
    ]
    scans = [
        spark.createDataFrame(
            [], StructType([*columns.values(), *metadata_fields])
        ).limit(0)
    ]
    for header, file_names in sorted(files_by_header.items()):
        try:
            scans.append(_scan(spark, file_names, header, columns))
        except HeaderError as error:
            rejected_files += [(file_name, str(error)) for file_name in file_names]
    rejected_files = spark.createDataFrame(
        rejected_files, "file_name string, reason string"
    )
    return CsvFiles(reduce(DataFrame.unionByName, scans), rejected_files)


def _first_lines(spark: SparkSession, path: str) -> DataFrame:
    first_splits = spark.read.text(path).where(F.col("_metadata.file_block_start") == 0)
    lines = first_splits.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id()
    )
    return (
        lines.toDF("file_name", "text", "n")
        .groupBy("file_name")
        .agg(F.min_by("text", "n"))
    )


def _scan(
    spark: SparkSession,
    file_names: Sequence[str],
    header: Sequence[str],
    columns: Columns,
) -> DataFrame:
    field_names = [*schema_from_header(header, columns).names, "malformed"]
    raw_df = spark.read.csv(
        [re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(name)) for name in file_names],
        StructType([StructField(name, StringType()) for name in field_names]),
        header=True,
        multiLine=True,
        columnNameOfCorruptRecord="malformed",
        **CSV_DIALECT,
    )
    typed_cols, has_invalid_value = [], F.lit(False)
    for field in columns.values():
        typed_cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        has_invalid_value |= typed_cols[-1].isNull() & (
            F.col(field.name).isNotNull() | (not field.nullable)
        )
    record_text = F.to_csv(F.struct(*field_names[:-1]), {"escape": '"'})
    return raw_df.select(
        *typed_cols,
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(",".join(header)).alias("file_header"),
        F.coalesce("malformed", F.when(has_invalid_value, record_text)).alias(
            "malformed"
        ),
    )
