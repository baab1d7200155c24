"""Ingestion queries for raw CSV manifest lines."""

from pyspark.sql import DataFrame, SparkSession

from tabstack.passengers import manifests
from tabstack.passengers.tables import MANIFEST_TABLE
from tabstack.sources.tables import read_table
from tabstack.workspace import output_folder


def ingest_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV manifests into typed tables and quarantine malformed lines.

    Writes manifest_train, manifest_test, and malformed_lines (with file, line number and reason).
    """
    output_path = output_folder(spark, output_dir, "ingest_manifests")
    lines_df = read_table(spark, data_dir, MANIFEST_TABLE)
    tables = manifests.ingest(manifests.parse_lines(lines_df), output_path)
    return tables.train.unionByName(tables.test, allowMissingColumns=True)


def manifest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed manifest lines with their rejection reasons."""
    return manifests.malformed_lines(read_table(spark, data_dir, MANIFEST_TABLE))


def infer_manifest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each manifest's column types from all its values, to detect schema drift."""
    return manifests.infer_types(read_table(spark, data_dir, MANIFEST_TABLE))
