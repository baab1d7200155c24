"""Shared inputs for the corpus jobs: the documents, a vocabulary and a trained toxicity model.

Vocabularies are read from a local directory, by default the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.llm.bpe import BytePairCodec, read_ranks
from tabstack.llm.toxicity import ToxicityModel
from tabstack.sources import files
from tabstack.sources.tables import read_table, table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

_SMALL_TABLE_BYTES = 64 * 1024 * 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file to avoid processing it in one task."""
    docs = read_table(spark, data_dir, "documents")
    path = table_path(data_dir, "documents")
    if (
        files.is_file(spark, path)
        and files.size_in_bytes(spark, path) < _SMALL_TABLE_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def document_fold(n_folds: int) -> Column:
    """Assign each document a deterministic fold by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def train_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out fold 0 of 5."""
    labels = read_table(spark, data_dir, "labels").where(document_fold(5) != 0)
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def load_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> BytePairCodec:
    return BytePairCodec(spark, read_ranks(vocabulary_path(RANK_FILE, tokenizer_dir)))


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
