"""Prepare raw documents for training: filter, clean, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the output of the previous stage, and the data directory
containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.llm.batches import to_utf8_bytes
from tabstack.llm.boilerplate import remove_boilerplate
from tabstack.llm.decontamination import drop_leaks, find_contamination
from tabstack.llm.inputs import load_codec, read_documents, train_toxicity
from tabstack.llm.simhash import drop_near_duplicates
from tabstack.sources.sinks import write_table
from tabstack.sources.tables import read_table
from tabstack.workspace import output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels. Null and empty texts are kept."""
    return train_toxicity(spark, sf_dir).drop_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``.

    No rows are dropped, and texts that are null or have a null source are unchanged. Duplicate
    texts count as one page; otherwise a heavily duplicated text would be stripped as boilerplate
    before the deduplication stage could keep one copy.
    """
    cleaned = remove_boilerplate(docs, host="source", count=None, copies_once=True)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping each group's lowest id. Texts with no words share a group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_leaks(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    Null text is encoded as an empty string.
    """
    encoded = docs.withColumn("token_ids", load_codec(spark).round_trip("text"))
    ids = F.col("token_ids.token_ids")
    decoded = F.col("token_ids.decoded")
    return encoded.withColumns(
        {
            "token_ids": ids,
            "n_tokens": F.size(ids).cast("long"),
            "round_trips": decoded == F.coalesce(to_utf8_bytes("text"), F.lit(b"")),
        }
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a table named after it, which the next reads."""
    output_path = output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_path}/{name}")
    return docs
