"""Queries that run each corpus operator on a full input table with production settings.

The data directory contains the tables ``documents`` (doc_id, text, source), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.llm.boilerplate import remove_boilerplate
from tabstack.llm.decontamination import find_contamination, flag_contamination
from tabstack.llm.inputs import (
    TOKENIZER_FILE,
    document_fold,
    load_codec,
    read_documents,
    train_toxicity,
    vocabulary_path,
)
from tabstack.llm.language_model import score_texts
from tabstack.llm.library_tokenizer import load_library_encoder
from tabstack.llm.pseudonyms import pseudonymise
from tabstack.llm.sharding import assign_shards, shard_for_key
from tabstack.llm.simhash import near_duplicate_groups
from tabstack.llm.token_files import read_token_files, write_token_files
from tabstack.llm.top_k import quantise, top_k
from tabstack.sources.tables import read_table
from tabstack.workspace import output_folder, stage_to_parquet

END_OF_DOCUMENT = 2
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SECRET_CONFIG_KEY = "spark.tabstack.pseudonymSecret"

_BYTES_PER_ID = 4
_EXAMPLE_SECRET = "an example, not a secret"

log = logging.getLogger(__name__)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning digests of its token ids and decoded bytes."""
    round_trip = (
        load_codec(spark, tokenizer_dir).round_trip("text", packed=True).alias("trip")
    )
    encoded = read_documents(spark, data_dir).select("doc_id", round_trip)
    return encoded.select(
        "doc_id",
        (F.length("trip.token_ids") / _BYTES_PER_ID).cast("long").alias("n_tokens"),
        F.sha2("trip.token_ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for toxicity and locate toxic sentences, holding out one of five folds."""
    held_out = (document_fold(5) == 0).alias("held_out")
    docs = read_documents(spark, data_dir).select("doc_id", held_out, "text")
    scored = train_toxicity(spark, data_dir).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "score", predicted, "offending")


def pseudonymised_texts(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Replace PII (personal numbers, dates and addresses) in each text with keyed pseudonyms.

    ``secret`` defaults to the Spark config value ``spark.tabstack.pseudonymSecret``.
    """
    secret = secret or spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY
        )
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    pseudonymised = pseudonymise(docs, secret or _EXAMPLE_SECRET)
    pii_columns = F.size("pseudonyms").alias("n_replaced"), F.col(
        "pseudonyms.kind"
    ).alias("kinds")
    return pseudonymised.select("doc_id", "text", *pii_columns)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that repeat in more than 2% of the documents from the same source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, host="source")


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write compressed token ids to ``tokens``, then read them back to build a document index."""
    path = f"{output_folder(spark, output_dir, 'token_file_index')}/tokens"
    encoder = load_library_encoder(
        spark, vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    write_token_files(
        read_table(spark, data_dir, "documents"), path, encoder, END_OF_DOCUMENT
    )
    stored = read_token_files(spark, path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return flag_contamination(
        docs, find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    ).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance <= 3)."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours by inner product for every 100th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", quantise("embedding", 1024).alias("vector"))
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's trigram log10 probability, holding out one of seven folds."""
    is_training = document_fold(7) != 2
    scores = score_texts(read_documents(spark, data_dir), is_training, order=3)
    metric_columns = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    return scores.select(
        "doc_id", (~F.col("is_training")).alias("held_out"), *metric_columns
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling to ``n_shards + 1``.

    Documents with duplicate or null ids are ordered and distributed across tasks by their text.
    """
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = assign_shards(
        stage_to_parquet(records), "doc_id", n_shards, ["size", "text_crc32"]
    )
    return assigned.withColumn("grown_shard", shard_for_key("doc_id", n_shards + 1))
