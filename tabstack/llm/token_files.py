"""Write a corpus as a single entropy-coded stream of token ids, and read it back in parallel.

A token file directory contains two tables:

``segments``
    Each row holds a few megabytes of the stream: one encoded :mod:`tabstack.llm.rans` segment, the
    ids and lengths of the complete documents in it, its ``part`` and its ``offset`` in that part.
``parts``
    The ``start`` and ``n_tokens`` of each part in the stream. This table is written last.

Each frequency table is built from all token ids in its own segment. As a result, texts are
tokenized only once, uncompressed ids are never written to disk, and the tables adapt to language
changes across the corpus. Parquet is only a container for the segments, which lets Spark commit
them on any file system.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.llm.batches import (
    PACKED_PARQUET_OPTIONS,
    WorkerCache,
    Ragged,
    iter_chunks,
    to_utf8_bytes,
)
from tabstack.llm.library_tokenizer import Encoder
from tabstack.llm.rans import Segment, encode_segment
from tabstack.operators.lookup import LookupTable
from tabstack.operators.ordering import with_exclusive_cumsum
from tabstack.sources.sinks import publish

SEGMENT_IDS = 2 * 1024 * 1024


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: WorkerCache[Encoder],
    end_id: int,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    segment_ids: int = SEGMENT_IDS,
) -> None:
    """Write each document's token ids followed by ``end_id``, in ascending document id order.

    Null or empty text produces only ``end_id``. Null ids sort first, ties are broken by text hash,
    and duplicate rows are preserved. Documents are never split, so a long one can make its segment
    exceed ``segment_ids``. Other columns are ignored, and empty input gives files with no segments.
    """
    spark = docs.sparkSession
    id_type = docs.select(id_column).schema[0].dataType.simpleString()
    sort_keys = "doc_id", F.xxhash64("text")
    sorted_docs = (
        docs.select(F.col(id_column).alias("doc_id"), to_utf8_bytes(text).alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            token_ids = encoder.get()(Ragged.of_binary(chunk["text"]))
            stream = np.insert(token_ids.values, token_ids.offsets[1:], end_id)
            terminated_ids = Ragged.of_lengths(stream, token_ids.lengths + 1)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": terminated_ids.to_lists()}
            )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for segment in iter_chunks(tokenize(batches), "ids", segment_ids):
            token_ids = Ragged.of_lists(segment["ids"])
            yield pa.record_batch(
                {
                    "offset": [offset],
                    "n_tokens": [len(token_ids.values)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(token_ids)], segment["doc_id"]
                    ),
                    "lengths": [token_ids.lengths],
                    "data": [encode_segment(token_ids.values)],
                }
            )
            offset += len(token_ids.values)

    def write_tables(folder: str) -> None:
        index_ddl = f"doc_ids array<{id_type}>, lengths array<long>"
        segments = sorted_docs.mapInArrow(
            compress, f"offset long, n_tokens long, {index_ddl}, data binary"
        )
        segments = segments.withColumn("part", F.spark_partition_id())
        segments.write.options(**PACKED_PARQUET_OPTIONS).parquet(f"{folder}/segments")
        stored_segments = spark.read.schema(segments.schema).parquet(
            f"{folder}/segments"
        )
        sizes = stored_segments.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        with_exclusive_cumsum(sizes, ["part"], "n_tokens", "start").write.parquet(
            f"{folder}/parts"
        )

    publish(spark, write_tables, path)


def read_token_files(
    spark: SparkSession,
    path: str,
    start: int = 0,
    stop: int = 2**63 - 1,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for the stored documents.

    Only documents whose start offset is in ``[start, stop)`` are returned, and only their blocks
    are decoded. A block checksum mismatch raises an error. If ``packed`` is set, token ids are
    returned as binary (little-endian 32-bit integers) instead of an array.
    """
    parts = LookupTable.of_stored(
        spark.read.parquet(f"{path}/parts").drop("n_tokens"), ["part"]
    )
    segments = parts.attach(spark.read.parquet(f"{path}/segments"), "inner")
    segments = segments.withColumn("start", F.col("start") + F.col("offset"))
    overlapping = segments.where(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            segment_start = row["start"].as_py()
            lengths = row["lengths"].values.to_numpy()
            offsets = np.append(0, lengths.cumsum())
            start_doc, stop_doc = np.searchsorted(
                segment_start + offsets[:-1], [start, stop]
            )
            token_ids = Segment.parse(row["data"].as_py()).decode(
                offsets[start_doc], offsets[stop_doc]
            )
            token_ids = Ragged.of_lengths(
                token_ids.view("<i4"), lengths[start_doc:stop_doc]
            )
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values[start_doc:stop_doc],
                    "start": segment_start + offsets[start_doc:stop_doc],
                    "n_tokens": token_ids.lengths,
                    "token_ids": (
                        token_ids.to_binary() if packed else token_ids.to_lists()
                    ),
                }
            )

    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    token_ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id {id_type}, start long, n_tokens long, token_ids {token_ids_type}"
    return overlapping.select("start", "doc_ids", "lengths", "data").mapInArrow(
        decode, schema
    )
