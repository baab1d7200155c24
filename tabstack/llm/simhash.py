"""Near-duplicate detection using SimHash (Charikar, 2002) and a self-join of binary tries.

Fingerprints are deduplicated first, so exact duplicates add no join cost. The distinct values are
partitioned into tries: if the bits are split across k + 1 masks, two fingerprints within Hamming
distance k match under at least one mask and share the trie for that masked value. A trie that is
too large for one task is split recursively on the bits that still vary within it. This preserves
every matching pair and bounds the trie size regardless of skew.

Each task self-joins its tries (:mod:`tabstack.llm.hamming_trie`) and emits one edge per matched
fingerprint rather than all pairs. The connected components are the near-duplicate groups.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabstack.llm.batches import apply_in_chunks, to_utf8_bytes
from tabstack.llm.components import connected_components
from tabstack.llm.hamming_trie import find_component_roots
from tabstack.llm.rows import (
    DOCUMENT_KEY,
    pack_and_join,
    document_key,
    alias_columns,
    unpack_rows,
)
from tabstack.operators.lookup import LookupTable, lookup
from tabstack.workspace import stage_to_parquet

SEED = 42
# Above roughly this size, splitting a trie again is cheaper than self-joining it.
MAX_TRIE_SIZE = 16_384
_SHINGLES_PER_STEP = 32_768
_SINGLE_BITS = [1 << position for position in range(63)] + [-(1 << 63)]


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash, setting bits that are set in over half the shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. Every occurrence of a shingle counts. A
    text shorter than ``shingle_words`` words is a single shingle, and one with no words returns 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    hashes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP]).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash_column(text: Column | str, shingle_words: int = 3) -> Column:
    """Apply :func:`simhash` to a text column, treating null as empty text."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(doc or b"", shingle_words) for doc in texts.to_pylist()],
            pa.int64(),
        )

    return apply_in_chunks(hash_texts, to_utf8_bytes(text), "long")


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. The
    component id is the minimum document id in the connected component. Null and blank texts have
    fingerprint 0 and are linked normally. Rows with null ids are linked too, but never supply the
    component id. Long texts are not truncated. Other columns are ignored, and empty input gives
    empty output.
    """
    fingerprints = _fingerprint_documents(docs, id_column, text, shingle_words)
    grouped = _find_representatives(fingerprints, max_distance).attach(fingerprints)
    component_id = F.coalesce("leader_id", "doc_id").alias("component_id")
    return grouped.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by :func:`near_duplicate_groups`.

    The row with the minimum id is kept (nulls last). Ties are broken by text hash, then
    arbitrarily. All input columns are preserved, regardless of their names.
    """
    fingerprints = _fingerprint_documents(docs, id_column, text, shingle_words)
    grouped = _find_representatives(fingerprints, max_distance).attach(
        fingerprints, "inner"
    )
    is_representative = F.equal_null("doc_id", "leader_id") & (
        F.col("text_hash") == F.col("leader_text")
    )
    key_counts = grouped.groupBy(
        *DOCUMENT_KEY, is_representative.alias("leads")
    ).count()
    duplicate_keys = key_counts.where(~F.col("leads") | (F.col("count") > 1)).drop(
        "count"
    )
    duplicate_keys = LookupTable.of(duplicate_keys, DOCUMENT_KEY)

    joined = pack_and_join(docs, duplicate_keys, document_key(id_column, text))
    deduped = joined.where(F.isnull("leads"))
    if not duplicate_keys.table.where("leads").isEmpty():
        deduped = deduped.unionByName(
            joined.where("leads").dropDuplicates(list(DOCUMENT_KEY))
        )
    return unpack_rows(deduped)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_trie_size: int = MAX_TRIE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each near-duplicate group of distinct fingerprints."""
    if not 0 <= max_distance < 64 or max_trie_size < 2**max_distance:
        raise ValueError(
            "the distance must be from 0 to 63, and tries must hold 2^distance values"
        )

    def self_join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trie_ids, values in _iter_complete_tries(batches):
            starts = np.flatnonzero(np.append(True, trie_ids[1:] != trie_ids[:-1]))
            # Flip the sign bit so that the signed values stay sorted when viewed as unsigned.
            roots = find_component_roots(
                values.view(np.uint64) ^ np.uint64(1 << 63), starts, max_distance
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"a": values[roots[non_roots]], "b": values[non_roots]}
            )

    members = partition_into_tries(fingerprints, max_distance + 1, max_trie_size)
    members = members.repartition("trie").sortWithinPartitions("trie", "fingerprint")
    return members.mapInArrow(self_join_tries, "a long, b long")


def _fingerprint_documents(
    docs: DataFrame, id_column: str, text: str, shingle_words: int
) -> DataFrame:
    """Materialise each row's id, fingerprint and join key so later steps do not recompute them."""
    columns = {
        "doc_id": F.col(id_column),
        "fingerprint": simhash_column(text, shingle_words),
    }
    return stage_to_parquet(
        docs.select(alias_columns(columns | document_key(id_column, text)))
    )


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> LookupTable:
    """Map each fingerprint in a multi-row group to the group representative's id and text hash."""
    sort_key = F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "text_hash")
    grouped = fingerprints.groupBy("fingerprint")
    distinct = stage_to_parquet(
        grouped.agg(F.min(sort_key).alias("first"), F.count("*").alias("n"))
    )
    components = connected_components(link_fingerprints(distinct, max_distance))

    members = components.attach(distinct.withColumnRenamed("fingerprint", "node"))
    members = members.where(F.col("component").isNotNull() | (F.col("n") > 1))
    linked = members.where(F.col("component").isNotNull())
    min_by_component = linked.groupBy("component").agg(
        F.min("first").alias("first_of_all")
    )
    representative = F.coalesce("first_of_all", "first")
    representatives = lookup(members, min_by_component, ["component"]).select(
        F.col("node").alias("fingerprint"),
        representative["doc_id"].alias("leader_id"),
        representative["text_hash"].alias("leader_text"),
    )
    return LookupTable.of(representatives, ["fingerprint"])


def partition_into_tries(
    fingerprints: DataFrame, n_masks: int, max_size: int
) -> DataFrame:
    """Return (``trie``, ``fingerprint``) rows such that every near-duplicate pair shares a trie."""
    mask = F.explode("masks").alias("mask")
    subtrie_id = F.xxhash64(
        "trie", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))

    root_masks = F.lit([sum(_SINGLE_BITS[i::n_masks]) for i in range(n_masks)])
    root_columns = {"trie": F.lit(0), "masks": root_masks.cast("array<long>")}
    pending = fingerprints.select("fingerprint", *alias_columns(root_columns))
    completed = []
    while True:
        members = pending.select("trie", "fingerprint", mask)
        members = members.select(subtrie_id.alias("trie"), "fingerprint")
        sizes = members.groupBy("trie").agg(
            F.count("*").alias("n"), varying_bits.alias("varying")
        )
        masks = _split_into_masks(F.col("varying"), n_masks).alias("masks")
        oversized = stage_to_parquet(
            sizes.where(F.col("n") > max_size).select("trie", masks)
        )
        oversized = LookupTable.of_stored(oversized, ["trie"])
        if not oversized.n_rows:
            return reduce(DataFrame.unionByName, completed, members)
        completed.append(oversized.attach(members, "anti"))
        pending = stage_to_parquet(oversized.attach(members, "inner"))


def _split_into_masks(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits round-robin across ``n_masks`` bitmasks."""
    set_bits = F.filter(F.lit(_SINGLE_BITS), lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: int) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % n_masks == mask_index)
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(n_masks)))


def _iter_complete_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into [column, row] arrays without splitting a trie across arrays."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["trie"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if last_trie_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_trie_start]
            buffer = buffer[:, last_trie_start:]
    if buffer.size:
        yield buffer
