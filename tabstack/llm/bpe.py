"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Text is split into pre-tokens, which are encoded in two tiers. A minimal perfect hash looks up those
that are already in the vocabulary. The others start as a linked list of bytes, and a heap selects
the next adjacent pair to merge: lowest rank first, with ties going to the leftmost pair.

Encoding and decoding are plain projections: there is no shuffle, and only the vocabulary is
broadcast.
"""

import base64
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from tabstack.llm.batches import WorkerCache, Ragged, apply_in_chunks, to_utf8_bytes
from tabstack.llm.perfect_hash import PerfectHash
from tabstack.llm.words import WordEncoder

# Pre-tokenization pattern for byte-level BPE (Radford et al., 2019).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a local rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """BPE encoder and decoder for columns. Token ids are ranks, and there are no special tokens.

    Each method returns a row-wise column expression, so duplicate rows get identical results, empty
    input gives empty output, and other columns are unaffected. Texts may be of any length.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        ranks = dict(ranks)
        self.encoder = WorkerCache(
            spark, _build_translator, (ranks, PerfectHash.of(list(ranks)).entries)
        )
        self._tokens = WorkerCache(spark, _tokens_by_id, ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text gives an empty array."""
        encoder = self.encoder

        def encode(texts: pa.Array) -> pa.Array:
            return encoder.get()(Ragged.of_binary(texts)).to_lists()

        return apply_in_chunks(encode, to_utf8_bytes(text), "array<int>")

    def decode(self, token_ids: Column | str) -> Column:
        """Decode ids to bytes. A null array gives empty bytes; null or unknown ids give U+FFFD."""
        tokens = self._tokens

        def decode(id_lists: pa.Array) -> pa.Array:
            return _decode_ids(Ragged.of_lists(id_lists), tokens.get())

        return apply_in_chunks(decode, token_ids, "binary")

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode in a single UDF, returning a struct of ``token_ids`` and ``decoded``.

        With ``packed``, the ids are binary (little-endian 32-bit integers) instead of an array.
        """
        encoder, tokens = self.encoder, self._tokens

        def encode_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.get()(Ragged.of_binary(texts))
            fields = ids.to_binary() if packed else ids.to_lists(), _decode_ids(
                ids, tokens.get()
            )
            return pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

        ids_type = "binary" if packed else "array<int>"
        return apply_in_chunks(
            encode_decode,
            to_utf8_bytes(text),
            f"struct<token_ids {ids_type}, decoded binary>",
        )


def merge_bytes(pre_token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a pre-token and return its token ids, in O(n log n) steps for n bytes.

    Each segment is identified by its start offset. The heap uses lazy deletion: a stale entry is
    skipped when popped, because its pair of segments no longer ends at the recorded offset.
    """
    n, get_rank = len(pre_token), ranks.get
    tombstone = n + 1
    next_start = [*range(1, n + 2), tombstone]
    prev_start = list(range(-1, n))
    heap = [
        (rank, start, start + 2)
        for start in range(n - 1)
        if (rank := get_rank(pre_token[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        right_start = next_start[start]
        if next_start[right_start] != end:
            continue
        next_start[start], next_start[right_start], prev_start[end] = (
            end,
            tombstone,
            start,
        )
        if start and (rank := get_rank(pre_token[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < n
            and (rank := get_rank(pre_token[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))

    ids, start = [], 0
    while start < n:
        ids.append(ranks[pre_token[start : (start := next_start[start])]])
    return ids


class _WordEncoder:
    def __init__(self, ranks: dict[bytes, int], vocab_hash: PerfectHash):
        self._ranks = ranks
        self._whole_tokens = vocab_hash
        slot_order = np.argsort(vocab_hash.slots(list(ranks)))
        self._token_in_slot = pa.array(ranks, pa.binary()).take(slot_order)
        self._id_in_slot = np.array(list(ranks.values()))[slot_order]
        self._split = regex.compile(SPLIT_PATTERN).findall

    def __call__(self, words: list[bytes]) -> list[bytes]:
        word_splits = [
            self._split(word.decode(errors="surrogateescape")) for word in words
        ]
        pre_tokens = [
            s.encode(errors="surrogateescape") for s in chain.from_iterable(word_splits)
        ]
        ids, offsets = [], [0]
        for pre_token, vocab_id in zip(pre_tokens, self._whole_ids(pre_tokens)):
            ids += merge_bytes(pre_token, self._ranks) if vocab_id < 0 else (vocab_id,)
            offsets.append(len(ids))
        ids_by_pre_token = Ragged(np.array(ids, np.int32), np.array(offsets))
        packed = ids_by_pre_token.joined(
            np.cumsum([0, *map(len, word_splits)])
        ).to_binary()
        return packed.to_numpy(zero_copy_only=False).tolist()

    def _whole_ids(self, pre_tokens: list[bytes]) -> list[int]:
        """Return the token id of each pre-token, or -1 if it is not in the vocabulary."""
        slots = self._whole_tokens.slots(pre_tokens)
        in_vocab = pc.equal(
            self._token_in_slot.take(slots), pa.array(pre_tokens, pa.binary())
        )
        return np.where(in_vocab, self._id_in_slot[slots], -1).tolist()


def _build_translator(source: tuple[dict[bytes, int], np.ndarray]) -> WordEncoder:
    ranks, hash_entries = source
    return WordEncoder(_WordEncoder(ranks, PerfectHash(hash_entries)), np.int32)


def _decode_ids(ids: Ragged, tokens: Ragged) -> pa.Array:
    unknown_id = len(tokens) - 1
    indices = np.where(
        (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
    )
    return (
        tokens.take(indices.astype(np.int32, copy=False))
        .joined(ids.offsets)
        .to_binary()
    )


def _tokens_by_id(ranks: dict[bytes, int]) -> Ragged:
    """Build the id-to-token lookup table. The last row is the fallback for unknown ids."""
    tokens = [_UNKNOWN_TOKEN] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Ragged.of_binary(pa.array(tokens, pa.binary()))
