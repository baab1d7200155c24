"""Dictionary-encode a block of texts as word ids and extract its distinct n-grams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from tabstack.hashing import mix64
from tabstack.llm.batches import Ragged

# Id of the end-of-text token, which also serves as the initial context of the next text.
END = 0


class NgramLevel(NamedTuple):
    """The distinct n-grams of one order, sorted by context and then by word.

    ``context`` and ``suffix`` index into the previous level, giving the n-gram without its last
    and first word respectively. ``key`` is a hash that is consistent across blocks, and ``count``
    is the n-gram's frequency in this block's training texts.
    """

    context: np.ndarray
    word: np.ndarray
    suffix: np.ndarray
    key: np.ndarray
    count: np.ndarray


class TextBlock(NamedTuple):
    """Texts encoded as word ids, assigned by descending frequency, with a hash key for each id."""

    words: Ragged
    keys: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Lowercase ASCII letters, split on ASCII whitespace and encode. Nulls count as empty."""
        # A trailing space makes the split end with an empty word, which serves as END.
        lowercased = pc.ascii_lower(
            texts.cast(pa.binary()).fill_null(b"").view(pa.string())
        )
        padded = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(lowercased, "", " ")
        )
        words = pc.ascii_split_whitespace(padded)
        encoded = words.flatten().view(pa.binary()).dictionary_encode()
        codes = encoded.indices.to_numpy()

        counts = np.bincount(codes)
        counts[codes[-1]] = len(codes) + 1
        frequency_order = np.argsort(-counts, kind="stable")
        vocabulary = encoded.dictionary.take(frequency_order).to_numpy(
            zero_copy_only=False
        )
        word_ids = np.argsort(frequency_order).astype(np.int32)[codes]
        keys = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary))
        return cls(Ragged(word_ids, words.offsets.to_numpy().astype(np.int64)), keys)

    def pack(self) -> tuple[bytes, bytes]:
        """Serialize the word ids (byte-shuffled, then zstd-compressed) and the keys."""
        planes = self.words.values.view(np.uint8).reshape(-1, 4).T.tobytes()
        return pa.compress(planes, "zstd", asbytes=True), self.keys.tobytes()

    @classmethod
    def unpack(cls, words: bytes, keys: bytes, n_tokens: int) -> "TextBlock":
        planes = np.frombuffer(
            pa.decompress(words, 4 * n_tokens, "zstd"), np.uint8
        ).reshape(4, -1)
        word_ids = np.stack(planes, axis=1).view(np.int32).ravel()
        ends = np.flatnonzero(word_ids == END) + 1
        return cls(Ragged(word_ids, np.append(0, ends)), np.frombuffer(keys, np.uint64))

    def levels(self, is_training: np.ndarray, order: int) -> Iterator[NgramLevel]:
        """Yield the levels from unigrams up to ``order``. END can only start or end an n-gram."""
        words = self.words.values
        vocab_size = len(self.keys)
        train_mask = is_training.repeat(self.words.lengths)
        root = np.zeros(vocab_size, np.int32)
        counts = np.bincount(words[train_mask], minlength=vocab_size).astype(np.uint32)
        level = NgramLevel(
            root, np.arange(vocab_size, dtype=np.int32), root, self.keys, counts
        )
        yield level

        # Index within its level of the n-gram ending at each position, or -1 if there is none.
        ngram_ids = words
        for n in range(2, order + 1):
            contexts = np.roll(
                ngram_ids if n == 2 else np.where(words == END, -1, ngram_ids), 1
            )
            pos = np.flatnonzero(contexts >= 0).astype(np.int32)
            unique_idx, codes = _factorize(
                contexts[pos].astype(np.int64) * vocab_size + words[pos]
            )
            context, word, suffix = (
                ids[pos[unique_idx]] for ids in (contexts, words, ngram_ids)
            )
            key = mix64(mix64(level.key)[context] + self.keys[word])
            counts = np.bincount(codes[train_mask[pos]], minlength=len(key)).astype(
                np.uint32
            )
            yield (level := NgramLevel(context, word, suffix, key, counts))
            ngram_ids = np.full(len(words), -1, np.int32)
            ngram_ids[pos] = codes


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, in value order, and each value's 0-based dense rank."""
    order = np.argsort(values)
    is_group_start = np.diff(values[order], prepend=-1) != 0
    codes = np.empty(len(values), np.int32)
    codes[order] = is_group_start.cumsum(dtype=np.int32) - 1
    return order[is_group_start], codes
