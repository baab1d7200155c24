"""Word-level text encoding, with one Python call per uncached word instead of per occurrence."""

from collections.abc import Callable, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from tabstack.llm.batches import Ragged

WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 48


def split_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split UTF-8 texts losslessly; return the words and the index of each text's first word.

    A word starts where a space or line feed follows a visible character, and where an ASCII
    non-letter follows an ASCII letter. These boundaries never split a run of letters, digits or
    whitespace, or a byte-level BPE pre-token.
    """
    data = texts.values
    is_letter = (data | 0x20) - ord("a") < 26
    is_separator = (data == ord(" ")) | (data == ord("\n"))
    # Non-ASCII whitespace has the lead byte C2 (two-byte sequences) or E1 to E3 (three-byte).
    ends_visible_char = data > ord(" ")
    ends_visible_char[1:] &= data[:-1] != 0xC2
    ends_visible_char[2:] &= data[:-2] - 0xE1 > 2

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & is_separator[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return Ragged(data, offsets), np.searchsorted(offsets, texts.offsets)


class WordEncoder:
    """Encodes each text as the concatenated codes of its words.

    ``encode_words`` returns the packed codes for a list of words. Codes are kept in an LRU cache,
    which affects performance but never the result.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Sequence[bytes]],
        dtype: DTypeLike,
        capacity: int = WORD_CACHE_SIZE,
    ):
        self._translate = encode_words
        self._dtype = dtype
        self._capacity = capacity
        self._recent: dict[bytes, bytes] = {}

    def __call__(self, texts: Ragged) -> Ragged:
        words, first_word_indices = split_words(texts)
        dict_array = words.to_binary().dictionary_encode()
        codes = pa.array(self._codes(dict_array.dictionary), pa.large_binary())
        return Ragged.of_binary(codes.take(dict_array.indices), self._dtype).joined(
            first_word_indices
        )

    def _codes(self, distinct_words: pa.Array) -> list[bytes]:
        cache = self._recent
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        codes = list(map(cache.pop, words, repeat(None)))
        if misses := [i for i, code in enumerate(codes) if code is None]:
            for i, code in zip(
                misses, self._translate([words[i] for i in misses]), strict=True
            ):
                codes[i] = code
        cache.update(zip(words, codes))
        for i in np.flatnonzero(
            pc.binary_length(distinct_words).to_numpy() > _MAX_CACHED_WORD_LENGTH
        ):
            del cache[words[i]]
        for word in list(islice(cache, max(0, len(cache) - self._capacity))):
            del cache[word]
        return codes
