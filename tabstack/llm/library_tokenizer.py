"""Encode texts using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabstack.llm.batches import WorkerCache, Ragged
from tabstack.llm.words import WordEncoder

# Maps the UTF-8 bytes of each text to its token ids.
Encoder = Callable[[Ragged], Ragged]

_WORDS_PER_CALL = 256


def load_library_encoder(spark: SparkSession, path: str | Path) -> WorkerCache[Encoder]:
    """Load an encoder from a local tokenizer file, without truncation, padding or special tokens.

    Special token strings in the input are encoded as ordinary text, and invalid UTF-8 bytes are
    decoded as U+FFFD.
    """
    return WorkerCache(spark, build_encoder, Path(path).read_text(encoding="utf-8"))


def build_encoder(definition: str) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_plain_byte_level(json.loads(definition)):
        return WordEncoder(_WordEncoder(tokenizer), np.int32)
    return lambda texts: _encode(
        tokenizer, [text.tobytes().decode(errors="replace") for text in texts]
    )


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether words are tokenized independently, so each needs encoding only once."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    bpe_options = map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition["normalizer"]
            or any(bpe_options)
        )
        and all(token["special"] for token in definition["added_tokens"])
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> Ragged:
    ids = [
        enc.ids for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return Ragged.of_lengths(
        np.fromiter(chain.from_iterable(ids), np.int32), list(map(len, ids))
    )


class _WordEncoder:
    """Reduces tokenizer call overhead by concatenating words where no token can span two words."""

    def __init__(self, tokenizer: Tokenizer):
        vocabulary = tokenizer.get_vocab()
        self._tokenizer = tokenizer
        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __call__(self, words: list[bytes]) -> np.ndarray:
        texts = np.array([word.decode(errors="replace") for word in words], object)
        can_join = np.array(
            [text[0] in " \n" and not text[-1].isspace() for text in texts], bool
        )
        packed_ids = np.empty(len(words), object)
        for mask, ids in (
            (can_join, self._encode_joined(texts[can_join].tolist())),
            (~can_join, _encode(self._tokenizer, texts[~can_join].tolist())),
        ):
            packed_ids[mask] = ids.to_binary().to_numpy(zero_copy_only=False)
        return packed_ids

    def _encode_joined(self, words: list[str]) -> Ragged:
        starts = range(0, len(words), _WORDS_PER_CALL)
        chunks = ["".join(words[start : start + _WORDS_PER_CALL]) for start in starts]
        ids = _encode(self._tokenizer, chunks).values
        word_ends = np.cumsum([0, *map(len, map(str.encode, words))])
        return Ragged(
            ids, np.searchsorted(self._token_bytes[ids].cumsum(), word_ends, "right")
        )
