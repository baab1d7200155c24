import hashlib
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabstack.llm import inputs, queries
from tabstack.llm.batches import Ragged, iter_chunks
from tabstack.llm.bpe import SPLIT_PATTERN, BytePairCodec, merge_bytes, read_ranks
from tabstack.llm.perfect_hash import PerfectHash
from tabstack.llm.words import WordEncoder
from tests.llm import corpus
from tests.support import get_physical_plan

EDGE_CASE_TEXT = st.text(
    " \n\t\r\u00a0\u2003\u3000\x85\x1c'stlLreab1.,!éà€你🙂", max_size=40
)


def build_tiktoken_encoding(name):
    ranks = read_ranks(inputs.vocabulary_path(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark):
    return inputs.load_codec(spark)


@pytest.fixture(scope="module")
def library():
    return build_tiktoken_encoding(inputs.RANK_FILE)


@given(st.sets(st.binary(max_size=6), min_size=1, max_size=300))
@settings(deadline=None)
def test_hash_is_perfect_and_minimal(keys):
    keys = list(keys)
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
    }
    assert merge_bytes(b"abc", ranks) == [ord("a"), 256]
    assert merge_bytes(b"aaaaa", ranks) == [258, 258, ord("a")]


@given(
    texts=st.lists(
        EDGE_CASE_TEXT | st.text(st.characters(exclude_categories=["Cn", "Cs"])),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=500)
def test_token_ids_match_tiktoken(codec, library, texts):
    token_ids = codec.encoder.get()(Ragged.of_binary(pa.array(texts)))
    assert [row.tolist() for row in token_ids] == list(
        map(library.encode_ordinary, texts)
    )


def test_round_trip_digests_match_tiktoken_and_original_bytes(spark, any_dir, library):
    def build_expected_row(doc_id, text):
        token_ids = library.encode_ordinary(text or "")
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), (text or "").encode()
        return (
            doc_id,
            len(token_ids),
            *[hashlib.sha256(payload).hexdigest() for payload in payloads],
        )

    rows = corpus.read_rows(any_dir, "documents", "doc_id", "text")
    result_df = queries.bpe_round_trip(spark, any_dir)
    assert corpus.row_multiset(result_df) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_encodes_with_alternate_vocabulary_without_shuffle(spark, awkward_docs):
    name = "byte_bpe_multi_50k.tiktoken"
    codec = BytePairCodec(spark, read_ranks(inputs.vocabulary_path(name)))
    encoded_df = awkward_docs.withColumn("ids", codec.encode("text"))
    reference = build_tiktoken_encoding(name)
    assert all(
        row.ids == reference.encode_ordinary(row.text or "")
        for row in encoded_df.collect()
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_encodes_two_columns_in_one_select(spark, codec, library):
    encoded_df = spark.range(1).select(
        codec.encode(F.lit("one")), codec.encode(F.lit(" and two"))
    )
    assert list(encoded_df.first()) == list(
        map(library.encode_ordinary, ["one", " and two"])
    )


def test_round_trip_preserves_invalid_utf8(spark, codec):
    # Deliberately corrupted bytes.
    invalid_utf8 = b"caf\xc3 \xff\xfe ok \xe2\x80"
    text = F.lit(invalid_utf8).cast("string")
    assert (
        spark.range(1).select(codec.decode(codec.encode(text))).first()[0]
        == invalid_utf8
    )


def test_unknown_and_null_ids_decode_to_replacement_character(spark, codec):
    ids_df = spark.createDataFrame(
        [([64, -1, None, 10**6],), (None,), ([],)], "ids array<int>"
    )
    decoded = [row[0].decode() for row in ids_df.select(codec.decode("ids")).collect()]
    assert decoded == ["a\ufffd\ufffd\ufffd", "", ""]


def test_word_cache_eviction_does_not_change_results():
    encoder = WordEncoder(
        lambda words: [word.upper() for word in words], np.uint8, capacity=5
    )
    for seed in range(3):
        text = corpus.generate_text(seed, 200).encode()
        assert (
            encoder(Ragged.of_binary(pa.array([text]))).values.tobytes() == text.upper()
        )


def test_chunking_preserves_rows_and_order():
    texts = ["ab", None, "c" * 50, "", "defg", "hi", "jklmnop"]
    batches = [
        pa.record_batch({"text": batch_texts}) for batch_texts in (texts[:4], texts[4:])
    ]
    chunks = [chunk["text"].to_pylist() for chunk in iter_chunks(batches, "text", 8)]
    assert chunks == [texts[:3], texts[3:6], texts[6:]]
