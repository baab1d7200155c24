import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabstack.llm import inputs, queries
from tabstack.llm.__main__ import main
from tabstack.llm.batches import Ragged
from tabstack.llm.library_tokenizer import build_encoder
from tabstack.llm.rans import CorruptSegmentError, Segment, encode_segment
from tabstack.llm.token_files import read_token_files, write_token_files
from tests.llm import corpus
from tests.llm.test_bpe import EDGE_CASE_TEXT


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(str(inputs.vocabulary_path(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_skewed_ids(n):
    return np.random.default_rng(0).zipf(1.3, n) % 50_000


@given(
    st.lists(st.integers(0, 3) | st.integers(0, 200_000), min_size=1),
    st.integers(1, 200),
)
@settings(deadline=None)
def test_segment_round_trips_arbitrary_ids(ids, ids_per_block):
    assert (
        Segment.parse(encode_segment(np.array(ids * 7), ids_per_block))
        .decode()
        .tolist()
        == ids * 7
    )


def test_compressed_size_is_close_to_entropy():
    ids = make_skewed_ids(500_000)
    counts = np.unique(ids, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    segment = Segment.parse(encode_segment(ids))
    assert np.array_equal(segment.decode(), ids)
    assert segment.words.nbytes < 1.01 * entropy_bytes


def test_corruption_is_detected_and_other_blocks_remain_readable():
    ids = make_skewed_ids(40_960)
    data = encode_segment(ids, block_ids=4096)

    # Flip a single bit to simulate data corruption.
    def flip_bit(offset):
        return data[:offset] + bytes([data[offset] ^ 0x10]) + data[offset + 1 :]

    segment = Segment.parse(flip_bit(len(data) - 2000))
    assert np.array_equal(segment.decode(5000, 30_000), ids[5000:30_000])
    with pytest.raises(CorruptSegmentError, match="block 9"):
        segment.decode()
    for corrupted in (flip_bit(0), flip_bit(7), flip_bit(100), data[:-4], b""):
        with pytest.raises(CorruptSegmentError):
            Segment.parse(corrupted)


@pytest.mark.parametrize("name", [inputs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_and_per_text_encoding_match_reference_tokenizer(name):
    encode = build_encoder(inputs.vocabulary_path(name).read_text())
    reference_encode = load_reference_encoder(name)

    @given(st.lists(EDGE_CASE_TEXT | st.text(), min_size=1))
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(texts):
        ids = encode(Ragged.of_binary(pa.array(texts)))
        assert [row.tolist() for row in ids] == list(map(reference_encode, texts))

    assert_matches_reference()


def test_token_files_contain_all_documents_in_id_order(spark, any_dir):
    encode = load_reference_encoder(inputs.TOKENIZER_FILE)
    expected = Counter()
    for doc_id, text in corpus.read_rows(any_dir, "documents", "doc_id", "text"):
        ids = [*encode(text), 2]
        expected[doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))] += 1

    rows = queries.token_file_index(spark, any_dir).orderBy("start").collect()
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_reads_token_range_across_segments(spark, awkward_docs, tmp_path):
    codec = inputs.load_codec(spark)
    path = str(tmp_path / "tokens")
    write_token_files(awkward_docs.limit(1), path, codec.encoder, end_id=0)
    write_token_files(awkward_docs, path, codec.encoder, end_id=198, segment_ids=100)
    assert spark.read.parquet(f"{path}/segments").count() > 3

    full_df = read_token_files(spark, path)
    decoded_df = full_df.select("doc_id", codec.decode("token_ids").cast("string"))
    expected = Counter(
        (doc_id, f"{text or ''}\n") for doc_id, text, *_ in corpus.edge_case_rows()
    )
    assert corpus.row_multiset(decoded_df) == expected
    rows = full_df.orderBy("start").collect()
    range_df = read_token_files(spark, path, rows[3].start + 1, rows[9].start + 1)
    assert range_df.orderBy("start").collect() == rows[4:10]


def test_cli_writes_token_files_and_index(spark, awkward_dir, tmp_path):
    main(["token_file_index", "--data", awkward_dir, "--output", str(tmp_path)])
    index_df = spark.read.parquet(f"{tmp_path}/token_file_index").drop("ids_crc32")
    stored_df = read_token_files(spark, f"{tmp_path}/tokens").drop("token_ids")
    assert corpus.row_multiset(stored_df) == corpus.row_multiset(
        index_df
    ) and index_df.count() == len(corpus.edge_case_rows())
