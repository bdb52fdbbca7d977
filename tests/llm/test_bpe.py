"""Tests that BPE encoding and decoding exactly match the tokenizers library."""

import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from fleetlens.llm import queries
from fleetlens.llm.bpe import ByteCodec, with_bpe_ids, with_decoded_text
from fleetlens.llm.tokenizing import (
    CachedWordEncoder,
    encode_documents,
    split_token_ids,
    with_token_ids,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    ids_of,
    add_conflicting_columns,
)

FRAGMENTS = [*"aab  \n\t'st1.,!é́  \x85\x1c😀", "the", "ing", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
    | st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=40)
    | st.text("ab", min_size=60, max_size=140),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def codec(byte_bpe):
    return ByteCodec(json.loads(Path(byte_bpe.path).read_text()))


@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(texts=TEXTS)
def test_segment_tree_merges_match_reference(codec, byte_bpe, texts):
    encoded = codec.encode(pa.array(texts))
    assert [ids_of(ids) for ids in encoded.to_pylist()] == [
        byte_bpe(text) for text in texts
    ]
    assert codec.decode(encoded) == texts


def test_splitting_matches_reference_for_every_code_point(codec, byte_bpe):
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for plane in range(0, len(chars), 1 << 16):
        chunks = (
            chars[start : start + 512] for start in range(plane, plane + (1 << 16), 512)
        )
        texts = ["".join(f"a{char}'s {char}1 " for char in chunk) for chunk in chunks]
        expected = byte_bpe.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        encoded = codec.encode(pa.array(texts)).to_pylist()
        assert all(
            ids_of(ids) == encoding.ids
            for ids, encoding in zip(encoded, expected, strict=True)
        )


@pytest.mark.parametrize("name", ["byte_bpe", "word_bpe"])
def test_per_word_encoding_matches_whole_text_encoding(request, name):
    reference = request.getfixturevalue(name)
    tokenizer_json = Path(reference.path).read_text()

    @settings(deadline=None, max_examples=150, database=None, derandomize=True)
    @given(texts=TEXTS)
    def assert_matches_reference(texts):
        encoded = encode_documents(tokenizer_json, pa.array(texts), 7).to_pylist()
        assert list(map(ids_of, encoded)) == [[*reference(text), 7] for text in texts]

    assert_matches_reference()


@pytest.mark.parametrize(
    ("sign", "splitter"), [(" ", None), (".", pre_tokenizers.WhitespaceSplit)]
)
def test_encodes_whole_text_when_merges_cross_word_boundaries(sign, splitter):
    tokenizer = Tokenizer(models.BPE({"a": 0, sign: 1, f"a{sign}": 2}, [("a", sign)]))
    if splitter:
        tokenizer.pre_tokenizer = splitter()
    (encoded,) = encode_documents(
        tokenizer.to_str(), pa.array([f"aa{sign}a"]), 9
    ).to_pylist()
    assert ids_of(encoded) == [0, 2, 0, 9]


def test_cache_eviction_does_not_change_encoding():
    def encode_as_lengths(words):
        return split_token_ids(np.array(list(map(len, words))), [1] * len(words))

    encoder = CachedWordEncoder(encode_as_lengths, max_bytes=40)
    for _ in range(3):
        encoded = encoder(pa.array(["one three seventeen", "", "one one"])).to_pylist()
        assert list(map(ids_of, encoded)) == [[3, 6, 10], [], [3, 4]]


def test_round_trips_edge_case_texts_and_duplicate_rows(spark, byte_bpe):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs = add_conflicting_columns(
        documents(spark, texts, [None, *range(len(EDGE_CASE_TEXTS) - 1), 99, 99])
    )
    result = with_decoded_text(with_bpe_ids(docs, byte_bpe.path), byte_bpe.path)
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert ids_of(row.token_ids) == byte_bpe(row.text)
        assert row.decoded == (row.text or "")
    assert_conflicting_columns_preserved(result, "token_ids", "decoded")


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(codec, byte_bpe):
    ids = [*byte_bpe("a 😀")[:-1], 60_000, *byte_bpe(" b")]
    decoded = codec.decode(split_token_ids(np.array(ids), [len(ids)]))
    assert (
        decoded
        == [byte_bpe.tokenizer.decode(ids, skip_special_tokens=False)]
        == ["a � b"]
    )


def test_invalid_utf8_input_is_read_as_replacement_character(spark, byte_bpe):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    token_ids = with_bpe_ids(docs, byte_bpe.path).select("token_ids").first()[0]
    assert ids_of(token_ids) == byte_bpe("a�b")


def test_empty_input_returns_no_rows(spark, byte_bpe):
    assert with_bpe_ids(documents(spark, []), byte_bpe.path).collect() == []
    assert with_token_ids(documents(spark, []), byte_bpe.path, 0).collect() == []


def test_rejects_non_byte_level_tokenizer(spark, word_bpe):
    with pytest.raises(ValueError, match="byte-level"):
        with_bpe_ids(documents(spark, ["a"]), word_bpe.path)


def test_round_trip_report_hashes_every_document(spark, corpus, corpus_rows, byte_bpe):
    expected = set()
    for doc_id, row in corpus_rows.items():
        ids = np.array(byte_bpe(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        expected.add((doc_id, len(ids), *digests))
    assert set(map(tuple, queries.bpe_round_trip(spark, corpus).collect())) == expected
