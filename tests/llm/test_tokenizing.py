"""Test SentencePiece encoding and byte offsets against the sentencepiece library."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer

from tests.llm.corpora import sha256_hex
from tests.support.comparing import assert_rows, row_multiset
from tillshift.llm.piece_model import SentencePieceModel
from tillshift.llm.queries import read_table, tokenized_documents
from tillshift.llm.tokenizing import DEFAULT_MODEL, decode_pieces, encode_pieces

# Whitespace, the whitespace marker, ligatures, combining marks, control characters and out-of-vocabulary characters.
EDGE_CASE_FRAGMENTS = [
    *"  aeA▁　 \t\n\x00\x01ﬁ①㍿ｶﾞ́̈¨😀\U00020000�",
    "the",
    "<s>",
    "<0x41>",
]
TEXT = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=20)
TEXTS = st.lists(TEXT, min_size=1, max_size=4)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field under 2 MB, padding its length varint to three bytes."""
    size = len(payload)
    return (
        bytes(
            [
                field_number << 3 | 2,
                size & 0x7F | 0x80,
                size >> 7 & 0x7F | 0x80,
                size >> 14,
            ]
        )
        + payload
    )


@pytest.fixture(
    scope="module",
    params=["plain", "nfkc", "nfkc squeezed", "no dummy prefix", "own symbol"],
)
def any_model(request) -> SentencePieceModel:
    """Return the default model, parametrized over several normalizer configurations."""
    nfkc_spec = (
        SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_normalizer_spec()
        + b"\x18\x01\x28\x01"
    )
    proto_overrides = {
        "plain": b"",
        "nfkc": encode_protobuf_field(3, nfkc_spec + b"\x20\x00"),
        "nfkc squeezed": encode_protobuf_field(3, nfkc_spec + b"\x20\x01"),
        "no dummy prefix": encode_protobuf_field(3, b"\x18\x00\x20\x01"),
        "own symbol": encode_protobuf_field(3, nfkc_spec)
        + encode_protobuf_field(
            1, encode_protobuf_field(1, "ﬁA".encode()) + b"\x18\x04"
        ),
    }
    return SentencePieceModel(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
        + proto_overrides[request.param]
    )


@given(TEXTS)
@settings(max_examples=300, deadline=None)
def test_token_ids_and_byte_offsets_match_sentencepiece(any_model, texts):
    for text, (ids, offsets) in zip(
        texts, any_model.encode([text.encode() for text in texts])
    ):
        expected = any_model.processor.encode(
            text, return_type="offset_mapping", return_bytes=True
        )
        assert ids.tolist() == expected["ids"]
        assert list(zip(offsets, offsets[1:])) == expected["offsets"]


def test_sample_corpus_digests_match_sentencepiece(spark, small_dir, piece_model):
    processor = piece_model.processor
    encoded = [
        (row.doc_id, processor.encode(row.text))
        for row in read_table(spark, small_dir, "documents").collect()
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(processor.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_rows(tokenized_documents(spark, small_dir), expected)


def test_edge_case_rows_are_fully_encoded_and_round_trip(odd_docs, piece_model):
    encoded_df = encode_pieces(odd_docs, piece_model)
    assert row_multiset(encoded_df.drop("ids", "offsets")) == row_multiset(odd_docs)
    for row in decode_pieces(encoded_df, piece_model).collect():
        text = row.text or ""
        assert row.ids == piece_model.processor.encode(
            text
        ) and row.decoded == text.replace("▁", " ")
        assert (
            row.offsets == sorted(row.offsets) and len(row.offsets) == len(row.ids) + 1
        )
        assert (row.offsets[0], row.offsets[-1]) == (0, len(text.encode()))


def test_decode_handles_null_and_out_of_range_ids(spark, piece_model):
    df = spark.createDataFrame(
        [(1, None), (2, [None, -1, 10**6]), (3, [1, 2])], "number int, ids array<long>"
    )
    assert_rows(
        decode_pieces(df, piece_model).drop("ids"),
        [(1, ""), (2, piece_model.decode([0, 0, 0])), (3, "")],
    )


def test_empty_input_returns_no_tokens(no_docs, piece_model):
    assert encode_pieces(no_docs, piece_model, with_decoded=True).collect() == []
