"""Tests for encoding and decoding, using the SentencePiece library as the reference."""

from __future__ import annotations

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from patentloom.llm import queries
from patentloom.llm.documents import get_tokenizer_path
from patentloom.llm.sentence_pieces import decode_pieces, encode_pieces, load_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    load_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir

MODEL = load_model(get_tokenizer_path(queries.PIECE_MODEL))
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=get_tokenizer_path(queries.PIECE_MODEL)
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def expected_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text() | st.text(" ▁aeinrst=-.\n", max_size=300), min_size=1, max_size=4
    )
)
def test_encoding_matches_reference(texts):
    assert MODEL.encoder()(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1, max_size=4
    )
)
def test_decoding_matches_reference(id_lists):
    decoded = MODEL.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) for ids in id_lists]


@pytest.mark.parametrize("letters", [" ", "a", "=", "ab", "etaoinshr", "的一是不"])
def test_very_long_words(letters):
    texts = [
        "".join(random.Random(n).choices(letters, k=n)) for n in (127, 128, 129, 20_001)
    ]
    encoded = MODEL.encoder(add_begin=False, add_end=False)(pa.array(texts))
    assert encoded.to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_invalid_ids_decode_as_unknown_token():
    id_lists = pa.array([None, [None, -1, 32_000]], pa.list_(pa.int32()))
    assert MODEL.decode(id_lists).to_pylist() == [
        "",
        REFERENCE_TOKENIZER.decode([0, 0, 0]),
    ]


def test_query_matches_reference_on_sample_data(spark):
    def compute_token_count_and_digests(text):
        ids = expected_ids(text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc_id, *compute_token_count_and_digests(text))
        for doc_id, text in load_texts("sf0.01").items()
    ]
    assert_same_rows(
        queries.sentence_pieces(spark, data_dir("sf0.01")).collect(), expected
    )


def test_edge_case_rows(spark):
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS * 2, generate_text(random.Random(1), 600_000)]
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = decode_pieces(encode_pieces(docs_df, MODEL), MODEL).toArrow().to_pylist()
    assert len(actual) == len(rows)
    assert_columns_preserved(actual, "ids", "decoded")
    for row in actual:
        assert row["ids"] == expected_ids(row["text"])
        assert row["decoded"] == REFERENCE_TOKENIZER.decode(row["ids"])


def test_empty_input(spark):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), MODEL), MODEL).collect() == []
    )
