"""Tests for token files: lossless round trips, Parquet layout and selective reads."""

from __future__ import annotations

import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from patentloom.llm import queries
from patentloom.llm.documents import get_tokenizer_path
from patentloom.llm.text_encoder import TextEncoder
from patentloom.llm.token_files import StorageLayout, TokenFiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_rows, collect_sorted_rows

ENCODER = TextEncoder(get_tokenizer_path(queries.WORD_TOKENIZER), end_id=1)
ENCODE = ENCODER.kernel()
REFERENCE_TOKENIZER = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))


def expected_ids(text, library=REFERENCE_TOKENIZER):
    return [*library.encode(text or "", add_special_tokens=False).ids, 1]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" \t\n\x0b\x1c'sΣé.1"), min_size=1, max_size=4))
def test_wordwise_encoding_matches_full_text_encoding(texts):
    assert ENCODER.is_wordwise
    assert ENCODE(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_encodes_latin_characters_within_words():
    texts = [f"{chr(code_point)}a{chr(code_point)}?!" for code_point in range(0x250)]
    assert ENCODE(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = get_tokenizer_path("byte_bpe_50k.json")
    encoder = TextEncoder(path, end_id=1)
    reference_tokenizer = Tokenizer.from_file(path)
    assert not encoder.is_wordwise
    encoded = encoder.kernel()(pa.array(EDGE_CASE_TEXTS[1:]))
    assert encoded.to_pylist() == [
        expected_ids(text, reference_tokenizer) for text in EDGE_CASE_TEXTS[1:]
    ]


def test_query_matches_reference_on_sample_data(spark):
    ids_by_doc = {
        doc_id: expected_ids(text) for doc_id, text in sorted(load_texts().items())
    }
    start_offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert collect_sorted_rows(queries.token_files(spark, data_dir("sf0.001"))) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), start in zip(ids_by_doc.items(), start_offsets, strict=False)
    ]


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("dictionary", "PLAIN_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_and_selective_reads(
    spark, as_if_large, tmp_path, capsys, encoding, name
):
    texts = load_texts()
    token_files = TokenFiles(spark, str(tmp_path))
    layout = StorageLayout(encoding, row_group_bytes=16_000, page_bytes=4_000)
    token_files.write(documents(spark, texts.items()), ENCODER, layout)

    paths = sorted(tmp_path.glob("tokens/*.parquet"))
    assert [
        doc_id for path in paths for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ] == [*texts]
    metadata = pq.read_metadata(paths[0])
    assert len(paths) > 1 and metadata.num_row_groups > 1
    ids_metadata = metadata.row_group(0).column(3)
    assert (
        name in ids_metadata.encodings
        and ids_metadata.has_column_index
        and ids_metadata.has_offset_index
    )

    token_files.documents().filter("doc_id = 7").drop("ids").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan

    token_stream = [token for text in texts.values() for token in expected_ids(text)]
    for start, stop in [
        (5, 6),
        (30_000, 110_000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (9, 9),
    ]:
        chunks = collect_rows(
            token_files.token_range(start, stop).orderBy("start").select("ids")
        )
        assert [token for (chunk,) in chunks for token in chunk] == token_stream[
            start:stop
        ]


def test_edge_case_rows(spark, tmp_path):
    rows = [
        (-4, "twice"),
        (-4, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(1), 99_999)]),
    ]
    rows.append((None, "no id"))
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(with_conflicting_columns(documents(spark, rows[::-1])), ENCODER)
    result_df = token_files.documents().orderBy("start").select("doc_id", "ids")
    assert collect_rows(result_df) == [
        (doc_id, expected_ids(text)) for doc_id, text in rows
    ]


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(documents(spark, []), ENCODER)
    assert (
        token_files.documents().collect()
        == token_files.token_range(0, 5).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write(documents(spark, [(1, "a")]), ENCODER)
