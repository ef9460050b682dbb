"""Tests for batch slicing and the word cache."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

from patentloom.llm import batches


def test_slices_respect_byte_and_row_limits_and_cover_all_rows():
    texts = pa.array(["aa", None, "bbb", "c" * 50, "", "", "", "d"])
    bounds = [
        (s.start, s.stop) for s in batches.iter_slices(texts, most_bytes=5, most_rows=3)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 7), (7, 8)]
    assert list(batches.iter_slices(texts[:0])) == []


def test_word_cache_encodes_each_word_once_until_full(monkeypatch):
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] * 2 for word in words.to_pylist()], pa.list_(pa.int32())
        )

    def encode(*texts):
        return cache(pc.ascii_split_whitespace(pa.array(texts))).to_pylist()

    cache = batches.WordCache(encode_as_lengths)
    assert encode("a bb a", "bb") == [[1, 1, 2, 2, 1, 1], [2, 2]]
    assert encode("ccc a dddd") == [[3, 3, 1, 1, 4, 4]]
    monkeypatch.setattr(batches, "WORD_CACHE_BYTES", 0)
    assert encode("dddd bb") == [[4, 4, 2, 2]]
    assert cache_misses == ["a", "bb", "ccc", "dddd", "dddd"]
