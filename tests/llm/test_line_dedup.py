"""Tests for the suffix array and line deduplication against brute-force references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import count, takewhile

import pytest

from patentloom.llm import queries, suffix_array
from patentloom.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    load_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, make_df, collect_rows


def common_prefix_length(symbols, left, right):
    def matches_at(offset):
        return left + offset in symbols and symbols[left + offset] == symbols.get(
            right + offset
        )

    return sum(1 for _ in takewhile(matches_at, count()))


def reference_line_dedup(texts, min_chars=50, min_copies=5):
    """Deduplicate lines by brute force, comparing each with all of its earlier occurrences."""
    symbols, locations, positions = {}, {}, count()
    for doc_id in sorted(texts):
        for line_index, line in enumerate(texts[doc_id].split("\n")):
            if line.strip():
                position = next(positions)
                symbols[position], locations[position] = line.strip(), (
                    doc_id,
                    line_index,
                )
        next(positions)
    seen, deleted, line_counts = defaultdict(list), set(), Counter(symbols.values())
    for position, line in symbols.items():
        length = max(
            (
                common_prefix_length(symbols, position, earlier)
                for earlier in seen[line]
            ),
            default=0,
        )
        seen[line].append(position)
        run = [symbols[position + offset] for offset in range(length)]
        if sum(map(len, run)) < min_chars:
            length = len(
                list(takewhile(lambda symbol: line_counts[symbol] >= min_copies, run))
            )
        if length:
            (doc_id, first), (_, last) = (
                locations[position],
                locations[position + length - 1],
            )
            deleted |= {(doc_id, line_index) for line_index in range(first, last + 1)}
    return {
        doc_id: "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if (doc_id, i) not in deleted
        )
        for doc_id, text in texts.items()
    }


class TestSuffixArray:
    @pytest.fixture(scope="class")
    @staticmethod
    def rows():
        rng = random.Random(1)
        sequences = [
            "".join(rng.choices("aaabbc", k=rng.randint(1, 14))) for _ in range(60)
        ]
        sequences += ["a" * 21, "ab" * 9, "abXab", "abcabcab"] + ["cab"] * 30
        return [
            (100 * sequence_index, 100 * sequence_index + offset, symbol)
            for sequence_index, sequence in enumerate(sequences)
            for offset, symbol in enumerate(sequence)
        ]

    @pytest.fixture
    def symbols(self, rows):
        symbol_counts = Counter(symbol for *_, symbol in rows)
        return {
            position: symbol
            for _, position, symbol in rows
            if symbol_counts[symbol] > 1
        }

    @pytest.fixture(scope="class")
    @staticmethod
    def suffixes(spark, rows):
        schema = "sequence long, position long, symbol string"
        return suffix_array.suffix_array(make_df(spark, schema, rows))

    def test_order_and_common_prefixes(self, suffixes, symbols):
        def get_suffix(position):
            return [
                symbols[i] for i in takewhile(symbols.__contains__, count(position))
            ]

        order = sorted(symbols, key=lambda position: (get_suffix(position), position))
        lcp_lengths = [
            common_prefix_length(symbols, a, b)
            for a, b in zip(order, [-99, *order], strict=False)
        ]
        result_df = (
            suffix_array.with_lcp(suffixes)
            .orderBy("rank")
            .select("rank", "position", "lcp")
        )
        assert collect_rows(result_df) == list(
            zip(count(1), order, lcp_lengths, strict=False)
        )

    def test_repeats_are_found_across_blocks(self, suffixes, symbols, monkeypatch):
        monkeypatch.setattr(suffix_array, "BLOCKS_MERGED", 6)
        result_df = suffix_array.longest_earlier_repeats(suffixes, block_size=5)
        assert dict(result_df.select("position", "repeat").collect()) == {
            pos: max(
                common_prefix_length(symbols, pos, earlier)
                for earlier in [-99, *symbols]
                if earlier < pos
            )
            for pos in symbols
        }


def test_query_matches_reference_on_sample_data(spark):
    result_df = queries.line_dedup(spark, data_dir("sf0.001"))
    texts = load_texts()
    assert (
        dict(result_df.select("doc_id", "text").collect())
        == reference_line_dedup(texts)
        != texts
    )


def test_removes_short_lines_only_when_frequent(spark):
    notice = "All rights reserved."
    cases = [
        (1, f"one\n{notice}\nYes.", f"one\n{notice}\nYes.", 0, 0),
        (2, f"two\n{notice}\nthree", "two\nthree", 1, 1),
        (3, f"four\n{notice}\nYes.", "four\nYes.", 1, 1),
        (4, f" {notice}\r\n\nfive", "\nfive", 1, 1),
        (5, notice, "", 1, 1),
        (6, "Yes.\nsix\nYes.", "Yes.\nsix\nYes.", 0, 0),
    ]
    docs_df = documents(spark, [case[:2] for case in cases]).drop("source")
    expected = [(doc_id, *result) for doc_id, _, *result in cases]
    assert_same_rows(remove_repeated_lines(docs_df).collect(), expected)
    assert_same_rows(
        drop_repeated_lines(docs_df).collect(), [row[:2] for row in expected if row[1]]
    )


def test_overlapping_long_and_frequent_runs_match_reference(spark):
    rng = random.Random(2)
    lines = ["", *map(str, range(60))]
    weights = [1 / rank for rank in range(1, len(lines) + 1)]
    texts = {
        n: "\n".join(rng.choices(lines, weights, k=rng.randint(1, 12)))
        for n in range(200)
    }
    result_df = remove_repeated_lines(
        documents(spark, texts.items()), min_chars=3, min_copies=40
    )
    assert dict(result_df.select("doc_id", "text").collect()) == reference_line_dedup(
        texts, 3, 40
    )


def test_edge_case_rows(spark, as_if_large):
    long_line = "x" * 2_000_000
    many_lines = "\n".join(map(str, range(30_000)))
    cases = [
        (1, "alpha\nbeta\ngamma\nok", "alpha\nbeta\ngamma\nok", 0, 0),
        (2, "new\n alpha\r\n\nbeta\n\nother", "new\n\nother", 3, 1),
        (3, "ok\nbeta\nfresh", "ok\nbeta\nfresh", 0, 0),
        (4, "echo\necho\necho\necho", "echo", 3, 1),
        (5, None, None, 0, 0),
        (6, "", "", 0, 0),
        (7, long_line, long_line, 0, 0),
        (8, f"{many_lines}\n{long_line}", many_lines, 1, 1),
        (9, "a repeated row", "a repeated row", 0, 0),
        (9, "a repeated row", "a repeated row", 0, 0),
        (9, "gamma\nok\nsame id", "same id", 2, 1),
        (None, "alpha\nbeta\ngamma", "", 3, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in reversed(cases)])
    )
    actual = remove_repeated_lines(docs_df, min_chars=7).collect()
    assert_columns_preserved(actual)
    assert_same_rows(
        [(row.doc_id, row.text, row.removed_lines, row.removed_runs) for row in actual],
        [(doc_id, *result) for doc_id, _, *result in cases],
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
