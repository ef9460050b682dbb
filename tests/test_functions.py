"""Tests for column expressions, using Python string handling and arithmetic as the reference."""

from __future__ import annotations

import math
import random
import re
import sys
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from patentloom.functions import arithmetic, arrays, dates, draws, strings, terms
from tests.support import make_df


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def test_whitespace_constant_covers_all_unicode_whitespace():
    assert set(strings.WHITE_SPACE) == {
        chr(c) for c in range(sys.maxunicode) if chr(c).isspace()
    }


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    values = [f"{space}a{space}b{space} " for space in strings.WHITE_SPACE]
    values += ["", " \t", "\N{ZERO WIDTH SPACE}a", "𝛽 "]
    assert evaluate(spark, strings.strip, values) == [value.strip() for value in values]


def test_title_case_capitalises_each_run_of_letters(spark):
    values = [
        "jean-luc o'NEIL",
        "ÉLAN  łuk",
        "иВАН ПЕТРОВ",
        "ヴアaB",
        "mc2go",
        "",
        "k.j.",
        "ΟΔΟΣ",
        "a\tb",
    ]
    assert evaluate(spark, strings.title_case, values) == [
        value.title() for value in values
    ]


def test_truncate_with_ellipsis_counts_code_points(spark):
    truncated = evaluate(
        spark, lambda text: strings.truncate_with_ellipsis(text, 3), ["𝛽𝛽𝛽", "𝛽𝛽𝛽𝛽"]
    )
    assert truncated == ["𝛽𝛽𝛽", "𝛽𝛽𝛽…"]


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        None,
        "",
        "2021",
        "2021-1-05",
        " 2021-01-05",
        "2021-01-05\n",
        "2021-01-05T00",
        "20210105",
    ]
    invalid += [
        "2023-02-29",
        "2020-06-00",
        "0000-01-01",
        "２０２１-01-05",
        "+2021-01-05",
    ]
    parsed = evaluate(spark, dates.parse_iso_date, ["2024-02-29", *invalid])
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid)


def test_weeks_start_on_monday(spark):
    days = [date(2020, 12, 28), date(2021, 1, 3), date(2021, 1, 4)]
    assert evaluate(spark, dates.monday_of, days, "date") == [days[0], days[0], days[2]]


def test_exact_ratio_rounds_half_up(spark):
    ratios = evaluate(
        spark,
        lambda pair: arithmetic.exact_ratio(pair[0], pair[1], 2),
        [[41, 40], [1, 3], [2, 3], [1, 8], [5, 0]],
        "array<bigint>",
    )
    assert ratios == [1.03, 0.33, 0.67, 0.13, 0.0]


def test_tokenisation_uses_unicode_word_boundaries(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaabbbT-- _1é𝛽²ト.\n", k=30)) for _ in range(2_000)]
    texts += ["brénol q-lattice dual-core- 3d-verlon mod_rate", "The WITH thee", ""]
    pattern = re.compile(r"\b[a-z][a-z0-9-]{2,}\b")
    expected = [
        [term for term in pattern.findall(text.lower()) if term not in terms.STOP_WORDS]
        for text in texts
    ]
    assert evaluate(spark, terms.terms_of, texts) == expected


def test_count_values(spark):
    inputs = [[], ["a"], ["b", "a", "b", "c", "b", "a"], ["z"] * 5]
    counts = evaluate(
        spark, lambda values: arrays.count_values(values, "v"), inputs, "array<string>"
    )
    assert counts == [sorted(Counter(values).items()) for values in inputs]


@pytest.mark.parametrize("size", [1, 2, 50, 10**9])
def test_zipf_rank_follows_expected_distribution(spark, size):
    num_samples, exponent = 300_000, 0.8
    rank = draws.zipf_rank(size, exponent, 1, "test", "id")
    observed = Counter(
        row[0] for row in spark.range(num_samples).select(rank).collect()
    )
    head_size = min(size, 10_000)
    tail_weight = ((size + 0.5) ** 0.2 - (head_size + 0.5) ** 0.2) / 0.2
    total_weight = (
        sum(rank**-exponent for rank in range(1, head_size + 1)) + tail_weight
    )
    assert 1 <= min(observed) <= max(observed) <= size
    for rank in range(1, min(size, 50) + 1):
        expected = num_samples * rank**-exponent / total_weight
        assert abs(observed[rank] - expected) <= 4 * math.sqrt(expected)
