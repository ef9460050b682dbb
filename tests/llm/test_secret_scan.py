"""Tests for the secret scanner against reference regexes. All credentials are fake test values."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patentloom.llm import queries
from patentloom.llm.checksums import is_bech32
from patentloom.llm.secret_scan import (
    ALL_RULES,
    BASE_RULES,
    SecretScanner,
    find_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    load_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
FRAGMENTS = [
    *"token PassWord passwd api_key APIKEY ſecret secret AKIA akia = : ' \" é 😀 İ x F".split(),
    *(" ", "\n", "abc", "0123456789ab", "Q7" * 4),
]


def reference_scan(text):
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in matches]


def with_checksum(prefix, body="MadeUpForATest" + "x" * 16):
    base62_digits = string.digits + string.ascii_letters.swapcase()
    crc = zlib.crc32(body.encode())
    return (
        prefix
        + body
        + "".join(
            base62_digits[crc // 62**exponent % 62] for exponent in range(5, -1, -1)
        )
    )


def make_jwt(header):
    return base64.urlsafe_b64encode(header).decode().rstrip("=") + ".bWFkZQ.dXA"


def make_pem_block(data):
    boundary = "-----{} PRIVATE KEY-----"
    return "\n".join(
        [
            boundary.format("BEGIN"),
            base64.b64encode(data).decode(),
            boundary.format("END"),
        ]
    )


@settings(max_examples=2_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert [
        finding[:3] for finding in SecretScanner(BASE_RULES).scan(text)
    ] == reference_scan(text)


def test_reports_overlapping_matches_with_code_point_offsets():
    text = f"😀 Token: 'AKIA{'0' * 24}' secret=short F{'a' * 24}"
    assert SecretScanner(BASE_RULES).scan(text) == [
        ("assign", 2, 38, 10),
        ("access", 10, 38, 10),
        ("hex", 14, 38, 14),
        ("hex", 54, 78, 54),
    ]


@pytest.mark.parametrize(
    ("kind", "valid", "corrupted"),
    [
        (
            "github",
            with_checksum("ghp_"),
            with_checksum("ghp_").replace("Test", "Best"),
        ),
        ("npm", with_checksum("npm_"), with_checksum("npm_") + "0"),
        ("jwt", make_jwt(b'{"alg":"none"}'), make_jwt(b'{"alg":"none"')),
        (
            "pem",
            make_pem_block(b"\x30\x81\x80" + b"?" * 128),
            make_pem_block(b"\x30\x81\x80" + b"?" * 127),
        ),
    ],
    ids=["github", "npm", "jwt", "pem"],
)
def test_reports_only_secrets_that_pass_validation(kind, valid, corrupted):
    assert SecretScanner(ALL_RULES).scan(f"see {valid} or {corrupted}.") == [
        (kind, 4, 4 + len(valid), 4)
    ]


def test_bech32_checksums():
    assert is_bech32("A12UEL5L")
    assert not is_bech32("A12UEL5M") and not is_bech32("A12UEL5B")


def test_query_matches_reference_on_sample_data(spark):
    def build_expected_row(doc_id, text):
        findings = reference_scan(text)
        counts = [
            sum(finding[0] == kind for finding in findings)
            for kind, *_ in REFERENCE_RULES
        ]
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    rows = queries.secret_scan(spark, data_dir("sf0.01")).collect()
    assert_same_rows(
        rows,
        (build_expected_row(*document) for document in load_texts("sf0.01").items()),
    )
    assert any(row.n_assign for row in rows)


def test_edge_case_rows(spark):
    long_text = "eyJ" * 200_000 + "token " * 200_000 + "f" * 200_000
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS * 2, long_text]]
    actual = find_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    assert_columns_preserved(actual, "secrets")
    long_text_secrets = [("hex", 1_800_000, 2_000_000, 1_800_000)]
    assert sorted(row.secrets for row in actual) == [[]] * (len(rows) - 1) + [
        long_text_secrets
    ]


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).collect() == []
