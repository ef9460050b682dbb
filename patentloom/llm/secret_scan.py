"""Secret scanning with a keyword prefilter, regexes anchored at its hits, and checksums."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from patentloom.llm.batches import sliced_udf
from patentloom.llm.checksums import (
    ends_in_crc32,
    has_signed_header,
    is_bech32,
    is_whole_key,
)
from patentloom.llm.documents import sanitized_text
from patentloom.runtime.parallelism import spread

# The prefilter lower-cases the text and maps every hex digit to 0, so that hex strings, which
# have no fixed prefix, can be matched like any other keyword.
_CHAR_FOLD_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "secret_start": pa.int64(),
    }
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        kind: Name of the secret type.
        keywords: Case-insensitive ASCII prefixes. Every match must start with one of them.
        pattern: Regex tried at each keyword hit. The secret is its ``secret`` group, if it has
            one, or else the whole match.
        min_length: Minimum length of the secret, in characters.
        is_valid: Validator for the secret's checksum or internal structure.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    is_valid: Callable[[str], bool] = bool


# Patterns validated only by minimum length.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
)

# Published formats that can be validated offline, without contacting the issuer.
VALIDATED_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]+",
        min_length=40,
        is_valid=ends_in_crc32,
    ),
    SecretRule(
        "npm", ("npm_",), r"npm_[A-Za-z0-9]+", min_length=40, is_valid=ends_in_crc32
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[A-Z0-9]{58}",
        is_valid=is_bech32,
    ),
    SecretRule(
        "jwt",
        ("eyJ",),
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]+",
        is_valid=has_signed_header,
    ),
    SecretRule(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----[A-Za-z0-9+/=\s\\]++-----END \1-----",
        is_valid=is_whole_key,
    ),
)
ALL_RULES = BASE_RULES + VALIDATED_RULES


class SecretScanner:
    """A secret scanner that uses a single Aho-Corasick automaton for the keywords of all rules."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            # Truncate a rule's keywords to equal length so that hits are ordered by start offset.
            length = min(map(len, rule.keywords))
            for keyword in {
                _fold_to_ascii(keyword[:length]) for keyword in rule.keywords
            }:
                rule_ids_by_keyword[keyword].append(rule_id)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_ids))
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.scan, texts.to_pylist()), pa.list_(_FINDING_TYPE))

    def scan(self, text: str) -> list[tuple[str, int, int, int]]:
        """Return ``(kind, start, end, secret_start)`` per finding, sorted by start, then rule."""
        findings = sorted(self._findings(text))
        return [
            (self._rules[rule_id].kind, start, *rest)
            for start, rule_id, *rest in findings
        ]

    def _findings(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        last_match_ends = [0] * len(self._rules)
        for end_index, (length, rule_ids) in self._automaton.iter(_fold_to_ascii(text)):
            start = end_index - length + 1
            for rule_id in rule_ids:
                if start < last_match_ends[rule_id]:
                    continue
                rule = self._rules[rule_id]
                pattern = self._patterns[rule_id]
                if match := pattern.match(text, start):
                    last_match_ends[rule_id] = match.end()
                    group = pattern.groupindex.get("secret", 0)
                    if len(match[group]) >= rule.min_length and rule.is_valid(
                        match[group]
                    ):
                        yield start, rule_id, match.end(), match.start(group)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = ALL_RULES) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and ``secret_start`` of each finding.

    Offsets count code points in the full text, and ends are exclusive. Each rule takes its leftmost
    non-overlapping matches, and then drops those that are too short or fail validation. Matches
    from different rules may overlap; they are sorted by start offset, then by rule order.

    A null or empty text has no findings. Rows are scanned independently, so duplicate rows are
    preserved, other columns pass through, and empty input produces empty output.
    """
    return_type = "array<struct<kind string, start long, end long, secret_start long>>"
    secrets = sliced_udf(lambda: SecretScanner(rules), return_type, sanitized_text())
    return spread(docs).withColumn("secrets", secrets)


def _fold_to_ascii(text: str) -> str:
    """Fold each code point to exactly one ASCII character, so that offsets are preserved."""
    return text.encode("ascii", "replace").translate(_CHAR_FOLD_TABLE).decode()
