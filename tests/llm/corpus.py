"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import data_dir, make_df

# Null and empty text, whitespace, non-Latin scripts, control characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "  two  spaces\tand a tab \r\n",
    "naïve café ΟΔΟΣ İstanbul ſtraße é ́x",
    "漢字とカナ、そして絵文字 😀𝛽",
    "nul\0 bell\a no break em ﻿ � \x1c\x85",
    "▁marked ▁ <s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b",
    "it's 12,345.6 isn't it?!",
]

# Names that the operators use for output or temporary columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = """
    key row salt sequence position rank runs _key0 _id0 _edit0 _fields0 _matches0 _salt0 _slice id
    digest sketch size start offset number shard ids decoded score secrets fingerprint term length
    a.b `tick
""".split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id``, ``text`` and an optional ``source``."""
    return make_df(spark, "doc_id long, text string, source string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, with that name as its value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_columns_preserved(rows: Iterable, *replaced: str) -> None:
    """Assert that the conflicting columns are unchanged, except for those in ``replaced``."""
    for row in rows:
        assert [name for name in CONFLICTING_COLUMN_NAMES if row[name] != name] == list(
            replaced
        )


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random synthetic words, nearly all distinct."""
    syllables = "ba ker lo min sta ve ru dal po nis thé ung".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def load_texts(scale: str = "sf0.001") -> dict[int, str]:
    """Load the sample dataset's texts, keyed by document ID."""
    rows = brute_force.read_table(data_dir(scale), "documents")
    return {row["doc_id"]: row["text"] for row in rows}
