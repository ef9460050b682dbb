"""Pipeline from raw documents to a filtered, deduplicated, mixed and tokenised training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, recomputing ``n_chars`` when the text changes. See each
stage for its handling of null and empty texts, null and duplicate ids, duplicate rows, extra
columns and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.llm.documents import read_table, get_tokenizer_path
from patentloom.llm.line_dedup import drop_repeated_lines
from patentloom.llm.near_dedup import drop_near_duplicates
from patentloom.llm.queries import (
    PIECE_MODEL,
    build_standard_mixture,
    fit_toxicity_model,
)
from patentloom.llm.sentence_pieces import encode_pieces, load_model
from patentloom.llm.toxicity import drop_toxic
from patentloom.runtime.scratch import materialize_step


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on ``sf_dir`` labels. Keep null and empty texts."""
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop documents that contained nothing else.

    Null texts, empty texts and duplicate rows are kept.
    """
    return _recompute_n_chars(drop_repeated_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near duplicates, duplicate rows or empty texts."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and mixture epoch that samples it, with the sampled text.

    Texts without words are never sampled, and a null source is weighted like any other.
    """
    return _recompute_n_chars(build_standard_mixture(docs).documents())


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise ``text``, replacing it with ``ids`` and ``n_tokens``. Null is treated as empty."""
    encoded_df = encode_pieces(docs, load_model(get_tokenizer_path(PIECE_MODEL)))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each result is materialised as Parquet in shared storage, so losing an executor recomputes at
    most part of one stage. A stage's intermediate tables are deleted as soon as it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(stage, spark, docs, sf_dir)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
