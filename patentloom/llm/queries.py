"""Queries that run the operators with production settings on the tables in a data directory.

Each query takes a Spark session and the directory. Where an operator's output is as large as the
corpus, the query returns sizes and digests instead, which can be used to compare runs.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.llm.batches import packed, sliced_udf
from patentloom.llm.documents import read_table, get_tokenizer_path
from patentloom.llm.line_dedup import remove_repeated_lines
from patentloom.llm.mixing import Mixture, MixtureConfig, Source
from patentloom.llm.near_dedup import find_near_duplicate_clusters
from patentloom.llm.neighbours import nearest_by_inner_product
from patentloom.llm.secret_scan import BASE_RULES, find_secrets
from patentloom.llm.sentence_pieces import load_model, round_trip_pieces
from patentloom.llm.text_encoder import TextEncoder
from patentloom.llm.token_files import TokenFiles
from patentloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from patentloom.runtime.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 1
SOURCE_WEIGHTS = (3, 1, 2)
MIX_RECIPE = MixtureConfig(total_share=1.5, max_epochs=2)
QUERY_EVERY, NEIGHBOURS = 20, 20
FOLDS = 5


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line sequences from each document."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return find_near_duplicate_clusters(_read_texts(spark, data_dir))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    model = load_model(get_tokenizer_path(PIECE_MODEL))
    return round_trip_pieces(_read_texts(spark, data_dir), model).select(
        "doc_id",
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mixture."""
    return build_standard_mixture(read_table(spark, data_dir, "documents")).usage()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest_by_inner_product(vectors, queries, NEIGHBOURS).orderBy(
        "query_id", "rank"
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each document's token ids, then read back their offset, count and checksum."""
    files = TokenFiles(spark, output_dir or new_scratch_path(spark, "tokens"))
    files.write(
        _read_texts(spark, data_dir),
        TextEncoder(get_tokenizer_path(WORD_TOKENIZER), END_OF_TEXT),
    )
    checksum = F.crc32(sliced_udf(lambda: packed, "binary", "ids")).alias("ids_crc32")
    return files.documents().select("doc_id", "start", "n_tokens", checksum)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = _read_texts(spark, data_dir)
    return score_toxicity(docs, fit_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "matched_clauses",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's findings, plus counts and a digest of the base-rule findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the ``labels`` table, holding out one fold for evaluation."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_holdout())
    )


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 150% of the corpus in at most two epochs, cycling weights 3, 1, 2."""

    def assign_weights(sources: list[Source]) -> list[int]:
        return list(itertools.islice(itertools.cycle(SOURCE_WEIGHTS), len(sources)))

    return Mixture(docs, assign_weights, MIX_RECIPE)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
