"""Shared conventions and helpers for document tables.

Null text is treated as an empty string. IDs may be null or duplicated, so a document is identified
by both its ID and its text. Other columns may have any name; an input column is overwritten if an
output column has the same name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.columns import unique_column_name
from patentloom.operators.relational.joins import HotKeys, skew_join


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with ``""`` and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_key() -> Column:
    """Build a non-null key that identifies a document and sorts by ID, with null IDs last."""
    # Keep every field nullable to match the schema of a stored key. Otherwise, joining to a stored
    # key would cast this one and trigger another shuffle of the texts.
    return F.struct(
        F.when(F.col("doc_id").isNull(), True).alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.when(F.col("text") != "", F.xxhash64("text")).alias("text_hash"),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unique_column_name("fields", df)
    struct_df = df.withColumn(temp_col, struct_col)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def join_by_document(docs: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    """Join documents to ``right_df``, whose ``key`` column holds a :func:`document_key`.

    Hot keys are salted. They are detected from the IDs alone to avoid reading the text twice.
    """
    key_col = unique_column_name("key", docs)
    id_hash_col = unique_column_name("id", docs)
    keyed_docs = docs.withColumns(
        {key_col: document_key(), id_hash_col: F.xxhash64("doc_id")}
    )
    right_df = right_df.withColumn(
        id_hash_col, F.xxhash64("key.doc_id")
    ).withColumnRenamed("key", key_col)
    return skew_join(
        keyed_docs,
        right_df,
        [key_col, id_hash_col],
        how,
        HotKeys(keyed_docs, id_hash_col),
    ).drop(key_col, id_hash_col)


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return each distinct ``key`` with one deterministically chosen row as the ``row`` struct."""
    keyed_rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    tiebreaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    return keyed_rows.groupBy("key").agg(F.min_by("row", tiebreaker).alias("row"))
