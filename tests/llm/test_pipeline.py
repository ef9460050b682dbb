"""End-to-end tests for the corpus pipeline. All inputs, including the toxic text, are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from patentloom.llm.documents import read_table, get_tokenizer_path
from patentloom.llm.queries import PIECE_MODEL
from patentloom.llm.sentence_pieces import load_model
from patentloom.runtime.scratch import materialize_step
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df


def write_data_folder(spark, folder, rows):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    with_conflicting_columns(docs_df).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", []).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {n: generate_text(rng, 200) for n in range(6)}
    texts = clean_texts | {
        10: f"{generate_text(rng, 40)}. You are a worthless idiot.",
        11: f"An opening of its own.\n{clean_texts[0]}",
        12: clean_texts[1],
        13: f"{clean_texts[2]} more",
        14: None,
        15: "",
        None: "A text without an id.",
    }
    rows = [
        (doc_id, text, "web" if doc_id else None)
        for doc_id, text in [*texts.items(), (3, clean_texts[3])]
    ]
    folder = write_data_folder(spark, tmp_path, rows)

    docs_df = read_table(spark, folder, "documents")
    rows_by_stage = {}
    input_columns = docs_df.columns
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_step(stage, spark, docs_df, folder)
        rows_by_stage[stage_name] = docs_df.collect()
        assert docs_df.columns == input_columns
        assert_columns_preserved(rows_by_stage[stage_name])
        assert all(
            row.n_chars == len(row.text)
            for row in rows_by_stage[stage_name]
            if row.text
        )

    def get_dropped_ids(stage_name):
        return texts.keys() - {row.doc_id for row in rows_by_stage[stage_name]}

    def count_words(stage_name):
        return sum(len((row.text or "").split()) for row in rows_by_stage[stage_name])

    assert get_dropped_ids("toxicity") == {10}
    assert get_dropped_ids("line_dedup") == {10, 12}
    assert "An opening of its own." in {row.text for row in rows_by_stage["line_dedup"]}
    assert (
        get_dropped_ids("near_dedup") == {10, 12, 13, 15}
        and len(rows_by_stage["near_dedup"]) == len(texts) - 4
    )
    assert count_words("source_mix") == int(1.5 * count_words("near_dedup"))

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect()
    decoded = load_model(get_tokenizer_path(PIECE_MODEL)).decode(
        pa.array([r.ids for r in encoded])
    )
    assert sorted(decoded.to_pylist()) == sorted(
        row.text for row in rows_by_stage["source_mix"]
    )


def test_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert result_df.collect() == [] and {"doc_id", "ids", "n_tokens"} <= set(
        result_df.columns
    )
