"""Line-level deduplication, using a suffix array to find repeated runs of lines."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.columns import unique_column_name
from patentloom.llm.batches import sliced_udf
from patentloom.llm.documents import (
    document_key,
    join_by_document,
    sanitized_text,
    with_struct_fields,
)
from patentloom.llm.suffix_array import longest_earlier_repeats, suffix_array
from patentloom.operators.relational.ordering import with_offsets
from patentloom.runtime.parallelism import spread

_EDIT_TYPE = pa.struct(
    {"text": pa.string(), "removed_lines": pa.int32(), "removed_runs": pa.int32()}
)


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 50, min_lines: int = 1, min_copies: int = 5
) -> DataFrame:
    """Remove every long or frequent run of lines that occurs earlier in the corpus.

    Documents are ordered by ``doc_id``, nulls last. Lines are compared with surrounding whitespace
    stripped. Blank lines are ignored when matching and removed only inside a removed run. The first
    occurrence of a line is always kept. Frequent lines are treated as boilerplate and deduplicated
    regardless of length. Short, rare lines may repeat by chance, so they are removed only as part
    of a long run.

    Null and empty texts are unchanged. Rows with the same ID and text count as one document and get
    the same result; texts that share an ID are ordered by hash. Texts are never truncated, other
    columns pass through, and empty input produces empty output.

    Args:
        docs: Documents with ``doc_id`` and ``text``.
        min_chars: Minimum total number of characters in a run, unless all of its lines are
            frequent.
        min_lines: Minimum number of lines in a run, whether or not they are frequent.
        min_copies: Minimum number of occurrences in the corpus, including the first, for a line to
            count as frequent. With 2, every repeated line is frequent.

    Returns:
        Every input row with its deduplicated ``text``, the ``removed_lines`` count, and
        ``removed_runs``, the number of maximal runs that contained those lines.
    """
    edited_docs, edit_col = _with_edit(docs, min_chars, min_lines, min_copies)
    return with_struct_fields(edited_docs, F.col(edit_col)).drop(edit_col)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 50, min_lines: int = 1, min_copies: int = 5
) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but omit counts and drop documents that become blank."""
    edited_docs, edit_col = _with_edit(docs, min_chars, min_lines, min_copies)
    text = F.col(edit_col)["text"]
    is_unchanged = F.col(edit_col)["removed_lines"] == 0
    return (
        edited_docs.filter(is_unchanged | text.rlike(r"(?U)\S"))
        .withColumn("text", text)
        .drop(edit_col)
    )


def find_repeated_runs(docs: DataFrame, min_copies: int = 5) -> DataFrame:
    """Find all maximal runs of lines that occur earlier in the corpus, regardless of length.

    Returns the ``key`` of each affected document and its ``runs``: structs of the ``first`` line
    index and the ``length``, both counted in non-blank lines. ``frequent`` lists the indexes of
    lines that occur at least ``min_copies`` times in the corpus, or is null if there are none.
    """
    line_hashes = sliced_udf(lambda: _hash_lines, "array<binary>", sanitized_text())
    sequences = (
        spread(docs.select("doc_id", "text"))
        .select(document_key().alias("key"), line_hashes.alias("lines"))
        .dropDuplicates(["key"])
        .withColumn("room", F.size("lines") + 1)
    )
    sequences = with_offsets(sequences, ["key"], "room", "sequence")
    symbols = sequences.select(
        "sequence", F.posexplode("lines").alias("line", "symbol")
    ).select(
        "sequence", (F.col("sequence") + F.col("line")).alias("position"), "symbol"
    )

    end = F.col("position") + F.col("repeat")
    previous_end = F.lag(end, default=-1).over(
        Window.partitionBy("sequence").orderBy("position")
    )
    run = F.struct(
        (F.col("position") - F.col("sequence")).alias("first"),
        F.col("repeat").alias("length"),
    )
    suffixes = suffix_array(symbols)
    frequent_lines = (
        suffixes.filter(F.col("occurrences") >= min_copies)
        .groupBy("sequence")
        .agg(F.collect_list(F.col("position") - F.col("sequence")).alias("frequent"))
    )
    return (
        longest_earlier_repeats(suffixes.drop("occurrences"))
        .filter("repeat > 0")
        .withColumn("maximal", end > previous_end)
        .filter("maximal")
        .groupBy("sequence")
        .agg(F.sort_array(F.collect_list(run)).alias("runs"))
        .join(frequent_lines, "sequence", "left")
        .join(sequences.select("sequence", "key"), "sequence")
        .select("key", "runs", "frequent")
    )


def _with_edit(
    docs: DataFrame, min_chars: int, min_lines: int, min_copies: int
) -> tuple[DataFrame, str]:
    """Add a struct of the edited text and removal counts; return the DataFrame and column name."""
    edit_col = unique_column_name("edit", docs)
    repeated_runs = find_repeated_runs(docs, min_copies).select(
        "key", F.struct("runs", "frequent").alias(edit_col)
    )
    docs_with_runs = join_by_document(docs, repeated_runs, "left")
    remove_runs = partial(_remove_runs_batch, min_chars=min_chars, min_lines=min_lines)
    text = F.when(F.col("text").isNotNull(), sanitized_text())
    return_type = "text string, removed_lines int, removed_runs int"
    return (
        docs_with_runs.withColumn(
            edit_col, sliced_udf(lambda: remove_runs, return_type, text, edit_col)
        ),
        edit_col,
    )


def _hash_lines(texts: pa.Array) -> pa.Array:
    """Hash each non-blank line to 128 bits; 64-bit hashes would collide in a large corpus."""
    stripped_lines = (map(str.strip, text.split("\n")) for text in texts.to_pylist())
    hashes = [
        [xxhash.xxh3_128_digest(line.encode()) for line in lines if line]
        for lines in stripped_lines
    ]
    return pa.array(hashes, pa.list_(pa.binary()))


def _remove_runs_batch(
    texts: pa.Array, repeats: pa.Array, min_chars: int, min_lines: int
) -> pa.Array:
    edits = [
        (
            _remove_runs_from_text(text, doc_repeats, min_chars, min_lines)
            if doc_repeats
            else (text, 0, 0)
        )
        for text, doc_repeats in zip(
            texts.to_pylist(), repeats.to_pylist(), strict=True
        )
    ]
    return pa.array(edits, _EDIT_TYPE)


def _remove_runs_from_text(
    text: str, doc_repeats: dict[str, list], min_chars: int, min_lines: int
) -> tuple[str, int, int]:
    lines = text.split("\n")
    nonblank_indexes = [i for i, line in enumerate(lines) if line.strip()]
    char_offsets = [
        0,
        *itertools.accumulate(len(lines[i].strip()) for i in nonblank_indexes),
    ]
    output_lines, cursor, removed_runs = [], 0, 0
    spans = _find_removable_spans(
        doc_repeats["runs"], set(doc_repeats["frequent"] or ()), char_offsets, min_chars
    )
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        # Runs can overlap, so a span of frequent lines may already have been removed by another run.
        if end - start >= min_lines and nonblank_indexes[end - 1] >= cursor:
            output_lines += lines[cursor : nonblank_indexes[start]]
            cursor = nonblank_indexes[end - 1] + 1
            removed_runs = removed_runs + 1
    output_lines += lines[cursor:]
    return "\n".join(output_lines), len(lines) - len(output_lines), removed_runs


def _find_removable_spans(
    runs: list[dict[str, int]],
    frequent_lines: set[int],
    char_offsets: list[int],
    min_chars: int,
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each long run and each span of frequent lines in a short run."""
    for run in runs:
        start = run["first"]
        end = run["first"] + run["length"]
        if char_offsets[end] - char_offsets[start] >= min_chars:
            yield start, end
            continue
        for is_frequent, group in itertools.groupby(
            range(start, end), frequent_lines.__contains__
        ):
            if is_frequent:
                line_indexes = list(group)
                yield line_indexes[0], line_indexes[-1] + 1
