"""Weighted mixing of data sources into shards of fixed-length blocks.

Tokens are words delimited by ASCII whitespace. Each source's documents are concatenated in a seeded
order and split into blocks. Each output shard samples how many of its slots go to each source. A
source's n-th slot is mapped to a block by a per-source, per-epoch permutation, so blocks are
sampled without replacement within an epoch. Only counts and spans are shuffled until the text is
requested.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.llm.batches import lengths_to_offsets, sliced_udf
from patentloom.llm.documents import document_key, deduplicate_by_key, sanitized_text
from patentloom.llm.hashing import mix64
from patentloom.llm.mixing_draws import (
    compute_capped_targets,
    sample_source_counts,
    permute,
)
from patentloom.operators.relational.joins import HotKeys, skew_join
from patentloom.operators.relational.ordering import with_offsets
from patentloom.runtime.parallelism import spread, task_count
from patentloom.runtime.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Every shard samples from all sources, so tasks hold the full list and its size must be bounded.
MOST_SOURCES = 100_000
# Sampling is hierarchical: each shard range is split into this many subranges, in parallel.
SHARD_FAN_OUT = 64

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

_RUNS = "shard long, first array<long>, counts array<long>"
_SLOTS = "shard long, slot long, number long, epoch long, block long, length long"


@dataclass(frozen=True)
class MixtureConfig:
    """Size and layout settings for a mixture.

    Attributes:
        total_share: Size of the mixture, as a multiple of the total size of all sources.
        max_epochs: Maximum number of passes over any source.
        block_words: Words per block. Only a source's last block in an epoch can be shorter.
        shard_blocks: Blocks per shard. The last shard may have fewer.
        seed: Random seed for the packing order, sampling and permutations.
    """

    total_share: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.total_share, self.max_epochs, self.seed) < 0:
            raise ValueError("the share, the epochs and the seed cannot be negative")
        if min(self.block_words, self.shard_blocks) < 1:
            raise ValueError("blocks and shards cannot be empty")


class Mixture:
    """A reproducible mixture of documents with ``doc_id``, ``text`` and ``source``.

    Each source contributes its target size, rounded down to whole words. Null is treated as its own
    source. Null and empty texts have size 0 and are never sampled; long texts span multiple blocks.
    Every row counts, including duplicates and rows with a null ID. Other columns may have any name,
    and empty input produces empty output.

    Args:
        docs: Input documents.
        weights: A mapping from source to weight, where unlisted sources default to 0, or a function
            that returns the weights given all sources, sorted by code point with null last.
        recipe: Size and layout settings.

    Raises:
        ValueError: If a weight is negative, or there are more than ``MOST_SOURCES`` sources.
    """

    def __init__(
        self, docs: DataFrame, weights: Weights, recipe: MixtureConfig = MixtureConfig()
    ) -> None:
        self._docs, self._recipe = docs, recipe
        self._key = document_key().withField("source", F.col("source"))
        word_count = F.regexp_count(sanitized_text(), F.lit(WORD)).cast("long")
        input_df = spread(docs.select("doc_id", "text", "source"))
        doc_sizes = materialize(
            input_df.select(self._key.alias("key"), word_count.alias("size"))
        )

        sources, sizes = _collect_source_sizes(doc_sizes)
        source_weights = (
            weights(sources)
            if callable(weights)
            else [weights.get(s, 0) for s in sources]
        )
        if any(weight < 0 for weight in source_weights):
            raise ValueError("weights cannot be negative")
        targets = compute_capped_targets(
            sizes, source_weights, recipe.total_share, recipe.max_epochs
        )

        self._layout = materialize(
            _with_word_offsets(doc_sizes, sources, sizes, targets, recipe.seed)
        )
        target_words = np.array([math.floor(target) for target in targets], np.int64)
        self._slots = _sample_slots(
            docs.sparkSession, np.array(sizes, np.int64), target_words, recipe
        )

    def usage(self) -> DataFrame:
        """Return each row's ``size``, its source's size and ``target``, and the words ``taken``."""
        span_length = F.col("end_word") - F.col("first_word")
        sampled_counts = (
            self._spans()
            .groupBy("start", "size")
            .agg(F.sum(span_length).alias("taken"))
        )
        usage_df = self._layout.filter("size > 0").join(
            sampled_counts, ["start", "size"], "left"
        )
        return usage_df.unionByName(
            self._layout.filter("size = 0"), allowMissingColumns=True
        ).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "key.source",
        )

    def blocks(self) -> DataFrame:
        """Return one block per ``shard`` and ``slot``, with its ``source`` and ``passages``.

        Each passage holds a ``doc_id`` and the part of that document's ``text`` in the block.
        """
        passage = F.struct("start", "key.doc_id", F.col("texts").alias("text"))
        sorted_passages = F.sort_array(F.collect_list(passage))
        return (
            self._cut(whole=False)
            .select("key", "start", F.inline(F.arrays_zip("spans", "texts")))
            .groupBy("spans.shard", "spans.slot", "key.source")
            .agg(
                F.transform(sorted_passages, lambda x: x.dropFields("start")).alias(
                    "passages"
                )
            )
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with only the sampled ``text``.

        Fully sampled texts are unchanged. Non-adjacent spans are joined with newlines.
        """
        row = F.col("row").withField("text", F.array_join("texts", "\n"))
        return self._cut(whole=True).select(row.alias("row")).select("row.*")

    def _spans(self) -> DataFrame:
        """Join slots to documents by block index and compute each document's word span per block."""
        block_words = self._recipe.block_words
        offset = F.col("offset")
        block_ids = F.expr(
            f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
        )
        doc_blocks = self._layout.filter("size > 0").withColumn(
            "block", F.explode(block_ids)
        )
        block_start = F.col("block") * block_words - offset
        # Force a sort-merge join: the slots are generated from a single row, so Spark would
        # underestimate their size and broadcast them.
        return (
            doc_blocks.join(self._slots.hint("merge"), ["number", "block"])
            .withColumn("first_word", F.greatest(block_start, F.lit(0)))
            .withColumn("end_word", F.least(block_start + F.col("length"), "size"))
            .filter("first_word < end_word")
        )

    def _cut(self, whole: bool) -> DataFrame:
        """Return the ``row``, ``spans`` and extracted ``texts`` per sampled document and epoch."""
        span = F.struct("first_word", "end_word", "shard", "slot")
        doc_spans = self._spans().groupBy("start", "key", "size", "epoch")
        doc_spans = doc_spans.agg(F.sort_array(F.collect_list(span)).alias("spans"))
        unique_docs = deduplicate_by_key(self._docs, self._key)
        joined = skew_join(
            doc_spans, unique_docs, "key", hot=HotKeys(self._layout, "key")
        )
        extract_spans = partial(_extract_text_spans, join_adjacent=whole)
        text = F.make_valid_utf8("row.text")
        texts = sliced_udf(
            lambda: extract_spans, "array<string>", text, "size", "spans"
        )
        return joined.withColumn("texts", texts)


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[Source], list[int]]:
    totals = doc_sizes.groupBy("key.source").agg(F.sum("size").alias("size"))
    rows = totals.orderBy(F.asc_nulls_last("source")).limit(MOST_SOURCES + 1).collect()
    if len(rows) > MOST_SOURCES:
        raise ValueError(
            f"a mixture has at most {MOST_SOURCES} sources; group them first"
        )
    return [row["source"] for row in rows], [row["size"] for row in rows]


def _with_word_offsets(
    doc_sizes: DataFrame,
    sources: list[Source],
    sizes: list[int],
    targets: Sequence,
    seed: int,
) -> DataFrame:
    """Add each document's word offset in the corpus (``start``) and in its source (``offset``)."""
    source_lookup = {
        "source": pa.array(sources, pa.string()),
        "number": np.arange(len(sources)),
        "source_size": pa.array(sizes, pa.int64()),
        "source_start": lengths_to_offsets(sizes)[:-1],
        "target": pa.array(map(float, targets), pa.float64()),
    }
    source_lookup = F.broadcast(
        doc_sizes.sparkSession.createDataFrame(pa.table(source_lookup))
    )
    joined = doc_sizes.join(
        source_lookup, F.col("key.source").eqNullSafe(source_lookup["source"])
    ).drop("source")
    sort_keys = ["number", F.xxhash64(F.lit(seed), "key"), "key"]
    doc_offsets = with_offsets(joined, sort_keys, "size", "start")
    return doc_offsets.withColumn(
        "offset", F.col("start") - F.col("source_start")
    ).drop("source_start")


def _sample_slots(
    spark: SparkSession, sizes: np.ndarray, wanted: np.ndarray, recipe: MixtureConfig
) -> DataFrame:
    """Assign a source ``number``, ``epoch``, ``block`` and ``length`` to each slot of each shard."""
    full_epochs, remaining_words = np.divmod(wanted, np.maximum(sizes, 1))
    quotas = full_epochs * -(-sizes // recipe.block_words) + -(
        -remaining_words // recipe.block_words
    )
    if not quotas.any():
        return spark.createDataFrame([], _SLOTS)
    root_range = {"shard": [0], "first": [np.zeros_like(quotas)], "counts": [quotas]}
    shard_ranges = spark.createDataFrame(pa.table(root_range))
    n_shards = math.ceil(quotas.sum() / recipe.shard_blocks)
    range_sizes = [1]
    while range_sizes[-1] * SHARD_FAN_OUT < n_shards:
        range_sizes.append(range_sizes[-1] * SHARD_FAN_OUT)
    for range_size in reversed(range_sizes):
        subranges = shard_ranges.mapInArrow(
            partial(_split_shard_ranges, shards=range_size, recipe=recipe), _RUNS
        )
        shard_ranges = subranges.repartition(
            min(task_count(spark), math.ceil(n_shards / range_size))
        )
    return shard_ranges.mapInArrow(
        partial(_fill_shards, sizes=sizes, wanted=wanted, recipe=recipe), _SLOTS
    )


def _iter_shard_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each range's first shard with its per-source slot offsets and slot counts."""
    for batch in batches:
        for shard, slot_offsets, counts in zip(*batch.columns, strict=True):
            yield shard.as_py(), slot_offsets.values.to_numpy(), counts.values.to_numpy()


def _split_shard_ranges(
    batches: Iterator[pa.RecordBatch], shards: int, recipe: MixtureConfig
) -> Iterator[pa.RecordBatch]:
    """Distribute each range's slots across subranges of ``shards`` shards."""
    for shard, slot_offsets, quotas in _iter_shard_ranges(batches):
        while quotas.any():
            rng = np.random.default_rng([recipe.seed, shards, shard])
            counts = sample_source_counts(rng, shards * recipe.shard_blocks, quotas)
            yield pa.record_batch(
                {"shard": [shard], "first": [slot_offsets], "counts": [counts]}
            )
            shard = shard + shards
            slot_offsets = slot_offsets + counts
            quotas = quotas - counts


def _fill_shards(
    batches: Iterator[pa.RecordBatch],
    sizes: np.ndarray,
    wanted: np.ndarray,
    recipe: MixtureConfig,
) -> Iterator[pa.RecordBatch]:
    block_words = recipe.block_words
    source_keys = np.random.default_rng(recipe.seed).integers(
        2**64, size=len(sizes), dtype="u8"
    )
    for shard, slot_offsets, counts in _iter_shard_ranges(batches):
        source = np.repeat(np.arange(len(counts)), counts)
        source_slot = (slot_offsets - lengths_to_offsets(counts)[:-1])[
            source
        ] + np.arange(len(source))
        size = sizes[source]
        epoch, position = np.divmod(source_slot, -(-size // block_words))
        # Keep a source's partial block last in each epoch, so every slot's word offset is known.
        length = np.minimum(
            np.minimum(size, wanted[source] - epoch * size) - position * block_words,
            block_words,
        )
        block = position.copy()
        is_full_block = position < size // block_words
        keys = mix64(source_keys[source] + epoch.astype(np.uint64))
        block[is_full_block] = permute(
            position[is_full_block],
            size[is_full_block] // block_words,
            keys[is_full_block],
        )
        yield pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([recipe.seed, 0, shard]).permutation(
                    len(source)
                ),
                "number": source,
                "epoch": epoch,
                "block": block,
                "length": length,
            }
        )


def _extract_text_spans(
    texts: pa.Array, sizes: pa.Array, spans: pa.Array, join_adjacent: bool
) -> pa.Array:
    def extract_spans(
        text: str, word_count: int, doc_spans: list[dict[str, int]]
    ) -> list[str]:
        word_ranges = []
        for span in doc_spans:
            if (
                join_adjacent
                and word_ranges
                and word_ranges[-1][1] == span["first_word"]
            ):
                word_ranges[-1][1] = span["end_word"]
            else:
                word_ranges.append([span["first_word"], span["end_word"]])
        if word_ranges == [[0, word_count]]:
            return [text]
        char_spans = (word.span() for word in re.finditer(WORD, text))
        word_bounds = np.fromiter(char_spans, np.dtype((np.int32, 2)), word_count)
        return [
            text[word_bounds[start, 0] : word_bounds[end - 1, 1]]
            for start, end in word_ranges
        ]

    columns = (column.to_pylist() for column in (texts, sizes, spans))
    return pa.array(map(extract_spans, *columns), pa.list_(pa.string()))
