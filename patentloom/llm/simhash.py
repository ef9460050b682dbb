"""SimHash fingerprints (Charikar, 2002) and Hamming search (Manku, Jain and Das Sarma, 2007).

This module uses only built-in Spark functions; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.arrays import count_values
from patentloom.llm.documents import sanitized_text
from patentloom.llm.salting import join_salted, with_salt, salt_bitmask
from patentloom.runtime.parallelism import spread

BITS = 64
TERM_SEPARATOR = r"[\s\p{Punct}]+"

# Each term is packed into one long for sorting: its hash, with its length in the lowest bits.
_MAX_TERM_LENGTH = 15
# Each sum accumulates the weights for two bit positions, one in each half of a long.
_LANES = 32
_LANE_ONES = 1 | 1 << _LANES


@dataclass(frozen=True)
class HammingSearch:
    """Block table configuration for finding all fingerprints within Hamming distance ``radius``.

    A fingerprint is split into ``radius + key_blocks`` blocks. Near duplicates differ in at most
    ``radius`` blocks, so they match on some combination of ``key_blocks`` blocks, and each
    combination defines a table. The defaults give 20 tables with keys of about 32 bits, which suits
    billions of fingerprints. A hot key is split into chunks of about ``chunk_size``, and each pair
    of chunks is compared independently.
    """

    radius: int = 3
    key_blocks: int = 3
    chunk_size: int = 256

    def __post_init__(self) -> None:
        if self.radius < 0 or not 1 <= self.key_blocks <= BITS - self.radius:
            raise ValueError(f"a fingerprint has room for 1 to {BITS} blocks")

    @property
    def masks(self) -> list[int]:
        """Each table's key bitmask (the leading bits of its permutation), as a signed long."""
        num_blocks = self.radius + self.key_blocks
        bounds = [BITS * block // num_blocks for block in range(num_blocks + 1)]
        block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
        unsigned_masks = map(sum, combinations(block_masks, self.key_blocks))
        return [mask - (mask >> BITS - 1 << BITS) for mask in unsigned_masks]


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, text ``sha256`` and 64-bit SimHash ``fingerprint``.

    Text is lower-cased and split into terms on whitespace and punctuation. At each bit position, a
    term adds or subtracts the weight ``length * (1 + ln(count))``, depending on its hash bit.
    Length, capped at 15, is a proxy for rarity, so a fingerprint depends only on its own text.

    A tied bit is 0, so a null or empty text has the fingerprint 0. Texts are never truncated. Rows
    with the same id and text are deduplicated, and ids may be null. Other columns are ignored, and
    empty input produces empty output.
    """

    def pack_term(term: Column) -> Column:
        length = F.least(F.length(term), F.lit(_MAX_TERM_LENGTH))
        return F.xxhash64(term).bitwiseAND(~_MAX_TERM_LENGTH) + length

    terms = F.transform(F.split(F.lower("text"), TERM_SEPARATOR), pack_term)
    weight = F.col("term").bitwiseAND(_MAX_TERM_LENGTH) * (1 + F.log("n"))
    terms_df = (
        spread(docs.select("doc_id", sanitized_text().alias("text")))
        .withColumn("sha256", F.sha2("text", 256))
        .select("doc_id", "sha256", F.inline(count_values(terms, "term")))
        .withColumns({"signs": F.xxhash64("term"), "weight": weight.cast("long")})
    )
    lane_sums = [
        F.expr(
            f"sum((shiftright(signs, {lane}) & {_LANE_ONES}) * weight) AS lane{lane}"
        )
        for lane in range(_LANES)
    ]
    bit_sums = [f"(lane{lane} & {(1 << _LANES) - 1})" for lane in range(_LANES)]
    bit_sums += [f"shiftright(lane{lane}, {_LANES})" for lane in range(_LANES)]
    bits = " | ".join(
        f"shiftleft(bigint(2 * {n} > total), {i})" for i, n in enumerate(bit_sums)
    )
    sums_df = terms_df.groupBy("doc_id", "sha256").agg(
        F.sum("weight").alias("total"), *lane_sums
    )
    return sums_df.select("doc_id", "sha256", F.expr(bits).alias("fingerprint"))


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: about 0.5 for unrelated texts."""
    return 1 - distance(left, right) / BITS


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def find_near_duplicate_pairs(
    df: DataFrame, search: HammingSearch = HammingSearch()
) -> DataFrame:
    """Return each distinct fingerprint pair ``a < b`` within the radius, with its ``distance``.

    Pairs are not expanded to documents; join back to ``df`` on the fingerprint to get those.
    """
    matches_df = _find_matches(_group_by_fingerprint(df), search)
    pairs_df = matches_df.select("fingerprint", F.explode("near.fingerprint")).toDF(
        "a", "b"
    )
    return pairs_df.filter("a < b").withColumn(
        "distance", distance(F.col("a"), F.col("b"))
    )


def with_near_duplicate_stats(
    df: DataFrame, search: HammingSearch = HammingSearch()
) -> DataFrame:
    """Add near-duplicate statistics to the persisted output of :func:`compute_fingerprints`.

    ``n_near`` counts the other rows within the radius, and ``first_near_id`` is the lowest id among
    them and the row itself. Rows with a null fingerprint are dropped.
    """
    distinct_df = _group_by_fingerprint(df)
    match_stats_df = _find_matches(distinct_df, search).select(
        "fingerprint",
        F.aggregate("near.copies", F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "copies"
        ),
        F.array_min("near.first_id").alias("first_id"),
        F.lit(0).alias("salts"),
    )
    totals_df = (
        distinct_df.unionByName(match_stats_df)
        .groupBy("fingerprint")
        .agg(
            (F.sum("copies") - 1).alias("n_near"),
            F.min("first_id").alias("first_id"),
            F.bit_or("salts").alias("salts"),
        )
    )
    salted_df = with_salt(
        df.select("doc_id", "fingerprint", F.struct("*").alias("row")), "doc_id"
    )
    row = F.col("row").withField("n_near", F.col("n_near"))
    row = row.withField("first_near_id", F.col("first_id"))
    return (
        join_salted(salted_df, totals_df, ["fingerprint"])
        .select(row.alias("row"))
        .select("row.*")
    )


def _group_by_fingerprint(df: DataFrame) -> DataFrame:
    non_null_df = df.select("doc_id", "fingerprint").filter(
        F.col("fingerprint").isNotNull()
    )
    return (
        with_salt(non_null_df, "doc_id")
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            salt_bitmask(),
        )
    )


def _find_matches(distinct_df: DataFrame, search: HammingSearch) -> DataFrame:
    """Return rows of a ``fingerprint`` and an array of its ``near`` duplicates.

    A fingerprint's matches may span several rows, but each match appears in exactly one of them.
    """
    masks = F.array(*(F.lit(mask).cast("long") for mask in search.masks))
    entries_df = distinct_df.select(
        "fingerprint",
        F.struct("fingerprint", "copies", "first_id").alias("entry"),
        F.posexplode(masks).alias("table", "mask"),
    )
    entries_df = with_salt(
        entries_df.withColumn("key", F.expr("fingerprint & mask")), "fingerprint"
    )
    shared_keys_df = (
        entries_df.groupBy("table", "key")
        .agg(F.count("*").alias("size"), salt_bitmask())
        .filter("size > 1")
    )
    num_chunks = F.ceil(F.col("size") / search.chunk_size)
    chunk_pairs_df = (
        join_salted(entries_df, shared_keys_df, ["table", "key"])
        .withColumn("own", F.pmod(F.xxhash64("entry.fingerprint"), num_chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .groupBy("table", "key", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list(F.struct("entry.*", "own", "other")).alias("entries"))
    )

    def find_neighbours(entry: Column) -> Column:
        def is_match(candidate: Column) -> Column:
            diff_bits = entry["fingerprint"].bitwiseXOR(candidate["fingerprint"])
            keys_match = F.transform(
                masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
            )
            return (
                (entry["other"] == candidate["own"])
                & F.bit_count(diff_bits).between(1, search.radius)
                & (F.array_position(keys_match, True) == F.col("table") + 1)
            )

        neighbours = F.filter("entries", is_match)
        return F.struct(
            entry["fingerprint"].alias("fingerprint"), neighbours.alias("near")
        )

    matches = F.filter(
        F.transform("entries", find_neighbours), lambda x: F.size(x["near"]) > 0
    )
    return chunk_pairs_df.select(F.inline(matches))
