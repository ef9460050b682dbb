"""Synthetic inventors, companies and links, for runs without the large entity feeds.

All random values are hashes of the seed and the row, so the output is deterministic.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.functions.arrays import string_array_literal
from patentloom.functions.draws import uniform_int, element_at_index, uniform, zipf_rank
from patentloom.operators import name_pools as pools
from patentloom.operators.relational.joins import HotKeys, skew_join
from patentloom.operators.relational.ordering import number_rows
from patentloom.settings import DEFAULT_SEED

FALLBACK_COUNTRY = "US"

# Probabilities that a company name is a bare base name, and that any other name has a prefix.
BASE_NAME_PROBABILITY = 0.35
PREFIX_PROBABILITY = 0.3

# Probabilities of 0, 1, 2, ... draws per patent, and Zipf exponents that skew draws to low ids.
INVENTOR_DRAW_PROBABILITIES = (0, 1 / 3, 1 / 3, 1 / 3)
COMPANY_DRAW_PROBABILITIES = (1 / 15, 3 / 5, 1 / 3)
INVENTOR_EXPONENT = 0.8
COMPANY_EXPONENT = 0.7

_NUM_BASE_NAMES = len(pools.COMPANY_BASES)
_NUM_SUFFIXED_NAMES = _NUM_BASE_NAMES * len(pools.COMPANY_SUFFIXES)
_NUM_PREFIXED_NAMES = _NUM_SUFFIXED_NAMES * len(pools.COMPANY_PREFIXES)
NUM_POSSIBLE_COMPANY_NAMES = _NUM_BASE_NAMES + _NUM_SUFFIXED_NAMES + _NUM_PREFIXED_NAMES


def synth_inventors(
    locations: DataFrame, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``count`` inventors, with countries from uniformly sampled ``locations`` rows."""

    def sample_from(pool: tuple[str, ...], salt: str) -> Column:
        return element_at_index(pool, uniform_int(len(pool), seed, salt, "id"))

    numbered_locations = number_rows(
        locations.select("row_no", "country"), ["row_no"], "home"
    ).drop("row_no")
    first_name = sample_from(pools.FIRST_NAMES, "first name")
    last_name = sample_from(pools.LAST_NAMES, "last name")
    inventors = locations.sparkSession.range(count).select(
        F.format_string("INV%07d", "id").alias("inventor_id"),
        F.concat_ws(" ", first_name, last_name).alias("name"),
        (uniform_int(locations.count(), seed, "home", "id") + 1).alias("home"),
    )
    return skew_join(inventors, numbered_locations, "home", "left").select(
        "inventor_id",
        "name",
        F.coalesce("country", F.lit(FALLBACK_COUNTRY)).alias("country"),
    )


def synth_companies(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``count`` uniquely named companies, adding serial numbers once names run out.

    Redrawing on every duplicate name is weighted sampling without replacement. That is equivalent
    to sorting all names by an exponential variate divided by their probability (Efraimidis and
    Spirakis, 2006), which needs no loop.
    """
    sort_key = -F.log1p(-uniform(seed, "company name", "name")) / F.col("chance")
    name_index = F.row_number().over(Window.orderBy(sort_key, "name")) - 1
    names = _possible_company_names(spark).select("name", name_index.alias("turn"))

    cycle = F.floor(F.col("id") / NUM_POSSIBLE_COMPANY_NAMES)
    return (
        spark.range(count)
        .withColumn("turn", F.col("id") % NUM_POSSIBLE_COMPANY_NAMES)
        .join(F.broadcast(names), "turn")
        .select(
            F.format_string("CMP%06d", "id").alias("company_id"),
            F.concat_ws(" ", "name", F.when(cycle > 0, cycle + 1)).alias("name"),
        )
    )


def _possible_company_names(spark: SparkSession) -> DataFrame:
    """Return every possible company ``name`` with its sampling probability (``chance``)."""

    def explode_pool(pool: tuple[str, ...]) -> Column:
        return F.explode(string_array_literal(pool))

    def with_probability(df: DataFrame, name: Column, probability: float) -> DataFrame:
        return df.select(name.alias("name"), F.lit(probability).alias("chance"))

    bases = spark.range(1, numPartitions=1).select(
        explode_pool(pools.COMPANY_BASES).alias("base")
    )
    suffixed = bases.withColumn("suffix", explode_pool(pools.COMPANY_SUFFIXES))
    prefixed = suffixed.withColumn("prefix", explode_pool(pools.COMPANY_PREFIXES))
    compound_name = F.concat_ws(" ", F.substring_index("base", " ", 1), "suffix")
    compound_probability = 1 - BASE_NAME_PROBABILITY
    return (
        with_probability(bases, F.col("base"), BASE_NAME_PROBABILITY / _NUM_BASE_NAMES)
        .union(
            with_probability(
                suffixed,
                compound_name,
                compound_probability * (1 - PREFIX_PROBABILITY) / _NUM_SUFFIXED_NAMES,
            )
        )
        .union(
            with_probability(
                prefixed,
                F.concat("prefix", compound_name),
                compound_probability * PREFIX_PROBABILITY / _NUM_PREFIXED_NAMES,
            )
        )
    )


def synth_inventor_links(
    patents: DataFrame,
    inventors: DataFrame,
    exponent: float = INVENTOR_EXPONENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Link every patent to one to three inventors, sampled from a Zipf distribution."""
    return _sample_links(
        patents, inventors, "inventor_id", INVENTOR_DRAW_PROBABILITIES, exponent, seed
    )


def synth_company_links(
    patents: DataFrame,
    companies: DataFrame,
    exponent: float = COMPANY_EXPONENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Link every patent to at most two companies, sampled from a Zipf distribution."""
    return _sample_links(
        patents, companies, "company_id", COMPANY_DRAW_PROBABILITIES, exponent, seed
    )


def _sample_links(
    patents: DataFrame,
    entities: DataFrame,
    id_col: str,
    draw_probabilities: tuple[float, ...],
    exponent: float,
    seed: int,
) -> DataFrame:
    """Sample Zipf ranks for each patent, then join them to the entities ranked by id."""
    num_entities = max(entities.count(), 1)
    random_value = uniform(seed, f"{id_col} draws", "patent_id")
    draw_count = sum(
        (random_value >= bound).cast("int")
        for bound in accumulate(draw_probabilities[:-1])
    )
    ranks = F.transform(
        F.array_repeat("patent_id", draw_count),
        lambda patent_id, draw_index: zipf_rank(
            num_entities, exponent, seed, id_col, patent_id, draw_index
        ),
    )
    sampled_ranks = patents.select(
        "patent_id", F.explode(F.array_distinct(ranks)).alias("rank")
    )
    ranked_entities = number_rows(entities.select(id_col), [id_col], "rank")
    hot_keys = HotKeys(ranked_entities, "rank", weight=F.pow("rank", -exponent))
    return skew_join(sampled_ranks, ranked_entities, "rank", hot=hot_keys).select(
        "patent_id", id_col
    )
