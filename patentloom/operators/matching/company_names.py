"""Company entity resolution by exact and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.strings import is_non_empty, null_as_empty
from patentloom.model import Tables
from patentloom.operators import facts
from patentloom.operators.relational.components import connected_components
from patentloom.operators.relational.joins import skew_join
from patentloom.runtime.scratch import materialize

# Legal forms are ignored in matching because they do not distinguish companies.
LEGAL_FORMS = ("inc", "llc", "ltd", "co", "corp", "corporation", "gmbh", "ag", "sa")

# In shorter names, a one-character difference is more likely a different company than a typo.
MIN_FUZZY_NAME_LENGTH = 10


def normal_name(name: Column | str) -> Column:
    """Normalize a name to lowercase alphanumeric words, with legal forms removed."""
    words = F.regexp_extract_all(
        F.lower(null_as_empty(name)), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.array_join(F.filter(words, lambda word: ~word.isin(*LEGAL_FORMS)), " ")


def company_name_groups(tables: Tables) -> DataFrame:
    """Return each company's match group with its lowest id, size and distinct patent count.

    Two companies match if their normalized names are equal, or are one edit apart and both at least
    ``MIN_FUZZY_NAME_LENGTH`` characters long. Matches are grouped transitively.
    """
    companies = materialize(
        tables.companies.select("company_id", normal_name("name").alias("normal_name"))
    )
    distinct_names = materialize(
        companies.filter(is_non_empty("normal_name"))
        .groupBy("normal_name")
        .agg(F.min("company_id").alias("spelling_id"))
    )
    name_components = connected_components(
        distinct_names, "spelling_id", _find_single_edit_edges(distinct_names)
    )
    members = materialize(
        skew_join(companies, name_components, "normal_name", "left").select(
            "company_id",
            "normal_name",
            F.coalesce("component", "company_id").alias("group_id"),
        )
    )
    group_patents = skew_join(
        tables.patent_company, members.drop("normal_name"), "company_id"
    )
    groups = (
        members.groupBy("group_id")
        .agg(F.count("*").alias("group_size"))
        .join(facts.patent_counts(group_patents, "group_id"), "group_id", "left")
    )
    return skew_join(members, groups, "group_id").select(
        *members.columns,
        "group_size",
        F.coalesce("patent_count", F.lit(0)).alias("group_patents"),
    )


def _find_single_edit_edges(distinct_names: DataFrame) -> DataFrame:
    """Return edges connecting long names that are one edit apart, without pairwise comparison.

    Each name generates patterns with a wildcard substituted or inserted at one position. Two names
    share a pattern if and only if they are one edit apart, and each pattern matches at most one
    name per character of the alphabet.
    """
    name = F.col("normal_name")
    wildcard_pos = F.col("cut")
    prefix = F.left(name, F.shiftright(wildcard_pos, 1))
    suffix = F.substr(name, F.shiftright(wildcard_pos + 1, 1) + 1)
    # Hash each pattern to 128 bits so that long names do not increase the shuffle size.
    digest = [
        F.xxhash64(F.lit(salt), prefix, suffix).alias(f"half_{salt}") for salt in (0, 1)
    ]
    patterns = (
        distinct_names.filter(F.length(name) >= MIN_FUZZY_NAME_LENGTH)
        .withColumn("cut", F.explode(F.sequence(F.lit(0), 2 * F.length(name))))
        .select(*digest, F.col("spelling_id").alias("b"))
    )
    return patterns.select(
        F.min("b").over(Window.partitionBy("half_0", "half_1")).alias("a"), "b"
    )
