"""Inventor entity resolution: split ids shared by several people and merge ids of the same person.

A *mention* is one inventor id on one patent. Mentions with the same id and name are treated as one
person, unless the id spans too many countries, in which case each mention starts out separate.
Mentions with the same name are then linked, within or across ids, if they share a match key
(``clue``): a common owner plus either a location or a co-inventor. Without the owner, guest
inventors and large cities would transitively link namesakes from many companies. An initial
resolves to the first name of the mentions it shares match keys with, if that name is unambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.strings import is_non_empty, null_as_empty, strip, title_case
from patentloom.operators.cleaning import clean_locations, get_latest_location_countries
from patentloom.operators.graph.coinventors import MAX_TEAM_SIZE
from patentloom.operators.relational.components import connected_components, star_edges
from patentloom.operators.relational.dedup import keep_first
from patentloom.operators.relational.joins import (
    HotKeys,
    join_many_to_many,
    left_join_many,
    skew_join,
    sparse_skew_join,
    prefilter_by_keys,
)
from patentloom.runtime.scratch import dense_scratch, materialize
from patentloom.runtime.sizes import materialize_for_size_stats


@dataclass(frozen=True)
class SuspectIdThresholds:
    """Thresholds for flagging an id as too geographically dispersed to be one person.

    Attributes:
        countries: Minimum number of distinct countries for an id to be flagged.
        home_share: An id is not flagged if any location has at least this share of its mentions
            with a known country.
    """

    countries: int = 5
    home_share: float = 0.5


DEFAULT_SUSPICION = SuspectIdThresholds()


@dense_scratch()
def resolve_people(
    inventor_records: DataFrame,
    location_records: DataFrame,
    owner_records: DataFrame,
    suspicion: SuspectIdThresholds = DEFAULT_SUSPICION,
    team_limit: int = MAX_TEAM_SIZE,
) -> DataFrame:
    """Resolve each mention to a person, returning ``patent_id, inventor_id, person_id, name``.

    Args:
        inventor_records: ``row_no, patent_id, inventor_id, first_name, last_name, location_id``.
        location_records: ``row_no, location_id, country``.
        owner_records: ``row_no, patent_id, company_id``.
        suspicion: Thresholds for splitting an id into individual mentions.
        team_limit: Maximum team size for which co-inventor pairs are generated.
    """
    mentions = materialize(_build_mentions(inventor_records, location_records))
    hot_ids = HotKeys(mentions, "inventor_id")
    suspect_ids = _find_suspect_ids(mentions, suspicion)
    named_mentions = materialize(
        _with_identity_component(
            _with_full_names(mentions, hot_ids), suspect_ids, hot_ids
        )
    )
    match_keys = materialize(
        _by_first_name(
            materialize(_match_evidence(named_mentions, owner_records, team_limit))
        )
    )
    edges = star_edges(match_keys, "clue", "part")
    components = materialize(
        connected_components(match_keys.select("part").distinct(), "part", edges)
    )
    person_id = F.coalesce("component", "part").alias("person_id")
    return sparse_skew_join(named_mentions, components, "part", "left").select(
        "patent_id", "inventor_id", person_id, "name"
    )


@dense_scratch()
def identity_repairs(people: DataFrame) -> DataFrame:
    """Aggregate resolved mentions to one row per id and person, with the repair ``action``.

    The action is ``split`` if the id covers several people, ``merged`` if the person has several
    ids, ``split_and_merged`` if both, and ``kept`` otherwise. ``patents`` counts patents per id and
    person. ``person_patents`` is the person's total, which is what leaderboards should rank by.
    """
    people = materialize(people)
    pair_counts = people.dropna(subset="inventor_id").groupBy(
        "inventor_id", "person_id", "name"
    )
    pair_counts = materialize_for_size_stats(
        pair_counts.agg(F.count("*").alias("patents"))
    )
    split_ids = materialize_for_size_stats(
        pair_counts.groupBy("inventor_id")
        .agg((F.min("person_id") != F.max("person_id")).alias("split"))
        .filter("split")
    )
    per_person = people.groupBy("person_id").agg(
        (F.min("inventor_id") != F.max("inventor_id")).alias("merged"),
        F.count_distinct("patent_id").alias("person_patents"),
    )
    flagged_df = sparse_skew_join(pair_counts, split_ids, "inventor_id", "left")
    flagged_df = skew_join(
        flagged_df, per_person, "person_id", hot=HotKeys(pair_counts, "person_id")
    )
    repair_action = F.concat_ws(
        "_and_", *(F.when(F.col(flag), flag) for flag in ("split", "merged"))
    )
    return flagged_df.select(
        "inventor_id",
        "person_id",
        title_case("name").alias("name"),
        F.when(repair_action == "", "kept").otherwise(repair_action).alias("action"),
        "patents",
        "person_patents",
    )


def _normalize_name(name: str) -> Column:
    """Lowercase a name column, replace each run of non-letters with one space, and trim it."""
    return F.trim(
        F.regexp_replace(F.lower(null_as_empty(name)), r"[^\p{L}\p{M}]+", " ")
    )


def _build_mentions(
    inventor_records: DataFrame, location_records: DataFrame
) -> DataFrame:
    records = inventor_records.select(
        "row_no",
        strip("patent_id").alias("patent_id"),
        "inventor_id",
        _normalize_name("first_name").alias("first"),
        _normalize_name("last_name").alias("last"),
        "location_id",
    ).filter(is_non_empty("patent_id") & F.col("inventor_id").isNotNull())
    countries = get_latest_location_countries(clean_locations(location_records))
    with_country = skew_join(records, countries, "location_id", "left")
    return keep_first(with_country, ["patent_id", "inventor_id"], "row_no").drop(
        "row_no"
    )


def _with_full_names(mentions: DataFrame, hot_ids: HotKeys) -> DataFrame:
    """Add ``name``, expanding compatible initials and partial names to the id's canonical name."""
    is_full_name = (F.length("first") > 1) & is_non_empty("last")
    priority = F.struct(
        is_full_name, "count", F.length(F.concat("first", "last")), "first", "last"
    )
    canonical_names = materialize_for_size_stats(
        mentions.groupBy("inventor_id", "first", "last")
        .count()
        .groupBy("inventor_id")
        .agg(F.max(priority).alias("best"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
        .select("inventor_id", F.struct("best.first", "best.last").alias("usual"))
    )
    with_canonical = sparse_skew_join(
        mentions, canonical_names, "inventor_id", "left", hot_ids
    ).withColumn("usual", F.coalesce("usual", F.struct("first", "last")))

    def is_prefix_match(field: str) -> Column:
        observed = F.col(field)
        canonical = F.col(f"usual.{field}")
        return canonical.startswith(observed) | observed.startswith(canonical)

    matches_canonical = is_prefix_match("first") & is_prefix_match("last")
    spelling = F.when(matches_canonical, F.col("usual")).otherwise(
        F.struct("first", "last")
    )
    name = F.trim(F.concat_ws(" ", spelling["first"], spelling["last"]))
    name_cols = dict(
        name=name,
        usual=matches_canonical,
        first=spelling["first"],
        last=spelling["last"],
    )
    return with_canonical.withColumns(name_cols).drop("country")


def _find_suspect_ids(mentions: DataFrame, suspicion: SuspectIdThresholds) -> DataFrame:
    located_df = mentions.dropna(subset="country")
    countries_by_id = located_df.groupBy("inventor_id").agg(
        F.collect_set("country").alias("countries")
    )
    candidate_ids = countries_by_id.filter(
        F.size("countries") >= suspicion.countries
    ).select("inventor_id")
    located_df = prefilter_by_keys(
        located_df, materialize_for_size_stats(candidate_ids)
    )
    by_location = located_df.groupBy("inventor_id", "country", "location_id")
    is_dispersed = (F.count_distinct("country") >= suspicion.countries) & (
        F.max("count") < suspicion.home_share * F.sum("count")
    )
    return (
        by_location.count()
        .groupBy("inventor_id")
        .agg(is_dispersed.alias("suspect"))
        .filter("suspect")
    )


def _with_identity_component(
    mentions: DataFrame, suspect_ids: DataFrame, hot_ids: HotKeys
) -> DataFrame:
    """Add ``part``, an initial component id shared by mentions known to be the same person."""
    qualifier = F.when(F.col("suspect"), F.col("patent_id")).when(
        ~F.col("usual"), F.col("name")
    )
    return (
        sparse_skew_join(
            mentions,
            materialize_for_size_stats(suspect_ids),
            "inventor_id",
            "left",
            hot_ids,
        )
        .withColumn("part", F.concat_ws("#", "inventor_id", qualifier))
        .drop("usual")
    )


def _match_evidence(
    mentions: DataFrame, owner_records: DataFrame, team_limit: int
) -> DataFrame:
    """Return ``clue, part, first, is_direct`` for components sharing surname, initial and owner."""
    blocking_key = F.concat_ws(" ", F.left("first", F.lit(1)), "last").alias("block")
    blocked_df = mentions.filter(is_non_empty("name"))
    blocked_df = blocked_df.select(
        "patent_id", "part", "first", "location_id", blocking_key
    )
    owners = owner_records.select(
        strip("patent_id").alias("patent_id"), "company_id"
    ).dropna()
    mention_hot_keys = HotKeys(mentions, "patent_id")
    owner_hot_keys = HotKeys(owners, "patent_id")
    candidates = left_join_many(
        blocked_df, owners.distinct(), "patent_id", mention_hot_keys, owner_hot_keys
    )
    candidates = materialize(_filter_multi_component_blocks(materialize(candidates)))

    location_evidence = candidates.dropna(
        subset=["company_id", "location_id"]
    ).withColumns(
        {"sign": F.concat(F.lit("at "), "location_id"), "is_direct": F.lit(True)}
    )
    signatures = materialize(
        prefilter_by_keys(
            _team_signatures(mentions, team_limit), candidates.select("patent_id")
        )
    )
    team_evidence = join_many_to_many(
        candidates,
        signatures,
        "patent_id",
        HotKeys(candidates, "patent_id"),
        HotKeys(signatures, "patent_id"),
    ).filter(~F.col("sole_witness").eqNullSafe(F.col("part")))
    match_key = F.unhex(
        F.md5(F.concat_ws("\t", "block", null_as_empty("company_id"), "sign"))
    )
    evidence = location_evidence.unionByName(team_evidence.drop("sole_witness"))
    return evidence.select(
        match_key.alias("clue"), "part", "first", "is_direct"
    ).distinct()


def _filter_multi_component_blocks(mentions: DataFrame) -> DataFrame:
    """Drop mentions whose block and company contain only one component, as they cannot match."""
    keyed_df = mentions.withColumn(
        "circle", F.xxhash64("block", null_as_empty("company_id"))
    )
    blocks = keyed_df.groupBy("circle").agg(
        (F.min("part") != F.max("part")).alias("shared")
    )
    shared_blocks = materialize_for_size_stats(blocks.filter("shared").select("circle"))
    return sparse_skew_join(keyed_df, shared_blocks, "circle", "left_semi").drop(
        "circle"
    )


def _team_signatures(mentions: DataFrame, team_limit: int) -> DataFrame:
    """Build the signatures that link each patent to other patents by its non-suspect inventors.

    A team within ``team_limit`` emits one signature per member. A larger team emits a single team
    signature to avoid pairing all its members; any team with an overlapping member also emits that
    signature, marked as indirect. A signature is not evidence for its ``sole_witness``, the only
    member who contributes it.
    """
    trusted_df = mentions.filter(F.col("suspect").isNull()).select("patent_id", "part")
    team_sizes = trusted_df.groupBy("patent_id").count()
    large_teams = materialize_for_size_stats(
        team_sizes.filter(F.col("count") > team_limit).select("patent_id")
    )
    member_signatures = sparse_skew_join(
        trusted_df, large_teams, "patent_id", "left_anti"
    ).select("patent_id", F.concat(F.lit("with "), "part"), F.lit(True), "part")
    large_team_members = sparse_skew_join(
        trusted_df, large_teams, "patent_id", "left_semi"
    ).select("part", "patent_id")
    large_team_members = materialize_for_size_stats(large_team_members)
    trusted_df = prefilter_by_keys(trusted_df, large_team_members.select("part"))
    hot_keys = HotKeys(trusted_df, "part")
    overlap_signatures = (
        join_many_to_many(
            trusted_df,
            large_team_members.toDF("part", "large"),
            "part",
            hot_keys,
            hot_keys,
        )
        .groupBy(
            "patent_id", F.concat(F.lit("near "), "large"), F.expr("large = patent_id")
        )
        .agg(F.when(F.min("part") == F.max("part"), F.min("part")))
    )
    return member_signatures.union(overlap_signatures).toDF(
        "patent_id", "sign", "is_direct", "sole_witness"
    )


def _by_first_name(clues: DataFrame) -> DataFrame:
    """Return ``clue, part`` for match keys that link components, adding first name to the key."""
    full_first_name = F.when(F.length("first") > 1, F.col("first"))
    linking_keys = materialize_for_size_stats(
        clues.groupBy("clue")
        .agg(
            F.min(full_first_name).alias("lowest"),
            F.max(full_first_name).alias("highest"),
            (F.bool_or("is_direct") & (F.min("part") != F.max("part"))).alias("joins"),
        )
        .filter("joins")
    )
    matched_df = materialize(sparse_skew_join(clues, linking_keys, "clue"))
    unambiguous_name = F.when(
        F.min("lowest") == F.max("highest"), F.min("lowest")
    ).alias("only_name")
    resolved_initials = (
        matched_df.filter(full_first_name.isNull())
        .groupBy("part")
        .agg(unambiguous_name)
    )
    match_key = F.struct("clue", F.coalesce("only_name", "first").alias("first")).alias(
        "clue"
    )
    return (
        skew_join(matched_df, resolved_initials, "part", "left")
        .select(match_key, "part")
        .distinct()
    )
