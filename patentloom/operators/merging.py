"""Incremental merges of a cleaned release into existing tables.

A merge returns a *patch*: the rows of each changed key, tagged with an ``action``. Stored rows whose
keys are not in the release are scanned but rarely shuffled and never returned. Each merge is
idempotent: once its patch is applied, merging the same release produces an empty patch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.strings import empty_as_null
from patentloom.model import TEXT
from patentloom.operators.relational.joins import (
    HotKeys,
    skew_join,
    prefilter_by_keys,
    with_keys,
)
from patentloom.operators.relational.sets import union_all
from patentloom.runtime.sizes import is_small, materialize_for_size_stats

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT, DELETED = "kept", "deleted"


def apply_patches(
    stored: DataFrame, patches: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Apply patches, ordered oldest first, taking each key's rows from its latest patch."""
    if not patches:
        return stored
    changes = union_all(
        patch.withColumn("_patch", F.lit(i)) for i, patch in enumerate(patches)
    )
    unchanged_df = skew_join(stored, changes.select(*key), key, "left_anti")
    if len(patches) > 1:
        latest_patch = changes.groupBy(*key).agg(F.max("_patch").alias("_last"))
        changes = skew_join(changes, latest_patch, key).filter(
            F.col("_patch") == F.col("_last")
        )
    current_df = changes.filter(F.col("action") != DELETED)
    return unchanged_df.select(stored.columns).union(current_df.select(stored.columns))


def upsert(
    stored: DataFrame, release: DataFrame, key: str, remember: Sequence[str] = ()
) -> DataFrame:
    """Return the rows inserted or updated by a merge on ``key``, which must be unique on both sides.

    Releases often omit fields, so a null or empty incoming value never overwrites a stored one.
    No rows are deleted.

    Args:
        stored: The existing rows.
        release: The incoming rows; only its columns are merged.
        key: The merge key column.
        remember: Columns whose stored value is also returned, as ``previous_<column>``.
    """
    fields = [field for field in release.schema if field.name != key]
    value_cols = [field.name for field in fields]
    incoming_cols = [
        (
            empty_as_null(field.name).alias(field.name)
            if field.dataType == TEXT
            else field.name
        )
        for field in fields
    ]
    old_df = prefilter_by_keys(stored, release.select(key)).select(
        key, F.struct(*value_cols).alias("old")
    )
    new_df = release.select(key, F.struct(*incoming_cols).alias("new"))

    merged_cols = [
        F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in value_cols
    ]
    action = F.when(F.col("old").isNull(), INSERTED).otherwise(UPDATED).alias("action")
    previous_cols = [
        F.col(f"old.{name}").alias(f"previous_{name}") for name in remember
    ]
    changed_df = new_df.join(old_df, key, "left").filter(
        ~F.struct(*merged_cols).eqNullSafe(F.col("old"))
    )
    return changed_df.select(key, *merged_cols, *previous_cols, action)


def replace_groups(stored: DataFrame, release: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a patch that replaces the rows for each of ``keys`` with its release rows, if any.

    The comparison covers all columns, is null-safe and counts duplicates. Each row is marked as
    kept, inserted or deleted; keys with no changes are omitted.
    """
    key_cols, columns = keys.columns, release.columns
    existing_df = prefilter_by_keys(stored.select(columns), keys).withColumn(
        "is_new", F.lit(False)
    )
    combined_df = existing_df.union(release.withColumn("is_new", F.lit(True)))
    target_keys = keys.distinct().withColumn("is_named", F.lit(True))
    old_count, new_count = F.col("old"), F.col("new")

    def count_old_and_new(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return (
            df.join(keys_df, key_cols, "left")
            .filter(F.col("is_new") | F.col("is_named"))
            .groupBy(columns)
            .agg(
                F.count_if(~F.col("is_new")).alias("old"),
                F.count_if("is_new").alias("new"),
            )
        )

    def repeat(action: str, count: Column) -> Column:
        return F.array_repeat(F.lit(action), count.cast("int"))

    # The comparison reuses a single shuffle by key. Only hot keys are compared across tasks.
    salt_buckets = (
        None if is_small(combined_df) else HotKeys(combined_df, *key_cols).parts
    )
    is_hot = F.lit(False) if salt_buckets is None else salt_buckets > 1
    has_changes = F.bool_or(old_count != new_count).over(Window.partitionBy(key_cols))
    counts_df = count_old_and_new(
        combined_df.filter(~is_hot).repartition(*key_cols), target_keys
    ).dropna(subset=key_cols)
    changed_df = (
        counts_df.withColumn("differs", has_changes).filter("differs").drop("differs")
    )
    if salt_buckets is not None:
        counts_df = materialize_for_size_stats(
            count_old_and_new(
                combined_df.filter(is_hot), F.broadcast(target_keys.filter(is_hot))
            )
        )
        changed_keys = F.broadcast(
            counts_df.filter(old_count != new_count).select(key_cols).distinct()
        )
        changed_df = changed_df.unionByName(counts_df.join(changed_keys, key_cols))
    actions = (
        repeat(KEPT, F.least(old_count, new_count)),
        repeat(INSERTED, new_count - old_count),
        repeat(DELETED, old_count - new_count),
    )
    return changed_df.select(*columns, F.explode(F.concat(*actions)).alias("action"))


def patent_ownership_by_year(
    patents: DataFrame, patent_company: DataFrame
) -> DataFrame:
    """Return distinct ``patent_id, company_id, year`` rows for patents with an owner and a year."""
    patent_years = patents.select("patent_id", "year").dropna()
    links = patent_company.select("patent_id", "company_id").dropna()
    return skew_join(
        links.distinct(), patent_years, "patent_id", hot=HotKeys(links, "patent_id")
    )


def adjust_counts(counts: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Return a patch that adjusts each group's ``patent_count`` for the removed and added rows.

    The other columns of ``counts`` form the grouping key. Groups that drop to zero are deleted.
    """
    group_cols = [name for name in counts.columns if name != "patent_count"]
    signed_dfs = [
        removed.withColumn("sign", F.lit(-1)),
        added.withColumn("sign", F.lit(1)),
    ]
    deltas = union_all(signed_dfs).groupBy(*group_cols).agg(F.sum("sign").alias("move"))
    deltas = materialize_for_size_stats(deltas.filter(F.col("move") != 0))
    old_count = F.col("patent_count")
    new_count = F.coalesce(old_count, F.lit(0)) + F.col("move")
    action = (
        F.when(old_count.isNull(), INSERTED)
        .when(new_count == 0, DELETED)
        .otherwise(UPDATED)
    )
    return deltas.join(
        prefilter_by_keys(counts, deltas.select(group_cols)), group_cols, "left"
    ).select(*group_cols, new_count.alias("patent_count"), action.alias("action"))


def update_ownership_history(
    history: DataFrame, patents: DataFrame, owners: DataFrame, release_number: int
) -> DataFrame:
    """Return a patch that records ``owners`` as the only owners of ``patents`` as of a release.

    The history is an SCD Type 2 table with one row per continuous range of releases in which a
    company owns a patent. Closing a range sets its ``to_release``. A new range is marked
    ``transferred`` if another range for the same patent closes in that release.
    """
    key_cols = ["patent_id", "company_id"]
    patent_ids = patents.select("patent_id")
    active_df = with_keys(history.filter(F.col("to_release").isNull()), patent_ids)
    incoming_df = with_keys(owners.select(key_cols).dropna(), patent_ids).distinct()
    joined_df = materialize_for_size_stats(
        active_df.join(incoming_df.withColumn("owns", F.lit(True)), key_cols, "full")
    )

    closed_df = joined_df.filter(F.col("owns").isNull())
    lost_owner_flags = closed_df.select(
        "patent_id", F.lit(True).alias("lost_owner")
    ).distinct()
    opened_df = skew_join(
        joined_df.filter(F.col("from_release").isNull()),
        lost_owner_flags,
        "patent_id",
        "left",
    )
    insert_values = {
        "from_release": F.lit(release_number),
        "transferred": F.col("lost_owner").isNotNull(),
    }
    changes = [
        closed_df.withColumns(
            {"to_release": F.lit(release_number), "action": F.lit(UPDATED)}
        ),
        opened_df.withColumns({**insert_values, "action": F.lit(INSERTED)}),
    ]
    return union_all(changes).select(*history.columns, "action")
