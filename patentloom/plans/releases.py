"""Incremental jobs that apply a new release to stored tables instead of rebuilding them.

Each job writes only the changed rows in one atomic commit, so an interruption leaves either the old
state or the new one. Jobs are idempotent: applying a release a second time changes nothing.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.strings import is_non_empty
from patentloom.model import STAGED_TABLES, Tables
from patentloom.operators import merging, quality
from patentloom.operators.relational.joins import prefilter_by_keys, with_keys
from patentloom.operators.relational.sets import row_counts
from patentloom.plans.clean import build_tables
from patentloom.runtime.parallelism import run_concurrently
from patentloom.runtime.scratch import dense_scratch, materialize, scratch_scope
from patentloom.runtime.sizes import materialize_for_size_stats
from patentloom.settings import REAL_DATA_SETTINGS, Settings
from patentloom.sources.feeds import FeedSource
from patentloom.sources.patches import PatchedTables, StoredTableSpec, Snapshot
from patentloom.sources.warehouse import COMPANY_YEAR_COUNTS, STORED_TABLES, Warehouse

log = logging.getLogger(__name__)


class TableChange(NamedTuple):
    """Merge metrics for one table."""

    table_name: str
    inserted: int
    updated: int
    deleted: int
    rows_after: int


@scratch_scope()
def upsert_patents(store: PatchedTables, release: DataFrame) -> Snapshot:
    """Upsert cleaned patents into the store's ``patents`` table."""
    patch = merging.upsert(
        store.current().read("patents"), materialize(release), "patent_id"
    )
    return store.write_changes({"patents": patch})


@scratch_scope()
def upsert_inventors(store: PatchedTables, release: DataFrame) -> Snapshot:
    """Upsert inventors with a non-empty name, keeping the stored country if none is provided."""
    stored = store.current().read("inventors")
    named_inventors = materialize(release.filter(is_non_empty("name")))
    patch = merging.upsert(stored, named_inventors, "inventor_id", remember=["country"])
    return store.write_changes({"inventors": patch})


@scratch_scope()
def replace_patent_classes(store: PatchedTables, release: DataFrame) -> Snapshot:
    """Replace the stored CPC classes of each patent that has classes in the release."""
    stored = store.current().read("patent_cpc")
    release = materialize(release)
    patch = merging.replace_groups(
        stored, release, release.select("patent_id").distinct()
    )
    return store.write_changes({"patent_cpc": patch})


@dense_scratch()
def clean_release(
    spark: SparkSession, source: FeedSource, settings: Settings = REAL_DATA_SETTINGS
) -> Tables:
    """Clean a release in isolation and drop the rows that a load would quarantine."""
    cleaned = quality.conform_to_warehouse_schema(
        Tables.of(spark, build_tables(spark, source, settings).tables)
    )

    def get_valid_rows(name: str) -> DataFrame:
        return materialize(quality.validate_table(cleaned, name).accepted)

    return Tables.of(spark, run_concurrently(spark, STAGED_TABLES, get_valid_rows))


@scratch_scope()
@dense_scratch()
def merge_release(warehouse: Warehouse, release: Tables) -> list[TableChange]:
    """Merge :func:`clean_release` output into all warehouse tables and the company-year counts.

    Patents, inventors and companies are upserted, never deleted. Each patent in the release has its
    links replaced; its classes are replaced only if the release has any for it. Because both inputs
    satisfy every constraint, so does the result.
    """
    if COMPANY_YEAR_COUNTS not in warehouse.current():
        _write_initial_counts(warehouse)
    stored = warehouse.tables()
    incoming_ids = release.patents.select("patent_id")
    ids_to_replace = {
        "patent_inventor": incoming_ids,
        "patent_company": incoming_ids,
        "patent_cpc": release.patent_cpc.select("patent_id"),
    }

    def build_patch(name: str) -> DataFrame:
        if name in ids_to_replace:
            return merging.replace_groups(
                stored[name], release[name], ids_to_replace[name]
            )
        if name != COMPANY_YEAR_COUNTS:
            return merging.upsert(stored[name], release[name], *STORED_TABLES[name].key)
        old_years = materialize_for_size_stats(
            with_keys(stored.patents.select("patent_id", "year"), incoming_ids)
        )
        year_patch = merging.upsert(
            old_years, release.patents.select(old_years.columns), "patent_id"
        )
        new_years = merging.apply_patches(
            old_years, [materialize_for_size_stats(year_patch)], ["patent_id"]
        )
        return merging.adjust_counts(
            warehouse.company_year_counts(),
            removed=merging.patent_ownership_by_year(
                old_years, prefilter_by_keys(stored.patent_company, incoming_ids)
            ),
            added=merging.patent_ownership_by_year(new_years, release.patent_company),
        )

    table_names = [*STAGED_TABLES, COMPANY_YEAR_COUNTS]
    snapshot = warehouse.write_changes(
        run_concurrently(warehouse.spark, table_names, build_patch)
    )
    changes = _table_changes(snapshot, table_names)
    log.info("merged %s", changes)
    return changes


def _write_initial_counts(warehouse: Warehouse) -> None:
    counts = warehouse.company_year_counts().withColumn(
        "action", F.lit(merging.INSERTED)
    )
    warehouse.write_changes({COMPANY_YEAR_COUNTS: counts})


def _table_changes(snapshot: Snapshot, table_names: list[str]) -> list[TableChange]:
    by_action = row_counts(
        {name: snapshot.last_changes(name) for name in table_names}, "action"
    ).collect()
    counts = {
        (name, row.action): row[name] for row in by_action for name in table_names
    }
    rows_after = row_counts({name: snapshot.read(name) for name in table_names}).first()
    actions = merging.INSERTED, merging.UPDATED, merging.DELETED
    return [
        TableChange(
            name,
            *(counts.get((name, action), 0) for action in actions),
            rows_after[name],
        )
        for name in table_names
    ]


class CompanyYearCounts:
    """Incrementally maintained patent counts per company and year, for tables outside a warehouse.

    The underlying ownership rows (``holdings``) are stored with the counts. Applying a release
    subtracts its patents' previous contributions and adds their new ones, so it is idempotent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        holdings_spec = StoredTableSpec(
            "patent_id string, company_id string, year int", ["patent_id"]
        )
        table_specs = {
            "holdings": holdings_spec,
            "counts": STORED_TABLES[COMPANY_YEAR_COUNTS],
        }
        self._store = PatchedTables(spark, root, table_specs)

    def is_stored(self) -> bool:
        """Return whether any release has been applied yet."""
        return self._store.log.latest() is not None

    def read(self) -> DataFrame:
        """Return a snapshot of ``company_id, year, patent_count``, unaffected by later releases."""
        return self._store.current().read("counts")

    @scratch_scope()
    def apply_release(self, patents: DataFrame, patent_company: DataFrame) -> None:
        """Replace the stored year and owners of each of ``patents`` and update the counts."""
        incoming_patents = materialize(patents.select("patent_id", "year"))
        holdings = materialize(
            merging.patent_ownership_by_year(incoming_patents, patent_company)
        )
        if not self.is_stored():
            counts = holdings.groupBy("company_id", "year").agg(
                F.count("*").alias("patent_count")
            )
            self._store.write_whole({"holdings": holdings, "counts": counts})
            return
        stored_holdings = self._store.current().read("holdings")
        patch = materialize(
            merging.replace_groups(
                stored_holdings, holdings, incoming_patents.select("patent_id")
            )
        )
        removed = patch.filter(F.col("action") == merging.DELETED)
        added = patch.filter(F.col("action") == merging.INSERTED)
        counts = merging.adjust_counts(self.read(), removed, added)
        self._store.write_changes({"holdings": patch, "counts": counts})


class OwnershipHistory:
    """Patent ownership history across releases (SCD Type 2).

    Each row is one continuous period of a company's ownership: its ``from_release``, its exclusive
    ``to_release`` (null if current), and whether the patent was ``transferred`` from another owner.
    """

    _RUNS = StoredTableSpec(
        "patent_id string, company_id string, "
        "from_release int, to_release int, transferred boolean",
        ["patent_id", "company_id", "from_release"],
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._store = PatchedTables(spark, root, {"runs": self._RUNS})

    def read(self) -> DataFrame:
        """Return all ownership periods."""
        return self._store.current().read("runs")

    def owners_after(self, release: int) -> DataFrame:
        """Return the ``patent_id, company_id`` pairs in effect after ``release`` was applied."""
        has_ended = F.coalesce(F.col("to_release") <= release, F.lit(False))
        active_periods = self.read().filter(
            (F.col("from_release") <= release) & ~has_ended
        )
        return active_periods.select("patent_id", "company_id")

    def last_release(self) -> int | None:
        """Return the latest release that changed the history, or ``None`` if there is none."""
        return (
            self.read().agg(F.max(F.coalesce("to_release", "from_release"))).first()[0]
        )

    @scratch_scope()
    def apply_release(
        self, release: int, patents: DataFrame, owners: DataFrame
    ) -> None:
        """Set the current owners of each of ``patents`` to its rows in ``owners``, possibly none.

        Raises:
            ValueError: If a later release has already been applied.
        """
        last_release = self.last_release()
        if last_release is not None and release < last_release:
            raise ValueError(f"release {release} cannot follow release {last_release}")
        incoming_ids = materialize(patents.select("patent_id").distinct())
        patch = merging.update_ownership_history(
            self.read(), incoming_ids, owners, release
        )
        if last_release is None:
            self._store.write_whole({"runs": patch.drop("action")})
        else:
            self._store.write_changes({"runs": patch})
