"""Tests that release merges and backfills are idempotent and resumable."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from patentloom.operators import merging, quality
from patentloom.operators.analytics.leaderboards import top_companies
from patentloom.plans import releases, report
from patentloom.plans.backfill import Backfill
from patentloom.plans.refresh import Workspace
from patentloom.queries import releases as queries
from patentloom.runtime import files
from patentloom.settings import YearWindow
from patentloom.sources import patches
from patentloom.sources.datasets import DataFolder
from patentloom.sources.patches import PatchedTables
from patentloom.sources.warehouse import STORED_TABLES, Warehouse
from tests.support import make_warehouse_dfs, collect_sorted_rows, make_tables
from tests.test_plans import capture_explain_output


def interrupt_before_commit():
    return patch.object(files, "create_marker", side_effect=KeyboardInterrupt)


@pytest.mark.parametrize("merge", [queries.upsert_patents, queries.upsert_inventors])
def test_upsert_is_idempotent(spark, awkward_dir, tmp_path, merge):
    first_df, second_df = (merge(spark, awkward_dir, str(tmp_path)) for _ in range(2))
    assert "updated" in {row.action for row in first_df.collect()}
    assert {row.action for row in second_df.collect()} == {"unchanged"}
    audit_columns = ("action", "previous_country")
    assert collect_sorted_rows(first_df.drop(*audit_columns)) == collect_sorted_rows(
        second_df.drop(*audit_columns)
    )


def test_replace_patent_classes_is_atomic_and_logs_changes(spark, tmp_path):
    old_rows = [("1", "A", "A01"), ("1", "B", None), ("2", "Z", "Z01")]
    store = PatchedTables(spark, tmp_path, STORED_TABLES)
    store.write_whole(make_warehouse_dfs(spark, patent_cpc=old_rows))
    release_df = make_warehouse_dfs(
        spark, patent_cpc=[("1", "B", None), ("1", "G", "G06")]
    )["patent_cpc"]
    with interrupt_before_commit(), pytest.raises(KeyboardInterrupt):
        releases.replace_patent_classes(store, release_df)
    assert collect_sorted_rows(store.current().read("patent_cpc")) == old_rows

    for expected_changes in (
        [("1", "A", "A01", "deleted"), ("1", "G", "G06", "inserted")],
        [],
    ):
        snapshot = releases.replace_patent_classes(store, release_df)
        assert collect_sorted_rows(snapshot.read("patent_cpc")) == [
            old_rows[1],
            ("1", "G", "G06"),
            old_rows[2],
        ]
        assert (
            collect_sorted_rows(
                snapshot.last_changes("patent_cpc").filter("action != 'kept'")
            )
            == expected_changes
        )


def test_upsert_writes_only_changed_rows_until_compaction(
    spark, as_if_large, tmp_path, monkeypatch
):
    def upsert_and_count_written_rows(patent_id, title):
        existing_files = set(tmp_path.rglob("*.parquet"))
        releases.upsert_patents(
            store, make_warehouse_dfs(spark, patents=[(patent_id, title)])["patents"]
        )
        assert (
            dict(store.current().read("patents")[["patent_id", "title"]].collect())
            == titles
        )
        return sum(
            pq.read_metadata(f).num_rows
            for f in set(tmp_path.rglob("*.parquet")) - existing_files
        )

    monkeypatch.setattr(patches, "MOST_PATCHES", 2)
    store = PatchedTables(spark, tmp_path, STORED_TABLES)
    titles = {str(n): "Hinge" for n in range(500)}
    store.write_whole(make_warehouse_dfs(spark, patents=titles.items()))
    for patent_id, title, expected_count in [
        ("7", "Hook", 1),
        ("7", "Lever", 1),
        ("new", "Gear", 501),
    ]:
        titles[patent_id] = title
        assert upsert_and_count_written_rows(patent_id, title) == expected_count


def test_merge_release_is_atomic_across_tables(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    initial_tables = make_tables(
        spark,
        patents=[(key, "Hinge", "Text", None, 2020) for key in "123"],
        inventors=[("I1", "Ada Vey", "DE")],
        companies=[("C1", "Orvane"), ("C2", "Velk")],
        patent_inventor=[("1", "I1"), ("2", "I1"), ("3", "I1")],
        patent_company=[("1", "C1"), ("2", "C2"), ("3", "C1")],
        patent_cpc=[("1", "A", None), ("1", "A", None), ("2", "B", "B01")],
    )
    release_tables = make_tables(
        spark,
        patents=[
            ("1", None, None, None, 2021),
            ("2", "Hinge"),
            ("4", "Hook", None, None, 2021),
        ],
        inventors=[("I1", "Ada Vey", None), ("I2", "Bo Rusk", None)],
        companies=[("C1", "Orvane AG")],
        patent_inventor=[("1", "I1"), ("1", "I2")],
        patent_company=[("1", "C1"), ("4", "C1")],
        patent_cpc=[("1", "A", None)],
    )
    warehouse.replace(initial_tables)
    pre_merge_tables = warehouse.tables()
    assert releases.merge_release(warehouse, release_tables) == [
        ("patents", 1, 1, 0, 4),
        ("inventors", 1, 0, 0, 2),
        ("companies", 0, 1, 0, 2),
        ("patent_inventor", 1, 0, 1, 3),
        ("patent_company", 1, 0, 1, 3),
        ("patent_cpc", 0, 0, 1, 2),
        ("company_year_counts", 1, 1, 1, 2),
    ]
    with interrupt_before_commit(), pytest.raises(KeyboardInterrupt):
        releases.merge_release(warehouse, initial_tables)
    assert collect_sorted_rows(warehouse.company_year_counts()) == [
        ("C1", 2020, 1),
        ("C1", 2021, 2),
    ]
    assert collect_sorted_rows(top_companies(warehouse.tables())) == [
        ("C1", "Orvane AG", 3)
    ]
    assert collect_sorted_rows(pre_merge_tables.patent_company) == collect_sorted_rows(
        initial_tables.patent_company
    )


def test_successive_releases_keep_warehouse_consistent(spark, awkward_dir, tmp_path):
    merge_stats = queries.merge_releases_into_warehouse(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    first_stats, second_stats, replay_stats = (
        merge_stats[offset : offset + 7] for offset in (0, 7, 14)
    )
    for first, second, replay in zip(
        first_stats, second_stats, replay_stats, strict=True
    ):
        assert second.rows_after == first.rows_after + second.inserted - second.deleted
        assert replay[2:] == (0, 0, 0, second.rows_after) != second[2:]

    workspace = Workspace(spark, tmp_path)
    tables = workspace.warehouse.tables()
    assert quality.count_violations(tables).filter("violations > 0").isEmpty()
    ownership_df = merging.patent_ownership_by_year(
        tables.patents, tables.patent_company
    )
    expected_counts_df = ownership_df.groupBy("company_id", "year").count()
    assert collect_sorted_rows(
        workspace.warehouse.company_year_counts()
    ) == collect_sorted_rows(expected_counts_df)
    summary_df = report.read_summary(spark, workspace.summary_dir)
    assert (
        summary_df.filter("section = 'total_patents'").first().patents
        == replay_stats[0].rows_after
    )


def test_ownership_history_tracks_validity_intervals(spark, tmp_path):
    def apply_release(release_no, patent_ids, links):
        release_dfs = make_warehouse_dfs(
            spark, patents=[(key,) for key in patent_ids], patent_company=links
        )
        history.apply_release(release_no, *release_dfs.values())

    history = releases.OwnershipHistory(spark, tmp_path)
    apply_release(
        0, "123", [("1", "A"), ("1", "A"), ("2", "A"), ("3", "A"), ("3", None)]
    )
    apply_release(1, "12", [("1", "B"), ("3", "B")])
    for _ in range(2):
        apply_release(2, "13", [("1", "A"), ("3", "A"), ("3", "C")])
    assert collect_sorted_rows(history.read()) == [
        ("1", "A", 0, 1, False),
        ("1", "A", 2, None, True),
        ("1", "B", 1, 2, True),
        ("2", "A", 0, 1, False),
        ("3", "A", 0, None, False),
        ("3", "C", 2, None, False),
    ]
    assert collect_sorted_rows(history.owners_after(1)) == [("1", "B"), ("3", "A")]
    with pytest.raises(ValueError, match="cannot follow"):
        apply_release(1, "", [])


def test_company_year_counts_reflect_year_changes_reassignments_and_removed_links(
    spark, tmp_path
):
    def apply_release(year_by_patent, links):
        patents = [
            (patent_id, None, None, None, year)
            for patent_id, year in year_by_patent.items()
        ]
        counts.apply_release(
            *make_warehouse_dfs(spark, patents=patents, patent_company=links).values()
        )
        return collect_sorted_rows(counts.read())

    counts = releases.CompanyYearCounts(spark, tmp_path)
    links = [("1", "A"), ("1", "A"), ("2", "A"), ("3", "B"), ("4", "B")]
    assert apply_release(dict.fromkeys("1234", 2020), links) == [
        ("A", 2020, 2),
        ("B", 2020, 2),
    ]
    for _ in range(2):
        updated_counts = apply_release(
            {"1": 2021, "3": 2020, "4": 2020}, [("1", "A"), ("3", "A"), ("2", "B")]
        )
        assert updated_counts == [("A", 2020, 2), ("A", 2021, 1)]


def test_backfill_resumes_from_interrupted_year(spark, awkward_dir, tmp_path):
    source = DataFolder(spark, awkward_dir).feed_if_landed
    window = YearWindow(2021, 2023)
    baseline, interrupted = (
        Backfill(spark, tmp_path / name, window) for name in ("unbroken", "broken")
    )
    baseline.run(source)

    assert interrupted.run(source, through_year=2021) == [2021]
    committed_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(interrupted.log.current()).rglob("*")
    }
    with interrupt_before_commit(), pytest.raises(KeyboardInterrupt):
        interrupted.run(source)
    assert interrupted.run(source) == [2022, 2023]
    assert interrupted.run(source) == []
    with pytest.raises(ValueError, match="2021-2023"):
        Backfill(spark, tmp_path / "broken", YearWindow(2019, 2023)).run(source)

    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in committed_mtimes.items()
    )
    assert collect_sorted_rows(interrupted.progress().select("year", "run_no")) == [
        (2021, 1),
        (2022, 2),
        (2023, 2),
    ]
    for table in ("patents", "inventor_links", "company_links", "cpc_links"):
        assert (
            collect_sorted_rows(interrupted.read(table))
            == collect_sorted_rows(baseline.read(table))
            != []
        )


def test_large_patched_tables_are_read_without_a_shuffle(spark, as_if_large, tmp_path):
    warehouse, year_by_patent = Warehouse(spark, tmp_path), {
        str(n): 2020 + n % 2 for n in range(300)
    }

    def make_patents_df(year_by_patent):
        rows = [(key, None, None, None, year) for key, year in year_by_patent.items()]
        return make_warehouse_dfs(spark, patents=rows)["patents"].coalesce(1)

    warehouse.write_whole({"patents": make_patents_df(year_by_patent)})
    for release in ({"126": 2023, "299": 2023, "new": 2020}, {"126": 2024, "1": 2020}):
        previous_year_by_patent, year_by_patent = (
            year_by_patent,
            year_by_patent | release,
        )
        snapshot = releases.upsert_patents(warehouse, make_patents_df(release))
    assert "hashpartitioning" not in capture_explain_output(snapshot.read("patents"))
    assert collect_sorted_rows(snapshot.read("patents")) == collect_sorted_rows(
        make_patents_df(year_by_patent)
    )
    assert collect_sorted_rows(
        snapshot.before_last_changes("patents")
    ) == collect_sorted_rows(make_patents_df(previous_year_by_patent))


def test_replace_patent_classes_handles_large_and_small_groups(
    spark, as_if_large, tmp_path
):
    old_rows = [(str(n), "A", "A01") for n in range(200)] + [
        ("big", "B", f"B{n}") for n in range(90)
    ]
    new_rows = [old_rows[0], ("1", "G", None), *old_rows[201:], ("big", "G", "G06")]
    store = PatchedTables(spark, tmp_path, STORED_TABLES)
    store.write_whole(make_warehouse_dfs(spark, patent_cpc=old_rows))
    snapshot = releases.replace_patent_classes(
        store, make_warehouse_dfs(spark, patent_cpc=new_rows)["patent_cpc"]
    )
    assert collect_sorted_rows(snapshot.read("patent_cpc")) == sorted(
        old_rows[2:200] + new_rows
    )
    action_counts_df = snapshot.last_changes("patent_cpc").groupBy("action").count()
    assert collect_sorted_rows(action_counts_df) == [
        ("deleted", 2),
        ("inserted", 2),
        ("kept", 89),
    ]
