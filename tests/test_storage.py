"""Tests for the commit log, scratch storage and staged CSV files."""

from __future__ import annotations

import logging
import random
from datetime import date
from unittest.mock import Mock

import pytest

from patentloom.runtime import files, scratch
from patentloom.runtime.parallelism import run_concurrently
from patentloom.sources.commits import CommitLog
from patentloom.sources.feeds import MissingColumnError
from patentloom.sources.staging import log_missing_tables, read_staged, write_staged
from tests.made_up_data import EDGE_CASE_STRINGS
from tests.support import make_warehouse_dfs, collect_sorted_rows


def test_only_completed_commits_are_visible(spark, tmp_path):
    commit_log = CommitLog(spark, tmp_path)
    assert commit_log.latest() is None
    with commit_log.commit() as committed_dir:
        spark.range(3).write.parquet(f"{committed_dir}/rows")
    with pytest.raises(KeyboardInterrupt), commit_log.commit() as aborted_dir:
        spark.range(5).write.parquet(f"{aborted_dir}/rows")
        raise KeyboardInterrupt
    assert commit_log.current() == committed_dir
    assert commit_log.read_all("rows", "id bigint").count() == 3


def test_concurrent_commit_of_same_version_raises(spark, tmp_path):
    commit_log = CommitLog(spark, tmp_path)
    with pytest.raises(
        FileExistsError
    ), commit_log.commit(), commit_log.commit() as committed_dir:
        pass
    assert commit_log.folders() == {1: committed_dir}


def test_scratch_tables_are_written_under_shared_root(spark):
    (path,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert scratch.shared_root(spark).removeprefix("file:") in path


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def create_scratch_file(_=None):
        return scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()[0]

    unscoped_path = create_scratch_file()
    with scratch.scratch_scope():
        scoped_paths = [
            create_scratch_file(),
            *run_concurrently(spark, [1, 2], create_scratch_file).values(),
        ]
        assert all(files.exists(spark, path) for path in scoped_paths)
    assert not any(files.exists(spark, path) for path in scoped_paths)
    assert files.exists(spark, unscoped_path) and files.exists(
        spark, create_scratch_file()
    )


def test_iteration_state_retains_only_latest_table(spark):
    def double_ids(df):
        materialized_df = scratch.materialize(df)
        intermediate_paths.extend([*df.inputFiles(), *materialized_df.inputFiles()])
        return materialized_df.selectExpr("2 * id AS id")

    intermediate_paths = []
    state = scratch.IterationState(spark.range(1, 2))
    for _ in range(3):
        state.advance(double_ids)
    assert collect_sorted_rows(state.table) == [(8,)]
    assert intermediate_paths and not any(
        files.exists(spark, path) for path in intermediate_paths
    )


def test_create_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_temporary_folder(spark, str(tmp_path))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert scratch.shared_root(mock_spark) == "hdfs:///shared"
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(mock_spark)


def test_staged_text_round_trips(spark, tmp_path):
    rng = random.Random(4)
    alphabet = 'a,"\\\r\n\t é𝛽#\0\N{BYTE ORDER MARK}'
    texts = [*EDGE_CASE_STRINGS, "x" * 2_000_000]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(5_000)]
    rows = [
        (f"{n:05d}", text, rng.choice(texts[-99:]), date(1999, 2, 3), n)
        for n, text in enumerate(texts)
    ]
    rows.append(("#7", None, None, None, None))
    write_staged(spark, make_warehouse_dfs(spark, patents=rows), tmp_path)
    expected = sorted((key, title or None, *rest) for key, title, *rest in rows)
    assert collect_sorted_rows(read_staged(spark, tmp_path)["patents"]) == expected


def test_staging_preserves_all_null_rows(spark, tmp_path):
    write_staged(
        spark,
        make_warehouse_dfs(spark, patent_company=[(None, None), ("", ""), (" ", None)]),
        tmp_path,
    )
    links_df = read_staged(spark, tmp_path)["patent_company"]
    assert collect_sorted_rows(links_df) == [(None, None), (None, None), (" ", None)]
    assert links_df.count() == 3


def test_staging_replaces_all_existing_tables(spark, tmp_path):
    write_staged(
        spark,
        make_warehouse_dfs(spark, patents=[("1",)], patent_cpc=[("1", "A", "A01B")]),
        tmp_path,
    )
    write_staged(spark, make_warehouse_dfs(spark, patents=[]), tmp_path)
    assert {name: df.count() for name, df in read_staged(spark, tmp_path).items()} == {
        "patents": 0
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_plain_csv_columns_are_resolved_by_header(spark, tmp_path, line_end):
    lines = ["country,extra,inventor_id,name", 'NA,x,007,"Lee, A."', "DE,,8,Bo", ""]
    (tmp_path / "clean_inventors.csv").write_text(line_end.join(lines), newline="")
    inventors_df = read_staged(spark, str(tmp_path))["inventors"]
    assert collect_sorted_rows(inventors_df) == [
        ("007", "Lee, A.", "NA"),
        ("8", "Bo", "DE"),
    ]


def test_staged_file_with_missing_column_raises(spark, tmp_path):
    (tmp_path / "clean_companies.csv").write_text("company_id\nC1\n")
    with pytest.raises(MissingColumnError, match="name"):
        read_staged(spark, str(tmp_path))


def test_missing_cpc_table_is_logged_at_info_level(caplog):
    with caplog.at_level(logging.INFO, "patentloom"):
        log_missing_tables(
            dict.fromkeys(["patents", "inventors", "companies", "patent_inventor"])
        )
    assert [record.levelname for record in caplog.records] == ["WARNING", "INFO"]
