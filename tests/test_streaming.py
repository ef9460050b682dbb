"""Tests that streaming results do not depend on batch size, arrival order, restarts or replays."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import UTC
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from patentloom.plans.landing import LandingZone
from patentloom.queries import check_sql, streams
from patentloom.runtime import files
from patentloom.streaming.ingest import watch_folder
from patentloom.streaming.inventors import StreamingInventorCountries
from patentloom.streaming.upserts import UpsertTable
from tests import brute_force, made_up_data
from tests.support import assert_matches_sql, make_df, collect_sorted_rows, make_zip

STREAMED_TABLES = {
    streams.stream_clean_patents: ["raw_patent"],
    streams.stream_weekly_grants: ["raw_patent"],
    streams.stream_cpc_section_trend: ["patents", "patent_cpc"],
    streams.stream_company_counts: ["patent_company"],
    streams.stream_inventor_country: ["raw_inventor"],
}


def run_batches_with_failure(spark, query, streamed_tables, base_dir):
    """Stream randomly ordered rows in three batches, failing the second after its sink commits."""
    tables = made_up_data.generate_edge_case_tables()
    input_dir = base_dir / "data"
    output_dir = str(base_dir / "output")
    input_dir.mkdir()
    made_up_data.write_tables(
        input_dir, {name: tables[name] for name in tables.keys() - streamed_tables}
    )
    rng = random.Random(9)
    shuffled_indices = {
        name: rng.sample(range(len(tables[name])), len(tables[name]))
        for name in streamed_tables
    }

    def write_batch(batch_no):
        for name, indices in shuffled_indices.items():
            (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                tables[name].take(indices[batch_no::3]),
                input_dir / f"{name}.parquet/{batch_no}.parquet",
            )

    def commit_then_fail(*args, commit=files.create_marker):
        commit(*args)
        raise OSError("stopped")

    write_batch(0)
    query(spark, str(input_dir), output_dir)
    write_batch(1)
    with patch.object(files, "create_marker", commit_then_fail), pytest.raises(
        StreamingQueryException
    ):
        query(spark, str(input_dir), output_dir)
    write_batch(2)
    return query(spark, str(input_dir), output_dir)


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_streaming_result_matches_batch_sql(spark, awkward_dir, tmp_path, query):
    result_df = run_batches_with_failure(spark, query, STREAMED_TABLES[query], tmp_path)
    assert_matches_sql(result_df, check_sql(query), awkward_dir)


def test_each_archive_is_ingested_exactly_once(spark, awkward_dir, tmp_path):
    totals_df = run_batches_with_failure(
        spark, streams.stream_archive_ingest, ["raw_archive"], tmp_path
    )
    deliveries_by_feed = defaultdict(list)
    rows = brute_force.read_table(awkward_dir, "raw_archive")
    for archive, row in zip(brute_force.read_archives(awkward_dir), rows, strict=True):
        deliveries_by_feed[archive.feed].append(
            (archive.status != "landed", len(archive.records()), row["delivered_at"])
        )
    expected = {}
    for feed, deliveries in deliveries_by_feed.items():
        rejected_flags, record_counts, delivery_times = zip(*deliveries, strict=True)
        expected[feed] = (
            len(deliveries),
            sum(rejected_flags),
            sum(record_counts),
            max(delivery_times),
        )
    assert {
        row.feed: (*row[1:4], row[4].astimezone(UTC)) for row in totals_df.collect()
    } == expected


def test_watch_folder_ingests_zip_files_incrementally(spark, tmp_path):
    input_dir = tmp_path / "in box"
    landing_zone = LandingZone(spark, tmp_path / "zone")
    input_dir.mkdir()
    deliveries = [
        (1, b"made-up damage"),
        (2, b""),
        (1, make_zip({"a.tsv": "id\n1\n2\n"})),
    ]
    for file_no, content in deliveries:
        (input_dir / f"{file_no}-g_patent.tsv.zip").write_bytes(content)
        watch_folder(input_dir, landing_zone).catch_up()
    assert collect_sorted_rows(
        landing_zone.feed_totals().drop("last_delivered_at")
    ) == [("g_patent", 2, 1, 2)]


def test_inventor_country_handles_out_of_order_rows_and_stores_only_changed_votes(
    spark, tmp_path
):
    schema = "row_no long, patent_id string, inventor_id string, location_id string"
    location_rows = [(1, code, code) for code in ("DE", "JP", "US")]
    locations_df = make_df(
        spark, "row_no long, location_id string, country string", location_rows
    )
    inventor_countries = StreamingInventorCountries(spark, tmp_path)
    input_dir = str(tmp_path / "inbox")
    unchanged_rows = [(100 + n, f"P{n}", "other", "DE") for n in range(50)]
    updates = [(9, "DE", "DE"), (5, "JP", "JP"), (7, "DE", "JP"), (1, "US", "US")]
    for row_no, location_id, expected_country in updates:
        make_df(
            spark, schema, [(row_no, "P", "I", location_id), *unchanged_rows]
        ).write.parquet(input_dir, "append")
        stream = inventor_countries.follow(
            spark.readStream.schema(schema).parquet(input_dir), locations_df
        )
        stream.with_state_partitions(3).catch_up()
        assert collect_sorted_rows(inventor_countries.read()) == [
            ("I", expected_country, 1),
            ("other", "DE", 50),
        ]
    assert collect_sorted_rows(inventor_countries.overturned.read()) == [
        ("P", "I", "US")
    ]
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3


def test_upserts_are_compacted_and_replays_ignored(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(spark, tmp_path, schema, ["key"], compact_every=3)
    expected = {}
    for batch_id in range(7):
        changes = {batch_id % 4: batch_id, 100 + batch_id: None}
        table.upsert(make_df(spark, schema, changes.items()), batch_id)
        table.upsert(make_df(spark, schema, [(0, -1)]), batch_id)
        expected |= changes
        assert dict(table.read().collect()) == expected
        assert dict(table.changed_in(batch_id).collect()) == changes
        assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 3
