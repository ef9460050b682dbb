"""Tests for reading and landing zipped feeds. The corrupt archives are synthetic."""

from __future__ import annotations

import io
import json
import random
import tracemalloc
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patentloom.plans import landing
from patentloom.plans.landing import LandingZone
from patentloom.queries import archives
from patentloom.sources import feeds, unzip
from patentloom.sources.archives import unpack_archives
from patentloom.sources.datasets import SCHEMAS, DataFolder
from patentloom.sources.inbox import list_deliveries
from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_sorted_rows, make_zip

NOON_UTC = datetime(2026, 1, 5, 12, tzinfo=UTC)
PATENT_ARCHIVE = make_zip(
    {"p.tsv": "patent_id\tpatent_date\tpatent_title\n1\t2021-01-05\tHinge\n"}
)


@pytest.fixture(params=["given", "awkward"])
def folder(request, folders):
    return folders[request.param]


def make_deliveries_df(spark, *contents, feed="g_patent", first_id=0):
    rows = [
        (archive_id, feed, "f.zip", NOON_UTC, content)
        for archive_id, content in enumerate(contents, first_id)
    ]
    return make_df(spark, SCHEMAS["raw_archive"], rows)


def extract_locally(**source):
    delivery = {
        "archive_id": 1,
        "feed": "f",
        "file_name": "f",
        "delivered_at": NOON_UTC,
        **source,
    }
    batches = unzip.unpack([pa.RecordBatch.from_pylist([delivery])])
    *records, status_row = (row for batch in batches for row in batch.to_pylist())
    return records, status_row


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.text('a"\t\n\r', max_size=25), st.integers(1, 8), st.sampled_from([0, 3, 99]))
def test_record_splitting_is_independent_of_read_size(
    text, read_size, long_record_threshold
):
    with patch.multiple(
        unzip, READ_CHARACTERS=read_size, LONG_RECORD=long_record_threshold
    ):
        records, status_row = extract_locally(content=make_zip({"f.tsv": text}))
    try:
        header, *lines = brute_force.parse_tsv(text) or [[]]
    except ValueError:
        assert status_row["status"] == "unreadable"
        return
    assert status_row["status"] == "landed"
    assert [brute_force.parse_tsv(row["line"] + "\n")[0] for row in records] == lines
    assert [row["record_no"] is None for row in records] == [
        len(x) > len(header) for x in lines
    ]


def test_long_record_is_extracted_but_unclosed_quote_is_not_fully_buffered():
    unclosed_text = 'id\n"' + "text\n" * 2_000_000
    closed_zip = make_zip({"f.tsv": f'{unclosed_text}"\nnext'})
    unclosed_zip = make_zip({"f.tsv": unclosed_text})
    with patch.multiple(unzip, READ_CHARACTERS=10_000, LONG_RECORD=50_000):
        records, status_row = extract_locally(content=closed_zip)
        assert ([len(row["line"]) for row in records], status_row["reason"]) == (
            [10_000_002, 5],
            None,
        )
        tracemalloc.start()
        assert extract_locally(content=unclosed_zip)[1]["reason"] == "unclosed quote"
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert peak_bytes < len(unclosed_text) / 10


def test_corrupt_archive_returns_status_instead_of_raising(tmp_path):
    rng = random.Random(3)
    for attempt in range(1_500):
        corrupted = bytearray(PATENT_ARCHIVE)
        for _ in range(rng.randint(1, 3)):
            corrupted[rng.randrange(len(corrupted))] = rng.randrange(256)
        corrupted = bytes(
            corrupted[rng.choice([0, 0, 9]) : rng.choice([None, None, 10, -5])]
        )
        path = tmp_path / f"{attempt}.zip"
        path.write_bytes(corrupted)
        file_status = extract_locally(path=str(path))[1]["status"]
        assert file_status == extract_locally(content=corrupted)[1]["status"]


@pytest.mark.parametrize(
    ("content", "status"),
    [
        (b"", "unreadable"),
        (make_zip({}), "no_tsv"),
        (make_zip({"a.tsv": ""}), "landed"),
    ],
    ids=["no bytes", "no members", "no header"],
)
def test_empty_archive_statuses(tmp_path, content, status):
    (tmp_path / "feed.zip").write_bytes(content)
    for source in ({"content": content}, {"path": str(tmp_path / "feed.zip")}):
        records, status_row = extract_locally(**source)
        assert (records, status_row["status"]) == ([], status)


def test_storage_error_fails_task_instead_of_quarantining():
    class FailingStream(io.BytesIO):
        def read(self, *_):
            raise TimeoutError("the store is not answering")

    filesystem = Mock(
        **{
            "open_input_file.return_value": pa.PythonFile(
                FailingStream(PATENT_ARCHIVE), "r"
            )
        }
    )
    with (
        patch.object(unzip, "locate", return_value=(filesystem, "")),
        pytest.raises(unzip.StorageError),
    ):
        extract_locally(path="store://bucket/g_patent.tsv.zip")


def test_quoting_padding_and_long_records(spark):
    long_value = 'x""' * 100_000
    text = f'a\tb\r\n"1\t""2""\r\n3"\tNA\r\n\r\nshort\n1\t2\t3\n""\t c"d\\\n"{long_value}"tail'
    records = unpack_archives(
        make_deliveries_df(spark, make_zip({"f.tsv": text}))
    ).records
    assert collect_sorted_rows(
        records.select("line_no", "record_no", "fields", "padded")
    ) == [
        (0, 0, ['1\t"2"\r\n3', "NA"], False),
        (1, 1, ["short", None], True),
        (2, None, ["1", "2"], False),
        (3, 2, [None, ' c"d\\'], False),
        (4, 3, ['x"' * 100_000 + "tail", None], True),
    ]


def test_read_zipped_tsv(spark, folder, tmp_path):
    expected = brute_force.read_archives(folder)
    assert_same_rows(
        archives.read_zipped_tsv(spark, folder, str(tmp_path)).collect(),
        [
            (a.archive_id, n, a.feed, fields)
            for a in expected
            for n, fields in enumerate(a.records())
        ],
    )
    assert {row["archive_id"]: row["status"] for row in read_reports(tmp_path)} == {
        a.archive_id: a.status for a in expected if a.status != "landed"
    }


def test_read_patent_archives(spark, folder, tmp_path):
    columns = ["patent_id", "patent_date", "patent_title", "patent_abstract"]
    expected, rejected_ids = [], set()
    for archive in brute_force.read_archives(folder):
        if archive.feed == "g_patent" and not set(columns[:3]) <= set(archive.header):
            rejected_ids.add(archive.archive_id)
        elif archive.feed == "g_patent":
            for record_no, fields in enumerate(archive.records(cut_long=True)):
                values = dict(zip(archive.header[::-1], fields[::-1], strict=True))
                expected.append(
                    (archive.archive_id, record_no, *map(values.get, columns))
                )
    assert_same_rows(
        archives.read_patent_archives(spark, folder, str(tmp_path)).collect(), expected
    )
    assert {row["archive_id"] for row in read_reports(tmp_path)} == rejected_ids


def test_conform_feed_columns(spark, folder, tmp_path):
    result = archives.conform_feed_columns(spark, folder, str(tmp_path))
    expected, expected_reasons = [], {}
    for archive in brute_force.read_archives(folder):
        positions = find_column_positions(archive)
        missing = [
            name
            for name, index in positions.items()
            if index is None and name != "location_id"
        ]
        if missing and archive.status == "landed":
            expected_reasons[archive.archive_id] = "lacks " + ", ".join(missing)
        for record_no, fields in enumerate(
            archive.records() if positions and not missing else []
        ):
            row = {
                "archive_id": archive.archive_id,
                "record_no": record_no,
                "feed": archive.feed,
            }
            if "country" in positions:
                row["location_id"] = str(record_no)
            row |= {
                name: fields[index]
                for name, index in positions.items()
                if index is not None
            }
            expected.append([row.get(name) for name in result.columns])
    assert_same_rows(result.collect(), expected)
    landed_reports = (
        row for row in read_reports(tmp_path) if row["status"] == "landed"
    )
    assert {
        row["archive_id"]: row["reason"] for row in landed_reports
    } == expected_reasons


def test_feed_header_drift(spark, folder):
    delivery_times = defaultdict(list)
    rows = brute_force.read_table(folder, "raw_archive")
    for archive, row in zip(brute_force.read_archives(folder), rows, strict=True):
        missing = [
            c
            for c, index in find_column_positions(archive).items()
            if index is None and c != "location_id"
        ]
        if archive.feed == "g_patent":
            missing = [
                c
                for c in ("patent_id", "patent_date", "patent_title")
                if c not in archive.header
            ]
        if archive.status == "landed":
            delivery_times[archive.feed, archive.header, *missing].append(
                row["delivered_at"].timestamp()
            )
    drift = archives.feed_header_drift(spark, folder).collect()
    actual = {
        (feed, tuple(header), *missing): (count, first.timestamp(), last.timestamp())
        for feed, header, count, first, last, missing in drift
    }
    assert actual == {
        key: (len(times), min(times), max(times))
        for key, times in delivery_times.items()
    }


def find_column_positions(archive):
    def find_index(*predicates):
        matches = (
            index
            for predicate in predicates
            for index, name in enumerate(archive.header)
            if predicate(name or "")
        )
        return next(matches, None)

    def find_exact(**columns):
        return {name: find_index(source.__eq__) for name, source in columns.items()}

    return {
        "g_location_disambiguated": {
            "location_id": find_index(lambda name: name.lower() == "location_id"),
            "country": find_index(
                lambda name: name.lower() == "disambig_country",
                lambda name: name.lower() == "country",
            ),
        },
        "g_inventor_not_disambiguated": find_exact(
            patent_id="patent_id", inventor_id="inventor_id", location_id="location_id"
        ),
        "g_inventor_disambiguated": find_exact(
            inventor_id="inventor_id",
            first_name="disambig_inventor_name_first",
            last_name="disambig_inventor_name_last",
        ),
        "g_assignee_not_disambiguated": find_exact(
            patent_id="patent_id", company_id="assignee_id"
        ),
        "g_assignee_disambiguated": {
            **find_exact(company_id="assignee_id"),
            "organization": find_index(lambda name: "organization" in name.lower()),
        },
        "g_cpc_current": {
            **find_exact(patent_id="patent_id"),
            "section_code": find_index(lambda name: name.lower().endswith("section")),
            "subclass": find_index(lambda name: name.lower().endswith("subclass")),
        },
    }.get(archive.feed, {})


def read_reports(folder: Path):
    return [
        json.loads(line) for file in folder.glob("*/*.json") for line in file.open()
    ]


def test_conform_columns_on_dataframe(spark):
    records = make_df(
        spark, "row_no int, Country string, DISAMBIG_COUNTRY string", [(4, "x", "de")]
    )
    assert collect_sorted_rows(
        feeds.conform_columns(records, *feeds.LOCATIONS.columns)
    ) == [(4, "4", "de")]
    with pytest.raises(feeds.MissingColumnError, match="patent_id"):
        feeds.conform_columns(records, *feeds.CLASSES.columns)


def test_manifest_and_quarantine(spark, folder, tmp_path):
    zone = LandingZone(spark, tmp_path)
    expected = brute_force.read_archives(folder)
    assert zone.land(DataFolder(spark, folder).read("raw_archive"))
    assert not zone.land(DataFolder(spark, folder).read("raw_archive"))

    count_columns = ["records", "short_records", "long_records"]
    manifest = zone.manifest().select(
        "archive_id", "feed", "status", "member", *count_columns
    )
    assert_same_rows(
        manifest.collect(), [(*archive[:4], *archive.counts()) for archive in expected]
    )
    quarantined = zone.quarantine().filter("reason != ''").select("archive_id")
    assert collect_sorted_rows(quarantined) == sorted(
        (a.archive_id,) for a in expected if a.status != "landed"
    )


def test_failed_run_commits_nothing_and_retry_lands_all_archives(spark, tmp_path):
    zone = LandingZone(spark, tmp_path)
    zone.land(make_deliveries_df(spark, PATENT_ARCHIVE))
    deliveries = make_deliveries_df(spark, PATENT_ARCHIVE, PATENT_ARCHIVE, None)
    with (
        patch.object(landing, "_manifest_of", side_effect=OSError),
        pytest.raises(OSError),
    ):
        zone.land(deliveries)
    assert zone.feed(feeds.PATENTS).count() == zone.manifest().count() == 1

    zone.land(deliveries)
    records = zone.feed(feeds.PATENTS)
    assert collect_sorted_rows(
        records.select("row_no.archive_id", "row_no.record_no", "patent_id")
    ) == [
        (0, 0, "1"),
        (1, 0, "1"),
    ]
    assert collect_sorted_rows(zone.feed_totals().drop("last_delivered_at")) == [
        ("g_patent", 3, 1, 2)
    ]


def make_patent_archive(
    patent_id, columns=("patent_id", "patent_date", "patent_title")
):
    values = {
        "patent_id": patent_id,
        "patent_date": "2021-01-05",
        "patent_title": "Hinge",
    }
    return make_zip(
        {"p.tsv": "\t".join(columns) + "\n" + "\t".join(map(values.get, columns))}
    )


class TestLandingFromAFolder:
    @pytest.fixture
    def zone(self, spark, tmp_path):
        return LandingZone(spark, tmp_path / "zone")

    @pytest.fixture
    def deliver(self, spark, zone, tmp_path):
        inbox = tmp_path / "in box"
        inbox.mkdir()

        def write_and_land(files):
            for name, content in files.items():
                (inbox / name).write_bytes(content)
            return zone.land(list_deliveries(spark, inbox))

        return write_and_land

    @staticmethod
    def patents(zone):
        return collect_sorted_rows(
            zone.feed(feeds.PATENTS).select("patent_id", "patent_title")
        )

    def test_every_file_gets_a_manifest_row(self, zone, deliver):
        expected = {
            "g_patent.tsv.zip": (0, "g_patent", "landed"),
            "-5-g_patent.tsv.zip": (-5, "g_patent", "landed"),
            "2-G_Patent.TSV.zip": (2, "g_patent", "landed"),
            "readme.txt": (None, None, "unrecognised"),
            ".g_patent.tsv.zip": (None, None, "unrecognised"),
            "12-g_patent.tsv.zip": (12, "g_patent", "unreadable"),
        }
        assert deliver(
            dict.fromkeys(expected, PATENT_ARCHIVE) | {"12-g_patent.tsv.zip": b""}
        )
        assert not deliver({})
        manifest = (
            zone.manifest()
            .select("file_name", "archive_id", "feed", "status")
            .collect()
        )
        assert {name: tuple(rest) for name, *rest in manifest} == expected
        quarantined = {Path(row.path).name for row in zone.quarantine().collect()}
        assert quarantined == {
            name for name, row in expected.items() if row[2] != "landed"
        }

    def test_files_with_same_archive_id_use_their_own_headers(self, zone, deliver):
        reordered_archive = make_patent_archive(
            "2", ("patent_title", "patent_date", "patent_id")
        )
        deliver(
            {
                "g_patent.tsv.zip": make_patent_archive("1"),
                "00-g_patent.tsv.zip": reordered_archive,
            }
        )
        assert self.patents(zone) == [("1", "Hinge"), ("2", "Hinge")]
        assert zone.feed(feeds.PATENTS).select("row_no").distinct().count() == 2

    def test_overwriting_file_supersedes_its_previous_records(self, zone, deliver):
        deliver(
            {
                "1-g_patent.tsv.zip": make_patent_archive("old"),
                "2-g_patent.tsv.zip": make_patent_archive("2"),
            }
        )
        assert deliver({"1-g_patent.tsv.zip": make_patent_archive("new")})
        assert not deliver({})
        assert self.patents(zone) == [("2", "Hinge"), ("new", "Hinge")]
        assert (zone.history().count(), zone.manifest().count()) == (3, 2)
        deliver({"1-g_patent.tsv.zip": b""})
        assert self.patents(zone) == [("2", "Hinge")]


def test_feed_without_usable_archive_is_treated_as_missing(spark, tmp_path, caplog):
    zone = LandingZone(spark, tmp_path)
    zone.land(make_deliveries_df(spark, PATENT_ARCHIVE, feed="g_cpc_current"))
    assert zone.feed(feeds.PATENTS) is None
    with pytest.raises(feeds.MissingFeedError, match="g_cpc_current"):
        feeds.require_feed(zone.feed, feeds.CLASSES)
    assert "lacks section_code, subclass" in caplog.text
