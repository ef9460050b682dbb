"""End-to-end CLI tests, from a folder of synthetic ZIP files to reports."""

from __future__ import annotations

import json

import pytest

from patentloom.cli import main
from tests.support import data_dir, make_zip

FEED_FILES = {
    "g_patent": "patent_id\tpatent_date\tpatent_title\n"
    + "".join(
        f"{n}\t{2019 + n % 3}-03-04\tsolar {'cell' if n % 4 else 'panel'}\n"
        for n in range(30)
    ),
    "g_location_disambiguated": "location_id\tdisambig_country\nL1\tna\n",
    "g_assignee_not_disambiguated": "patent_id\tassignee_id\n1\tC1\n2\tC1\n3\tC1\n",
    "g_assignee_disambiguated": "assignee_id\torganization\nC1\tOrvane\n",
}


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    inbox = tmp_path_factory.mktemp("inbox")
    root = tmp_path_factory.mktemp("workspace")
    for feed, text in FEED_FILES.items():
        (inbox / f"{feed}.tsv.zip").write_bytes(make_zip({f"{feed}.tsv": text}))
    main(["land", str(inbox), str(root)])
    main(["clean", str(root), "--real-companies", "--inventors", "3"])
    main(["load", str(root)])
    main(["report", str(root)])
    return root


def test_pipeline_produces_summary(workspace):
    (file,) = workspace.glob("summary/*/report.json")
    summary = json.loads(file.read_text())
    assert summary["total_patents"] == 20
    assert summary["top_companies"] == [{"name": "Orvane", "patents": 2}]
    assert summary["top_countries"] == [{"country": "NA", "patents": 20, "share": 1.0}]


def test_dashboard(workspace, capsys):
    main(
        [
            "dashboard",
            str(workspace),
            "--years",
            "2021",
            "2021",
            "--top",
            "2",
            "--country",
            "NA",
        ]
    )
    entries = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(e["item"], e["value"]) for e in entries if e["panel"] == "trend"] == [
        ("2021", 10)
    ]
    assert sum(entry["panel"] == "inventors" for entry in entries) == 2
    assert [(e["item"], e["label"]) for e in entries if e["panel"] == "map"] == [
        ("NA", "NAM")
    ]


def test_sql_and_keywords(workspace, tmp_path, capsys):
    (tmp_path / "owners.sql").write_text("SELECT upper(name) FROM companies")
    main(["sql", str(workspace), str(tmp_path / "owners.sql")])
    main(["keywords", str(workspace), "--top", "1", "--english-stop-words"])
    stdout = capsys.readouterr().out
    assert "ORVANE" in stdout and "cell" in stdout and "panel" not in stdout


def test_lists_and_runs_builtin_queries(spark, tmp_path, capsys):
    main(["list"])
    assert "top_inventors" in capsys.readouterr().out
    main(
        ["query", "top_inventors", data_dir("sf0.001"), "--save", str(tmp_path / "top")]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    with pytest.raises(SystemExit, match="--save"):
        main(
            [
                "query",
                "top_inventors",
                data_dir("sf0.001"),
                "--output-dir",
                str(tmp_path),
            ]
        )
