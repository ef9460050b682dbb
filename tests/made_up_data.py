"""Small synthetic test tables with deliberately malformed values."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from patentloom.sources.datasets import SCHEMAS
from tests.support import arrow_table, make_zip

PADDING = [" ", "\t", "\r\n", "\xa0", "\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}", "\x85"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "null",
    '"',
    '""',
    "a,b",
    'say "hi"',
    "back\\",
    "\\N",
    "x\ry",
    "#1",
]
WORDS = """
    optical sensor circuit sealed valve chamber wireless network terminal the with Hinge Hook x-ray
    dual-core- 3d-print mod_rate café abc-é 𝛽eta beta𝛽 x²y ÜBER GEAR gear a1b2 --rod-- ab
""".split()
DATES = [
    None,
    "",
    "2021",
    "2021-02-30",
    "2021-1-05",
    " 2021-01-05",
    "2021-01-05\n",
    "0000-01-01",
]
PATENT_IDS = ["007", "7", "10", "9", "D1", "d1", "é", "𝛽", "\N{FULLWIDTH DIGIT ONE}"]
PATENT_IDS += [f"P{number}" for number in range(50)]
INVENTOR_IDS = ["I 1", "i2", *(f"I{number}" for number in range(28))]
COMPANY_IDS = [f"C{number}" for number in range(14)]
LOCATION_IDS = [f"L{number}" for number in range(10)]
COUNTRIES = ["US", "US", "US", "DE", "JP", "NA", "XX", "us", "", " ", None]
SECTIONS = [*"AABGGHHY", "Z", "g", " H", "", None]
SUBCLASSES = ["A01B", "G06F", "G06F", "H04L", "H01L", "Y02E", "g06f", " G06F", "", None]
NAMES = [
    "jean-luc",
    "o'NEIL",
    "ÉLAN",
    "иван",
    "ヴアト",
    "de la  cruz",
    "K.",
    "mc2go",
    "",
    " ",
    None,
]
COMPANY_NAMES = [
    "Orvane Works Inc.",
    "ORVANE WORKS, LLC",
    "Orvane Workz",
    "Orvane Wrkz",
    "Ab Co",
    "Ac",
    "Inc",
]


def generate_edge_case_tables(seed: int = 5) -> dict[str, pa.Table]:
    """Generate all sixteen tables. Unique IDs are the only guaranteed constraint."""
    rng = random.Random(seed)
    tables = {
        **_generate_staged_tables(rng),
        **_generate_raw_tables(rng),
        "raw_archive": _generate_archive_table(rng),
    }
    next_tables = {
        name.replace("raw_", "next_"): table
        for name, table in _generate_raw_tables(rng).items()
    }
    del next_tables["next_location"]
    return tables | next_tables


def write_tables(folder: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to a Parquet file in the folder and return the folder path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _text(rng: random.Random, max_words: int) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_STRINGS)
    words = rng.choices(WORDS, k=rng.randint(1, max_words))
    return _pad_with_whitespace(
        rng, "".join(word + rng.choice("    ,\n\t") for word in words)
    )


def _pad_with_whitespace(rng: random.Random, text: str | None) -> str | None:
    if text is None or rng.random() < 0.85:
        return text
    return rng.choice(PADDING) + text + rng.choice(PADDING)


def _random_date(rng: random.Random) -> date:
    return date(
        rng.choice([2016, 2019, 2020, 2020, 2021, 2022, 2024, 2025]),
        12,
        rng.randint(27, 31),
    )


def _random_foreign_key(rng: random.Random, ids: list[str]) -> str | None:
    """Return a usually valid foreign key, skewed so that about a third of rows share one ID."""
    return rng.choice(
        [ids[0]] * 3 + rng.choices(ids, k=6) + [rng.choice([None, "", "unknown"])]
    )


def _generate_staged_tables(rng: random.Random) -> dict[str, pa.Table]:
    def make_patent_row(patent_id: str) -> tuple:
        title = "sealed valve gear" if rng.random() < 0.2 else _text(rng, 16)
        grant_date = rng.choice([None, *(_random_date(rng) for _ in range(9))])
        year = rng.choice([None, *[(grant_date or _random_date(rng)).year] * 9])
        return patent_id, title, rng.choice([None, _text(rng, 30)]), grant_date, year

    rows = {
        "patents": [make_patent_row(patent_id) for patent_id in PATENT_IDS],
        "inventors": [
            (inventor_id, rng.choice(NAMES + EDGE_CASE_STRINGS), rng.choice(COUNTRIES))
            for inventor_id in INVENTOR_IDS
        ],
        "companies": [
            (company_id, rng.choice(COMPANY_NAMES * 2 + EDGE_CASE_STRINGS))
            for company_id in COMPANY_IDS
        ],
        "patent_inventor": [
            (
                _random_foreign_key(rng, PATENT_IDS),
                _random_foreign_key(rng, INVENTOR_IDS),
            )
            for _ in range(220)
        ],
        "patent_company": [
            (
                _random_foreign_key(rng, PATENT_IDS),
                _random_foreign_key(rng, COMPANY_IDS),
            )
            for _ in range(110)
        ],
        "patent_cpc": [
            (
                _random_foreign_key(rng, PATENT_IDS),
                rng.choice(SECTIONS),
                rng.choice(SUBCLASSES),
            )
            for _ in range(200)
        ],
    }
    return {name: arrow_table(rows[name], SCHEMAS[name]) for name in rows}


def _generate_raw_tables(rng: random.Random) -> dict[str, pa.Table]:
    def make_table(num_rows: int, **samplers) -> pa.Table:
        values = {
            name: pa.array([sampler() for _ in range(num_rows)], pa.string())
            for name, sampler in samplers.items()
        }
        return pa.table({"row_no": rng.sample(range(2**40), num_rows), **values})

    def make_value_sampler(choices: list):
        return lambda: _pad_with_whitespace(rng, rng.choice(choices))

    def make_key_sampler(ids: list[str]):
        return lambda: _random_foreign_key(rng, ids)

    def sample_patent_id() -> str | None:
        return _pad_with_whitespace(rng, _random_foreign_key(rng, PATENT_IDS))

    return {
        "raw_patent": make_table(
            200,
            patent_id=sample_patent_id,
            patent_date=lambda: (
                rng.choice(DATES) if rng.random() < 0.2 else str(_random_date(rng))
            ),
            patent_title=lambda: _text(rng, 6),
            patent_abstract=lambda: _text(rng, 12),
        ),
        "raw_location": make_table(
            40,
            location_id=make_key_sampler(LOCATION_IDS),
            disambig_country=make_value_sampler(COUNTRIES),
        ),
        "raw_inventor": make_table(
            400,
            patent_id=sample_patent_id,
            inventor_id=make_key_sampler(INVENTOR_IDS),
            disambig_inventor_name_first=make_value_sampler(NAMES),
            disambig_inventor_name_last=make_value_sampler(NAMES),
            location_id=make_key_sampler(LOCATION_IDS),
        ),
        "raw_assignee": make_table(
            150,
            patent_id=sample_patent_id,
            assignee_id=make_key_sampler(COMPANY_IDS),
            disambig_assignee_organization=make_value_sampler(
                COMPANY_NAMES + EDGE_CASE_STRINGS
            ),
        ),
        "raw_cpc": make_table(
            300,
            patent_id=sample_patent_id,
            cpc_section=make_value_sampler(SECTIONS),
            cpc_subclass=make_value_sampler(SUBCLASSES),
        ),
    }


def _generate_archive_table(rng: random.Random) -> pa.Table:
    headers = {
        "g_patent": [
            "patent_id\tpatent_date\tpatent_title",
            'patent_title\t"patent_id"',
            "patent_id",
        ],
        "g_location_disambiguated": [
            "COUNTRY\tDisambig_Country",
            "Location_ID\tcountry\tcountry",
        ],
        "g_cpc_current": [
            "cpc_subsection\tsection\tSUBCLASS\tpatent_id",
            "Patent_ID\tsection",
        ],
        "g_inventor_not_disambiguated": ["inventor_id\tpatent_id"],
        "g_assignee_disambiguated": ["assignee_id\tx\tOrganization_Name"],
        "g_other": ["one", '"a\tb"\t"c\nd"', ""],
    }
    fragments = [
        "a",
        "NA",
        "é",
        " ",
        "\\",
        "\t",
        "\t",
        "\n",
        "\n",
        "\r\n",
        "\r",
        '"b\t\n""c"',
        '""',
        'd"',
    ]
    rows = []
    for archive_id in range(120):
        feed = rng.choice(list(headers))
        prefix = rng.choice(["", "", "\N{BYTE ORDER MARK}", "\n\r\n"])
        body = "".join(rng.choices(fragments, k=rng.randint(0, 40)))
        text = prefix + rng.choice(headers[feed]) + rng.choice(["\n", "\r\n"]) + body
        content = make_zip({"notes.txt": "x", f"{feed}.TSV": text, "other.tsv": "y"})
        invalid_archives = [
            None,
            content[:-30],
            make_zip({"a.csv": text}),
            make_zip({"a.tsv": b"h\nok\n\xff"}),
        ]
        content = rng.choice([content] * 20 + invalid_archives)
        delivered_at = datetime(2026, 1, 1, tzinfo=UTC) + timedelta(
            seconds=rng.random() * 1e6
        )
        rows.append((archive_id * 3, feed, f"{feed}.tsv.zip", delivered_at, content))
    return arrow_table(rows, SCHEMAS["raw_archive"])
