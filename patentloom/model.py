"""Warehouse data model: table schemas, constraints and a lazy table accessor."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()

# The sections of the Cooperative Patent Classification (CPC) and their titles.
CPC_SECTIONS = {
    "A": "Human Necessities",
    "B": "Performing Operations; Transporting",
    "C": "Chemistry; Metallurgy",
    "D": "Textiles; Paper",
    "E": "Fixed Constructions",
    "F": "Mechanical Engineering; Lighting; Heating; Weapons; Blasting",
    "G": "Physics",
    "H": "Electricity",
    "Y": "General Tagging of New Technologies",
}
SECTION_CODES = tuple(CPC_SECTIONS)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of a table.

    Attributes:
        schema: Columns and their types.
        key: The primary key. Keys containing a null are never treated as duplicates.
        required: Columns that must not be null.
        parents: Maps each foreign key column to the table whose primary key it references.
    """

    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)


TABLE_SPECS = {
    "patents": TableSpec(
        build_schema(
            patent_id=TEXT,
            title=TEXT,
            abstract=TEXT,
            filing_date=DateType(),
            year=IntegerType(),
        ),
        key=("patent_id",),
    ),
    "inventors": TableSpec(
        build_schema(inventor_id=TEXT, name=TEXT, country=TEXT),
        key=("inventor_id",),
        required=("name",),
    ),
    "companies": TableSpec(
        build_schema(company_id=TEXT, name=TEXT),
        key=("company_id",),
        required=("name",),
    ),
    "patent_inventor": TableSpec(
        build_schema(patent_id=TEXT, inventor_id=TEXT),
        key=("patent_id", "inventor_id"),
        required=("patent_id", "inventor_id"),
        parents={"patent_id": "patents", "inventor_id": "inventors"},
    ),
    "patent_company": TableSpec(
        build_schema(patent_id=TEXT, company_id=TEXT),
        key=("patent_id", "company_id"),
        required=("patent_id", "company_id"),
        parents={"patent_id": "patents", "company_id": "companies"},
    ),
    "patent_cpc": TableSpec(
        build_schema(patent_id=TEXT, section_code=TEXT, subclass=TEXT),
        key=("patent_id", "subclass"),
        required=("patent_id", "section_code"),
        parents={"patent_id": "patents", "section_code": "cpc_sections"},
    ),
    "cpc_sections": TableSpec(
        build_schema(section_code=TEXT, description=TEXT),
        key=("section_code",),
        required=("description",),
    ),
}

# CPC sections are static reference data, so they are never staged; classifications are optional.
STAGED_TABLES = tuple(name for name in TABLE_SPECS if name != "cpc_sections")
REQUIRED_TABLES = tuple(name for name in STAGED_TABLES if name != "patent_cpc")


def cpc_sections(spark: SparkSession) -> DataFrame:
    """Return the nine CPC sections as ``section_code, description``."""
    rows = ", ".join(f"('{code}', '{title}')" for code, title in CPC_SECTIONS.items())
    return spark.sql(
        f"SELECT * FROM VALUES {rows} AS sections(section_code, description)"
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with no rows that the optimizer can recognize as empty."""
    return spark.createDataFrame([], schema).limit(0)


class Tables:
    """A set of patent tables, each loaded lazily on first access."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
        """Wrap DataFrames keyed by table name. Missing tables default to empty."""

        def open_table(name: str) -> DataFrame:
            return (
                frames[name]
                if name in frames
                else empty_frame(spark, TABLE_SPECS[name].schema)
            )

        return cls(spark, open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return (
            cpc_sections(self.spark)
            if name == "cpc_sections"
            else self._open_table(name)
        )

    @property
    def patents(self) -> DataFrame:
        """One row per patent. ``filing_date`` holds the grant date."""
        return self["patents"]

    @property
    def inventors(self) -> DataFrame:
        """One row per inventor."""
        return self["inventors"]

    @property
    def companies(self) -> DataFrame:
        """One row per organisation that may own patents."""
        return self["companies"]

    @property
    def patent_inventor(self) -> DataFrame:
        """Link table between patents and their inventors."""
        return self["patent_inventor"]

    @property
    def patent_company(self) -> DataFrame:
        """Link table between patents and their owners."""
        return self["patent_company"]

    @property
    def patent_cpc(self) -> DataFrame:
        """One row per patent and CPC subclass."""
        return self["patent_cpc"]
