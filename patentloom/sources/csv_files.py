"""CSV I/O for staged tables and reports: RFC 4180, UTF-8, with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# charToEscapeQuoteEscaping defaults to NUL, which would drop NUL characters from the data.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}

# Multiline CSV files are not splittable, so keep each one small enough for a single task.
RECORDS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new directory so that string values round-trip unchanged."""
    df.write.options(
        **_DIALECT,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a CSV file or directory as strings. Only empty fields become null; ``NA`` is preserved.

    With ``header=False`` the header line is returned as the first row.
    """
    options = {**_DIALECT, "header": header, "multiLine": True, "enforceSchema": False}
    return spark.read.options(**options).csv(path)
