"""Date parsing and truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input.

    A cast alone would also accept padding, a bare year or a trailing time.
    """
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def monday_of(date: Column) -> Column:
    """Truncate ``date`` to the start of its Monday-to-Sunday week."""
    return F.date_sub(date, F.weekday(date))
