"""The seven bulk feeds and the mappings from their varying headers to canonical column names."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from patentloom.model import TEXT, empty_frame, build_schema

log = logging.getLogger(__name__)


class MissingFeedError(LookupError):
    """Raised when a required feed has no valid delivery."""


class MissingColumnError(ValueError):
    """Raised when a feed is missing a column required for cleaning."""


@dataclass(frozen=True)
class FeedColumn:
    """Specification of a feed column.

    Attributes:
        name: Canonical column name.
        patterns: Regular expressions matched against full header names, in priority order. If a
            pattern matches several names, the leftmost is used.
        required: Whether the feed is invalid without this column.
        numbered_if_absent: Whether a missing column defaults to the record number instead of
            null.
    """

    name: str
    patterns: tuple[str, ...]
    required: bool = True
    numbered_if_absent: bool = False

    def find_in(self, header: Sequence[str]) -> str | None:
        """Return the matching name in a header known at planning time, or ``None``."""
        matches = (
            name
            for pattern in self.patterns
            for name in header
            if re.fullmatch(pattern, name)
        )
        return next(matches, None)

    def position_in(self, header_col: str) -> Column:
        """Return the 1-based position of the match in the array column ``header_col``, or null."""
        match_exprs = (
            rf"transform({header_col}, name -> name RLIKE r'\A(?:{p})\z')"
            for p in self.patterns
        )
        positions_sql = ", ".join(
            f"nullif(array_position({flags}, true), 0)" for flags in match_exprs
        )
        return F.expr(f"int(coalesce({positions_sql}))")

    def stand_in(self, record_number: Column) -> Column:
        """Return the default value to use when the column is missing from the header."""
        return (record_number if self.numbered_if_absent else F.lit(None)).cast(
            "string"
        )


@dataclass(frozen=True)
class Feed:
    """Specification of a bulk data feed.

    Attributes:
        name: Feed name used in deliveries.
        columns: Columns to read.
        keeps_long_records: Whether records with more fields than the header are truncated
            instead of skipped.
    """

    name: str
    columns: tuple[FeedColumn, ...]
    keeps_long_records: bool = False


# Reads a feed's canonical columns plus ``row_no``, any sortable value that defines source order.
# Returns ``None`` if the feed has no valid delivery.
FeedSource = Callable[[Feed], DataFrame | None]

_PATENT_ID = FeedColumn("patent_id", ("patent_id",))
_INVENTOR_ID = FeedColumn("inventor_id", ("inventor_id",))
_COMPANY_ID = FeedColumn("company_id", ("assignee_id",))

PATENTS = Feed(
    "g_patent",
    (
        _PATENT_ID,
        FeedColumn("patent_date", ("patent_date",)),
        FeedColumn("patent_title", ("patent_title",)),
        FeedColumn("patent_abstract", ("patent_abstract",), required=False),
    ),
    keeps_long_records=True,
)
LOCATIONS = Feed(
    "g_location_disambiguated",
    (
        FeedColumn(
            "location_id", ("(?i)location_id",), required=False, numbered_if_absent=True
        ),
        FeedColumn("country", ("(?i)disambig_country", "(?i)country")),
    ),
)
INVENTOR_LINKS = Feed(
    "g_inventor_not_disambiguated",
    (
        _PATENT_ID,
        _INVENTOR_ID,
        FeedColumn("location_id", ("location_id",), required=False),
    ),
)
INVENTOR_NAMES = Feed(
    "g_inventor_disambiguated",
    (
        _INVENTOR_ID,
        FeedColumn("first_name", ("disambig_inventor_name_first",)),
        FeedColumn("last_name", ("disambig_inventor_name_last",)),
    ),
)
OWNER_LINKS = Feed("g_assignee_not_disambiguated", (_PATENT_ID, _COMPANY_ID))
OWNER_NAMES = Feed(
    "g_assignee_disambiguated",
    (_COMPANY_ID, FeedColumn("organization", ("(?is).*organization.*",))),
)
CLASSES = Feed(
    "g_cpc_current",
    (
        _PATENT_ID,
        FeedColumn("section_code", ("(?is).*section",)),
        FeedColumn("subclass", ("(?is).*subclass",)),
    ),
)

FEEDS = (
    PATENTS,
    LOCATIONS,
    INVENTOR_LINKS,
    INVENTOR_NAMES,
    OWNER_LINKS,
    OWNER_NAMES,
    CLASSES,
)


def require_feed(source: FeedSource, feed: Feed) -> DataFrame:
    """Read a required feed, raising :class:`MissingFeedError` if it is unavailable."""
    df = source(feed)
    if df is None:
        raise MissingFeedError(f"the feed {feed.name} has no usable delivery")
    return df


def feed_or_empty(spark: SparkSession, source: FeedSource, feed: Feed) -> DataFrame:
    """Read an optional feed, returning an empty DataFrame if it is unavailable."""
    df = source(feed)
    if df is not None:
        return df
    log.warning("the feed %s has no usable delivery and counts as empty", feed.name)
    column_types = {column.name: TEXT for column in feed.columns}
    return empty_frame(spark, build_schema(row_no=LongType(), **column_types))


def conform_columns(df: DataFrame, *columns: FeedColumn) -> DataFrame:
    """Select ``row_no`` and the given feed columns, aliased to their canonical names."""

    def resolve_column(column: FeedColumn) -> Column:
        source_col = column.find_in(df.columns)
        if source_col is not None:
            return F.col(f"`{source_col}`")
        if column.required:
            raise MissingColumnError(f"no column for {column.name} among {df.columns}")
        return column.stand_in(F.col("row_no"))

    return df.select(
        "row_no", *(resolve_column(column).alias(column.name) for column in columns)
    )
