"""Each inventor's most frequent country, updated from a stream of inventor records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators.cleaning import get_latest_location_countries
from patentloom.runtime.scratch import materialize
from patentloom.runtime.sizes import will_be_broadcast
from patentloom.streaming.repeats import ARRIVAL_TIME_COLUMN, is_new, with_arrival_time
from patentloom.streaming.runner import StreamingJob
from patentloom.streaming.upserts import UpsertTable

# A stream's hot keys are not known in advance, so every key of a large locations table is salted.
LOCATION_SALT_BUCKETS = 16

_PATENT_INVENTOR_KEY = ["patent_id", "inventor_id"]
_VOTE_SCHEMA = "patent_id string, inventor_id string, country string"
_COUNTRY_COUNTS_SCHEMA = """
    inventor_id string, country string, country_links bigint,
    tallies array<struct<country: string, links: bigint>>
"""


class StreamingInventorCountries:
    """Maintains the most frequent country over each inventor's patents; ties go to the lowest code.

    Each patent-inventor pair counts as one vote for the country of its first record, held in the
    stream's keyed state. If an earlier record arrives late, the previously counted vote must be
    retracted. That is the pair's initial vote, also held in state, unless it has already been
    corrected. Only these rare corrections are stored in a table, so no batch scans all votes.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self.overturned = UpsertTable(
            spark, f"{root}/overturned", _VOTE_SCHEMA, _PATENT_INVENTOR_KEY
        )
        self.table = UpsertTable(
            spark, f"{root}/countries", _COUNTRY_COUNTS_SCHEMA, ["inventor_id"]
        )

    def follow(self, records: DataFrame, locations: DataFrame) -> StreamingJob:
        """Build a job that counts countries from streamed links and static clean ``locations``."""
        countries = materialize(get_latest_location_countries(locations))
        num_salts = 1 if will_be_broadcast(countries) else LOCATION_SALT_BUCKETS
        salted = countries.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        votes = (
            with_arrival_time(records.dropna(subset=_PATENT_INVENTOR_KEY))
            .withColumn("salt", F.pmod(F.hash("row_no"), F.lit(num_salts)))
            .join(salted, ["location_id", "salt"], "left")
            .groupBy(*_PATENT_INVENTOR_KEY)
            .agg(
                F.min_by("country", "row_no").alias("country"),
                F.min_by("country", F.struct(ARRIVAL_TIME_COLUMN, "row_no")).alias(
                    "opening_country"
                ),
                is_new().alias("is_new"),
            )
        )
        return StreamingJob(votes, "update", self._root, self._apply)

    def read(self) -> DataFrame:
        """Return ``inventor_id, country, country_links`` for inventors with a known country."""
        return self.table.read().filter(F.col("country").isNotNull()).drop("tallies")

    def _apply(self, votes: DataFrame, batch_id: int) -> None:
        # Commit in this order so a batch replayed between the two commits finds the same changes.
        changes = self._changed_votes(materialize(votes))
        self.table.upsert(self._new_tallies(changes), batch_id)
        self.overturned.upsert(
            changes.filter(~F.col("is_new")).select(*_PATENT_INVENTOR_KEY, "country"),
            batch_id,
        )

    def _changed_votes(self, votes: DataFrame) -> DataFrame:
        """Return votes that differ from their pair's previously counted ``replaced_country``."""
        corrections = self.overturned.read(votes.filter(~F.col("is_new")))
        previous_country = (
            F.when(F.col("is_new"), None)
            .when(F.col("earlier").isNull(), F.col("opening_country"))
            .otherwise(F.col("earlier.country"))
        )
        return (
            votes.join(
                corrections.select(
                    *_PATENT_INVENTOR_KEY, F.struct("country").alias("earlier")
                ),
                _PATENT_INVENTOR_KEY,
                "left",
            )
            .withColumn("replaced_country", previous_country)
            .filter(~F.col("country").eqNullSafe(F.col("replaced_country")))
        )

    def _new_tallies(self, votes: DataFrame) -> DataFrame:
        """Return updated country counts and the top country of inventors affected by ``votes``."""
        addition = F.struct("country", F.lit(1).alias("links"))
        retraction = F.struct(
            F.col("replaced_country").alias("country"), F.lit(-1).alias("links")
        )
        deltas = votes.select(
            "inventor_id", F.inline(F.array(addition, retraction))
        ).dropna()
        existing = self.table.read(deltas.select("inventor_id").distinct())
        country_count = F.when(F.col("links") > 0, F.struct("country", "links"))
        top_country = F.min_by(country_count, F.struct(-F.col("links"), "country"))
        return (
            deltas.union(existing.select("inventor_id", F.inline("tallies")))
            .groupBy("inventor_id", "country")
            .agg(F.sum("links").alias("links"))
            .groupBy("inventor_id")
            .agg(
                top_country.country.alias("country"),
                top_country.links.alias("country_links"),
                F.collect_list(country_count).alias("tallies"),
            )
        )
