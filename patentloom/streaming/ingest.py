"""Streaming ingestion of archives into the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patentloom.plans.landing import LandingZone
from patentloom.sources.inbox import list_deliveries
from patentloom.streaming.runner import StreamingJob


def ingest_archives(deliveries: DataFrame, zone: LandingZone) -> StreamingJob:
    """Build a job that ingests each delivery in a stream exactly once.

    New deliveries are identified by the zone's manifest rather than the batch ID. Replays are
    therefore idempotent, and a stream can take over a zone populated by batch runs.
    """
    return StreamingJob(
        deliveries, "append", zone.log.root, lambda batch, _: zone.land(batch)
    )


def watch_folder(inbox: str, zone: LandingZone) -> StreamingJob:
    """Build a job that ingests new or replaced files in a directory. Files must appear atomically.

    Every trigger lists the directory, because a file stream would miss empty and replaced files.
    """
    ticks = zone.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return StreamingJob(
        ticks,
        "append",
        zone.log.root,
        lambda *_: zone.land(list_deliveries(zone.spark, inbox)),
    )
