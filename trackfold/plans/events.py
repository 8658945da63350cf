"""One clean table from two versions of an event feed, with malformed events set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.operators.audits import malformed_id
from trackfold.session import work_folder
from trackfold.sources.published import Published
from trackfold.sources.schemas import EVENT_FEED
from trackfold.sources.tables import Tables

COLUMNS = [*EVENT_FEED.fieldNames(), "feed_version"]


def both_versions(t: Tables) -> DataFrame:
    """All rows of the major and the minor version, with ``feed_version``."""
    major = t.event_major.withColumn("feed_version", F.lit("major"))
    return major.unionByName(t.event_minor.withColumn("feed_version", F.lit("minor")))


def clean_events(events: DataFrame) -> DataFrame:
    """One row per well-formed event id, from the major version where it holds the id.

    'major' sorts before 'minor', so one minimum per id picks the version and,
    among unequal rows of one version, always the same row.
    """
    rest = [c for c in COLUMNS if c not in ("eventid", "feed_version")]
    chosen = F.min(F.struct("feed_version", *rest)).alias("_row")
    return events.where(~malformed_id("eventid")).groupBy("eventid").agg(chosen).select("eventid", "_row.*").select(*COLUMNS)


def consolidate_events(spark: SparkSession, folder: str, root: str) -> Published:
    """Publish the tables ``events`` and ``quarantine`` under ``root``, both partitioned by day.

    Both become visible in one step.  A run that stops between the two writes
    leaves the tables of the run before it, and the next run replaces both.
    """
    events = both_versions(Tables(spark, folder))
    tables = Published(spark, root)
    version = tables.begin()
    tables.write_whole(version, "events", clean_events(events), ["day"])
    tables.write_whole(version, "quarantine", events.where(malformed_id("eventid")), ["day"])
    tables.complete(version)
    return tables


def event_feed_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """Both versions of the event feed as one clean table; malformed events go to a quarantine table beside it."""
    return consolidate_events(spark, folder, work_folder(spark, "events", folder)).read("events").select(*COLUMNS)


EVENT_FEED_CONSOLIDATION_SQL = """
WITH u AS (SELECT *, 'major' AS feed_version FROM event_major UNION ALL BY NAME
           SELECT *, 'minor' AS feed_version FROM event_minor)
SELECT DISTINCT eventid, day, shipment_id, event_name, warehouse_id, event_ts, ingested_at, feed_version
FROM u WHERE eventid NOT LIKE 'S%'
  AND (feed_version = 'major' OR eventid NOT IN (SELECT eventid FROM event_major))
"""
