"""Streaming jobs over the shipment journal and the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.operators.milestones import journal_projection, select_milestones
from trackfold.sources.tables import table_path
from trackfold.streaming.keyed import run_keyed_upsert, stream_source


def delivery_progress_stream(spark: SparkSession, journal_path: str, files_per_batch: int = 64, **kw) -> DataFrame:
    """Keep first out-for-delivery, attempt count and delivery time current per shipment."""
    rows = journal_projection(stream_source(spark, journal_path, "shipment_journal", files_per_batch))
    specs = select_milestones(["first_ofd_time", "fsd_number_of_ofd_attempts", "delivered_time"])
    agg = rows.groupBy(F.col("_key").alias("shipment_id")).agg(*[m.column() for m in specs])
    return run_keyed_upsert(agg, "shipment_id", "delivery_progress", journal_path, **kw)


def event_day_counts_stream(spark: SparkSession, events_path: str, files_per_batch: int = 64, **kw) -> DataFrame:
    """Keep daily row and malformed-id counts of an event feed current, late rows included."""
    events = stream_source(spark, events_path, "event_minor", files_per_batch)
    agg = (
        events.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("eventid").like("S%")).alias("bad_id_rows"))
    )
    return run_keyed_upsert(agg, "day", "event_day_counts", events_path, **kw)


def latest_state_stream(spark: SparkSession, journal_path: str, files_per_batch: int = 64, **kw) -> DataFrame:
    """Upsert each shipment's newest journal version; a late back-dated row never wins."""
    j = stream_source(spark, journal_path, "shipment_journal", files_per_batch)
    newest = F.max(
        F.struct(
            F.col("updatedat").alias("updatedat"),
            F.col("data.status").alias("status"),
            F.col("data.shipment_type").alias("shipment_type"),
            F.col("data.current_address.id").alias("current_hub_id"),
        )
    )
    agg = j.groupBy(F.col("entityid").alias("shipment_id")).agg(newest.alias("v")).select(
        "shipment_id", "v.updatedat", "v.status", "v.shipment_type", "v.current_hub_id"
    )
    return run_keyed_upsert(agg, "shipment_id", "latest_state", journal_path, **kw)


def streaming_delivery_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery progress kept current while the journal arrives as a stream."""
    return delivery_progress_stream(spark, table_path(folder, "shipment_journal"))


def streaming_event_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of the minor event feed kept current as events stream in."""
    return event_day_counts_stream(spark, table_path(folder, "event_minor"))


def streaming_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state table maintained by upserting each shipment's newest journal version."""
    return latest_state_stream(spark, table_path(folder, "shipment_journal"))


# Reference SQL of the final streamed results (DuckDB dialect): a streamed
# result equals the batch answer over every row consumed, whatever the batches.

DELIVERY_PROGRESS_SQL = """
SELECT entityid AS shipment_id,
  min(updatedat) FILTER (WHERE lower(data.status) = 'out_for_delivery') AS first_ofd_time,
  CAST(count(*) FILTER (WHERE data.status IN ('Out_For_Delivery', 'out_for_delivery')) AS BIGINT) AS fsd_number_of_ofd_attempts,
  min(date_trunc('second', data.updated_at)) FILTER (WHERE lower(data.status) IN ('delivered', 'delivery_update')) AS delivered_time
FROM shipment_journal GROUP BY entityid
"""

EVENT_DAY_COUNTS_SQL = """
SELECT day, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE eventid LIKE 'S%') AS BIGINT) AS bad_id_rows
FROM event_minor WHERE day IS NOT NULL GROUP BY day
"""

LATEST_STATE_UPDATEDAT_SQL = """
SELECT entityid AS shipment_id, max(updatedat) AS updatedat FROM shipment_journal GROUP BY entityid
"""
