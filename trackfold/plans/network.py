"""Jobs that learn from where shipments really went: the hubs they use, what makes them late, and which are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.functions import rules as R
from trackfold.functions.columns import hours_between
from trackfold.operators.quantiles import exact_quantile
from trackfold.plans.milestones import status_versions
from trackfold.plans.reports import DELIVERY_SLA_BREACH_SQL, delivery_sla_breach
from trackfold.sources.tables import Tables

HOUR = 3_600_000_000.0


def first_mother_hubs(journal: DataFrame) -> DataFrame:
    """``shipment_id, hub_id``: the mother hub where each shipment was seen first, the smallest id on ties."""
    hub = F.col("data.current_address.id")
    seen = journal.where((F.col("data.current_address.type") == "MOTHER_HUB") & hub.isNotNull())
    first = F.min(F.struct("updatedat", hub.alias("hub_id"))).alias("_first")
    return seen.groupBy(F.col("entityid").alias("shipment_id")).agg(first).select("shipment_id", "_first.hub_id")


def mother_hub_lookup_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The facility-to-mother-hub lookup with one row per facility, from where its shipments went first.

    A facility without observed shipments keeps its listed hub if the lookup
    names exactly one.
    """
    t = Tables(spark, folder)
    sent = t.shipment_snapshot.select(
        F.col("entityid").alias("_id"), F.col("data.source_address.id").alias("_facility")
    ).where("_facility is not null")
    # Counted per facility and hub first, so that a busy facility is one row per hub.
    traffic = (
        sent.join(first_mother_hubs(t.shipment_journal), F.col("_id") == F.col("shipment_id"))
        .groupBy("_facility", "hub_id").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("_facility").agg(
            F.sum("_n").alias("shipments"),
            F.max_by("hub_id", F.struct("_n", -F.col("hub_id"))).alias("observed_hub_id"),
        )
    )
    listed = t.facility_hub.groupBy("facility_id").agg(F.collect_set("mh_facility_id").alias("_listed"))
    only = F.when(F.size("_listed") == 1, F.get("_listed", F.lit(0)))
    return listed.join(traffic, F.col("facility_id") == F.col("_facility"), "left").select(
        "facility_id",
        F.coalesce("observed_hub_id", only).alias("mh_facility_id"),
        "observed_hub_id",
        F.coalesce("shipments", F.lit(0)).alias("shipments"),
        F.array_contains("_listed", F.col("observed_hub_id")).alias("agrees"),
    )


MOTHER_HUB_LOOKUP_REPAIR_SQL = """
WITH seen AS (
  SELECT entityid, data.current_address.id AS hub,
         row_number() OVER (PARTITION BY entityid ORDER BY updatedat, data.current_address.id) AS place
  FROM shipment_journal WHERE data.current_address.type = 'MOTHER_HUB' AND data.current_address.id IS NOT NULL),
traffic AS (
  SELECT s.data.source_address.id AS facility_id, hub, count(DISTINCT s.entityid) AS n
  FROM shipment_snapshot s JOIN seen ON s.entityid = seen.entityid AND place = 1 GROUP BY ALL),
best AS (
  SELECT facility_id, hub, sum(n) OVER (PARTITION BY facility_id) AS shipments,
         row_number() OVER (PARTITION BY facility_id ORDER BY n DESC, hub) AS place
  FROM traffic),
listed AS (
  SELECT facility_id, count(DISTINCT mh_facility_id) AS hubs, min(mh_facility_id) AS hub FROM facility_hub GROUP BY facility_id)
SELECT l.facility_id, coalesce(b.hub, CASE WHEN l.hubs = 1 THEN l.hub END) AS mh_facility_id, b.hub AS observed_hub_id,
       CAST(coalesce(b.shipments, 0) AS BIGINT) AS shipments,
       CASE WHEN b.hub IS NOT NULL THEN EXISTS (SELECT 1 FROM facility_hub f WHERE f.facility_id = l.facility_id
                                                AND f.mh_facility_id = b.hub) END AS agrees
FROM listed l LEFT JOIN best b ON b.facility_id = l.facility_id AND b.place = 1
"""


def _stays(versions: DataFrame) -> DataFrame:
    """Versions with a next one, and how long they lasted in microseconds."""
    lasted = F.unix_micros("next.valid_from") - F.unix_micros("valid_from")
    return versions.where("next is not null").withColumn("_lasted", lasted)


def lost_shipment_search(spark: SparkSession, folder: str, share: str = "0.99") -> DataFrame:
    """Open shipments silent for longer than a ``share`` of all stays in their status, with last known hub and value."""
    t = Tables(spark, folder)
    versions = status_versions(t.shipment_journal, {"_hub": F.col("hub_id")}).withColumn("_state", F.lower("status"))
    limits = exact_quantile(_stays(versions), "_state", "_lasted", share, "_limit").withColumnRenamed("_state", "_of")
    now = t.shipment_journal.agg(F.max(F.unix_micros("updatedat"))).first()[0]
    values = t.shipment_snapshot.select(F.col("entityid").alias("_id"), F.col("data.value.value").alias("shipment_value"))
    silent = F.lit(now) - F.unix_micros("valid_from")
    return (
        versions.where(F.col("next").isNull() & (R.pending_flag(F.col("status")) == 1))
        .join(F.broadcast(limits), F.col("_state").eqNullSafe(F.col("_of")))
        .where(silent > F.col("_limit"))
        .join(values, F.col("shipment_id") == F.col("_id"), "left")
        .select(
            "shipment_id", "status", F.col("valid_from").alias("last_scan_at"), (silent / HOUR).alias("silent_hours"),
            (F.col("_limit") / HOUR).alias("limit_hours"),
            F.when(F.col("shipment_id").isNotNull(), F.col("_hub")).alias("last_hub_id"), "shipment_value",
        )
    )


def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    """For every late delivery, the step before it that overran its usual time most, and the hub where that was.

    A step leads from one status to the next; its usual time is the median over all shipments.
    """
    t = Tables(spark, folder)
    delivered = F.when(F.lower("status").isin("delivered", "delivery_update"), F.lit(True))
    steps = _stays(status_versions(t.shipment_journal, {"_delivered": delivered})).select(
        "shipment_id", "position", "hub_id", "_lasted", "_delivered",
        F.struct(F.lower("status").alias("before"), F.lower("next.status").alias("after")).alias("_step"),
    )
    usual = exact_quantile(steps, "_step", "_lasted", "0.5", "_usual").withColumnRenamed("_step", "_of")
    late = delivery_sla_breach(spark, folder).where("breached").select(F.col("shipment_id").alias("_late"), "delay_hours")
    worst = (
        steps.where("_delivered is null")
        .join(F.broadcast(usual), F.col("_step").eqNullSafe(F.col("_of")))
        .groupBy("shipment_id").agg(F.max(F.struct(
            (F.col("_lasted") - F.col("_usual")).alias("over"), (-F.col("position")).alias("place"),
            "position", "_step", "hub_id", "_lasted", "_usual",
        )).alias("_w"))
    )
    # A plain equality would filter null ids out of the journal here, but not for the usual times, and exchange it twice.
    return late.join(worst, F.col("_late").eqNullSafe(F.col("shipment_id")), "left").select(
        F.col("_late").alias("shipment_id"), "delay_hours", "_w.position",
        F.col("_w._step.before").alias("from_status"), F.col("_w._step.after").alias("to_status"), "_w.hub_id",
        (F.col("_w._lasted") / HOUR).alias("step_hours"), (F.col("_w._usual") / HOUR).alias("usual_hours"),
    )


_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT entityid AS id, updatedat AS since, data.status AS status, lower(data.status) AS state,
         data.current_address.type AS hub_type, data.current_address.id AS hub
  FROM shipment_journal),
h AS (
  SELECT *, row_number() OVER w AS position, lead(state) OVER w AS after, epoch_us(lead(since) OVER w) - epoch_us(since) AS lasted
  FROM v
  WINDOW w AS (PARTITION BY id ORDER BY since NULLS FIRST, status NULLS FIRST, hub_type NULLS FIRST, hub NULLS FIRST))
"""

LOST_SHIPMENT_SEARCH_SQL = _HISTORY_SQL + """
, stays AS (
  SELECT state, lasted, row_number() OVER (PARTITION BY state ORDER BY lasted) AS place, count(*) OVER (PARTITION BY state) AS n
  FROM h WHERE lasted IS NOT NULL),
limits AS (SELECT state, lasted AS most FROM stays WHERE place = (99 * n + 99) // 100)
SELECT h.id AS shipment_id, h.status, h.since AS last_scan_at,
       ((SELECT max(epoch_us(updatedat)) FROM shipment_journal) - epoch_us(h.since)) / 3600000000.0 AS silent_hours,
       most / 3600000000.0 AS limit_hours,
       (SELECT arg_max(hub, position) FROM h k WHERE k.id = h.id AND k.hub IS NOT NULL) AS last_hub_id,
       s.data.value.value AS shipment_value
FROM h JOIN limits l ON l.state IS NOT DISTINCT FROM h.state LEFT JOIN shipment_snapshot s ON s.entityid = h.id
WHERE h.lasted IS NULL
  AND coalesce(h.state NOT IN ('lost', 'reshipped', 'not_received', 'delivered', 'delivery_update', 'received_by_merchant',
                               'returned_to_seller', 'damaged', 'pickup_leg_completed', 'pickup_leg_complete'), true)
  AND (SELECT max(epoch_us(updatedat)) FROM shipment_journal) - epoch_us(h.since) > most
"""

LATE_DELIVERY_CAUSES_SQL = _HISTORY_SQL + """
, late AS (SELECT shipment_id, delay_hours FROM (""" + DELIVERY_SLA_BREACH_SQL + """) WHERE breached),
steps AS (
  SELECT *, row_number() OVER (PARTITION BY state, after ORDER BY lasted) AS place, count(*) OVER (PARTITION BY state, after) AS n
  FROM h WHERE lasted IS NOT NULL),
usual AS (SELECT state, after, lasted AS usual FROM steps WHERE place = (n + 1) // 2),
ends AS (SELECT id, min(position) AS position FROM h WHERE state IN ('delivered', 'delivery_update') GROUP BY id),
worst AS (
  SELECT steps.*, usual.usual, row_number() OVER (PARTITION BY steps.id ORDER BY lasted - usual DESC, steps.position) AS best
  FROM steps JOIN ends ON ends.id = steps.id AND steps.position < ends.position
  JOIN usual ON usual.state IS NOT DISTINCT FROM steps.state AND usual.after IS NOT DISTINCT FROM steps.after)
SELECT late.shipment_id, delay_hours, position, state AS from_status, after AS to_status, hub AS hub_id,
       lasted / 3600000000.0 AS step_hours, usual / 3600000000.0 AS usual_hours
FROM late LEFT JOIN worst ON worst.id = late.shipment_id AND best = 1
"""
