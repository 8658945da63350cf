"""Jobs that fold the shipment journal into per-shipment milestones.

Each job takes a SparkSession and the folder holding the tables, and returns a
lazy DataFrame.  The milestone groups below all run as one partial-then-final
hash aggregate over a narrow projection of the journal.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.functions import rules as R
from trackfold.operators.milestones import (
    first_hub_receipt_any_case as any_case_receipt,
    milestone_rollup,
    outscan_milestones as outscan_specs,
    select_milestones,
    standard_milestones,
)
from trackfold.operators.ordered import with_neighbours
from trackfold.sources.tables import Tables


def _rollup(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    return milestone_rollup(Tables(spark, folder).shipment_journal, select_milestones(names))


def journal_milestone_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """All 33 milestones of the fact, one row per journal entity, in a single pass."""
    return milestone_rollup(Tables(spark, folder).shipment_journal, standard_milestones())


DELIVERY = ["delivered_time", "last_delivered_time", "first_delivery_update_time",
            "last_delivery_update_time", "first_dispatched_to_merchant_time"]
OFD = ["first_ofd_time", "last_ofd_time", "fsd_number_of_ofd_attempts", "tpl_first_ofd_time",
       "tpl_last_ofd_time"]
RECEIPTS = ["received_time", "received_last_time", "dh_receive_time", "last_dh_receive_time",
            "first_received_pc_time", "last_received_pc_time", "first_mh_tc_receive_time",
            "last_mh_tc_receive_time"]
PICKUP = ["first_rfp_time", "last_rfp_time", "first_picksheet_creation_time", "last_picksheet_creation_time",
          "first_rvp_pickup_time", "last_rvp_pickup_time", "out_for_pickup_attempts",
          "shipment_rvp_pk_number_of_attempts"]
RETURNS = ["dispatched_to_vendor_time", "rto_first_received_time", "rto_create_time", "rto_complete_time",
           "received_at_source_facility", "reverse_pickup_hub_time", "received_at_origin_facility"]


def delivery_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """First/last delivery, delivery update and dispatch to merchant on the payload clock (to seconds)."""
    return _rollup(spark, folder, DELIVERY)


def ofd_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Own-fleet out-for-delivery times and attempts, and carrier attempt times."""
    return _rollup(spark, folder, OFD)


def receipt_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Hub receipt times overall, at delivery hubs, pickup centres and mother hubs."""
    return _rollup(spark, folder, RECEIPTS)


def pickup_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Ready-for-pickup, pickup-sheet and pickup-attempt times and pickup counters."""
    return _rollup(spark, folder, PICKUP)


def return_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier hand-over, return creation, receipt, completion and source-facility times."""
    return _rollup(spark, folder, RETURNS)


def outscan_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """First and last outscan from mother hubs and from delivery or bulk hubs."""
    return milestone_rollup(Tables(spark, folder).shipment_journal, outscan_specs())


def first_hub_receipt_any_case(spark: SparkSession, folder: str) -> DataFrame:
    """First mother-hub receipt with a case-insensitive status test."""
    return milestone_rollup(Tables(spark, folder).shipment_journal, [any_case_receipt()])


def delivery_progress_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipment with history: first out-for-delivery, delivery time, attempts and pending flag."""
    t = Tables(spark, folder)
    rollup = milestone_rollup(
        t.shipment_journal,
        select_milestones(["first_ofd_time", "delivered_time", "fsd_number_of_ofd_attempts"]),
        key_alias="_key",
    )
    snap = t.shipment_snapshot.select("entityid", F.col("data.status").alias("_status"))
    return snap.join(rollup, F.col("entityid") == F.col("_key"), "inner").select(
        F.col("entityid").alias("shipment_id"),
        F.col("first_ofd_time").alias("fsd_first_ofd_datetime"),
        F.col("delivered_time").alias("shipment_delivered_at_datetime"),
        "fsd_number_of_ofd_attempts",
        R.pending_flag(F.col("_status")).alias("shipment_pending_flag"),
    )


def dispatch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch time: first 'expected' scan for non-fulfilled sellers, else creation time."""
    t = Tables(spark, folder)
    rollup = milestone_rollup(t.shipment_journal, select_milestones(["received_at_source_facility"]),
                              key_alias="_key")
    snap = t.shipment_snapshot.select(
        "entityid",
        F.col("data.source_address.type").alias("_src_type"),
        F.col("data.created_at").alias("_created_at"),
    )
    return snap.join(rollup, F.col("entityid") == F.col("_key"), "inner").select(
        F.col("entityid").alias("shipment_id"),
        R.dispatch_time(F.col("_src_type"), F.col("received_at_source_facility"),
                        F.col("_created_at")).alias("shipment_dispatch_datetime"),
    )


def shipment_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each shipment's whole status history as one time-ordered list.

    The list is sorted inside the aggregate (struct order: time, status, hub
    type, hub id, NULLs first), so no global sort runs.
    """
    j = Tables(spark, folder).shipment_journal
    event = F.struct(
        F.col("updatedat").alias("updatedat"),
        F.col("data.status").alias("status"),
        F.col("data.current_address.type").alias("hub_type"),
        F.col("data.current_address.id").alias("hub_id"),
    )
    return (
        j.groupBy(F.col("entityid").alias("shipment_id"))
        .agg(F.sort_array(F.collect_list(event)).alias("events"))
        .withColumn("events_count", F.size("events").cast("bigint"))
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Each states what the job above returns, written independently of the Spark plan.

DELIVERY_PROGRESS_SQL = """
WITH m AS (
  SELECT entityid,
         min(updatedat) FILTER (WHERE lower(data.status) = 'out_for_delivery') AS fsd_first_ofd_datetime,
         min(date_trunc('second', data.updated_at))
           FILTER (WHERE lower(data.status) IN ('delivered', 'delivery_update')) AS shipment_delivered_at_datetime,
         count(*) FILTER (WHERE data.status IN ('Out_For_Delivery', 'out_for_delivery')) AS fsd_number_of_ofd_attempts
  FROM shipment_journal GROUP BY entityid)
SELECT s.entityid AS shipment_id, m.fsd_first_ofd_datetime, m.shipment_delivered_at_datetime,
       CAST(m.fsd_number_of_ofd_attempts AS BIGINT) AS fsd_number_of_ofd_attempts,
       CASE WHEN lower(s.data.status) IN ('lost', 'reshipped', 'not_received', 'delivered', 'delivery_update',
            'received_by_merchant', 'returned_to_seller', 'damaged', 'pickup_leg_completed',
            'pickup_leg_complete') THEN 0 ELSE 1 END AS shipment_pending_flag
FROM shipment_snapshot s JOIN m ON s.entityid = m.entityid
"""

DELIVERY_MILESTONES_SQL = """
SELECT entityid AS shipment_id,
  min(date_trunc('second', data.updated_at)) FILTER (WHERE lower(data.status) IN ('delivered', 'delivery_update')) AS delivered_time,
  max(date_trunc('second', data.updated_at)) FILTER (WHERE lower(data.status) IN ('delivered', 'delivery_update')) AS last_delivered_time,
  min(date_trunc('second', data.updated_at)) FILTER (WHERE lower(data.status) = 'delivery_update') AS first_delivery_update_time,
  max(date_trunc('second', data.updated_at)) FILTER (WHERE lower(data.status) = 'delivery_update') AS last_delivery_update_time,
  min(date_trunc('second', data.updated_at)) FILTER (WHERE lower(data.status) = 'dispatched_to_merchant') AS first_dispatched_to_merchant_time
FROM shipment_journal GROUP BY entityid
"""

OFD_MILESTONES_SQL = """
SELECT entityid AS shipment_id,
  min(updatedat) FILTER (WHERE lower(data.status) = 'out_for_delivery') AS first_ofd_time,
  max(updatedat) FILTER (WHERE lower(data.status) = 'out_for_delivery') AS last_ofd_time,
  CAST(count(*) FILTER (WHERE data.status IN ('Out_For_Delivery', 'out_for_delivery')) AS BIGINT) AS fsd_number_of_ofd_attempts,
  min(data.updated_at) FILTER (WHERE lower(data.status) = 'undelivered_attempted' AND data.vendor_id IS NOT NULL
                                 AND data.vendor_id NOT IN (200, 207)) AS tpl_first_ofd_time,
  max(data.updated_at) FILTER (WHERE lower(data.status) = 'undelivered_attempted' AND data.vendor_id IS NOT NULL
                                 AND data.vendor_id NOT IN (200, 207)) AS tpl_last_ofd_time
FROM shipment_journal GROUP BY entityid
"""

RECEIPT_MILESTONES_SQL = """
SELECT entityid AS shipment_id,
  min(updatedat) FILTER (WHERE r) AS received_time,
  max(updatedat) FILTER (WHERE r) AS received_last_time,
  min(updatedat) FILTER (WHERE r AND hub IN ('DELIVERY_HUB', 'BULK_HUB')) AS dh_receive_time,
  max(updatedat) FILTER (WHERE r AND hub IN ('DELIVERY_HUB', 'BULK_HUB')) AS last_dh_receive_time,
  min(updatedat) FILTER (WHERE r AND hub = 'PICKUP_CENTER') AS first_received_pc_time,
  max(updatedat) FILTER (WHERE r AND hub = 'PICKUP_CENTER') AS last_received_pc_time,
  min(updatedat) FILTER (WHERE hub = 'MOTHER_HUB' AND st IN ('Received', 'Undelivered_Not_Attended', 'Error')) AS first_mh_tc_receive_time,
  max(updatedat) FILTER (WHERE r AND hub = 'MOTHER_HUB') AS last_mh_tc_receive_time
FROM (SELECT entityid, updatedat, data.status AS st, data.current_address.type AS hub,
             lower(data.status) IN ('received', 'undelivered_not_attended', 'error') AS r
      FROM shipment_journal)
GROUP BY entityid
"""

PICKUP_MILESTONES_SQL = """
SELECT entityid AS shipment_id,
  min(updatedat) FILTER (WHERE lower(data.status) = 'ready_for_pickup') AS first_rfp_time,
  max(updatedat) FILTER (WHERE lower(data.status) = 'ready_for_pickup') AS last_rfp_time,
  min(updatedat) FILTER (WHERE lower(data.status) = 'pickup_addedtopickupsheet') AS first_picksheet_creation_time,
  max(updatedat) FILTER (WHERE lower(data.status) = 'pickup_addedtopickupsheet') AS last_picksheet_creation_time,
  min(updatedat) FILTER (WHERE lower(data.status) = 'pickup_out_for_pickup') AS first_rvp_pickup_time,
  max(updatedat) FILTER (WHERE lower(data.status) = 'pickup_out_for_pickup') AS last_rvp_pickup_time,
  CAST(count(*) FILTER (WHERE data.status = 'pickup_out_for_pickup'
                          AND data.source_address.type LIKE '%NON_FBF%') AS BIGINT) AS out_for_pickup_attempts,
  CAST(count(*) FILTER (WHERE data.status = 'PICKUP_Out_For_Pickup') AS BIGINT) AS shipment_rvp_pk_number_of_attempts
FROM shipment_journal GROUP BY entityid
"""

RETURN_MILESTONES_SQL = """
SELECT entityid AS shipment_id,
  min(updatedat) FILTER (WHERE lower(data.status) = 'dispatched_to_vendor') AS dispatched_to_vendor_time,
  min(updatedat) FILTER (WHERE lower(data.status) = 'received'
                           AND data.shipment_type IN ('approved_rto', 'unapproved_rto')) AS rto_first_received_time,
  min(updatedat) FILTER (WHERE data.shipment_type LIKE '%rto') AS rto_create_time,
  min(updatedat) FILTER (WHERE lower(data.status) IN ('returned_to_seller', 'received_by_merchant', 'delivered',
                                                       'delivery_update')) AS rto_complete_time,
  min(updatedat) FILTER (WHERE data.status = 'expected') AS received_at_source_facility,
  min(updatedat) FILTER (WHERE data.status = 'Expected' AND data.current_address.type = 'DELIVERY_HUB') AS reverse_pickup_hub_time,
  min(updatedat) FILTER (WHERE data.status = 'pickup_complete') AS received_at_origin_facility
FROM shipment_journal GROUP BY entityid
"""

DISPATCH_TIME_SQL = """
WITH e AS (SELECT entityid, min(updatedat) FILTER (WHERE data.status = 'expected') AS expected_at
           FROM shipment_journal GROUP BY entityid)
SELECT s.entityid AS shipment_id,
       CASE WHEN s.data.source_address.type LIKE '%NON_FBF%' THEN e.expected_at ELSE s.data.created_at END
         AS shipment_dispatch_datetime
FROM shipment_snapshot s JOIN e ON s.entityid = e.entityid
"""

OUTSCAN_MILESTONES_SQL = """
SELECT entityid AS shipment_id,
  min(updatedat) FILTER (WHERE lower(data.status) = 'sent' AND data.current_address.type = 'MOTHER_HUB') AS first_mh_tc_outscan_time,
  max(updatedat) FILTER (WHERE lower(data.status) = 'sent' AND data.current_address.type = 'MOTHER_HUB') AS last_mh_tc_outscan_time,
  min(updatedat) FILTER (WHERE lower(data.status) = 'sent'
                           AND data.current_address.type IN ('DELIVERY_HUB', 'BULK_HUB')) AS first_dh_outscan_time,
  max(updatedat) FILTER (WHERE lower(data.status) = 'sent'
                           AND data.current_address.type IN ('DELIVERY_HUB', 'BULK_HUB')) AS last_dh_outscan_time
FROM shipment_journal GROUP BY entityid
"""

FIRST_HUB_RECEIPT_ANY_CASE_SQL = """
SELECT entityid AS shipment_id,
  min(updatedat) FILTER (WHERE lower(data.status) IN ('received', 'undelivered_not_attended', 'error')
                           AND data.current_address.type = 'MOTHER_HUB') AS first_mh_tc_receive_time
FROM shipment_journal GROUP BY entityid
"""

STATUS_TIMELINE_SQL = """
SELECT entityid AS shipment_id,
  list({'updatedat': updatedat, 'status': data.status, 'hub_type': data.current_address.type,
        'hub_id': data.current_address.id}
       ORDER BY updatedat ASC NULLS FIRST, data.status ASC NULLS FIRST, data.current_address.type ASC NULLS FIRST,
                data.current_address.id ASC NULLS FIRST) AS events,
  CAST(count(*) AS BIGINT) AS events_count
FROM shipment_journal GROUP BY entityid
"""


def status_versions(journal: DataFrame, latest: Mapping[str, Column] | None = None) -> DataFrame:
    """Distinct journal versions in order, each with its number of copies and the ``next`` one's time and status.

    ``latest`` adds columns with the last known value of an expression.  A shipment
    with a very long history is ordered in time slices, by several tasks.
    """
    rows = journal.select(
        F.col("entityid").alias("shipment_id"),
        F.col("updatedat").alias("valid_from"),
        F.col("data.status").alias("status"),
        F.col("data.current_address.type").alias("hub_type"),
        F.col("data.current_address.id").alias("hub_id"),
    )
    order = ["valid_from", "status", "hub_type", "hub_id"]
    return with_neighbours(rows, "shipment_id", order, ["valid_from", "status"], copies="copies", latest=latest)


def shipment_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """The journal as one row per version with its validity period, for looking up any shipment at any time."""
    return status_versions(Tables(spark, folder).shipment_journal).select(
        "shipment_id", "position", "valid_from", F.col("next.valid_from").alias("valid_to"),
        "status", "hub_type", "hub_id", "copies",
    )


STATUS_HISTORY_SQL = """
WITH v AS (
  SELECT entityid AS shipment_id, updatedat AS valid_from, data.status AS status,
         data.current_address.type AS hub_type, data.current_address.id AS hub_id, count(*) AS copies
  FROM shipment_journal GROUP BY ALL)
SELECT shipment_id, row_number() OVER w AS position, valid_from, lead(valid_from) OVER w AS valid_to,
       status, hub_type, hub_id, copies
FROM v
WINDOW w AS (PARTITION BY shipment_id ORDER BY valid_from NULLS FIRST, status NULLS FIRST, hub_type NULLS FIRST, hub_id NULLS FIRST)
"""
