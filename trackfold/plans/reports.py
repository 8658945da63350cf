"""Operational reports over the fact's building blocks: SLA, transit, carrier, hub and backlog views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackfold.functions import rules as R
from trackfold.functions.columns import element_or_null, hours_between, utc_date
from trackfold.functions.rules import DEFAULT_RULES
from trackfold.operators import enrich
from trackfold.operators.milestones import RECEIVED, milestone_rollup, select_milestones
from trackfold.operators.ordered import with_neighbours
from trackfold.plans.enrichment import _geo_args, _geo_rows, _facility_rows, _snapshot_with_groups
from trackfold.session import shared_folder
from trackfold.sources.tables import Tables


def _milestones(t: Tables, names: list[str]) -> DataFrame:
    return milestone_rollup(t.shipment_journal, select_milestones(names), key_alias="_key")


def _with_milestones(t: Tables, names: list[str], *snapshot_cols) -> DataFrame:
    """Snapshot columns of shipments with history joined to the requested milestones."""
    s = t.shipment_snapshot.select("entityid", *snapshot_cols)
    return s.join(_milestones(t, names), F.col("entityid") == F.col("_key"), "inner").drop("_key")


def _rate(num: str, den: str):
    return (F.col(num) / F.col(den)).cast("double")


def _top(df: DataFrame, measure: str, tie: str, n: int) -> DataFrame:
    """Top ``n`` rows by ``measure`` desc, ties by ``tie`` asc, with a 1-based rank.

    ``orderBy().limit()`` plans a per-partition top-k merged once, so only n
    rows per task travel; the rank window then runs over those n rows only.
    """
    top = df.orderBy(F.col(measure).desc(), F.col(tie).asc()).limit(n)
    w = Window.orderBy(F.col(measure).desc(), F.col(tie).asc())
    return top.select(F.row_number().over(w).alias("rank"), *df.columns)


def _linked_ids(s: DataFrame) -> DataFrame:
    return enrich.return_link_counts(s).select(F.col("associated_id").alias("_linked"))


# ---------------------------------------------------------------- shipment mix


def rto_rate_by_seller_type(spark: SparkSession, folder: str) -> DataFrame:
    """Share of forward shipments per seller type that a return or reverse pickup links back to."""
    s = Tables(spark, folder).shipment_snapshot
    seller = element_or_null(F.col("data.shipment_items"), 0).getField("seller_id")
    forward = s.where(F.col("data.shipment_type") == "forward").select(
        "entityid",
        R.seller_type(F.col("data.source_address.type"), F.col("data.destination_address.type"),
                      seller).alias("seller_type"),
    )
    joined = forward.join(_linked_ids(s), F.col("entityid") == F.col("_linked"), "left")
    return (
        joined.groupBy("seller_type")
        .agg(F.count(F.lit(1)).alias("shipments"), F.count("_linked").alias("returned"))
        .withColumn("rate", _rate("returned", "shipments"))
    )


def cod_collection_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered cash-on-delivery shipments whose collected amount is missing or differs."""
    s = Tables(spark, folder).shipment_snapshot
    to_collect = F.col("data.amount_to_collect.value")
    collected = F.col("data.payment.amount_collected.value")
    return s.where(
        (F.col("data.payment_type") == "COD")
        & F.lower(F.col("data.status")).isin("delivered", "delivery_update")
        & (collected.isNull() | to_collect.isNull() | (collected != to_collect))
    ).select(
        F.col("entityid").alias("shipment_id"),
        to_collect.alias("amount_to_collect"),
        collected.alias("amount_collected"),
        element_or_null(F.col("data.payment.payment_details"), 0).getField("mode").alias("payment_mode"),
        (to_collect - collected).alias("gap"),
    )


def merchant_priority_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Request groups and distinct shipments per merchant and priority tier."""
    groups = enrich.request_rollup(Tables(spark, folder).logistics_request)
    return groups.groupBy("merchant_id", "shipment_priority_flag").agg(
        F.count(F.lit(1)).alias("groups"), F.countDistinct("shipment_id").alias("shipments")
    )


def top_sellers_by_volume(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The sellers whose items lead the most shipments."""
    s = Tables(spark, folder).shipment_snapshot
    seller = element_or_null(F.col("data.shipment_items"), 0).getField("seller_id")
    counts = (
        s.select(seller.alias("seller_id"))
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("shipments"))
    )
    return _top(counts, "shipments", "seller_id", top)


def pending_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments by carrier class and pending flag."""
    s = Tables(spark, folder).shipment_snapshot
    return s.groupBy(
        R.carrier_class(F.col("data.vendor_tracking_id"), F.col("data.vendor_id")).alias("shipment_carrier"),
        R.pending_flag(F.col("data.status")).alias("shipment_pending_flag"),
    ).agg(F.count(F.lit(1)).alias("shipments"))


def lane_mix_summary(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope shipments with history per lane class."""
    t = Tables(spark, folder)
    history = t.shipment_journal.select(F.col("entityid").alias("_h")).distinct()
    rows = _facility_rows(t)
    scoped = rows.where(
        enrich.in_scope(F.col("origin_serviceability"), F.col("destination_serviceability"),
                        F.col("current_hub_type"))
    ).select(F.col("entityid").alias("_s"))
    lanes = _geo_rows(t).select(
        "shipment_id", R.lane_class(*_geo_args(), F.col("dest_state")).alias("lane_class")
    )
    qualifying = (
        lanes.join(history, F.col("shipment_id") == F.col("_h"), "left_semi")
        .join(scoped, F.col("shipment_id") == F.col("_s"), "left_semi")
    )
    return qualifying.groupBy("lane_class").agg(F.countDistinct("shipment_id").alias("shipments"))


# ---------------------------------------------------------------- delivery and SLA


def _sla_rows(t: Tables) -> DataFrame:
    rows = _with_milestones(
        t, ["delivered_time"],
        F.col("data.customer_sla").alias("customer_promise_datetime"),
        F.col("data.vendor_tracking_id").alias("_tid"),
        F.col("data.vendor_id").alias("_vendor"),
    )
    return rows.where(
        F.col("delivered_time").isNotNull() & F.col("customer_promise_datetime").isNotNull()
    ).select(
        F.col("entityid").alias("shipment_id"),
        "delivered_time",
        "customer_promise_datetime",
        (F.col("delivered_time") > F.col("customer_promise_datetime")).alias("breached"),
        hours_between(F.col("delivered_time"), F.col("customer_promise_datetime")).alias("delay_hours"),
        "_tid",
        "_vendor",
    )


def delivery_sla_breach(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered shipment: first delivery against the customer promise, and the delay."""
    return _sla_rows(Tables(spark, folder)).drop("_tid", "_vendor")


def _breach_summary(df: DataFrame, key: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("delivered"), F.count_if(F.col("breached")).alias("breached"))
        .withColumn("breach_rate", _rate("breached", "delivered"))
    )


def sla_breach_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Share of delivered shipments that missed the customer promise, per carrier class."""
    rows = _sla_rows(Tables(spark, folder)).withColumn(
        "shipment_carrier", R.carrier_class(F.col("_tid"), F.col("_vendor"))
    )
    return _breach_summary(rows, "shipment_carrier")


def sla_breach_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Share of delivered shipments that missed the customer promise, per request priority tier."""
    t = Tables(spark, folder)
    tiers = (
        _snapshot_with_groups(t)
        .select(
            F.col("entityid").alias("_p"),
            F.coalesce(F.col("shipment_priority_flag"), F.lit(DEFAULT_RULES.default_priority)).alias(
                "shipment_priority_flag"),
        )
        .distinct()
    )
    rows = _sla_rows(t).join(tiers, F.col("shipment_id") == F.col("_p"), "inner")
    return _breach_summary(rows, "shipment_priority_flag")


def _transit_rows(t: Tables) -> DataFrame:
    """(shipment, lane, transit hours) once per distinct lane of each delivered shipment."""
    rows = _with_milestones(t, ["delivered_time"], F.col("data.created_at").alias("_created"))
    hours = rows.where(F.col("delivered_time").isNotNull() & F.col("_created").isNotNull()).select(
        F.col("entityid").alias("_t"),
        hours_between(F.col("delivered_time"), F.col("_created")).alias("hours"),
    )
    lanes = _geo_rows(t).select(
        "shipment_id", R.lane_class(*_geo_args(), F.col("dest_state")).alias("lane_class")
    ).distinct()
    return lanes.join(hours, F.col("shipment_id") == F.col("_t"), "inner").drop("_t")


def transit_time_by_lane(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered shipments per lane class with mean and longest transit hours."""
    return _transit_rows(Tables(spark, folder)).groupBy("lane_class").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )


def approx_transit_quantiles_by_lane(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile transit hours per lane class from a mergeable quantile sketch."""
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (
        _transit_rows(Tables(spark, folder))
        .groupBy("lane_class")
        .agg(F.count(F.lit(1)).alias("shipments"), q.alias("_q"))
        .select("lane_class", "shipments", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
    )


def vendor_handover_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours from hand-over to the carrier until first delivery, per carrier."""
    rows = _with_milestones(Tables(spark, folder), ["dispatched_to_vendor_time", "delivered_time"],
                            F.col("data.vendor_id").alias("vendor_id"))
    return (
        rows.where(F.col("dispatched_to_vendor_time").isNotNull() & F.col("delivered_time").isNotNull())
        .groupBy("vendor_id")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.avg(hours_between(F.col("delivered_time"), F.col("dispatched_to_vendor_time"))).alias("avg_hours"),
        )
    )


def _own_fleet(t: Tables) -> DataFrame:
    rows = _with_milestones(
        t, ["fsd_number_of_ofd_attempts", "delivered_time"],
        F.col("data.vendor_id").alias("_vendor"),
        F.col("data.assigned_address.id").alias("hub_id"),
    )
    return rows.where(F.col("_vendor").isin(list(DEFAULT_RULES.own_fleet_vendors)))


def ofd_attempt_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Own-fleet shipments per out-for-delivery attempt count and delivery state."""
    rows = _own_fleet(Tables(spark, folder))
    return rows.groupBy(
        F.col("fsd_number_of_ofd_attempts").alias("attempts"),
        F.col("delivered_time").isNotNull().alias("delivered"),
    ).agg(F.count(F.lit(1)).alias("shipments"))


def first_attempt_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per own-fleet delivery hub, the share of delivered shipments delivered at the first attempt."""
    rows = _own_fleet(Tables(spark, folder)).where(F.col("delivered_time").isNotNull())
    return (
        rows.groupBy("hub_id")
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.count_if(F.col("fsd_number_of_ofd_attempts") == 1).alias("first_attempt"),
        )
        .withColumn("rate", _rate("first_attempt", "delivered"))
    )


# ---------------------------------------------------------------- hubs


def _receipts(t: Tables) -> DataFrame:
    j = t.shipment_journal
    return j.where(
        F.lower(F.col("data.status")).isin(list(RECEIVED)) & F.col("data.current_address.id").isNotNull()
    ).select(F.col("data.current_address.id").alias("hub_id"), "entityid", "updatedat")


def hub_daily_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily receipt scans and distinct shipments received per hub."""
    return (
        _receipts(Tables(spark, folder))
        .groupBy("hub_id", utc_date(F.col("updatedat")).alias("day"))
        .agg(F.count(F.lit(1)).alias("receipts"), F.countDistinct("entityid").alias("shipments"))
    )


def top_hubs_by_receipts(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The hubs that received the most distinct shipments over the whole journal."""
    counts = (
        _receipts(Tables(spark, folder))
        .select("hub_id", "entityid")
        .distinct()
        .groupBy("hub_id")
        .agg(F.count(F.lit(1)).alias("shipments"))
    )
    return _top(counts, "shipments", "hub_id", top)


def approx_distinct_shipments_per_hub_day(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct shipments per hub and day from mergeable HyperLogLog sketches.

    Uses the DataSketches HLL sketch (``hll_sketch_agg``): each task builds one
    sketch per group and sketches merge after the shuffle, so memory per group
    is bounded (at most 2^lg_config_k registers) whatever the group's size.
    Small groups stay in the sketch's exact list mode, so their counts are
    exact; large groups have a relative standard error near 1/sqrt(2^k)
    (about 0.8% at k = 14).
    """
    j = Tables(spark, folder).shipment_journal
    return (
        j.where(F.col("data.current_address.id").isNotNull())
        .groupBy(F.col("data.current_address.id").alias("hub_id"), utc_date(F.col("updatedat")).alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("entityid", lg_config_k)).cast("double").alias("approx_shipments"))
    )


def hub_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per hub: visits and mean/max hours from first receipt to the next outscan there.

    The departure of a visit is the first outscan at or after the first
    receipt.  Joining raw outscans to arrivals would make (shipment, hub) a
    hot key for a shipment looping through one hub, so the journal is first
    aggregated per (shipment, hub, hour) into the hour's earliest receipt and
    earliest outscan.  The arrival is the earliest receipt hour's receipt; the
    departure is the earliest outscan of a later hour, or of the arrival's own
    hour when that outscan is not before the arrival.  Only when an earlier
    outscan in the arrival's own hour hides later ones are that hour's raw
    outscans read again, joined on (shipment, hub, hour).  No group grows
    beyond one hour of one shipment's scans at one hub, and the result is exact.
    The hourly rows are checkpointed once, so the journal is scanned twice.
    """
    j = Tables(spark, folder).shipment_journal
    hub = F.col("data.current_address.id")
    folded = F.lower(F.col("data.status"))
    receipt, outscan = folded.isin(list(RECEIVED)), folded == "sent"
    scans = j.where(hub.isNotNull() & (receipt | outscan)).select(
        F.col("entityid").alias("_e"), hub.alias("_hub"), F.col("updatedat").alias("ts"),
        F.date_trunc("hour", F.col("updatedat")).alias("_hour"),
        receipt.alias("_receipt"), outscan.alias("_outscan"),
    )
    # One row per (shipment, hub, hour); it feeds several branches, so it is
    # checkpointed to the shared folder once instead of re-reading the journal.
    shared_folder(spark)
    hourly = scans.groupBy("_e", "_hub", "_hour").agg(
        F.min(F.when(F.col("_receipt"), F.col("ts"))).alias("_first_receipt"),
        F.min(F.when(F.col("_outscan"), F.col("ts"))).alias("_first_outscan"),
    ).checkpoint()
    arrivals = (
        hourly.where(F.col("_first_receipt").isNotNull())
        .groupBy("_e", "_hub")
        .agg(F.min("_first_receipt").alias("arrival"))
        .withColumn("_arrival_hour", F.date_trunc("hour", F.col("arrival")))
    )
    hours = hourly.join(arrivals, ["_e", "_hub"], "inner").where(F.col("_hour") >= F.col("_arrival_hour"))
    in_arrival_hour = F.col("_hour") == F.col("_arrival_hour")
    candidate = F.when(
        ~in_arrival_hour | (F.col("_first_outscan") >= F.col("arrival")), F.col("_first_outscan")
    )
    hidden = in_arrival_hour & (F.col("_first_outscan") < F.col("arrival"))
    summary = hours.groupBy("_e", "_hub").agg(
        F.min("arrival").alias("arrival"),
        F.min(candidate).alias("_departure"),
        F.max(F.when(hidden, F.col("_hour"))).alias("_hidden_hour"),
    )
    # outscans of the arrival's own hour that an earlier outscan in that hour hid
    rescans = (
        scans.where(F.col("_outscan"))
        .join(summary.where(F.col("_hidden_hour").isNotNull()).select(
            "_e", "_hub", F.col("_hidden_hour").alias("_hour"), F.col("arrival").alias("_arr")),
            ["_e", "_hub", "_hour"], "inner")
        .where(F.col("ts") >= F.col("_arr"))
        .groupBy("_e", "_hub")
        .agg(F.min("ts").alias("_rescan"))
    )
    visits = summary.join(rescans, ["_e", "_hub"], "left").select(
        F.col("_hub").alias("hub_id"), "arrival",
        F.least(F.col("_departure"), F.col("_rescan")).alias("departure"),
    ).where(F.col("departure").isNotNull())
    dwell = hours_between(F.col("departure"), F.col("arrival"))
    return visits.groupBy("hub_id").agg(
        F.count(F.lit(1)).alias("visits"), F.avg(dwell).alias("avg_dwell_hours"),
        F.max(dwell).alias("max_dwell_hours"),
    )


# ---------------------------------------------------------------- backlog


def daily_pending_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """For each calendar day: shipments started so far and shipments still pending at its end.

    Instead of replaying every shipment for every day, each shipment
    contributes +1/-1 deltas on the days its state changes: it becomes active
    on its first day, and its pending state is the state of its latest row at
    the end of each day it has rows.  Summing the deltas per day and taking a
    running total over the (few) days gives the counts.  The only per-shipment
    work is one aggregation per (shipment, day) and a window over a shipment's
    active days, so a looping shipment costs one row per day it was active.
    """
    j = Tables(spark, folder).shipment_journal
    terminal = F.lower(F.col("data.status")).isin(list(DEFAULT_RULES.terminal_statuses))
    pending_row = F.when(terminal, F.lit(0)).otherwise(F.lit(1))
    # The latest row of each (shipment, day), ties resolved toward pending, as one fixed-width
    # value (time in microseconds * 2 + pending flag) so the aggregate stays a hash aggregate.
    encoded = F.unix_micros(F.col("updatedat")) * 2 + pending_row
    per_day = j.groupBy("entityid", utc_date(F.col("updatedat")).alias("day")).agg(
        F.pmod(F.max(encoded), F.lit(2)).alias("_pending")
    )
    w = Window.partitionBy("entityid").orderBy("day")
    deltas = per_day.select(
        "day",
        F.when(F.lag("day").over(w).isNull(), F.lit(1)).otherwise(F.lit(0)).alias("d_active"),
        (F.col("_pending") - F.coalesce(F.lag("_pending").over(w), F.lit(0))).alias("d_pending"),
    )
    per_day_delta = deltas.groupBy("day").agg(
        F.sum("d_active").alias("d_active"), F.sum("d_pending").alias("d_pending")
    )
    by_day = Window.orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day_delta.where("day is not null").select(
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "day").alias("_until"),
        F.sum("d_active").over(running).cast("bigint").alias("active_shipments"),
        F.sum("d_pending").over(running).cast("bigint").alias("pending_shipments"),
    )
    # A day without any row keeps the totals of the day before.
    return totals.select(
        F.explode(F.sequence("day", "_until")).alias("day"), "active_shipments", "pending_shipments"
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_LINKED_IDS = """
  SELECT DISTINCT unnest(data.associated_shipment_ids) AS id FROM shipment_snapshot
  WHERE data.shipment_type IN ('approved_rto', 'unapproved_rto', 'rvp')
    AND lower(data.status) IS NOT NULL AND lower(data.status) <> 'reshipped'"""

_SELLER_TYPE = """
  CASE WHEN lower(data.source_address.type) = 'mp_non_fbf_seller' THEN 'Non-FA'
       WHEN lower(data.source_address.type) = 'warehouse' THEN coalesce(
         CASE WHEN lower(data.shipment_items[1].seller_id) = 'wsr' THEN 'WSR'
              WHEN lower(data.shipment_items[1].seller_id) = 'myn' THEN 'MYN'
              WHEN upper(data.shipment_items[1].seller_id) = 'JBN_209' THEN 'JBN' END, 'FA')
       WHEN lower(data.source_address.type) = 'customer' THEN coalesce(
         CASE WHEN lower(data.shipment_items[1].seller_id) = 'wsr' THEN 'WSR'
              WHEN lower(data.shipment_items[1].seller_id) = 'myn' THEN 'MYN'
              WHEN upper(data.shipment_items[1].seller_id) = 'JBN_209' THEN 'JBN' END,
         CASE WHEN lower(data.destination_address.type) = 'warehouse' THEN 'FA' ELSE 'Non-FA' END)
  END"""

_DELIVERED = """
  SELECT entityid, min(date_trunc('second', data.updated_at))
    FILTER (WHERE lower(data.status) IN ('delivered', 'delivery_update')) AS delivered_time,
    min(updatedat) FILTER (WHERE lower(data.status) = 'dispatched_to_vendor') AS dispatched_to_vendor_time,
    count(*) FILTER (WHERE data.status IN ('Out_For_Delivery', 'out_for_delivery')) AS attempts
  FROM shipment_journal GROUP BY entityid"""

_CARRIER = """
  CASE WHEN data.vendor_tracking_id IS NULL OR data.vendor_tracking_id = 'not_assigned' THEN 'VNF'
       WHEN data.vendor_id IN (200, 207) THEN 'FSD' ELSE '3PL' END"""

_LANES = """
  SELECT DISTINCT s.entityid AS shipment_id,
    CASE WHEN upper(a.data.local_territory) = upper(b.data.local_territory) OR upper(a.data.city) = upper(b.data.city) THEN 'LOCAL'
         WHEN upper(a.data.zone) = upper(b.data.zone) THEN 'ZONAL'
         WHEN upper(a.data.city) IN ('CHENNAI', 'MUMBAI', 'NEW DELHI', 'KOLKATA', 'BANGALORE', 'HYDERABAD', 'AHMEDABAD', 'PUNE')
          AND upper(b.data.city) IN ('CHENNAI', 'MUMBAI', 'NEW DELHI', 'KOLKATA', 'BANGALORE', 'HYDERABAD', 'AHMEDABAD', 'PUNE')
          AND a.data.city <> b.data.city THEN 'METRO'
         WHEN upper(b.data.state) IN ('SIKKIM', 'ASSAM', 'MANIPUR', 'MEGHALAYA', 'MIZORAM', 'ARUNACHAL PRADESH',
                                      'NAGALAND', 'TRIPURA', 'JAMMU AND KASHMIR') THEN 'JK_NE'
         ELSE 'ROI' END AS lane_class
  FROM shipment_snapshot s
  LEFT JOIN geo a ON a.data.pincode = CASE WHEN s.data.shipment_type = 'rvp' THEN s.data.destination_address.pincode
                                           ELSE s.data.source_address.pincode END
  LEFT JOIN geo b ON b.data.pincode = CASE WHEN s.data.shipment_type = 'rvp' THEN s.data.source_address.pincode
                                           ELSE s.data.destination_address.pincode END"""

RTO_RATE_BY_SELLER_TYPE_SQL = """
WITH f AS (SELECT entityid, """ + _SELLER_TYPE + """ AS seller_type FROM shipment_snapshot
           WHERE data.shipment_type = 'forward')
SELECT seller_type, CAST(count(*) AS BIGINT) AS shipments,
  CAST(count(*) FILTER (WHERE entityid IN (SELECT id FROM (""" + _LINKED_IDS + """) WHERE id IS NOT NULL)) AS BIGINT) AS returned,
  count(*) FILTER (WHERE entityid IN (SELECT id FROM (""" + _LINKED_IDS + """) WHERE id IS NOT NULL)) / count(*) AS rate
FROM f GROUP BY seller_type
"""

COD_COLLECTION_RECONCILIATION_SQL = """
SELECT entityid AS shipment_id, data.amount_to_collect.value AS amount_to_collect,
  data.payment.amount_collected.value AS amount_collected, data.payment.payment_details[1].mode AS payment_mode,
  data.amount_to_collect.value - data.payment.amount_collected.value AS gap
FROM shipment_snapshot
WHERE data.payment_type = 'COD' AND lower(data.status) IN ('delivered', 'delivery_update')
  AND (data.payment.amount_collected.value IS NULL OR data.amount_to_collect.value IS NULL
       OR data.payment.amount_collected.value <> data.amount_to_collect.value)
"""

MERCHANT_PRIORITY_MIX_SQL = """
WITH e AS (SELECT unnest(data.reference_ids) AS shipment_id, data.merchant_id AS m, data.vas_ids AS vas,
                  data.cost_of_breach.value AS c, data.logistics_service_offering AS o FROM logistics_request),
g AS (SELECT DISTINCT shipment_id, m, vas, c, o FROM e)
SELECT m AS merchant_id,
  CASE WHEN c >= 20000 THEN 'SDD' WHEN c >= 15000 THEN 'SDD_Pilot' WHEN c >= 1000 THEN 'NDD'
       WHEN c >= 100 THEN 'NDD_Pilot' ELSE 'Normal' END AS shipment_priority_flag,
  CAST(count(*) AS BIGINT) AS groups, CAST(count(DISTINCT shipment_id) AS BIGINT) AS shipments
FROM g GROUP BY 1, 2
"""

TOP_SELLERS_BY_VOLUME_SQL = """
WITH c AS (SELECT data.shipment_items[1].seller_id AS seller_id, count(*) AS shipments FROM shipment_snapshot
           WHERE data.shipment_items[1].seller_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY shipments DESC, seller_id ASC) AS INTEGER) AS rank, seller_id,
  CAST(shipments AS BIGINT) AS shipments
FROM c ORDER BY shipments DESC, seller_id ASC LIMIT 20
"""

PENDING_BY_CARRIER_SQL = """
SELECT """ + _CARRIER + """ AS shipment_carrier,
  CASE WHEN lower(data.status) IN ('lost', 'reshipped', 'not_received', 'delivered', 'delivery_update',
       'received_by_merchant', 'returned_to_seller', 'damaged', 'pickup_leg_completed', 'pickup_leg_complete')
       THEN 0 ELSE 1 END AS shipment_pending_flag,
  CAST(count(*) AS BIGINT) AS shipments
FROM shipment_snapshot GROUP BY 1, 2
"""

LANE_MIX_SUMMARY_SQL = """
WITH q AS (
  SELECT s.entityid FROM shipment_snapshot s
  LEFT JOIN facility_hub o ON o.facility_id = s.data.source_address.id
  LEFT JOIN facility_hub d ON d.facility_id = s.data.destination_address.id
  WHERE (o.serviceability IS NULL OR o.serviceability <> 'Large')
    AND (d.serviceability IS NULL OR d.serviceability <> 'Large')
    AND s.data.current_address.type IS NOT NULL AND s.data.current_address.type <> 'BULK_HUB'
    AND s.entityid IN (SELECT entityid FROM shipment_journal))
SELECT lane_class, CAST(count(DISTINCT shipment_id) AS BIGINT) AS shipments
FROM (""" + _LANES + """) WHERE shipment_id IN (SELECT entityid FROM q) GROUP BY lane_class
"""

DELIVERY_SLA_BREACH_SQL = """
WITH m AS (""" + _DELIVERED + """)
SELECT s.entityid AS shipment_id, m.delivered_time, s.data.customer_sla AS customer_promise_datetime,
  m.delivered_time > s.data.customer_sla AS breached,
  (epoch_us(m.delivered_time) - epoch_us(s.data.customer_sla)) / 3600000000.0 AS delay_hours
FROM shipment_snapshot s JOIN m ON m.entityid = s.entityid
WHERE m.delivered_time IS NOT NULL AND s.data.customer_sla IS NOT NULL
"""

SLA_BREACH_BY_CARRIER_SQL = """
WITH m AS (""" + _DELIVERED + """),
b AS (SELECT """ + _CARRIER + """ AS shipment_carrier, m.delivered_time > s.data.customer_sla AS breached
      FROM shipment_snapshot s JOIN m ON m.entityid = s.entityid
      WHERE m.delivered_time IS NOT NULL AND s.data.customer_sla IS NOT NULL)
SELECT shipment_carrier, CAST(count(*) AS BIGINT) AS delivered,
  CAST(count(*) FILTER (WHERE breached) AS BIGINT) AS breached, count(*) FILTER (WHERE breached) / count(*) AS breach_rate
FROM b GROUP BY shipment_carrier
"""

SLA_BREACH_BY_PRIORITY_SQL = """
WITH m AS (""" + _DELIVERED + """),
e AS (SELECT unnest(data.reference_ids) AS shipment_id, data.cost_of_breach.value AS c, data.merchant_id AS mid,
             data.vas_ids AS vas, data.logistics_service_offering AS o FROM logistics_request),
t AS (SELECT DISTINCT s.entityid,
        coalesce(CASE WHEN e.c >= 20000 THEN 'SDD' WHEN e.c >= 15000 THEN 'SDD_Pilot' WHEN e.c >= 1000 THEN 'NDD'
                      WHEN e.c >= 100 THEN 'NDD_Pilot' WHEN e.shipment_id IS NOT NULL THEN 'Normal' END, 'Normal')
          AS shipment_priority_flag
      FROM shipment_snapshot s LEFT JOIN e ON e.shipment_id = s.entityid),
b AS (SELECT t.shipment_priority_flag, m.delivered_time > s.data.customer_sla AS breached
      FROM shipment_snapshot s JOIN m ON m.entityid = s.entityid JOIN t ON t.entityid = s.entityid
      WHERE m.delivered_time IS NOT NULL AND s.data.customer_sla IS NOT NULL)
SELECT shipment_priority_flag, CAST(count(*) AS BIGINT) AS delivered,
  CAST(count(*) FILTER (WHERE breached) AS BIGINT) AS breached, count(*) FILTER (WHERE breached) / count(*) AS breach_rate
FROM b GROUP BY shipment_priority_flag
"""

TRANSIT_TIME_BY_LANE_SQL = """
WITH m AS (""" + _DELIVERED + """),
h AS (SELECT s.entityid, (epoch_us(m.delivered_time) - epoch_us(s.data.created_at)) / 3600000000.0 AS hours
      FROM shipment_snapshot s JOIN m ON m.entityid = s.entityid
      WHERE m.delivered_time IS NOT NULL AND s.data.created_at IS NOT NULL)
SELECT l.lane_class, CAST(count(*) AS BIGINT) AS shipments, avg(h.hours) AS avg_hours, max(h.hours) AS max_hours
FROM (""" + _LANES + """) l JOIN h ON h.entityid = l.shipment_id GROUP BY l.lane_class
"""

VENDOR_HANDOVER_DELAY_SQL = """
WITH m AS (""" + _DELIVERED + """)
SELECT s.data.vendor_id AS vendor_id, CAST(count(*) AS BIGINT) AS shipments,
  avg((epoch_us(m.delivered_time) - epoch_us(m.dispatched_to_vendor_time)) / 3600000000.0) AS avg_hours
FROM shipment_snapshot s JOIN m ON m.entityid = s.entityid
WHERE m.delivered_time IS NOT NULL AND m.dispatched_to_vendor_time IS NOT NULL
GROUP BY s.data.vendor_id
"""

OFD_ATTEMPT_DISTRIBUTION_SQL = """
WITH m AS (""" + _DELIVERED + """)
SELECT CAST(m.attempts AS BIGINT) AS attempts, m.delivered_time IS NOT NULL AS delivered,
  CAST(count(*) AS BIGINT) AS shipments
FROM shipment_snapshot s JOIN m ON m.entityid = s.entityid
WHERE s.data.vendor_id IN (200, 207) GROUP BY 1, 2
"""

FIRST_ATTEMPT_DELIVERY_RATE_SQL = """
WITH m AS (""" + _DELIVERED + """)
SELECT s.data.assigned_address.id AS hub_id, CAST(count(*) AS BIGINT) AS delivered,
  CAST(count(*) FILTER (WHERE m.attempts = 1) AS BIGINT) AS first_attempt,
  count(*) FILTER (WHERE m.attempts = 1) / count(*) AS rate
FROM shipment_snapshot s JOIN m ON m.entityid = s.entityid
WHERE s.data.vendor_id IN (200, 207) AND m.delivered_time IS NOT NULL
GROUP BY 1
"""

_RECEIPTS = """
  SELECT data.current_address.id AS hub_id, entityid, updatedat FROM shipment_journal
  WHERE lower(data.status) IN ('received', 'undelivered_not_attended', 'error')
    AND data.current_address.id IS NOT NULL"""

HUB_DAILY_RECEIPTS_SQL = """
SELECT hub_id, CAST(updatedat AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS receipts,
  CAST(count(DISTINCT entityid) AS BIGINT) AS shipments
FROM (""" + _RECEIPTS + """) GROUP BY 1, 2
"""

TOP_HUBS_BY_RECEIPTS_SQL = """
WITH c AS (SELECT hub_id, count(DISTINCT entityid) AS shipments FROM (""" + _RECEIPTS + """) GROUP BY hub_id)
SELECT CAST(row_number() OVER (ORDER BY shipments DESC, hub_id ASC) AS INTEGER) AS rank, hub_id,
  CAST(shipments AS BIGINT) AS shipments
FROM c ORDER BY shipments DESC, hub_id ASC LIMIT 10
"""

HUB_DWELL_TIMES_SQL = """
WITH a AS (SELECT entityid, hub_id, min(updatedat) AS arrival FROM (""" + _RECEIPTS + """) GROUP BY 1, 2),
v AS (SELECT a.entityid, a.hub_id, a.arrival,
        (SELECT min(j.updatedat) FROM shipment_journal j
         WHERE j.entityid = a.entityid AND j.data.current_address.id = a.hub_id
           AND lower(j.data.status) = 'sent' AND j.updatedat >= a.arrival) AS departure
      FROM a)
SELECT hub_id, CAST(count(*) AS BIGINT) AS visits,
  avg((epoch_us(departure) - epoch_us(arrival)) / 3600000000.0) AS avg_dwell_hours,
  max((epoch_us(departure) - epoch_us(arrival)) / 3600000000.0) AS max_dwell_hours
FROM v WHERE departure IS NOT NULL GROUP BY hub_id
"""

DAILY_PENDING_BACKLOG_SQL = """
WITH j AS (SELECT entityid, updatedat,
             CASE WHEN lower(data.status) IN ('lost', 'reshipped', 'not_received', 'delivered', 'delivery_update',
               'received_by_merchant', 'returned_to_seller', 'damaged', 'pickup_leg_completed',
               'pickup_leg_complete') THEN 0 ELSE 1 END AS pending
           FROM shipment_journal),
days AS (SELECT CAST(d AS DATE) AS day FROM (
           SELECT unnest(generate_series(min(CAST(updatedat AT TIME ZONE 'UTC' AS DATE)),
                                         max(CAST(updatedat AT TIME ZONE 'UTC' AS DATE)), INTERVAL 1 DAY)) AS d
           FROM shipment_journal)),
as_of_day AS (
  SELECT days.day, j.entityid, max(j.updatedat) AS last_ts
  FROM days JOIN j ON CAST(j.updatedat AT TIME ZONE 'UTC' AS DATE) <= days.day
  GROUP BY days.day, j.entityid),
st AS (
  SELECT a.day, a.entityid, max(j.pending) AS pending
  FROM as_of_day a JOIN j ON j.entityid = a.entityid AND j.updatedat = a.last_ts
  GROUP BY a.day, a.entityid)
SELECT days.day, CAST(count(st.entityid) AS BIGINT) AS active_shipments,
  CAST(coalesce(sum(st.pending), 0) AS BIGINT) AS pending_shipments
FROM days LEFT JOIN st ON st.day = days.day GROUP BY days.day
"""

APPROX_DISTINCT_EXACT_SQL = """
SELECT data.current_address.id AS hub_id, CAST(updatedat AT TIME ZONE 'UTC' AS DATE) AS day,
  CAST(count(DISTINCT entityid) AS DOUBLE) AS approx_shipments
FROM shipment_journal WHERE data.current_address.id IS NOT NULL GROUP BY 1, 2
"""


def hub_transfer_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of hubs, how many shipments moved directly from one to the other, and how long it took."""
    seen = Tables(spark, folder).shipment_journal.select(
        "entityid", "updatedat", F.col("data.current_address.id").alias("to_hub_id")
    ).where("to_hub_id is not null").distinct()
    moves = with_neighbours(seen, "entityid", ["updatedat", "to_hub_id"], ["updatedat", "to_hub_id"]).select(
        "entityid", "to_hub_id",
        F.col("previous.to_hub_id").alias("from_hub_id"),
        hours_between(F.col("updatedat"), F.col("previous.updatedat")).alias("_hours"),
    ).where("from_hub_id <> to_hub_id")
    # First per shipment, so that a looping shipment counts as one row and no distinct count is needed.
    per_shipment = moves.groupBy("from_hub_id", "to_hub_id", "entityid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_hours").alias("_sum"), F.max("_hours").alias("_max")
    )
    return per_shipment.groupBy("from_hub_id", "to_hub_id").agg(
        F.sum("_n").alias("transfers"),
        F.count(F.lit(1)).alias("shipments"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_transfer_hours"),
        F.max("_max").alias("max_transfer_hours"),
    )


HUB_TRANSFER_FLOWS_SQL = """
WITH s AS (SELECT DISTINCT entityid, updatedat, data.current_address.id AS hub FROM shipment_journal
           WHERE data.current_address.id IS NOT NULL),
m AS (SELECT entityid, hub, lag(hub) OVER w AS before, epoch_us(updatedat) - epoch_us(lag(updatedat) OVER w) AS us
      FROM s WINDOW w AS (PARTITION BY entityid ORDER BY updatedat, hub))
SELECT before AS from_hub_id, hub AS to_hub_id, count(*) AS transfers, count(DISTINCT entityid) AS shipments,
       avg(us / 3.6e9) AS avg_transfer_hours, max(us / 3.6e9) AS max_transfer_hours
FROM m WHERE before <> hub GROUP BY before, hub
"""


def warehouse_handover_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments that a warehouse reported as dispatched but no hub ever received."""
    t = Tables(spark, folder)
    columns = ["shipment_id", "eventid", "event_ts"]
    sent = (
        t.event_minor.where("event_name = 'dispatch'").select(*columns)
        .unionByName(t.event_major.where("event_name = 'dispatch'").select(*columns))
        .where("shipment_id is not null")
        .groupBy("shipment_id", "eventid").agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"))
        .groupBy("shipment_id").agg(
            F.count("eventid").alias("dispatch_events"),
            F.min("_first").alias("first_dispatched_at"),
            F.max("_last").alias("last_dispatched_at"),
        )
    )
    receipt = F.lower("data.status").isin("received", "undelivered_not_attended", "error")
    history = t.shipment_journal.groupBy(F.col("entityid").alias("_known")).agg(
        F.max(F.coalesce(receipt, F.lit(False))).alias("_received")
    )
    return (
        sent.join(history, F.col("shipment_id") == F.col("_known"), "left")
        .where(~F.coalesce("_received", F.lit(False)))
        .select("shipment_id", "dispatch_events", "first_dispatched_at", "last_dispatched_at",
                F.col("_known").isNotNull().alias("has_history"))
    )


WAREHOUSE_HANDOVER_GAPS_SQL = """
WITH d AS (
  SELECT shipment_id, eventid, event_ts FROM event_minor WHERE event_name = 'dispatch' AND shipment_id IS NOT NULL
  UNION ALL
  SELECT shipment_id, eventid, event_ts FROM event_major WHERE event_name = 'dispatch' AND shipment_id IS NOT NULL)
SELECT shipment_id, count(DISTINCT eventid) AS dispatch_events, min(event_ts) AS first_dispatched_at,
       max(event_ts) AS last_dispatched_at, shipment_id IN (SELECT entityid FROM shipment_journal) AS has_history
FROM d
WHERE shipment_id NOT IN (SELECT entityid FROM shipment_journal
                          WHERE lower(data.status) IN ('received', 'undelivered_not_attended', 'error'))
GROUP BY shipment_id
"""
