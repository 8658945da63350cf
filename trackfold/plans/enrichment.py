"""Jobs exposing each enrichment step and business rule of the fact on its own.

They reuse the operators the fact is built from, so each can be checked and
reported separately while the fact stays a single plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.functions import rules as R
from trackfold.functions.columns import array_length, element_or_null
from trackfold.operators import enrich
from trackfold.sources.tables import Tables


def d(path: str):
    return F.col(f"data.{path}")


def current_state_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the nested snapshot's pass-through fields into one flat row per shipment.

    The snapshot is read with its declared schema, and reading fails when a
    declared field is missing or typed differently.
    """
    s = Tables(spark, folder).shipment_snapshot
    payment = element_or_null(d("payment.payment_details"), 0)
    return s.select(
        F.col("entityid").alias("shipment_id"),
        d("vendor_tracking_id").alias("vendor_tracking_id"),
        d("status").alias("shipment_current_status"),
        d("shipment_type").alias("shipment_type"),
        d("vendor_id").alias("vendor_id"),
        d("payment_type").alias("payment_type"),
        payment.getField("mode").alias("payment_mode"),
        payment.getField("device_id").alias("pos_id"),
        payment.getField("transaction_id").alias("transaction_id"),
        payment.getField("agent_id").alias("agent_id"),
        d("payment.amount_collected.value").alias("amount_collected"),
        element_or_null(d("shipment_items"), 0).getField("seller_id").alias("seller_id"),
        array_length(d("shipment_items")).alias("item_quantity"),
        R.sole_associated_id(d("associated_shipment_ids")).alias("first_associated_shipment_id"),
        d("shipment_weight.physical").alias("shipment_weight"),
        d("shipment_weight.updated_by").alias("profiler_flag"),
        d("value.value").alias("shipment_value"),
        d("amount_to_collect.value").alias("cod_amount_to_collect"),
        d("shipment_charge.total_charge.value").alias("shipment_charge"),
        d("source_address.pincode").alias("source_address_pincode"),
        d("destination_address.pincode").alias("destination_address_pincode"),
        d("created_at").alias("shipment_created_at_datetime"),
        F.col("updatedat").alias("shipment_current_status_datetime"),
    )


def distinct_volumetric_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (shipment, weight) pairs of the volumetric feed, deduplicated before the weight join."""
    return enrich.distinct_weights(Tables(spark, folder).volumetric)


def billable_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier-adjusted volumetric weight and billable weight per shipment and distinct weight."""
    t = Tables(spark, folder)
    pairs = enrich.distinct_weights(t.volumetric).select(
        F.col("shipment_id").alias("_w_key"), F.col("volumetric_weight").alias("raw_volumetric_weight")
    )
    s = t.shipment_snapshot.select(
        "entityid", d("vendor_id").alias("vendor_id"), d("shipment_weight.physical").alias("physical_weight")
    )
    joined = s.join(pairs, F.col("entityid") == F.col("_w_key"), "left")
    adjusted = R.adjusted_volumetric_weight(F.col("vendor_id"), F.col("raw_volumetric_weight"))
    bill, bill_type = R.billable_weight(adjusted, F.col("physical_weight"))
    return joined.select(
        F.col("entityid").alias("shipment_id"),
        "vendor_id",
        "raw_volumetric_weight",
        adjusted.alias("volumetric_weight"),
        "physical_weight",
        bill.alias("billable_weight"),
        bill_type.alias("billable_weight_type"),
    )


def request_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Request groups per shipment with merchant, services, breach cost and priority tier."""
    return enrich.request_rollup(Tables(spark, folder).logistics_request)


def _snapshot_with_groups(t: Tables) -> DataFrame:
    groups = enrich.request_rollup(t.logistics_request).withColumnRenamed("shipment_id", "_r_key")
    s = t.shipment_snapshot.select("entityid", d("shipment_type").alias("_stype"))
    return s.join(groups, F.col("entityid") == F.col("_r_key"), "left")


def shipment_request_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Each shipment's request groups, priority default and reverse-pickup type."""
    t = Tables(spark, folder)
    return _snapshot_with_groups(t).select(
        F.col("entityid").alias("shipment_id"),
        "merchant_id",
        "merchant_reference_id",
        "cost_of_breach",
        "service_tier",
        "surface_mandatory_flag",
        F.coalesce(F.col("shipment_priority_flag"), F.lit(R.DEFAULT_RULES.default_priority)).alias(
            "shipment_priority_flag"
        ),
        R.reverse_shipment_type(F.col("_stype"), F.col("vas_type")).alias("reverse_shipment_type"),
    )


def _geo_rows(t: Tables) -> DataFrame:
    s = t.shipment_snapshot
    src, dst = enrich.customer_oriented_pincodes(s)
    base = s.select(F.col("entityid").alias("shipment_id"), src.alias("src_pincode"), dst.alias("dest_pincode"))
    return enrich.attach_geo(base, t.geo, "src_pincode", "dest_pincode")


def geo_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Zone, territory, city and state of both ends, oriented toward the customer."""
    return _geo_rows(Tables(spark, folder)).select(
        "shipment_id", "src_pincode", "src_zone", "src_lt", "src_city", "src_state",
        "dest_pincode", "dest_zone", "dest_lt", "dest_city", "dest_state",
    )


def _geo_args():
    return (F.col("src_lt"), F.col("dest_lt"), F.col("src_city"), F.col("dest_city"),
            F.col("src_zone"), F.col("dest_zone"))


def zone_lane_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Finance zone and lane class of each shipment's customer-oriented route."""
    return _geo_rows(Tables(spark, folder)).select(
        "shipment_id",
        R.finance_zone(*_geo_args()).alias("finance_zone"),
        R.lane_class(*_geo_args(), F.col("dest_state")).alias("lane_class"),
    )


def territory_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Finance zone variant from territory and zone only."""
    return _geo_rows(Tables(spark, folder)).select(
        "shipment_id",
        R.territory_zone(F.col("src_lt"), F.col("dest_lt"), F.col("src_zone"), F.col("dest_zone")).alias(
            "territory_zone"
        ),
    )


def undirected_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Geography, customer address and destination facility with no reverse-pickup swap."""
    t = Tables(spark, folder)
    s = t.shipment_snapshot.select(
        F.col("entityid").alias("shipment_id"),
        d("destination_address.id").alias("_dst_id"),
        d("source_address.pincode").alias("_src_pin"),
        d("destination_address.pincode").alias("_dst_pin"),
    )
    fields = (("zone", "zone"), ("lt", "local_territory"), ("city", "city"))
    joined = enrich.attach_geo(s, t.geo, "_src_pin", "_dst_pin", fields)
    return joined.select(
        "shipment_id",
        F.col("_dst_id").alias("customer_address_id"),
        F.col("_dst_id").alias("shipment_destination_facility_id"),
        "src_zone", "src_lt", "src_city", "dest_zone", "dest_lt", "dest_city",
    )


def _facility_rows(t: Tables) -> DataFrame:
    s = t.shipment_snapshot.select(
        "entityid",
        d("shipment_type").alias("_stype"),
        d("status").alias("_status"),
        d("source_address.id").alias("_src_id"),
        d("destination_address.id").alias("_dst_id"),
        d("current_address.type").alias("current_hub_type"),
    )
    return enrich.attach_facilities(s, t.facility_hub, F.col("_src_id"), F.col("_dst_id"))


def facility_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Customer address, origin/destination facilities, reverse pickup hub and mother hubs."""
    rows = _facility_rows(Tables(spark, folder))
    dst_facility, rvp_hub = R.reverse_roles(F.col("_stype"), F.col("_dst_id"))
    return rows.select(
        F.col("entityid").alias("shipment_id"),
        R.customer_address_id(F.col("_stype"), F.col("_src_id"), F.col("_dst_id")).alias("customer_address_id"),
        F.col("_src_id").alias("shipment_origin_facility_id"),
        dst_facility.alias("shipment_destination_facility_id"),
        rvp_hub.alias("reverse_pickup_hub_id"),
        F.col("origin_mh_facility_id").alias("shipment_origin_mh_facility_id"),
        R.destination_mother_hub(F.col("_status"), F.col("destination_mh_facility_id")).alias(
            "shipment_destination_mh_facility_id"
        ),
        "origin_serviceability",
        "destination_serviceability",
    )


def scope_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment rows in scope of the fact: no Large facility at either end, known non-bulk hub."""
    rows = _facility_rows(Tables(spark, folder))
    return rows.where(
        enrich.in_scope(F.col("origin_serviceability"), F.col("destination_serviceability"),
                        F.col("current_hub_type"))
    ).select(F.col("entityid").alias("shipment_id"), "origin_serviceability", "destination_serviceability",
             "current_hub_type")


def notes_attach(spark: SparkSession, folder: str) -> DataFrame:
    """Support and hub notes per shipment by tracking id, never matching the placeholder."""
    t = Tables(spark, folder)
    s = t.shipment_snapshot.select(
        F.col("entityid").alias("shipment_id"), d("vendor_tracking_id").alias("vendor_tracking_id")
    )
    return enrich.attach_notes(s, t.shipment_notes, "vendor_tracking_id",
                               spread=F.col("shipment_id")).select(
        "shipment_id", "vendor_tracking_id", "cs_notes", "hub_notes"
    )


def return_links(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that return or reverse-pickup shipments list as associated, with link counts."""
    return enrich.return_links(Tables(spark, folder).shipment_snapshot)


def volumetric_by_tracking_id(spark: SparkSession, folder: str) -> DataFrame:
    """Weights attached by tracking id (missing and placeholder ids excluded), not deduplicated."""
    t = Tables(spark, folder)
    placeholder = R.DEFAULT_RULES.unassigned_tracking_id
    v = t.volumetric.where(
        F.col("vendor_tracking_id").isNotNull() & (F.col("vendor_tracking_id") != placeholder)
    ).select(F.col("vendor_tracking_id").alias("_v_tid"), "volumetric_weight")
    s = t.shipment_snapshot.select(
        F.col("entityid").alias("shipment_id"), d("vendor_tracking_id").alias("vendor_tracking_id")
    )
    tid = F.col("vendor_tracking_id")
    return enrich.left_join_matchable(
        s, v, tid, "_v_tid", enrich.matchable_tracking_id(tid), F.col("shipment_id")
    ).select("shipment_id", "vendor_tracking_id", "volumetric_weight")


def volumetric_by_shipment_id(spark: SparkSession, folder: str) -> DataFrame:
    """Weights attached by shipment id without deduplication: shows the repeated rows that grouping avoids."""
    t = Tables(spark, folder)
    weights = t.volumetric.select(F.col("shipment_id").alias("_measured"), "volumetric_weight")
    shipments = t.shipment_snapshot.select(F.col("entityid").alias("shipment_id"))
    return shipments.join(weights, F.col("shipment_id") == F.col("_measured"), "left").drop("_measured")


def seller_type(spark: SparkSession, folder: str) -> DataFrame:
    """Seller type (FA, Non-FA or a named programme) and the fulfilment flag."""
    s = Tables(spark, folder).shipment_snapshot
    seller = element_or_null(d("shipment_items"), 0).getField("seller_id")
    return s.select(
        F.col("entityid").alias("shipment_id"),
        R.seller_type(d("source_address.type"), d("destination_address.type"), seller).alias("seller_type"),
        R.fulfilment_flag(d("source_address.type"), d("destination_address.type")).alias("shipment_fa_flag"),
    )


def handling_and_carrier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Dangerous, flash and fragile flags, carrier class and pending flag per shipment."""
    s = Tables(spark, folder).shipment_snapshot
    dg, flash, fragile = R.handling_flags(d("attributes"))
    return s.select(
        F.col("entityid").alias("shipment_id"),
        dg.alias("shipment_dg_flag"),
        flash.alias("shipment_flash_flag"),
        fragile.alias("shipment_fragile_flag"),
        R.carrier_class(d("vendor_tracking_id"), d("vendor_id")).alias("shipment_carrier"),
        R.pending_flag(d("status")).alias("shipment_pending_flag"),
    )


def effective_shipment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting type: 'merchant_return' for linked shipments away from pickup facilities."""
    s = Tables(spark, folder).shipment_snapshot
    links = enrich.return_link_counts(s).select(F.col("associated_id").alias("_link_key"))
    joined = s.join(links, F.col("entityid") == F.col("_link_key"), "left")
    return joined.select(
        F.col("entityid").alias("shipment_id"),
        R.effective_shipment_type(
            F.col("_link_key").isNotNull(), d("current_address.type"), d("shipment_type")
        ).alias("effective_shipment_type"),
    )


def notes_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Support and hub note strings from the first three notes stored on the shipment."""
    s = Tables(spark, folder).shipment_snapshot
    return s.select(
        F.col("entityid").alias("shipment_id"),
        R.notes_by_type(d("notes"), "CS Notes").alias("cs_notes"),
        R.notes_by_type(d("notes"), "Hub Notes").alias("hub_notes"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).

CURRENT_STATE_FLATTEN_SQL = """
SELECT entityid AS shipment_id, data.vendor_tracking_id AS vendor_tracking_id,
  data.status AS shipment_current_status, data.shipment_type AS shipment_type, data.vendor_id AS vendor_id,
  data.payment_type AS payment_type,
  data.payment.payment_details[1].mode AS payment_mode, data.payment.payment_details[1].device_id AS pos_id,
  data.payment.payment_details[1].transaction_id AS transaction_id,
  data.payment.payment_details[1].agent_id AS agent_id,
  data.payment.amount_collected.value AS amount_collected,
  data.shipment_items[1].seller_id AS seller_id,
  CAST(coalesce(len(data.shipment_items), -1) AS INTEGER) AS item_quantity,
  CASE WHEN len(data.associated_shipment_ids) = 1 THEN data.associated_shipment_ids[1] END
    AS first_associated_shipment_id,
  data.shipment_weight.physical AS shipment_weight, data.shipment_weight.updated_by AS profiler_flag,
  data.value.value AS shipment_value, data.amount_to_collect.value AS cod_amount_to_collect,
  data.shipment_charge.total_charge.value AS shipment_charge,
  data.source_address.pincode AS source_address_pincode,
  data.destination_address.pincode AS destination_address_pincode,
  data.created_at AS shipment_created_at_datetime, updatedat AS shipment_current_status_datetime
FROM shipment_snapshot
"""

DISTINCT_VOLUMETRIC_PAIRS_SQL = """
SELECT DISTINCT shipment_id, volumetric_weight FROM volumetric
"""

BILLABLE_WEIGHT_SQL = """
WITH p AS (SELECT DISTINCT shipment_id, volumetric_weight FROM volumetric),
b AS (
  SELECT s.entityid AS shipment_id, s.data.vendor_id AS vendor_id, p.volumetric_weight AS raw_volumetric_weight,
         CASE WHEN s.data.vendor_id IN (196, 198, 202, 204) THEN p.volumetric_weight * 6 / 5
              ELSE p.volumetric_weight END AS volumetric_weight,
         s.data.shipment_weight.physical AS physical_weight
  FROM shipment_snapshot s LEFT JOIN p ON p.shipment_id = s.entityid)
SELECT shipment_id, vendor_id, raw_volumetric_weight, volumetric_weight, physical_weight,
  CASE WHEN trunc(volumetric_weight) > coalesce(trunc(physical_weight), 0) THEN volumetric_weight
       ELSE physical_weight END AS billable_weight,
  CASE WHEN trunc(volumetric_weight) > coalesce(trunc(physical_weight), 0) THEN 'Volumetric'
       ELSE 'Physical' END AS billable_weight_type
FROM b
"""

REQUEST_ROLLUP_SQL = """
WITH e AS (
  SELECT unnest(data.reference_ids) AS shipment_id, data.merchant_id AS merchant_id, data.vas_ids AS vas_ids,
         data.cost_of_breach.value AS cost, data.logistics_service_offering AS offering,
         data.merchant_reference_id AS ref
  FROM logistics_request),
g AS (
  SELECT shipment_id, merchant_id, vas_ids, cost, offering, max(ref) AS merchant_reference_id
  FROM e GROUP BY shipment_id, merchant_id, vas_ids, cost, offering)
SELECT shipment_id, merchant_id, vas_ids[1] AS vas_type, merchant_reference_id, cost AS cost_of_breach,
  offering[2] AS service_tier, offering[3] AS surface_mandatory_flag,
  CASE WHEN cost >= 20000 THEN 'SDD' WHEN cost >= 15000 THEN 'SDD_Pilot' WHEN cost >= 1000 THEN 'NDD'
       WHEN cost >= 100 THEN 'NDD_Pilot' ELSE 'Normal' END AS shipment_priority_flag
FROM g
"""

SHIPMENT_REQUEST_ENRICHMENT_SQL = """
WITH r AS (""" + REQUEST_ROLLUP_SQL + """)
SELECT s.entityid AS shipment_id, r.merchant_id, r.merchant_reference_id, r.cost_of_breach, r.service_tier,
  r.surface_mandatory_flag, coalesce(r.shipment_priority_flag, 'Normal') AS shipment_priority_flag,
  CASE WHEN s.data.shipment_type = 'rvp' THEN
    CASE WHEN r.vas_type = 'Product Exchange' THEN 'PREXO' WHEN r.vas_type = 'Replacement' THEN 'Replacement'
         ELSE 'Pickup_Only' END END AS reverse_shipment_type
FROM shipment_snapshot s LEFT JOIN r ON r.shipment_id = s.entityid
"""

GEO_ROLES_SQL = """
WITH s AS (
  SELECT entityid AS shipment_id,
    CASE WHEN data.shipment_type = 'rvp' THEN data.destination_address.pincode ELSE data.source_address.pincode END AS src_pincode,
    CASE WHEN data.shipment_type = 'rvp' THEN data.source_address.pincode ELSE data.destination_address.pincode END AS dest_pincode
  FROM shipment_snapshot)
SELECT s.shipment_id, s.src_pincode, a.data.zone AS src_zone, a.data.local_territory AS src_lt,
  a.data.city AS src_city, a.data.state AS src_state, s.dest_pincode, b.data.zone AS dest_zone,
  b.data.local_territory AS dest_lt, b.data.city AS dest_city, b.data.state AS dest_state
FROM s LEFT JOIN geo a ON a.data.pincode = s.src_pincode LEFT JOIN geo b ON b.data.pincode = s.dest_pincode
"""

ZONE_LANE_CLASSIFICATION_SQL = """
WITH g AS (""" + GEO_ROLES_SQL + """)
SELECT shipment_id,
  CASE WHEN upper(src_lt) = upper(dest_lt) OR upper(src_city) = upper(dest_city) THEN 'INTRACITY'
       WHEN upper(src_zone) = upper(dest_zone) THEN 'INTRAZONE'
       WHEN upper(src_zone) <> upper(dest_zone) THEN 'INTERZONE' ELSE 'Missing' END AS finance_zone,
  CASE WHEN upper(src_lt) = upper(dest_lt) OR upper(src_city) = upper(dest_city) THEN 'LOCAL'
       WHEN upper(src_zone) = upper(dest_zone) THEN 'ZONAL'
       WHEN upper(src_city) IN ('CHENNAI', 'MUMBAI', 'NEW DELHI', 'KOLKATA', 'BANGALORE', 'HYDERABAD', 'AHMEDABAD', 'PUNE')
        AND upper(dest_city) IN ('CHENNAI', 'MUMBAI', 'NEW DELHI', 'KOLKATA', 'BANGALORE', 'HYDERABAD', 'AHMEDABAD', 'PUNE')
        AND src_city <> dest_city THEN 'METRO'
       WHEN upper(dest_state) IN ('SIKKIM', 'ASSAM', 'MANIPUR', 'MEGHALAYA', 'MIZORAM', 'ARUNACHAL PRADESH',
                                  'NAGALAND', 'TRIPURA', 'JAMMU AND KASHMIR') THEN 'JK_NE'
       ELSE 'ROI' END AS lane_class
FROM g
"""

TERRITORY_ZONE_SQL = """
WITH g AS (""" + GEO_ROLES_SQL + """)
SELECT shipment_id,
  CASE WHEN upper(src_lt) = upper(dest_lt) THEN 'INTRACITY'
       WHEN upper(src_zone) = upper(dest_zone) THEN 'INTRAZONE'
       WHEN upper(src_zone) <> upper(dest_zone) THEN 'INTERZONE' ELSE 'Missing' END AS territory_zone
FROM g
"""

UNDIRECTED_GEO_SQL = """
SELECT s.entityid AS shipment_id, s.data.destination_address.id AS customer_address_id,
  s.data.destination_address.id AS shipment_destination_facility_id,
  a.data.zone AS src_zone, a.data.local_territory AS src_lt, a.data.city AS src_city,
  b.data.zone AS dest_zone, b.data.local_territory AS dest_lt, b.data.city AS dest_city
FROM shipment_snapshot s
LEFT JOIN geo a ON a.data.pincode = s.data.source_address.pincode
LEFT JOIN geo b ON b.data.pincode = s.data.destination_address.pincode
"""

FACILITY_ROLES_SQL = """
SELECT s.entityid AS shipment_id,
  CASE WHEN s.data.shipment_type IS NOT NULL AND s.data.shipment_type <> 'rvp' THEN s.data.destination_address.id
       ELSE s.data.source_address.id END AS customer_address_id,
  s.data.source_address.id AS shipment_origin_facility_id,
  CASE WHEN s.data.shipment_type = 'rvp' THEN s.data.destination_address.id END AS shipment_destination_facility_id,
  CASE WHEN s.data.shipment_type = 'rvp' THEN CAST(-1 AS BIGINT) END AS reverse_pickup_hub_id,
  o.mh_facility_id AS shipment_origin_mh_facility_id,
  CASE WHEN lower(s.data.status) IN ('received_by_ekl', 'returned_to_ekl', 'received_by_merchant', 'returned_to_seller')
       THEN CAST(-1 AS BIGINT) ELSE d.mh_facility_id END AS shipment_destination_mh_facility_id,
  o.serviceability AS origin_serviceability, d.serviceability AS destination_serviceability
FROM shipment_snapshot s
LEFT JOIN facility_hub o ON o.facility_id = s.data.source_address.id
LEFT JOIN facility_hub d ON d.facility_id = s.data.destination_address.id
"""

SCOPE_FILTER_SQL = """
SELECT s.entityid AS shipment_id, o.serviceability AS origin_serviceability,
  d.serviceability AS destination_serviceability, s.data.current_address.type AS current_hub_type
FROM shipment_snapshot s
LEFT JOIN facility_hub o ON o.facility_id = s.data.source_address.id
LEFT JOIN facility_hub d ON d.facility_id = s.data.destination_address.id
WHERE (o.serviceability IS NULL OR o.serviceability <> 'Large')
  AND (d.serviceability IS NULL OR d.serviceability <> 'Large')
  AND s.data.current_address.type IS NOT NULL AND s.data.current_address.type <> 'BULK_HUB'
"""

NOTES_ATTACH_SQL = """
SELECT s.entityid AS shipment_id, s.data.vendor_tracking_id AS vendor_tracking_id, n.cs_notes, n.hub_notes
FROM shipment_snapshot s
LEFT JOIN (SELECT * FROM shipment_notes WHERE vendor_tracking_id <> 'not_assigned') n
  ON n.vendor_tracking_id = s.data.vendor_tracking_id
"""

RETURN_LINKS_SQL = """
WITH l AS (
  SELECT unnest(data.associated_shipment_ids) AS associated_id FROM shipment_snapshot
  WHERE data.shipment_type IN ('approved_rto', 'unapproved_rto', 'rvp')
    AND lower(data.status) IS NOT NULL AND lower(data.status) <> 'reshipped')
SELECT associated_id, CAST(count(*) AS BIGINT) AS link_count,
  associated_id IN (SELECT entityid FROM shipment_snapshot) AS in_snapshot
FROM l WHERE associated_id IS NOT NULL GROUP BY associated_id
"""

VOLUMETRIC_BY_TRACKING_ID_SQL = """
SELECT s.entityid AS shipment_id, s.data.vendor_tracking_id AS vendor_tracking_id, v.volumetric_weight
FROM shipment_snapshot s
LEFT JOIN (SELECT * FROM volumetric WHERE vendor_tracking_id IS NOT NULL AND vendor_tracking_id <> 'not_assigned') v
  ON v.vendor_tracking_id = s.data.vendor_tracking_id
"""

VOLUMETRIC_BY_SHIPMENT_ID_SQL = """
SELECT s.entityid AS shipment_id, v.volumetric_weight
FROM shipment_snapshot s LEFT JOIN volumetric v ON v.shipment_id = s.entityid
"""

SELLER_TYPE_SQL = """
WITH x AS (
  SELECT entityid, lower(data.source_address.type) AS s, lower(data.destination_address.type) AS d,
    data.source_address.type AS raw_s, data.shipment_items[1].seller_id AS seller
  FROM shipment_snapshot),
p AS (
  SELECT *, CASE WHEN lower(seller) = 'wsr' THEN 'WSR' WHEN lower(seller) = 'myn' THEN 'MYN'
                 WHEN upper(seller) = 'JBN_209' THEN 'JBN' END AS programme
  FROM x)
SELECT entityid AS shipment_id,
  CASE WHEN s = 'mp_non_fbf_seller' THEN 'Non-FA'
       WHEN s = 'warehouse' THEN coalesce(programme, 'FA')
       WHEN s = 'customer' THEN coalesce(programme, CASE WHEN d = 'warehouse' THEN 'FA' ELSE 'Non-FA' END)
  END AS seller_type,
  CASE WHEN raw_s LIKE '%NON_FBF%' THEN 0 WHEN upper(raw_s) = 'CUSTOMER' AND d = 'warehouse' THEN 1 ELSE 0 END
    AS shipment_fa_flag
FROM p
"""

HANDLING_AND_CARRIER_FLAGS_SQL = """
WITH x AS (SELECT *, coalesce(array_to_string(list_filter(data.attributes, lambda a: a IS NOT NULL), '-'), '') AS t
           FROM shipment_snapshot)
SELECT entityid AS shipment_id,
  CASE WHEN contains(t, 'dangerous') THEN 1 ELSE 0 END AS shipment_dg_flag,
  CASE WHEN contains(upper(t), 'FLASH') THEN 1 ELSE 0 END AS shipment_flash_flag,
  CASE WHEN contains(t, 'ragile') THEN 1 ELSE 0 END AS shipment_fragile_flag,
  CASE WHEN data.vendor_tracking_id IS NULL OR data.vendor_tracking_id = 'not_assigned' THEN 'VNF'
       WHEN data.vendor_id IN (200, 207) THEN 'FSD' ELSE '3PL' END AS shipment_carrier,
  CASE WHEN lower(data.status) IN ('lost', 'reshipped', 'not_received', 'delivered', 'delivery_update',
       'received_by_merchant', 'returned_to_seller', 'damaged', 'pickup_leg_completed', 'pickup_leg_complete')
       THEN 0 ELSE 1 END AS shipment_pending_flag
FROM x
"""

EFFECTIVE_SHIPMENT_TYPE_SQL = """
WITH l AS (
  SELECT DISTINCT unnest(data.associated_shipment_ids) AS id FROM shipment_snapshot
  WHERE data.shipment_type IN ('approved_rto', 'unapproved_rto', 'rvp')
    AND lower(data.status) IS NOT NULL AND lower(data.status) <> 'reshipped')
SELECT s.entityid AS shipment_id,
  CASE WHEN s.entityid IN (SELECT id FROM l WHERE id IS NOT NULL)
        AND s.data.current_address.type IS NOT NULL
        AND s.data.current_address.type NOT IN ('PL_FACILITY', 'PICKUP_HUB') THEN 'merchant_return'
       ELSE s.data.shipment_type END AS effective_shipment_type
FROM shipment_snapshot s
"""

NOTES_BY_TYPE_SQL = """
WITH n AS (SELECT entityid, data.notes AS notes FROM shipment_snapshot),
slots AS (
  SELECT entityid, notes,
    CASE WHEN notes[1].type = 'CS Notes' THEN notes[1].flag WHEN notes[2].type = 'CS Notes' THEN notes[2].flag
         WHEN notes[3].type = 'CS Notes' THEN notes[3].flag END AS c1,
    CASE WHEN notes[2].type = 'CS Notes' THEN notes[2].flag WHEN notes[3].type = 'CS Notes' THEN notes[3].flag END AS c2,
    CASE WHEN notes[3].type = 'CS Notes' THEN notes[3].flag END AS c3,
    CASE WHEN notes[1].type = 'Hub Notes' THEN notes[1].flag WHEN notes[2].type = 'Hub Notes' THEN notes[2].flag
         WHEN notes[3].type = 'Hub Notes' THEN notes[3].flag END AS h1,
    CASE WHEN notes[2].type = 'Hub Notes' THEN notes[2].flag WHEN notes[3].type = 'Hub Notes' THEN notes[3].flag END AS h2,
    CASE WHEN notes[3].type = 'Hub Notes' THEN notes[3].flag END AS h3
  FROM n)
SELECT entityid AS shipment_id,
  CASE WHEN len(notes) > 0 THEN concat_ws('-', c1, c2, c3) END AS cs_notes,
  CASE WHEN len(notes) > 0 THEN concat_ws('-', h1, h2, h3) END AS hub_notes
FROM slots
"""
