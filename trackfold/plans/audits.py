"""Data-quality audit jobs over the event feeds, lookups, feeds and journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.functions.columns import hours_between, utc_date
from trackfold.functions.rules import DEFAULT_RULES
from trackfold.operators import audits as A
from trackfold.operators import enrich
from trackfold.sources.tables import Tables, day_key_to_date

# Default day range of the event audits: inclusive yyyyMMdd keys.
AUDIT_LO = 20260101
AUDIT_HI = 20260319


def event_coverage_audit(spark: SparkSession, folder: str, lo: int = AUDIT_LO, hi: int = AUDIT_HI) -> DataFrame:
    """Rows, first and last day of the major event version within a day range."""
    return A.coverage_audit(Tables(spark, folder).event_major, lo, hi)


def bad_event_id_audit(spark: SparkSession, folder: str, lo: int = AUDIT_LO, hi: int = AUDIT_HI) -> DataFrame:
    """Malformed event ids (upper-case 'S' prefix) of the minor version within a day range."""
    return A.bad_id_audit(Tables(spark, folder).event_minor, lo, hi, pattern="S%")


def event_version_gap_audit(spark: SparkSession, folder: str, lo: int = AUDIT_LO, hi: int = AUDIT_HI) -> DataFrame:
    """Days on which the minor version has rows and the major version has none."""
    t = Tables(spark, folder)
    return A.version_gap_audit(t.event_minor, t.event_major, lo, hi)


def volumetric_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment ids held by several volumetric rows, with distinct weight counts."""
    v = Tables(spark, folder).volumetric
    return A.duplicate_key_audit(v, ["shipment_id"], "volumetric_weight", "distinct_weights")


def event_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows, malformed-id rows and distinct events of both event versions."""
    t = Tables(spark, folder)
    both = t.event_minor.select(F.lit("minor").alias("table_version"), "day", "eventid").unionByName(
        t.event_major.select(F.lit("major").alias("table_version"), "day", "eventid")
    )
    return (
        both.where(F.col("day").isNotNull())
        .groupBy("table_version", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("eventid").like("S%")).alias("bad_id_rows"),
            F.countDistinct("eventid").alias("distinct_events"),
        )
    )


def event_late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per day partition: rows, events from an earlier day, and the largest arrival lag in hours."""
    e = Tables(spark, folder).event_minor
    late = e["event_ts"].isNotNull() & (utc_date(F.col("event_ts")) < day_key_to_date(F.col("day")))
    return (
        e.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.max(hours_between(F.col("ingested_at"), F.col("event_ts"))).alias("max_lag_hours"),
        )
    )


def lookup_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys that would multiply joined rows, with distinct value counts."""
    t = Tables(spark, folder)
    geo = A.duplicate_key_audit(
        t.geo.select(F.col("data.pincode").alias("lookup_key"), F.col("data.local_territory").alias("v"))
        .where(F.col("lookup_key").isNotNull()),
        ["lookup_key"], "v",
    ).select(F.lit("geo").alias("lookup"), "lookup_key", "rows", "distinct_values")
    hubs = A.duplicate_key_audit(
        t.facility_hub.select(F.col("facility_id").cast("string").alias("lookup_key"),
                              F.col("mh_facility_id").alias("v"))
        .where(F.col("lookup_key").isNotNull()),
        ["lookup_key"], "v",
    ).select(F.lit("facility_hub").alias("lookup"), "lookup_key", "rows", "distinct_values")
    return geo.unionByName(hubs)


def notes_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking ids held by several note rows, with note and text counts."""
    n = Tables(spark, folder).shipment_notes
    return (
        n.where(F.col("vendor_tracking_id").isNotNull())
        .groupBy("vendor_tracking_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("note_id").alias("distinct_note_ids"),
            F.countDistinct("cs_notes").alias("distinct_cs_notes"),
        )
        .where(F.col("rows") >= 2)
    )


def request_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments referenced by several request rows, with distinct references and merchants."""
    r = Tables(spark, folder).logistics_request
    exploded = r.select(
        F.explode(F.col("data.reference_ids")).alias("shipment_id"),
        F.col("data.merchant_reference_id").alias("ref"),
        F.col("data.merchant_id").alias("merchant"),
    ).where(F.col("shipment_id").isNotNull())
    return (
        exploded.groupBy("shipment_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("ref").alias("distinct_references"),
            F.countDistinct("merchant").alias("distinct_merchants"),
        )
        .where(F.col("rows") >= 2)
    )


def tracking_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments by tracking-id state: missing, placeholder, shared or unique."""
    s = Tables(spark, folder).shipment_snapshot
    per_id = s.groupBy(F.col("data.vendor_tracking_id").alias("tid")).agg(F.count(F.lit(1)).alias("n"))
    id_class = (
        F.when(F.col("tid").isNull(), "null")
        .when(F.col("tid") == DEFAULT_RULES.unassigned_tracking_id, "not_assigned")
        .when(F.col("n") >= 2, "shared")
        .otherwise("unique")
    )
    return per_id.groupBy(id_class.alias("id_class")).agg(F.sum("n").cast("bigint").alias("shipments"))


def unknown_pincode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments per role and pincode whose pincode is NULL or absent from the geography lookup."""
    t = Tables(spark, folder)
    ends = t.shipment_snapshot.select(
        F.explode(
            F.array(
                F.struct(F.lit("source").alias("role"), F.col("data.source_address.pincode").alias("pincode")),
                F.struct(F.lit("destination").alias("role"),
                         F.col("data.destination_address.pincode").alias("pincode")),
            )
        ).alias("e")
    ).select("e.role", "e.pincode")
    known = t.geo.select(F.col("data.pincode").alias("_known")).distinct()
    unknown = ends.join(known, F.col("pincode") == F.col("_known"), "left_anti")
    return unknown.groupBy("role", "pincode").agg(F.count(F.lit(1)).alias("shipments"))


def stale_snapshot_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows older than the newest journal version of the same shipment."""
    t = Tables(spark, folder)
    last = t.shipment_journal.groupBy(F.col("entityid").alias("_key")).agg(
        F.max(F.struct(F.col("updatedat").alias("ts"), F.col("data.status").alias("st"))).alias("_last")
    )
    s = t.shipment_snapshot.select("entityid", "updatedat", F.col("data.status").alias("snapshot_status"))
    return (
        s.join(last, F.col("entityid") == F.col("_key"), "inner")
        .where(F.col("updatedat") < F.col("_last.ts"))
        .select(
            F.col("entityid").alias("shipment_id"),
            F.col("updatedat").alias("snapshot_updatedat"),
            F.col("_last.ts").alias("journal_last_updatedat"),
            "snapshot_status",
            F.col("_last.st").alias("journal_last_status"),
        )
    )


def journal_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical journal rows (every column and nested field equal) with two or more copies."""
    j = Tables(spark, folder).shipment_journal
    return (
        j.groupBy("entityid", "updatedat", "data")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("entityid", "updatedat", F.col("data.status").alias("status"), "copies")
    )


def journal_without_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Journal entities with no current-state row, with their row count and time span."""
    t = Tables(spark, folder)
    per_entity = t.shipment_journal.groupBy(F.col("entityid").alias("shipment_id")).agg(
        F.count(F.lit(1)).alias("journal_rows"),
        F.min("updatedat").alias("first_updatedat"),
        F.max("updatedat").alias("last_updatedat"),
    )
    snap = t.shipment_snapshot.select(F.col("entityid").alias("shipment_id"))
    return per_entity.join(snap, "shipment_id", "left_anti")


def shipments_without_history(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot shipments with no journal rows, which the fact's inner join drops."""
    t = Tables(spark, folder)
    ids = t.shipment_journal.select(F.col("entityid").alias("_key")).distinct()
    return (
        t.shipment_snapshot.join(ids, F.col("entityid") == F.col("_key"), "left_anti")
        .select(
            F.col("entityid").alias("shipment_id"),
            F.col("data.status").alias("shipment_current_status"),
            F.col("data.created_at").alias("shipment_created_at_datetime"),
            "updatedat",
        )
    )


def status_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw spelling of each journal status, with row counts and spellings per folded status."""
    j = Tables(spark, folder).shipment_journal
    per_raw = j.groupBy(F.col("data.status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows"))
    per_raw = per_raw.withColumn("folded_status", F.lower("raw_status"))
    spellings = (
        per_raw.where(F.col("raw_status").isNotNull())
        .groupBy(F.col("folded_status").alias("_folded"))
        .agg(F.count(F.lit(1)).alias("spellings"))
    )
    return per_raw.join(spellings, F.col("folded_status") == F.col("_folded"), "left").select(
        "folded_status", "raw_status", "rows", F.coalesce(F.col("spellings"), F.lit(0)).alias("spellings")
    )


def journal_entity_skew(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The entities with the most journal rows and their share of all rows."""
    j = Tables(spark, folder).shipment_journal
    total = j.select(F.count(F.lit(1))).scalar()
    counts = j.groupBy(F.col("entityid").alias("shipment_id")).agg(F.count(F.lit(1)).alias("rows"))
    top_rows = counts.orderBy(F.col("rows").desc(), F.col("shipment_id").asc()).limit(top)
    return top_rows.select(
        F.row_number().over(_rank_window("rows", "shipment_id")).alias("rank"),
        "shipment_id",
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def _rank_window(measure: str, tie: str):
    from pyspark.sql import Window

    return Window.orderBy(F.col(measure).desc(), F.col(tie).asc())


def fact_multiplicity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many fact rows each shipment with history gets, as the product of its join match counts.

    Every count is aggregated on its own key first and joined on that unique
    key, so no join group grows with the multiplicity it explains.
    """
    t = Tables(spark, folder)
    s = t.shipment_snapshot
    one = F.lit(1)

    def at_least_one(c: str):
        return F.greatest(F.coalesce(F.col(c), F.lit(0)), one).cast("bigint").alias(c)

    history = t.shipment_journal.select(F.col("entityid").alias("_h")).distinct()
    pairs = enrich.distinct_weights(t.volumetric).groupBy(F.col("shipment_id").alias("_v")).agg(
        F.count(one).alias("volumetric_pairs"))
    groups = enrich.request_rollup(t.logistics_request).groupBy(F.col("shipment_id").alias("_g")).agg(
        F.count(one).alias("request_groups"))
    placeholder = DEFAULT_RULES.unassigned_tracking_id
    notes = (
        t.shipment_notes.where(F.col("vendor_tracking_id").isNotNull()
                               & (F.col("vendor_tracking_id") != placeholder))
        .groupBy(F.col("vendor_tracking_id").alias("_n")).agg(F.count(one).alias("note_rows"))
    )
    links = enrich.return_link_counts(s).select(F.col("associated_id").alias("_l"),
                                                F.col("link_count").alias("link_rows"))
    geo_counts = t.geo.groupBy(F.col("data.pincode").alias("_pin")).agg(F.count(one).alias("_geo_rows"))
    hub_counts = t.facility_hub.groupBy(F.col("facility_id").alias("_fac")).agg(F.count(one).alias("_hub_rows"))
    src_geo = geo_counts.select(F.col("_pin").alias("_sp"),
                                                         F.col("_geo_rows").alias("src_geo_rows"))
    dst_geo = geo_counts.select(F.col("_pin").alias("_dp"),
                                                         F.col("_geo_rows").alias("dest_geo_rows"))
    src_hub = hub_counts.select(F.col("_fac").alias("_sf"),
                                                         F.col("_hub_rows").alias("src_hub_rows"))
    dst_hub = hub_counts.select(F.col("_fac").alias("_df"),
                                                         F.col("_hub_rows").alias("dest_hub_rows"))

    src_pin, dst_pin = enrich.customer_oriented_pincodes(s)
    base = s.select(
        "entityid",
        F.col("data.vendor_tracking_id").alias("_tid"),
        src_pin.alias("_src_pin"),
        dst_pin.alias("_dst_pin"),
        F.col("data.source_address.id").alias("_src_id"),
        F.col("data.destination_address.id").alias("_dst_id"),
    )
    k = F.col("entityid")
    joined = (
        base.join(history, k == F.col("_h"), "left_semi")
        .join(pairs, k == F.col("_v"), "left")
        .join(groups, k == F.col("_g"), "left")
        .join(links, k == F.col("_l"), "left")
    )
    joined = enrich.left_join_matchable(joined, notes, F.col("_tid"), "_n",
                                        enrich.matchable_tracking_id(F.col("_tid")), F.col("entityid"))
    joined = (
        joined
        .join(src_geo, F.col("_src_pin") == F.col("_sp"), "left")
        .join(dst_geo, F.col("_dst_pin") == F.col("_dp"), "left")
        .join(src_hub, F.col("_src_id") == F.col("_sf"), "left")
        .join(dst_hub, F.col("_dst_id") == F.col("_df"), "left")
    )
    counts = ["volumetric_pairs", "request_groups", "note_rows", "link_rows", "src_geo_rows",
              "dest_geo_rows", "src_hub_rows", "dest_hub_rows"]
    out = joined.select(k.alias("shipment_id"), *[at_least_one(c) for c in counts])
    product = F.lit(1).cast("bigint")
    for c in counts:
        product = product * F.col(c)
    return out.withColumn("fact_rows", product)



def scope_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Why shipment rows leave the fact's scope: per reason, rows and distinct shipments.

    Each (shipment, source facility match, destination facility match) row of
    a shipment with history gets the first reason that drops it:
    'large_origin', 'large_destination', 'no_hub_type', 'bulk_hub', or 'kept'.
    """
    from trackfold.plans.enrichment import _facility_rows

    t = Tables(spark, folder)
    history = t.shipment_journal.select(F.col("entityid").alias("_h")).distinct()
    rows = _facility_rows(t).join(history, F.col("entityid") == F.col("_h"), "left_semi")
    reason = (
        F.when(F.col("origin_serviceability") == "Large", "large_origin")
        .when(F.col("destination_serviceability") == "Large", "large_destination")
        .when(F.col("current_hub_type").isNull(), "no_hub_type")
        .when(F.col("current_hub_type") == "BULK_HUB", "bulk_hub")
        .otherwise("kept")
    )
    return rows.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("entityid").alias("shipments")
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).

EVENT_COVERAGE_AUDIT_SQL = """
SELECT CAST(count(day) AS BIGINT) AS rows, min(day) AS first_day, max(day) AS last_day
FROM event_major WHERE day BETWEEN 20260101 AND 20260319
"""

BAD_EVENT_ID_AUDIT_SQL = """
SELECT CAST(count(day) AS BIGINT) AS rows, min(day) AS first_day, max(day) AS last_day
FROM event_minor WHERE day BETWEEN 20260101 AND 20260319 AND eventid LIKE 'S%'
"""

EVENT_VERSION_GAP_AUDIT_SQL = """
SELECT day, CAST(count(*) AS BIGINT) AS minor_rows FROM event_minor
WHERE day BETWEEN 20260101 AND 20260319
  AND day NOT IN (SELECT day FROM event_major WHERE day IS NOT NULL)
GROUP BY day
"""

VOLUMETRIC_DUPLICATE_AUDIT_SQL = """
SELECT shipment_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT volumetric_weight) AS BIGINT) AS distinct_weights
FROM volumetric GROUP BY shipment_id HAVING count(*) >= 2
"""

EVENT_DAILY_COUNTS_SQL = """
SELECT table_version, day, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE eventid LIKE 'S%') AS BIGINT) AS bad_id_rows,
  CAST(count(DISTINCT eventid) AS BIGINT) AS distinct_events
FROM (SELECT 'minor' AS table_version, day, eventid FROM event_minor
      UNION ALL SELECT 'major', day, eventid FROM event_major)
WHERE day IS NOT NULL GROUP BY table_version, day
"""

EVENT_LATE_ARRIVAL_AUDIT_SQL = """
SELECT day, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE event_ts IS NOT NULL AND CAST(event_ts AT TIME ZONE 'UTC' AS DATE)
        < make_date(day // 10000, (day // 100) % 100, day % 100)) AS BIGINT) AS late_rows,
  max((epoch_us(ingested_at) - epoch_us(event_ts)) / 3600000000.0) AS max_lag_hours
FROM event_minor WHERE day IS NOT NULL GROUP BY day
"""

LOOKUP_DUPLICATE_AUDIT_SQL = """
SELECT 'geo' AS lookup, data.pincode AS lookup_key, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT data.local_territory) AS BIGINT) AS distinct_values
FROM geo WHERE data.pincode IS NOT NULL GROUP BY data.pincode HAVING count(*) >= 2
UNION ALL
SELECT 'facility_hub', CAST(facility_id AS VARCHAR), CAST(count(*) AS BIGINT),
  CAST(count(DISTINCT mh_facility_id) AS BIGINT)
FROM facility_hub WHERE facility_id IS NOT NULL GROUP BY facility_id HAVING count(*) >= 2
"""

NOTES_DUPLICATE_AUDIT_SQL = """
SELECT vendor_tracking_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT note_id) AS BIGINT) AS distinct_note_ids,
  CAST(count(DISTINCT cs_notes) AS BIGINT) AS distinct_cs_notes
FROM shipment_notes WHERE vendor_tracking_id IS NOT NULL GROUP BY vendor_tracking_id HAVING count(*) >= 2
"""

REQUEST_DUPLICATE_AUDIT_SQL = """
SELECT shipment_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ref) AS BIGINT) AS distinct_references,
  CAST(count(DISTINCT merchant) AS BIGINT) AS distinct_merchants
FROM (SELECT unnest(data.reference_ids) AS shipment_id, data.merchant_reference_id AS ref,
             data.merchant_id AS merchant FROM logistics_request)
WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) >= 2
"""

TRACKING_ID_AUDIT_SQL = """
WITH c AS (SELECT data.vendor_tracking_id AS tid, count(*) OVER (PARTITION BY data.vendor_tracking_id) AS n
           FROM shipment_snapshot)
SELECT CASE WHEN tid IS NULL THEN 'null' WHEN tid = 'not_assigned' THEN 'not_assigned'
            WHEN n >= 2 THEN 'shared' ELSE 'unique' END AS id_class, CAST(count(*) AS BIGINT) AS shipments
FROM c GROUP BY 1
"""

UNKNOWN_PINCODE_AUDIT_SQL = """
WITH e AS (
  SELECT 'source' AS role, data.source_address.pincode AS pincode FROM shipment_snapshot
  UNION ALL SELECT 'destination', data.destination_address.pincode FROM shipment_snapshot)
SELECT role, pincode, CAST(count(*) AS BIGINT) AS shipments FROM e
WHERE pincode IS NULL OR pincode NOT IN (SELECT data.pincode FROM geo WHERE data.pincode IS NOT NULL)
GROUP BY role, pincode
"""

STALE_SNAPSHOT_AUDIT_SQL = """
WITH l AS (SELECT entityid, max(updatedat) AS last_ts FROM shipment_journal GROUP BY entityid)
SELECT s.entityid AS shipment_id, s.updatedat AS snapshot_updatedat, l.last_ts AS journal_last_updatedat,
  s.data.status AS snapshot_status,
  (SELECT max(j.data.status) FROM shipment_journal j WHERE j.entityid = s.entityid AND j.updatedat = l.last_ts)
    AS journal_last_status
FROM shipment_snapshot s JOIN l ON l.entityid = s.entityid WHERE s.updatedat < l.last_ts
"""

JOURNAL_REPLAY_AUDIT_SQL = """
SELECT entityid, updatedat, data.status AS status, CAST(count(*) AS BIGINT) AS copies
FROM shipment_journal GROUP BY entityid, updatedat, data HAVING count(*) >= 2
"""

JOURNAL_WITHOUT_SNAPSHOT_SQL = """
SELECT entityid AS shipment_id, CAST(count(*) AS BIGINT) AS journal_rows, min(updatedat) AS first_updatedat,
  max(updatedat) AS last_updatedat
FROM shipment_journal WHERE entityid NOT IN (SELECT entityid FROM shipment_snapshot) GROUP BY entityid
"""

SHIPMENTS_WITHOUT_HISTORY_SQL = """
SELECT entityid AS shipment_id, data.status AS shipment_current_status,
  data.created_at AS shipment_created_at_datetime, updatedat
FROM shipment_snapshot WHERE entityid NOT IN (SELECT entityid FROM shipment_journal)
"""

STATUS_CASE_VARIANTS_SQL = """
WITH r AS (SELECT data.status AS raw_status, lower(data.status) AS folded_status, count(*) AS rows
           FROM shipment_journal GROUP BY data.status)
SELECT folded_status, raw_status, CAST(rows AS BIGINT) AS rows,
  CAST(CASE WHEN raw_status IS NULL THEN 0
       ELSE count(*) FILTER (WHERE raw_status IS NOT NULL) OVER (PARTITION BY folded_status) END AS BIGINT) AS spellings
FROM r
"""

JOURNAL_ENTITY_SKEW_SQL = """
WITH c AS (SELECT entityid, count(*) AS rows FROM shipment_journal GROUP BY entityid)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, entityid ASC) AS INTEGER) AS rank, entityid AS shipment_id,
  CAST(rows AS BIGINT) AS rows, rows / (SELECT count(*) FROM shipment_journal) AS share
FROM c ORDER BY rows DESC, entityid ASC LIMIT 20
"""

FACT_MULTIPLICITY_AUDIT_SQL = """
WITH h AS (SELECT DISTINCT entityid FROM shipment_journal),
v AS (SELECT shipment_id, count(*) AS n FROM (SELECT DISTINCT shipment_id, volumetric_weight FROM volumetric)
      GROUP BY shipment_id),
e AS (SELECT unnest(data.reference_ids) AS shipment_id, data.merchant_id AS m, data.vas_ids AS vas,
             data.cost_of_breach.value AS c, data.logistics_service_offering AS o FROM logistics_request),
g AS (SELECT shipment_id, count(*) AS n FROM (SELECT DISTINCT shipment_id, m, vas, c, o FROM e) GROUP BY shipment_id),
nt AS (SELECT vendor_tracking_id, count(*) AS n FROM shipment_notes
       WHERE vendor_tracking_id IS NOT NULL AND vendor_tracking_id <> 'not_assigned' GROUP BY vendor_tracking_id),
lk AS (SELECT id, count(*) AS n FROM (
         SELECT unnest(data.associated_shipment_ids) AS id FROM shipment_snapshot
         WHERE data.shipment_type IN ('approved_rto', 'unapproved_rto', 'rvp')
           AND lower(data.status) IS NOT NULL AND lower(data.status) <> 'reshipped')
       WHERE id IS NOT NULL GROUP BY id),
gc AS (SELECT data.pincode AS pin, count(*) AS n FROM geo GROUP BY data.pincode),
fc AS (SELECT facility_id, count(*) AS n FROM facility_hub GROUP BY facility_id),
s AS (SELECT entityid, data.vendor_tracking_id AS tid,
        CASE WHEN data.shipment_type = 'rvp' THEN data.destination_address.pincode ELSE data.source_address.pincode END AS sp,
        CASE WHEN data.shipment_type = 'rvp' THEN data.source_address.pincode ELSE data.destination_address.pincode END AS dp,
        data.source_address.id AS sid, data.destination_address.id AS did
      FROM shipment_snapshot WHERE entityid IN (SELECT entityid FROM h)),
x AS (
  SELECT s.entityid AS shipment_id,
    CAST(greatest(coalesce(v.n, 0), 1) AS BIGINT) AS volumetric_pairs,
    CAST(greatest(coalesce(g.n, 0), 1) AS BIGINT) AS request_groups,
    CAST(greatest(coalesce(nt.n, 0), 1) AS BIGINT) AS note_rows,
    CAST(greatest(coalesce(lk.n, 0), 1) AS BIGINT) AS link_rows,
    CAST(greatest(coalesce(g1.n, 0), 1) AS BIGINT) AS src_geo_rows,
    CAST(greatest(coalesce(g2.n, 0), 1) AS BIGINT) AS dest_geo_rows,
    CAST(greatest(coalesce(f1.n, 0), 1) AS BIGINT) AS src_hub_rows,
    CAST(greatest(coalesce(f2.n, 0), 1) AS BIGINT) AS dest_hub_rows
  FROM s LEFT JOIN v ON v.shipment_id = s.entityid LEFT JOIN g ON g.shipment_id = s.entityid
  LEFT JOIN nt ON nt.vendor_tracking_id = s.tid LEFT JOIN lk ON lk.id = s.entityid
  LEFT JOIN gc g1 ON g1.pin = s.sp LEFT JOIN gc g2 ON g2.pin = s.dp
  LEFT JOIN fc f1 ON f1.facility_id = s.sid LEFT JOIN fc f2 ON f2.facility_id = s.did)
SELECT *, volumetric_pairs * request_groups * note_rows * link_rows * src_geo_rows * dest_geo_rows
          * src_hub_rows * dest_hub_rows AS fact_rows
FROM x
"""

SCOPE_LOSS_AUDIT_SQL = """
SELECT CASE WHEN o.serviceability = 'Large' THEN 'large_origin'
            WHEN d.serviceability = 'Large' THEN 'large_destination'
            WHEN s.data.current_address.type IS NULL THEN 'no_hub_type'
            WHEN s.data.current_address.type = 'BULK_HUB' THEN 'bulk_hub' ELSE 'kept' END AS reason,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT s.entityid) AS BIGINT) AS shipments
FROM shipment_snapshot s
LEFT JOIN facility_hub o ON o.facility_id = s.data.source_address.id
LEFT JOIN facility_hub d ON d.facility_id = s.data.destination_address.id
WHERE s.entityid IN (SELECT entityid FROM shipment_journal)
GROUP BY 1
"""
