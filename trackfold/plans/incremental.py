"""Incremental refresh of the shipment fact.

A refresh reads only the journal files that came since the last one.  Their
milestones are folded into a stored state of one row per shipment: times by
minimum or maximum, counts by sum.  If a known file is gone or was changed, or
the fact is defined anew, the whole journal is folded again.

Each shipment then gets a fingerprint of everything that can change its fact
rows: its snapshot row and milestones, its weights, requests and links, the
notes of its tracking id, and the lookup rows of its pincodes and facilities.
The fact is computed again only for shipments whose fingerprint changed,
appeared or vanished.

Journal files, milestones, fingerprints and fact are one set of published
tables: a new version of all four becomes visible at once, as the last step.  A
run stopped at any point leaves the old version, from which the next one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.operators import enrich
from trackfold.operators.fact import FACT_COLUMN_NAMES, shipment_fact
from trackfold.operators.milestones import merged_milestones, milestone_rollup
from trackfold.session import work_folder
from trackfold.sources.published import DELETED, Published
from trackfold.sources.tables import Tables, list_files, read_files, table_path

#: Stored with the state.  Raise it when the fact is computed differently, to compute everything again.
DEFINITION_VERSION = 2


def _row_hash(*cols: str | Column) -> Column:
    """Hash of some columns written out with their nulls and list bounds, which a plain hash would skip."""
    written = F.to_json(
        F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    return F.xxhash64(written).cast("decimal(38,0)")


def _digest(df: DataFrame, key: Column, row_hash: Column, name: str) -> DataFrame:
    """Order-independent digest per key: row count and the sum of row hashes."""
    return df.groupBy(key.alias(f"_{name}_key")).agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("h")).alias(name)
    )


def shipment_fingerprints(t: Tables, milestones: DataFrame) -> DataFrame:
    """(shipment_id, fingerprint) for every snapshot shipment, given all shipments' milestones."""
    s = t.shipment_snapshot
    measures = [c for c in milestones.columns if c != "shipment_id"]
    history = milestones.select(F.col("shipment_id").alias("_history_key"), _row_hash(*measures).alias("history"))
    weights = _digest(t.volumetric, F.col("shipment_id"), _row_hash("shipment_id", "volumetric_weight"), "weights")
    req = t.logistics_request.select(F.explode("data.reference_ids").alias("_sid"), "data")
    requests = _digest(req, F.col("_sid"), _row_hash("data"), "requests")
    linkers = enrich.linker_rows(s).select(
        F.explode("data.associated_shipment_ids").alias("_aid"), "entityid", "data.status", "data.shipment_type"
    )
    links = _digest(linkers, F.col("_aid"), _row_hash("entityid", "status", "shipment_type"), "links")
    notes = _digest(
        t.shipment_notes.where(enrich.matchable_tracking_id(F.col("vendor_tracking_id"))),
        F.col("vendor_tracking_id"), _row_hash("vendor_tracking_id", "cs_notes", "hub_notes"), "notes",
    )
    geo = _digest(t.geo, F.col("data.pincode"), _row_hash("data"), "geo")
    hubs = _digest(t.facility_hub, F.col("facility_id"), _row_hash("facility_id", "mh_facility_id", "serviceability"),
                   "hubs")

    src_pin, dst_pin = enrich.customer_oriented_pincodes(s)
    base = s.select(
        F.col("entityid").alias("shipment_id"),
        _row_hash("entityid", "updatedat", "data").alias("_self"),
        F.col("data.vendor_tracking_id").alias("_tid"),
        src_pin.alias("_sp"), dst_pin.alias("_dp"),
        F.col("data.source_address.id").alias("_sf"), F.col("data.destination_address.id").alias("_df"),
    )
    k = F.col("shipment_id")
    g2 = geo.select(F.col("_geo_key").alias("_geo_key2"), F.col("geo").alias("geo2"))
    h2 = hubs.select(F.col("_hubs_key").alias("_hubs_key2"), F.col("hubs").alias("hubs2"))
    joined = (
        base.join(history, k == F.col("_history_key"), "left")
        .join(weights, k == F.col("_weights_key"), "left")
        .join(requests, k == F.col("_requests_key"), "left")
        .join(links, k == F.col("_links_key"), "left")
    )
    joined = enrich.left_join_matchable(joined, notes, F.col("_tid"), "_notes_key",
                                        enrich.matchable_tracking_id(F.col("_tid")), F.col("shipment_id"))
    joined = (
        joined.join(geo, F.col("_sp") == F.col("_geo_key"), "left")
        .join(g2, F.col("_dp") == F.col("_geo_key2"), "left")
        .join(hubs, F.col("_sf") == F.col("_hubs_key"), "left")
        .join(h2, F.col("_df") == F.col("_hubs_key2"), "left")
    )
    parts = F.struct(F.lit(DEFINITION_VERSION).alias("_definition"), "_self", "history", "weights", "requests",
                     "links", "notes", "geo", "geo2", "hubs", "hubs2")
    return joined.select("shipment_id", F.xxhash64(F.to_json(parts, {"ignoreNullFields": "false"})).alias("fingerprint"))


def _refresh_milestones(spark: SparkSession, journal: str, tables: Published, version: str) -> DataFrame:
    """Fold new journal files into the stored milestones and return those of all shipments."""
    files = list_files(spark, journal).withColumn("definition", F.lit(DEFINITION_VERSION))
    stored = tables.exists("milestones")
    if stored:
        known = tables.read("journal_files")
        stored = known.exceptAll(files).isEmpty()
    new = files.exceptAll(known) if stored else files
    paths = [row["path"] for row in new.select("path").collect()]
    if paths or not stored:
        fresh = milestone_rollup(read_files(spark, journal, paths, "shipment_journal"))
        if stored:
            touched = fresh.select(F.col("shipment_id").alias("_touched"))
            before = tables.read("milestones", "shipment_id")
            before = before.join(touched, F.col("shipment_id") == F.col("_touched"), "left_semi")
            fresh = merged_milestones(fresh.unionByName(before))
            tables.write_changes(version, "milestones", "shipment_id", fresh)
        else:
            tables.write_whole(version, "milestones", fresh)
        tables.write_whole(version, "journal_files", files)
    return tables.read("milestones", "shipment_id", version)


def _subset_fact(t: Tables, milestones: DataFrame, keys: DataFrame) -> DataFrame:
    """Fact rows of the shipments in ``keys``, equal to their rows in a full rebuild."""
    k = keys.select(F.col("shipment_id").alias("_k"))
    snapshot = t.without("shipment_snapshot", "notes").join(k, F.col("entityid") == F.col("_k"), "left_semi")
    return shipment_fact(snapshot, None, t.geo, t.facility_hub, t.volumetric, t.logistics_request,
                         t.shipment_notes, link_source=t.shipment_snapshot, milestones=milestones)


def refresh_fact(spark: SparkSession, folder: str, target_root: str) -> DataFrame:
    """Bring the fact under ``target_root`` up to date with the tables in ``folder``; return it."""
    t = Tables(spark, folder)
    tables = Published(spark, target_root)
    version = tables.begin()
    milestones = _refresh_milestones(spark, table_path(folder, "shipment_journal"), tables, version)

    new = shipment_fingerprints(t, milestones)
    if tables.exists("fingerprints"):
        old = tables.read("fingerprints", "shipment_id").select(
            F.col("shipment_id").alias("_id"), F.col("fingerprint").alias("_old")
        )
        differ = new.join(old, F.col("shipment_id") == F.col("_id"), "full_outer").where(
            ~F.col("fingerprint").eqNullSafe(F.col("_old"))
        )
        new = differ.select(F.coalesce("shipment_id", "_id").alias("shipment_id"), "fingerprint")
    tables.write_changes(version, "fingerprints", "shipment_id", new)
    changed = tables.changes(version, "fingerprints")
    if not changed.isEmpty() or not tables.exists("fact"):
        rows = _subset_fact(t, milestones, changed).select(*FACT_COLUMN_NAMES)
        tables.write_changes(version, "fact", "shipment_id", rows, changed)
    tables.complete(version)
    return tables.read("fact", "shipment_id").select(*FACT_COLUMN_NAMES)


def fact_incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the shared folder's incrementally maintained fact and read it back."""
    return refresh_fact(spark, folder, work_folder(spark, "fact_refresh", folder))
