"""Fact jobs (full rebuild, all dormant variants, origin-facility fallback) and the day-partitioned event write."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.functions import rules as R
from trackfold.operators import enrich
from trackfold.operators.fact import FACT_COLUMN_NAMES, FactOptions, shipment_fact
from trackfold.session import work_folder
from trackfold.sources.published import Published
from trackfold.sources.schemas import EVENT_FEED
from trackfold.sources.sinks import overwrite_partitions
from trackfold.sources.tables import Tables, table_path


def build_fact(t: Tables, options: FactOptions = FactOptions()) -> DataFrame:
    snapshot = t.shipment_snapshot if options.notes_from_snapshot else t.without("shipment_snapshot", "notes")
    return shipment_fact(
        snapshot, t.shipment_journal, t.geo, t.facility_hub, t.volumetric,
        t.logistics_request, t.shipment_notes, options=options,
        source_facility=t.source_facility if options.origin_fallback else None,
    )


# Every dormant variant of the fact switched on.
ALL_VARIANTS = FactOptions(
    outscan_milestones=True, notes_from_snapshot=True, undirected_endpoints=True, territory_zone=True,
    any_case_first_receipt=True, volumetric_join="tracking_id", origin_fallback=True,
)


def shipment_fact_all_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with every dormant variant on: outscan times filled, notes from the shipment's own
    notes, plain (undirected) endpoints, territory-based finance zone, case-insensitive first
    mother-hub receipt, every weight row attached by tracking id, and the origin facility looked up
    by pincode where the address names none.  Comparing it with the
    standard fact shows what each variant would change."""
    return build_fact(Tables(spark, folder), ALL_VARIANTS)


def rebuild_fact(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Publish the fact under ``root``, computed from the tables in ``folder``, and return it.

    Readers of ``Published(spark, root).read("fact")`` see the version before until this one is complete.
    """
    tables = Published(spark, root)
    version = tables.begin()
    tables.write_whole(version, "fact", build_fact(Tables(spark, folder)).select(*FACT_COLUMN_NAMES))
    tables.complete(version)
    return tables.read("fact")


def shipment_fact_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the wide shipment fact into the shared folder's fact table and read it back."""
    return rebuild_fact(spark, folder, work_folder(spark, "shipment_fact_versions", folder))


def write_event_feed(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write an event feed as a day-partitioned table, replacing only the days it contains."""
    events = Tables(spark, os.path.dirname(source)).get(os.path.basename(source).removesuffix(".parquet"))
    overwrite_partitions(events, target, ["day"])
    return spark.read.schema(EVENT_FEED).parquet(target).select(*EVENT_FEED.fieldNames())


def event_feed_partition_write(spark: SparkSession, folder: str) -> DataFrame:
    """Load the minor event feed with its declared schema into a day-partitioned table."""
    target = os.path.join(work_folder(spark, "event_feed", folder), "table")
    return write_event_feed(spark, table_path(folder, "event_minor"), target)


def origin_facility_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Origin facility from the source address id, or the source pincode's own facility when the id is missing or 0.

    The looked-up facility counts only if it is of the network's own type,
    compared exactly; otherwise the origin stays unknown.
    """
    t = Tables(spark, folder)
    return enrich.attach_source_facility(t.shipment_snapshot, t.source_facility).select(
        F.col("entityid").alias("shipment_id"),
        F.col("data.source_address.id").alias("source_address_id"),
        "source_facility_id",
        F.col("source_facility_type").alias("source_facility_hub_type"),
        R.origin_facility_fallback(
            F.col("data.source_address.id"), F.col("source_facility_type"), F.col("source_facility_id")
        ).alias("shipment_origin_facility_id"),
    )


ORIGIN_FACILITY_FALLBACK_SQL = """
SELECT s.entityid AS shipment_id, s.data.source_address.id AS source_address_id, f.source_facility_id,
       f.hub_type AS source_facility_hub_type,
       CASE WHEN s.data.source_address.id <> 0 THEN s.data.source_address.id
            WHEN f.hub_type = 'PL_FACILITY' THEN f.source_facility_id END AS shipment_origin_facility_id
FROM shipment_snapshot s LEFT JOIN source_facility f ON f.pincode = s.data.source_address.pincode
"""
