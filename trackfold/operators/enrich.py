"""Enrichment joins of the shipment fact and their building blocks.

Join strategy, chosen for a large cluster:

* Shipment-keyed feeds (milestones, weights, requests, return links) are
  joined on the shipment id one after another.  The first join hash-partitions
  the shipments by id and every later join on the same key reuses that
  partitioning, so only the (smaller) feed side is shuffled each time.
* The geography and facility lookups are small and fixed in size.  Spark
  broadcasts them by their measured bytes and shuffles them if they outgrow
  its threshold.
* Notes join on the carrier tracking id, where the unassigned placeholder and
  NULL are hot keys on the shipment side.  Those rows can never match, so
  their join key is their own shipment id, which scatters them over all
  partitions instead of piling them into one task.
* Return links multiply fact rows.  They are counted per shipment first, joined
  on the now-unique key, and the rows are then repeated locally, so a shipment
  listed by very many returns never forms one oversized join group.  Where a
  shipment has more than ``LINK_CHUNK`` links, its copies are dealt over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfold.functions.columns import element_or_null
from trackfold.functions.rules import DEFAULT_RULES, RuleSet, priority_tier, service_options

#: Links of one shipment up to which a single task makes all copies of its row.
LINK_CHUNK = 100_000

# ---------------------------------------------------------------- weights


def distinct_weights(volumetric: DataFrame) -> DataFrame:
    """Distinct (shipment_id, volumetric_weight) pairs; a NULL weight is a pair of its own."""
    return volumetric.select("shipment_id", "volumetric_weight").distinct()


# ---------------------------------------------------------------- requests


def request_groups(requests: DataFrame) -> DataFrame:
    """Explode request shipment lists and group per shipment, merchant, services and cost.

    Whole ``vas_ids`` and offering lists are grouping keys, so copies that
    differ in a later list element stay separate groups.  The partial
    aggregate runs before the shuffle, so a merchant holding a large share of
    requests adds no hot key: the shipment id is part of every group key.
    """
    exploded = requests.select(
        F.explode(F.col("data.reference_ids")).alias("shipment_id"),
        F.col("data.merchant_id").alias("merchant_id"),
        F.col("data.vas_ids").alias("vas_ids"),
        F.col("data.cost_of_breach.value").alias("cost_of_breach"),
        F.col("data.logistics_service_offering").alias("offering"),
        F.col("data.merchant_reference_id").alias("merchant_reference_id"),
    )
    return exploded.groupBy("shipment_id", "merchant_id", "vas_ids", "cost_of_breach", "offering").agg(
        F.max("merchant_reference_id").alias("merchant_reference_id")
    )


def request_rollup(requests: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Request groups with vas type, priority tier and service options."""
    tier, surface = service_options(F.col("offering"))
    return request_groups(requests).select(
        "shipment_id",
        "merchant_id",
        element_or_null(F.col("vas_ids"), 0).alias("vas_type"),
        "merchant_reference_id",
        "cost_of_breach",
        tier.alias("service_tier"),
        surface.alias("surface_mandatory_flag"),
        priority_tier(F.col("cost_of_breach"), rules).alias("shipment_priority_flag"),
    )


# ---------------------------------------------------------------- return links


def linker_rows(snapshot: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Return and reverse-pickup shipments whose associated ids mark links.

    A linker has an exact linker type and a lower-cased status that is neither
    'reshipped' nor NULL.
    """
    status = F.lower(F.col("data.status"))
    return snapshot.where(
        F.col("data.shipment_type").isin(list(rules.linker_types))
        & status.isNotNull()
        & (status != "reshipped")
    )


def return_link_counts(snapshot: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """(associated_id, link_count): how often linkers list each id, repeats counted."""
    exploded = linker_rows(snapshot, rules).select(
        F.explode(F.col("data.associated_shipment_ids")).alias("associated_id")
    )
    return (
        exploded.where(F.col("associated_id").isNotNull())
        .groupBy("associated_id")
        .agg(F.count(F.lit(1)).alias("link_count"))
    )


def return_links(snapshot: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Link counts per associated id, flagged by whether the id is a known shipment."""
    known = snapshot.select(F.col("entityid").alias("associated_id"), F.lit(True).alias("_known"))
    return (
        return_link_counts(snapshot, rules)
        .join(known, "associated_id", "left")
        .select(
            "associated_id",
            "link_count",
            F.coalesce(F.col("_known"), F.lit(False)).alias("in_snapshot"),
        )
    )


def attach_return_links(df: DataFrame, links: DataFrame, key: str = "shipment_id", chunk: int = LINK_CHUNK) -> DataFrame:
    """Add ``linked`` and repeat each row once per link (at least once).

    Equal to a left join with one row per link, but the join key is unique on
    the right, so no join group grows with the number of links.  Where any id
    has more than ``chunk`` links, its copies are made in chunks of that size
    that are first dealt over all tasks; finding out takes one small job.
    """
    counts = links.select(F.col("associated_id").alias("_link_key"), F.col("link_count").alias("_links"))
    joined = df.join(counts, F.col(key) == F.col("_link_key"), "left").withColumn("linked", F.col("_links").isNotNull())
    copies = F.greatest(F.coalesce(F.col("_links"), F.lit(0)), F.lit(1))
    most = counts.agg(F.max("_links")).first()[0] or 0
    if most > chunk:
        last = F.floor((copies - 1) / chunk)
        joined = joined.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last))).repartition(key, "_chunk")
        copies = F.least(copies - F.col("_chunk") * chunk, F.lit(chunk))
    return (
        joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
        .drop("_link_key", "_links", "_chunk", "_copy")
    )


# ---------------------------------------------------------------- geography


def customer_oriented_pincodes(snapshot: DataFrame) -> tuple[Column, Column]:
    """(source, destination) pincodes with the ends swapped for reverse pickups."""
    is_rvp = F.col("data.shipment_type") == "rvp"
    src = F.col("data.source_address.pincode")
    dst = F.col("data.destination_address.pincode")
    return (
        F.when(is_rvp, dst).otherwise(src),
        F.when(is_rvp, src).otherwise(dst),
    )


GEO_FIELDS = (("zone", "zone"), ("lt", "local_territory"), ("city", "city"), ("state", "state"))


def geo_lookup(geo: DataFrame, prefix: str, fields=GEO_FIELDS) -> DataFrame:
    """One role's view of the geography lookup, columns prefixed, ready to broadcast."""
    return geo.select(
        F.col("data.pincode").alias(f"_{prefix}_geo_pin"),
        *[F.col(f"data.{src}").alias(f"{prefix}_{name}") for name, src in fields],
    )


def attach_geo(df: DataFrame, geo: DataFrame, src_pin: str, dst_pin: str, fields=GEO_FIELDS) -> DataFrame:
    """Left-join both ends of each row to the geography lookup."""
    src_geo = geo_lookup(geo, "src", fields)
    dst_geo = geo_lookup(geo, "dest", fields)
    return (
        df.join(src_geo, F.col(src_pin) == F.col("_src_geo_pin"), "left")
        .join(dst_geo, F.col(dst_pin) == F.col("_dest_geo_pin"), "left")
        .drop("_src_geo_pin", "_dest_geo_pin")
    )


# ---------------------------------------------------------------- facilities


def facility_lookup(facility_hub: DataFrame, prefix: str) -> DataFrame:
    return facility_hub.select(
        F.col("facility_id").alias(f"_{prefix}_facility"),
        F.col("mh_facility_id").alias(f"{prefix}_mh_facility_id"),
        F.col("serviceability").alias(f"{prefix}_serviceability"),
    )


def attach_facilities(df: DataFrame, facility_hub: DataFrame, src_id: Column, dst_id: Column) -> DataFrame:
    """Left-join source and destination address ids to the facility mapping."""
    src = facility_lookup(facility_hub, "origin")
    dst = facility_lookup(facility_hub, "destination")
    return (
        df.join(src, src_id == F.col("_origin_facility"), "left")
        .join(dst, dst_id == F.col("_destination_facility"), "left")
        .drop("_origin_facility", "_destination_facility")
    )


def attach_source_facility(df: DataFrame, source_facility: DataFrame) -> DataFrame:
    """Left-join the facility that serves each row's source pincode, with its type."""
    lookup = source_facility.select(
        F.col("pincode").alias("_served"), "source_facility_id", F.col("hub_type").alias("source_facility_type")
    )
    return df.join(lookup, F.col("data.source_address.pincode") == F.col("_served"), "left").drop("_served")


def in_scope(origin_serviceability: Column, destination_serviceability: Column, hub_type: Column) -> Column:
    """No 'Large' facility at either end (NULL kept) and a known hub that is not a bulk hub."""
    return (
        ~origin_serviceability.eqNullSafe("Large")
        & ~destination_serviceability.eqNullSafe("Large")
        & hub_type.isNotNull()
        & (hub_type != "BULK_HUB")
    )


# ---------------------------------------------------------------- notes


def left_join_matchable(df: DataFrame, right: DataFrame, left_key: Column, right_key: str,
                        can_match: Column, spread: Column) -> DataFrame:
    """Left join on ``left_key == right_key`` where rows failing ``can_match`` never match.

    Such rows (a NULL key or a placeholder excluded from the right side) would
    all hash to one shuffle partition.  The join key is therefore the real key
    behind the letter ``m`` where a row can match, and ``spread`` (e.g. the
    shipment id) behind ``u`` where it cannot.
    """
    matching = F.concat(F.lit("m"), left_key.cast("string"))
    apart = F.concat(F.lit("u"), F.coalesce(spread.cast("string"), F.lit("")))
    left = df.withColumn("_join_key", F.when(can_match, matching).otherwise(apart))
    r = right.withColumn("_match_key", F.concat(F.lit("m"), F.col(right_key).cast("string")))
    return left.join(r, F.col("_join_key") == F.col("_match_key"), "left").drop("_join_key", "_match_key", right_key)


def matchable_tracking_id(tid: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    return tid.isNotNull() & (tid != rules.unassigned_tracking_id)


def attach_notes(df: DataFrame, notes: DataFrame, tracking_col: str = "vendor_tracking_id",
                 rules: RuleSet = DEFAULT_RULES, spread: Column | None = None) -> DataFrame:
    """Left-join notes on the tracking id; the unassigned placeholder never matches."""
    right = notes.where(matchable_tracking_id(F.col("vendor_tracking_id"), rules)).select(
        F.col("vendor_tracking_id").alias("_note_tid"),
        "cs_notes",
        "hub_notes",
    )
    tid = F.col(tracking_col)
    spread = spread if spread is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    return left_join_matchable(df, right, tid, "_note_tid", matchable_tracking_id(tid, rules), spread)
