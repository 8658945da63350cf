"""The wide shipment fact: current state, journal milestones, lookups and rules.

``shipment_fact`` declares the whole plan lazily; Catalyst prunes every
nested field the fact does not read and pushes nothing past the outer joins
that would change their meaning.  The result deliberately keeps one row per
combination of matching weights, request groups, return links, lookup rows
and notes: the fact is a bag, and collapsing it would change the answer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfold.functions import rules as R
from trackfold.functions.columns import array_length, element_or_null, memoized, typed_null
from trackfold.functions.rules import DEFAULT_RULES, RuleSet
from trackfold.operators import enrich
from trackfold.operators.milestones import (
    first_hub_receipt_any_case,
    milestone_rollup,
    outscan_milestones,
    standard_milestones,
)

FACT_COLUMNS: list[tuple[str, str]] = [
    ("shipment_id", "string"),
    ("first_associated_shipment_id", "string"),
    ("vendor_tracking_id", "string"),
    ("merchant_reference_id", "string"),
    ("merchant_id", "string"),
    ("seller_id", "string"),
    ("shipment_current_status", "string"),
    ("payment_type", "string"),
    ("payment_mode", "string"),
    ("pos_id", "string"),
    ("transaction_id", "string"),
    ("agent_id", "string"),
    ("amount_collected", "double"),
    ("seller_type", "string"),
    ("shipment_dg_flag", "int"),
    ("shipment_flash_flag", "int"),
    ("shipment_fragile_flag", "int"),
    ("shipment_priority_flag", "string"),
    ("service_tier", "string"),
    ("surface_mandatory_flag", "string"),
    ("shipment_size_flag", "string"),
    ("item_quantity", "int"),
    ("shipping_category", "string"),
    ("effective_shipment_type", "string"),
    ("reverse_shipment_type", "string"),
    ("finance_zone", "string"),
    ("lane_class", "string"),
    ("shipment_fa_flag", "int"),
    ("vendor_id", "int"),
    ("shipment_carrier", "string"),
    ("shipment_pending_flag", "int"),
    ("shipment_num_of_pk_attempt", "bigint"),
    ("fsd_number_of_ofd_attempts", "bigint"),
    ("shipment_rvp_pk_number_of_attempts", "bigint"),
    ("shipment_weight", "double"),
    ("sender_weight", "double"),
    ("system_weight", "double"),
    ("volumetric_weight_source", "string"),
    ("volumetric_weight", "double"),
    ("billable_weight", "double"),
    ("billable_weight_type", "string"),
    ("cost_of_breach", "double"),
    ("shipment_value", "double"),
    ("cod_amount_to_collect", "double"),
    ("shipment_charge", "double"),
    ("source_address_pincode", "string"),
    ("destination_address_pincode", "string"),
    ("customer_address_id", "bigint"),
    ("cs_notes", "string"),
    ("hub_notes", "string"),
    ("fsd_assigned_hub_id", "bigint"),
    ("reverse_pickup_hub_id", "bigint"),
    ("shipment_current_hub_id", "bigint"),
    ("shipment_origin_mh_facility_id", "bigint"),
    ("shipment_destination_mh_facility_id", "bigint"),
    ("shipment_origin_facility_id", "bigint"),
    ("shipment_destination_facility_id", "bigint"),
    ("shipment_current_hub_type", "string"),
    ("shipment_created_at_datetime", "timestamp"),
    ("shipment_dispatch_datetime", "timestamp"),
    ("vendor_dispatch_datetime", "timestamp"),
    ("shipment_current_status_datetime", "timestamp"),
    ("shipment_first_received_at_datetime", "timestamp"),
    ("shipment_delivered_at_datetime", "timestamp"),
    ("shipment_last_delivered_at_datetime", "timestamp"),
    ("shipment_first_delivery_update_datetime", "timestamp"),
    ("shipment_last_delivery_update_datetime", "timestamp"),
    ("shipment_first_dispatched_to_merchant_datetime", "timestamp"),
    ("logistics_promise_datetime", "timestamp"),
    ("shipment_actual_sla_datetime", "timestamp"),
    ("customer_promise_datetime", "timestamp"),
    ("new_logistics_promise_datetime", "timestamp"),
    ("new_customer_promise_datetime", "timestamp"),
    ("shipment_last_receive_datetime", "timestamp"),
    ("fsd_first_dh_received_datetime", "timestamp"),
    ("fsd_last_dh_received_datetime", "timestamp"),
    ("shipment_first_received_pc_datetime", "timestamp"),
    ("shipment_last_received_pc_datetime", "timestamp"),
    ("fsd_first_ofd_datetime", "timestamp"),
    ("fsd_last_ofd_datetime", "timestamp"),
    ("shipment_first_rfp_datetime", "timestamp"),
    ("shipment_last_rfp_datetime", "timestamp"),
    ("shipment_first_picksheet_creation_time", "timestamp"),
    ("shipment_last_picksheet_creation_time", "timestamp"),
    ("shipment_first_rvp_pickup_time", "timestamp"),
    ("shipment_last_rvp_pickup_time", "timestamp"),
    ("rto_first_received_time", "timestamp"),
    ("received_at_origin_facility_datetime", "timestamp"),
    ("rto_create_datetime", "timestamp"),
    ("rto_complete_datetime", "timestamp"),
    ("tpl_first_ofd_datetime", "timestamp"),
    ("tpl_last_ofd_datetime", "timestamp"),
    ("first_mh_tc_receive_datetime", "timestamp"),
    ("last_mh_tc_receive_datetime", "timestamp"),
    ("first_mh_tc_outscan_datetime", "timestamp"),
    ("last_mh_tc_outscan_datetime", "timestamp"),
    ("first_dh_outscan_datetime", "timestamp"),
    ("last_dh_outscan_datetime", "timestamp"),
    ("profiler_flag", "string"),
    ("profiled_hub_id", "bigint"),
]

FACT_COLUMN_NAMES = [n for n, _ in FACT_COLUMNS]

# Fact columns filled straight from a journal milestone.
MILESTONE_COLUMNS = {
    "shipment_num_of_pk_attempt": "out_for_pickup_attempts",
    "fsd_number_of_ofd_attempts": "fsd_number_of_ofd_attempts",
    "shipment_rvp_pk_number_of_attempts": "shipment_rvp_pk_number_of_attempts",
    "vendor_dispatch_datetime": "dispatched_to_vendor_time",
    "shipment_first_received_at_datetime": "received_time",
    "shipment_delivered_at_datetime": "delivered_time",
    "shipment_last_delivered_at_datetime": "last_delivered_time",
    "shipment_first_delivery_update_datetime": "first_delivery_update_time",
    "shipment_last_delivery_update_datetime": "last_delivery_update_time",
    "shipment_first_dispatched_to_merchant_datetime": "first_dispatched_to_merchant_time",
    "shipment_last_receive_datetime": "received_last_time",
    "fsd_first_dh_received_datetime": "dh_receive_time",
    "fsd_last_dh_received_datetime": "last_dh_receive_time",
    "shipment_first_received_pc_datetime": "first_received_pc_time",
    "shipment_last_received_pc_datetime": "last_received_pc_time",
    "fsd_first_ofd_datetime": "first_ofd_time",
    "fsd_last_ofd_datetime": "last_ofd_time",
    "shipment_first_rfp_datetime": "first_rfp_time",
    "shipment_last_rfp_datetime": "last_rfp_time",
    "shipment_first_picksheet_creation_time": "first_picksheet_creation_time",
    "shipment_last_picksheet_creation_time": "last_picksheet_creation_time",
    "shipment_first_rvp_pickup_time": "first_rvp_pickup_time",
    "shipment_last_rvp_pickup_time": "last_rvp_pickup_time",
    "rto_first_received_time": "rto_first_received_time",
    "received_at_origin_facility_datetime": "received_at_origin_facility",
    "rto_create_datetime": "rto_create_time",
    "rto_complete_datetime": "rto_complete_time",
    "tpl_first_ofd_datetime": "tpl_first_ofd_time",
    "tpl_last_ofd_datetime": "tpl_last_ofd_time",
    "first_mh_tc_receive_datetime": "first_mh_tc_receive_time",
    "last_mh_tc_receive_datetime": "last_mh_tc_receive_time",
}

OUTSCAN_COLUMNS = {
    "first_mh_tc_outscan_datetime": "first_mh_tc_outscan_time",
    "last_mh_tc_outscan_datetime": "last_mh_tc_outscan_time",
    "first_dh_outscan_datetime": "first_dh_outscan_time",
    "last_dh_outscan_datetime": "last_dh_outscan_time",
}


@dataclass(frozen=True)
class FactOptions:
    """Dormant variants of the fact, all off by default."""

    # Fill the four outscan columns from journal 'sent' rows.
    outscan_milestones: bool = False
    # Take notes from the shipment's own first three notes instead of the notes feed.
    notes_from_snapshot: bool = False
    # Geography, customer address and destination facility from the plain ends, with no
    # reverse-pickup special case.
    undirected_endpoints: bool = False
    # Finance zone from territory and zone only (no same-city test).
    territory_zone: bool = False
    # First mother-hub receipt with a case-insensitive status test.
    any_case_first_receipt: bool = False
    # How weights attach: 'distinct_pairs' (deduplicated, on shipment id), 'shipment_id'
    # (every feed row, on shipment id) or 'tracking_id' (every feed row, on tracking id,
    # missing and placeholder ids excluded).
    volumetric_join: str = "distinct_pairs"
    # Origin facility looked up by source pincode where the source address has no id.
    origin_fallback: bool = False


def d(path: str) -> Column:
    """A field of the snapshot payload."""
    return F.col(f"data.{path}")


def shipment_fact(snapshot: DataFrame, journal: DataFrame | None, geo: DataFrame, facility_hub: DataFrame,
                  volumetric: DataFrame, requests: DataFrame, notes: DataFrame,
                  rules: RuleSet = DEFAULT_RULES, options: FactOptions = FactOptions(),
                  link_source: DataFrame | None = None, milestones: DataFrame | None = None,
                  source_facility: DataFrame | None = None) -> DataFrame:
    """Build the 100-column shipment fact, columns in their published order.

    ``link_source`` is the snapshot that return links are read from; it
    defaults to ``snapshot`` and differs only when the fact is built for a
    subset of shipments, whose links may come from any shipment.
    ``milestones`` are the journal's, one row per ``shipment_id``, where they
    are already known; the journal is then not read.  ``source_facility`` is
    only needed with the option ``origin_fallback``.
    """
    specs = standard_milestones(rules)
    if options.any_case_first_receipt:
        specs = [first_hub_receipt_any_case() if m.name == "first_mh_tc_receive_time" else m for m in specs]
    if options.outscan_milestones:
        specs = specs + outscan_milestones()
    if milestones is None:
        rollup = milestone_rollup(journal, specs, key_alias="_rollup_key")
    else:
        rollup = milestones.withColumnRenamed("shipment_id", "_rollup_key")

    # Rows out of scope leave before the shipments are shuffled, and before notes and links repeat them.
    current = enrich.attach_facilities(
        snapshot, facility_hub, d("source_address.id"), d("destination_address.id")
    ).where(
        enrich.in_scope(
            F.col("origin_serviceability"),
            F.col("destination_serviceability"),
            d("current_address.type"),
        )
    )

    # Current state with milestones: shipments without history drop out here.
    base = current.join(rollup, F.col("entityid") == F.col("_rollup_key"), "inner").drop("_rollup_key")

    # Shipment-keyed feeds, all joined on entityid so the shipments shuffle once.
    if options.volumetric_join == "distinct_pairs":
        weight_rows = enrich.distinct_weights(volumetric)
    elif options.volumetric_join in ("shipment_id", "tracking_id"):
        weight_rows = volumetric
    else:
        raise ValueError(f"unknown volumetric_join {options.volumetric_join!r}")
    weights = weight_rows.select(
        F.col("shipment_id").alias("_w_key"), F.col("volumetric_weight").alias("_raw_volumetric")
    )
    groups = enrich.request_rollup(requests, rules).select(
        F.col("shipment_id").alias("_r_key"),
        F.col("merchant_id").alias("_merchant_id"),
        F.col("vas_type").alias("_vas_type"),
        F.col("merchant_reference_id").alias("_merchant_reference_id"),
        F.col("cost_of_breach").alias("_cost_of_breach"),
        F.col("service_tier").alias("_service_tier"),
        F.col("surface_mandatory_flag").alias("_surface_mandatory_flag"),
        F.col("shipment_priority_flag").alias("_group_priority"),
    )
    links = enrich.return_link_counts(link_source if link_source is not None else snapshot, rules)

    if options.volumetric_join == "tracking_id":
        by_tid = volumetric.where(enrich.matchable_tracking_id(F.col("vendor_tracking_id"), rules)).select(
            F.col("vendor_tracking_id").alias("_w_tid"), F.col("volumetric_weight").alias("_raw_volumetric"))
        enriched = enrich.left_join_matchable(
            base, by_tid, d("vendor_tracking_id"), "_w_tid",
            enrich.matchable_tracking_id(d("vendor_tracking_id"), rules), F.col("entityid"),
        ).join(groups, F.col("entityid") == F.col("_r_key"), "left").drop("_r_key")
    else:
        enriched = (
            base.join(weights, F.col("entityid") == F.col("_w_key"), "left")
            .join(groups, F.col("entityid") == F.col("_r_key"), "left")
            .drop("_w_key", "_r_key")
        )
    if not options.notes_from_snapshot:
        enriched = enriched.join(
            _notes_per_shipment(snapshot, notes, rules), F.col("entityid") == F.col("_note_key"), "left"
        ).drop("_note_key")
    enriched = enrich.attach_return_links(enriched, links, key="entityid")

    if options.undirected_endpoints:
        src_pin, dst_pin = d("source_address.pincode"), d("destination_address.pincode")
    else:
        src_pin, dst_pin = enrich.customer_oriented_pincodes(enriched)
    enriched = enriched.withColumns({"_src_pin": src_pin, "_dst_pin": dst_pin})
    enriched = enrich.attach_geo(enriched, geo, "_src_pin", "_dst_pin")

    if options.origin_fallback:
        if source_facility is None:
            raise ValueError("the option origin_fallback needs the table source_facility")
        enriched = enrich.attach_source_facility(enriched, source_facility)
    if options.notes_from_snapshot:
        enriched = enriched.withColumns({"cs_notes": R.notes_by_type(d("notes"), "CS Notes"),
                                         "hub_notes": R.notes_by_type(d("notes"), "Hub Notes")})
    return enriched.select(*fact_projection(rules, options))


def _notes_per_shipment(snapshot: DataFrame, notes: DataFrame, rules: RuleSet) -> DataFrame:
    """(shipment, notes) rows: every matching note, or one NULL row.

    Resolving notes on the narrow (shipment id, tracking id) projection keeps
    the one shuffle by tracking id narrow; the result joins the wide fact rows
    on the shipment id, reusing their partitioning.
    """
    ids = snapshot.select(F.col("entityid").alias("_note_key"), d("vendor_tracking_id").alias("_snap_tid"))
    return enrich.attach_notes(ids, notes, "_snap_tid", rules, spread=F.col("_note_key")).drop("_snap_tid")


def fact_projection(rules: RuleSet = DEFAULT_RULES, options: FactOptions = FactOptions()) -> list[Column]:
    """The final select: every fact column from the enriched row, in published order."""
    return memoized(("fact_projection", rules, options), lambda: _fact_projection(rules, options))


def _fact_projection(rules: RuleSet, options: FactOptions) -> list[Column]:
    first_item_seller = element_or_null(d("shipment_items"), 0).getField("seller_id")
    first_payment = element_or_null(d("payment.payment_details"), 0)
    dg, flash, fragile = R.handling_flags(d("attributes"))
    adjusted = R.adjusted_volumetric_weight(d("vendor_id"), F.col("_raw_volumetric"), rules)
    physical = d("shipment_weight.physical")
    billable, billable_type = R.billable_weight(adjusted, physical)
    stype = d("shipment_type")
    src_id, dst_id = d("source_address.id"), d("destination_address.id")
    dst_facility, rvp_hub = R.reverse_roles(stype, dst_id)
    customer_address = R.customer_address_id(stype, src_id, dst_id)
    if options.undirected_endpoints:
        dst_facility, customer_address = dst_id, dst_id
    geo_args = (F.col("src_lt"), F.col("dest_lt"), F.col("src_city"), F.col("dest_city"),
                F.col("src_zone"), F.col("dest_zone"))

    cols: dict[str, Column] = {
        "shipment_id": F.col("entityid"),
        "first_associated_shipment_id": R.sole_associated_id(d("associated_shipment_ids")),
        "vendor_tracking_id": d("vendor_tracking_id"),
        "merchant_reference_id": F.col("_merchant_reference_id"),
        "merchant_id": F.col("_merchant_id"),
        "seller_id": first_item_seller,
        "shipment_current_status": d("status"),
        "payment_type": d("payment_type"),
        "payment_mode": first_payment.getField("mode"),
        "pos_id": first_payment.getField("device_id"),
        "transaction_id": first_payment.getField("transaction_id"),
        "agent_id": first_payment.getField("agent_id"),
        "amount_collected": d("payment.amount_collected.value"),
        "seller_type": R.seller_type(d("source_address.type"), d("destination_address.type"),
                                     first_item_seller, rules),
        "shipment_dg_flag": dg,
        "shipment_flash_flag": flash,
        "shipment_fragile_flag": fragile,
        "shipment_priority_flag": F.coalesce(F.col("_group_priority"), F.lit(rules.default_priority)),
        "service_tier": F.col("_service_tier"),
        "surface_mandatory_flag": F.col("_surface_mandatory_flag"),
        "shipment_size_flag": d("size"),
        "item_quantity": array_length(d("shipment_items")),
        "shipping_category": d("shipping_category"),
        "effective_shipment_type": R.effective_shipment_type(
            F.col("linked"), d("current_address.type"), stype, rules),
        "reverse_shipment_type": R.reverse_shipment_type(stype, F.col("_vas_type")),
        "finance_zone": (R.territory_zone(F.col("src_lt"), F.col("dest_lt"), F.col("src_zone"), F.col("dest_zone"))
                         if options.territory_zone else R.finance_zone(*geo_args)),
        "lane_class": R.lane_class(*geo_args, F.col("dest_state"), rules),
        "shipment_fa_flag": R.fulfilment_flag(d("source_address.type"), d("destination_address.type"), rules),
        "vendor_id": d("vendor_id"),
        "shipment_carrier": R.carrier_class(d("vendor_tracking_id"), d("vendor_id"), rules),
        "shipment_pending_flag": R.pending_flag(d("status"), rules),
        "shipment_weight": physical,
        "sender_weight": d("sender_weight.physical"),
        "system_weight": d("system_weight.physical"),
        "volumetric_weight_source": typed_null("string"),
        "volumetric_weight": adjusted,
        "billable_weight": billable,
        "billable_weight_type": billable_type,
        "cost_of_breach": F.col("_cost_of_breach"),
        "shipment_value": d("value.value"),
        "cod_amount_to_collect": d("amount_to_collect.value"),
        "shipment_charge": d("shipment_charge.total_charge.value"),
        "source_address_pincode": d("source_address.pincode"),
        "destination_address_pincode": d("destination_address.pincode"),
        "customer_address_id": customer_address,
        "cs_notes": F.col("cs_notes"),
        "hub_notes": F.col("hub_notes"),
        "fsd_assigned_hub_id": d("assigned_address.id"),
        "reverse_pickup_hub_id": rvp_hub,
        "shipment_current_hub_id": d("current_address.id"),
        "shipment_origin_mh_facility_id": F.col("origin_mh_facility_id"),
        "shipment_destination_mh_facility_id": R.destination_mother_hub(
            d("status"), F.col("destination_mh_facility_id"), rules),
        "shipment_origin_facility_id": R.origin_facility_fallback(
            src_id, F.col("source_facility_type"), F.col("source_facility_id")) if options.origin_fallback else src_id,
        "shipment_destination_facility_id": dst_facility,
        "shipment_current_hub_type": d("current_address.type"),
        "shipment_created_at_datetime": d("created_at"),
        "shipment_dispatch_datetime": R.dispatch_time(
            d("source_address.type"), F.col("received_at_source_facility"), d("created_at"), rules),
        "shipment_current_status_datetime": F.col("updatedat"),
        "logistics_promise_datetime": d("design_sla"),
        "shipment_actual_sla_datetime": d("actual_sla"),
        "customer_promise_datetime": d("customer_sla"),
        "new_logistics_promise_datetime": d("design_sla"),
        "new_customer_promise_datetime": d("customer_sla"),
        "profiler_flag": d("shipment_weight.updated_by"),
        "profiled_hub_id": typed_null("bigint"),
    }
    for out, measure in MILESTONE_COLUMNS.items():
        cols[out] = F.col(measure)
    for out, measure in OUTSCAN_COLUMNS.items():
        cols[out] = F.col(measure) if options.outscan_milestones else typed_null("timestamp")
    return [cols[name].cast(t).alias(name) for name, t in FACT_COLUMNS]
