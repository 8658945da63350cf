"""Every job with reference SQL returns the same rows as that SQL, run by DuckDB at sf0.01."""

import pytest

from tests.compare import assert_same_rows
from trackfold.plans import audits, enrichment, events, fact, milestones, network, reports
from trackfold.streaming import jobs as streaming

CASES = {
    "delivery_progress_slice": (milestones.delivery_progress_slice, milestones.DELIVERY_PROGRESS_SQL),
    "delivery_milestones": (milestones.delivery_milestones, milestones.DELIVERY_MILESTONES_SQL),
    "ofd_milestones": (milestones.ofd_milestones, milestones.OFD_MILESTONES_SQL),
    "receipt_milestones": (milestones.receipt_milestones, milestones.RECEIPT_MILESTONES_SQL),
    "pickup_milestones": (milestones.pickup_milestones, milestones.PICKUP_MILESTONES_SQL),
    "return_milestones": (milestones.return_milestones, milestones.RETURN_MILESTONES_SQL),
    "dispatch_time": (milestones.dispatch_time, milestones.DISPATCH_TIME_SQL),
    "outscan_milestones": (milestones.outscan_milestones, milestones.OUTSCAN_MILESTONES_SQL),
    "first_hub_receipt_any_case": (milestones.first_hub_receipt_any_case, milestones.FIRST_HUB_RECEIPT_ANY_CASE_SQL),
    "shipment_status_timeline": (milestones.shipment_status_timeline, milestones.STATUS_TIMELINE_SQL),
    "shipment_status_history": (milestones.shipment_status_history, milestones.STATUS_HISTORY_SQL),
    "volumetric_by_shipment_id": (enrichment.volumetric_by_shipment_id, enrichment.VOLUMETRIC_BY_SHIPMENT_ID_SQL),
    "hub_transfer_flows": (reports.hub_transfer_flows, reports.HUB_TRANSFER_FLOWS_SQL),
    "warehouse_handover_gaps": (reports.warehouse_handover_gaps, reports.WAREHOUSE_HANDOVER_GAPS_SQL),
    "current_state_flatten": (enrichment.current_state_flatten, enrichment.CURRENT_STATE_FLATTEN_SQL),
    "distinct_volumetric_pairs": (enrichment.distinct_volumetric_pairs, enrichment.DISTINCT_VOLUMETRIC_PAIRS_SQL),
    "billable_weight": (enrichment.billable_weight, enrichment.BILLABLE_WEIGHT_SQL),
    "request_rollup": (enrichment.request_rollup, enrichment.REQUEST_ROLLUP_SQL),
    "shipment_request_enrichment": (enrichment.shipment_request_enrichment,
                                    enrichment.SHIPMENT_REQUEST_ENRICHMENT_SQL),
    "geo_roles": (enrichment.geo_roles, enrichment.GEO_ROLES_SQL),
    "zone_lane_classification": (enrichment.zone_lane_classification, enrichment.ZONE_LANE_CLASSIFICATION_SQL),
    "territory_zone": (enrichment.territory_zone, enrichment.TERRITORY_ZONE_SQL),
    "undirected_geo": (enrichment.undirected_geo, enrichment.UNDIRECTED_GEO_SQL),
    "facility_roles": (enrichment.facility_roles, enrichment.FACILITY_ROLES_SQL),
    "scope_filter": (enrichment.scope_filter, enrichment.SCOPE_FILTER_SQL),
    "notes_attach": (enrichment.notes_attach, enrichment.NOTES_ATTACH_SQL),
    "return_links": (enrichment.return_links, enrichment.RETURN_LINKS_SQL),
    "volumetric_by_tracking_id": (enrichment.volumetric_by_tracking_id, enrichment.VOLUMETRIC_BY_TRACKING_ID_SQL),
    "seller_type": (enrichment.seller_type, enrichment.SELLER_TYPE_SQL),
    "handling_and_carrier_flags": (enrichment.handling_and_carrier_flags,
                                   enrichment.HANDLING_AND_CARRIER_FLAGS_SQL),
    "effective_shipment_type": (enrichment.effective_shipment_type, enrichment.EFFECTIVE_SHIPMENT_TYPE_SQL),
    "notes_by_type": (enrichment.notes_by_type, enrichment.NOTES_BY_TYPE_SQL),
    "event_coverage_audit": (audits.event_coverage_audit, audits.EVENT_COVERAGE_AUDIT_SQL),
    "bad_event_id_audit": (audits.bad_event_id_audit, audits.BAD_EVENT_ID_AUDIT_SQL),
    "event_version_gap_audit": (audits.event_version_gap_audit, audits.EVENT_VERSION_GAP_AUDIT_SQL),
    "volumetric_duplicate_audit": (audits.volumetric_duplicate_audit, audits.VOLUMETRIC_DUPLICATE_AUDIT_SQL),
    "event_daily_counts": (audits.event_daily_counts, audits.EVENT_DAILY_COUNTS_SQL),
    "event_late_arrival_audit": (audits.event_late_arrival_audit, audits.EVENT_LATE_ARRIVAL_AUDIT_SQL),
    "lookup_duplicate_audit": (audits.lookup_duplicate_audit, audits.LOOKUP_DUPLICATE_AUDIT_SQL),
    "notes_duplicate_audit": (audits.notes_duplicate_audit, audits.NOTES_DUPLICATE_AUDIT_SQL),
    "request_duplicate_audit": (audits.request_duplicate_audit, audits.REQUEST_DUPLICATE_AUDIT_SQL),
    "tracking_id_audit": (audits.tracking_id_audit, audits.TRACKING_ID_AUDIT_SQL),
    "unknown_pincode_audit": (audits.unknown_pincode_audit, audits.UNKNOWN_PINCODE_AUDIT_SQL),
    "stale_snapshot_audit": (audits.stale_snapshot_audit, audits.STALE_SNAPSHOT_AUDIT_SQL),
    "journal_replay_audit": (audits.journal_replay_audit, audits.JOURNAL_REPLAY_AUDIT_SQL),
    "journal_without_snapshot": (audits.journal_without_snapshot, audits.JOURNAL_WITHOUT_SNAPSHOT_SQL),
    "shipments_without_history": (audits.shipments_without_history, audits.SHIPMENTS_WITHOUT_HISTORY_SQL),
    "status_case_variants": (audits.status_case_variants, audits.STATUS_CASE_VARIANTS_SQL),
    "journal_entity_skew": (audits.journal_entity_skew, audits.JOURNAL_ENTITY_SKEW_SQL),
    "scope_loss_audit": (audits.scope_loss_audit, audits.SCOPE_LOSS_AUDIT_SQL),
    "fact_multiplicity_audit": (audits.fact_multiplicity_audit, audits.FACT_MULTIPLICITY_AUDIT_SQL),
    "rto_rate_by_seller_type": (reports.rto_rate_by_seller_type, reports.RTO_RATE_BY_SELLER_TYPE_SQL),
    "cod_collection_reconciliation": (reports.cod_collection_reconciliation,
                                      reports.COD_COLLECTION_RECONCILIATION_SQL),
    "merchant_priority_mix": (reports.merchant_priority_mix, reports.MERCHANT_PRIORITY_MIX_SQL),
    "top_sellers_by_volume": (reports.top_sellers_by_volume, reports.TOP_SELLERS_BY_VOLUME_SQL),
    "pending_by_carrier": (reports.pending_by_carrier, reports.PENDING_BY_CARRIER_SQL),
    "lane_mix_summary": (reports.lane_mix_summary, reports.LANE_MIX_SUMMARY_SQL),
    "delivery_sla_breach": (reports.delivery_sla_breach, reports.DELIVERY_SLA_BREACH_SQL),
    "sla_breach_by_carrier": (reports.sla_breach_by_carrier, reports.SLA_BREACH_BY_CARRIER_SQL),
    "sla_breach_by_priority": (reports.sla_breach_by_priority, reports.SLA_BREACH_BY_PRIORITY_SQL),
    "transit_time_by_lane": (reports.transit_time_by_lane, reports.TRANSIT_TIME_BY_LANE_SQL),
    "vendor_handover_delay": (reports.vendor_handover_delay, reports.VENDOR_HANDOVER_DELAY_SQL),
    "ofd_attempt_distribution": (reports.ofd_attempt_distribution, reports.OFD_ATTEMPT_DISTRIBUTION_SQL),
    "first_attempt_delivery_rate": (reports.first_attempt_delivery_rate, reports.FIRST_ATTEMPT_DELIVERY_RATE_SQL),
    "hub_daily_receipts": (reports.hub_daily_receipts, reports.HUB_DAILY_RECEIPTS_SQL),
    "top_hubs_by_receipts": (reports.top_hubs_by_receipts, reports.TOP_HUBS_BY_RECEIPTS_SQL),
    "hub_dwell_times": (reports.hub_dwell_times, reports.HUB_DWELL_TIMES_SQL),
    "daily_pending_backlog": (reports.daily_pending_backlog, reports.DAILY_PENDING_BACKLOG_SQL),
    "event_feed_consolidation": (events.event_feed_consolidation, events.EVENT_FEED_CONSOLIDATION_SQL),
    "lost_shipment_search": (network.lost_shipment_search, network.LOST_SHIPMENT_SEARCH_SQL),
    "late_delivery_causes": (network.late_delivery_causes, network.LATE_DELIVERY_CAUSES_SQL),
    "mother_hub_lookup_repair": (network.mother_hub_lookup_repair, network.MOTHER_HUB_LOOKUP_REPAIR_SQL),
    "origin_facility_fallback": (fact.origin_facility_fallback, fact.ORIGIN_FACILITY_FALLBACK_SQL),
    "streaming_delivery_progress": (streaming.streaming_delivery_progress, streaming.DELIVERY_PROGRESS_SQL),
    "streaming_event_day_counts": (streaming.streaming_event_day_counts, streaming.EVENT_DAY_COUNTS_SQL),
}


# sf0.01 is the regular sample; odd is a small copy with nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck_by_folder, folder, name):
    from tests.conftest import data_dir

    job, sql = CASES[name]
    result = job(spark, data_dir(folder))
    expected = duck_by_folder(folder).execute(sql)
    expected_cols = [c[0] for c in expected.description]
    assert result.columns == expected_cols
    assert_same_rows(result, expected.fetchall())
