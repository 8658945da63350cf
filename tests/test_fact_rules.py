"""Hand-built cases for the fact's joins, rules and edge cases."""

from pyspark.sql import functions as F

from tests import builders as B
from trackfold.operators.fact import FACT_COLUMN_NAMES, shipment_fact


def build(spark, snapshots, journals, geos=(), facilities=(), weights=(), requests=(), notes=()):
    return shipment_fact(
        B.table(spark, "shipment_snapshot", list(snapshots)),
        B.table(spark, "shipment_journal", list(journals)),
        B.table(spark, "geo", list(geos)),
        B.table(spark, "facility_hub", list(facilities)),
        B.table(spark, "volumetric", list(weights)),
        B.table(spark, "logistics_request", list(requests)),
        B.table(spark, "shipment_notes", list(notes)),
    )


def one_row(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_fact_has_its_published_columns_in_order(spark):
    fact = build(spark, [B.snapshot("S1")], [B.journal("S1", "2026-01-21 00:00:00", "received")])
    assert fact.columns == FACT_COLUMN_NAMES
    assert len(FACT_COLUMN_NAMES) == 100


def test_rows_multiply_by_weights_notes_and_links(spark):
    snaps = [
        B.snapshot("S1", vendor_tracking_id="T1"),
        B.snapshot("R1", shipment_type="approved_rto", status="received", associated_shipment_ids=["S1"]),
        B.snapshot("R2", shipment_type="rvp", status="Received", associated_shipment_ids=["S1"]),
    ]
    fact = build(
        spark, snaps, [B.journal("S1", "2026-01-21 00:00:00", "received")],
        weights=[B.weight("S1", 2.0), B.weight("S1", 2.0), B.weight("S1", 3.0)],
        notes=[B.note("N1", "T1"), B.note("N2", "T1")],
    )
    assert fact.where(F.col("shipment_id") == "S1").count() == 8


def test_request_copies_keep_greatest_reference_and_split_on_vas(spark):
    snaps = [B.snapshot("S1"), B.snapshot("S2")]
    reqs = [
        B.request("Q1", ["S1"], ref="A", vas=["x"]), B.request("Q2", ["S1"], ref="B", vas=["x"]),
        B.request("Q3", ["S2"], vas=["x", "y"]), B.request("Q4", ["S2"], vas=["x", "z"]),
    ]
    journals = [B.journal("S1", "2026-01-21 00:00:00", "received"), B.journal("S2", "2026-01-21 00:00:00", "x")]
    fact = build(spark, snaps, journals, requests=reqs)
    assert [r.merchant_reference_id for r in fact.where("shipment_id = 'S1'").collect()] == ["B"]
    s2 = fact.where("shipment_id = 'S2'").select("merchant_id", "merchant_reference_id").collect()
    assert len(s2) == 2 and s2[0] == s2[1]


def test_inner_join_drops_shipments_without_history(spark):
    fact = build(spark, [B.snapshot("S1"), B.snapshot("S2")], [B.journal("S1", "2026-01-21 00:00:00", "x")])
    assert [r.shipment_id for r in fact.collect()] == ["S1"]


def test_placeholder_tracking_id_never_matches_notes(spark):
    fact = build(spark, [B.snapshot("S1", vendor_tracking_id="not_assigned")],
                 [B.journal("S1", "2026-01-21 00:00:00", "x")], notes=[B.note("N1", "not_assigned")])
    row = one_row(fact)
    assert row.cs_notes is None and row.hub_notes is None


def test_scope_filter_null_serviceability_and_hub_type(spark):
    snaps = [
        B.snapshot("S1", source_address={"id": 11, "type": "WAREHOUSE", "pincode": "1"}),
        B.snapshot("S2", source_address={"id": 12, "type": "WAREHOUSE", "pincode": "1"}),
        B.snapshot("S3", source_address={"id": 13, "type": "WAREHOUSE", "pincode": "1"}),
        B.snapshot("S4", current_address={"id": 5, "type": None}),
        B.snapshot("S5", current_address={"id": 5, "type": "BULK_HUB"}),
    ]
    journals = [B.journal(s, "2026-01-21 00:00:00", "x") for s in ["S1", "S2", "S3", "S4", "S5"]]
    facs = [B.facility(11, 900, None), B.facility(12, 900, "large"), B.facility(13, 900, "Large")]
    kept = {r.shipment_id for r in build(spark, snaps, journals, facilities=facs).collect()}
    assert kept == {"S1", "S2"}


def test_status_case_and_clocks(spark):
    journals = [
        B.journal("S1", "2026-01-21 10:00:00", "received", current_address={"id": 3, "type": "MOTHER_HUB"}),
        B.journal("S1", "2026-01-21 11:00:00", "OUT_FOR_DELIVERY"),
        B.journal("S1", "2026-01-21 12:00:02", "delivered", payload="2026-01-21 12:00:00.750"),
    ]
    row = one_row(build(spark, [B.snapshot("S1")], journals))
    assert row.first_mh_tc_receive_datetime is None
    assert row.last_mh_tc_receive_datetime is not None
    assert row.fsd_first_ofd_datetime is not None and row.fsd_number_of_ofd_attempts == 0
    assert row.shipment_delivered_at_datetime == B.ts("2026-01-21 12:00:00").replace(tzinfo=None)
    assert row.rto_complete_datetime == B.ts("2026-01-21 12:00:02").replace(tzinfo=None)


def test_replayed_rows_count_as_attempts(spark):
    j = B.journal("S1", "2026-01-21 11:00:00", "out_for_delivery")
    assert one_row(build(spark, [B.snapshot("S1")], [j, j])).fsd_number_of_ofd_attempts == 2


def test_billable_weight_compares_integer_parts(spark):
    cases = {
        "S1": (300, 2.9, 2.1, 2.1, "Physical"),
        "S2": (198, 2.5, 2.9, 3.0, "Volumetric"),
        "S3": (300, 0.9, None, None, "Physical"),
    }
    snaps = [B.snapshot(k, vendor_id=v, shipment_weight={"physical": p, "updated_by": None})
             for k, (v, _, p, _, _) in cases.items()]
    journals = [B.journal(k, "2026-01-21 00:00:00", "x") for k in cases]
    weights = [B.weight(k, w) for k, (_, w, _, _, _) in cases.items()]
    for row in build(spark, snaps, journals, weights=weights).collect():
        _, _, _, bill, kind = cases[row.shipment_id]
        assert row.billable_weight == bill and row.billable_weight_type == kind


def test_geography_is_oriented_toward_the_customer(spark):
    geos = [B.geo("200", "Z1", "LT1", "Guwahati", "Assam"), B.geo("300", "Z2", "LT2", "Pune", "Maharashtra")]
    ends = {"source_address": {"id": 1, "type": "CUSTOMER", "pincode": "300"},
            "destination_address": {"id": 2, "type": "WAREHOUSE", "pincode": "200"}}
    unknown = {"source_address": {"id": 1, "type": "X", "pincode": "999"},
               "destination_address": {"id": 2, "type": "X", "pincode": "998"}}
    snaps = [B.snapshot("R1", shipment_type="rvp", **ends), B.snapshot("F1", **ends), B.snapshot("U1", **unknown)]
    journals = [B.journal(k, "2026-01-21 00:00:00", "x") for k in ["R1", "F1", "U1"]]
    got = {r.shipment_id: (r.finance_zone, r.lane_class) for r in build(spark, snaps, journals, geos=geos).collect()}
    assert got["R1"] == ("INTERZONE", "ROI")
    assert got["F1"] == ("INTERZONE", "JK_NE")
    assert got["U1"] == ("Missing", "ROI")


def test_null_conditions_take_the_else_branch(spark):
    snap = B.snapshot("S1", status=None, vendor_id=None, shipment_type=None, vendor_tracking_id="T9")
    row = one_row(build(spark, [snap], [B.journal("S1", "2026-01-21 00:00:00", "x")]))
    assert row.shipment_pending_flag == 1
    assert row.shipment_carrier == "3PL"
    assert row.customer_address_id == 1


def test_array_edges_and_tags(spark):
    snaps = [
        B.snapshot("S1", shipment_items=[], attributes=["non_dangerous", "flash", "FRAGILE"]),
        B.snapshot("S2", shipment_items=None, associated_shipment_ids=["A", "B"]),
    ]
    journals = [B.journal(k, "2026-01-21 00:00:00", "x") for k in ["S1", "S2"]]
    rows = {r.shipment_id: r for r in build(spark, snaps, journals).collect()}
    assert rows["S1"].seller_id is None and rows["S1"].item_quantity == 0
    assert rows["S2"].seller_id is None and rows["S2"].item_quantity == -1
    assert (rows["S1"].shipment_dg_flag, rows["S1"].shipment_flash_flag, rows["S1"].shipment_fragile_flag) == (1, 1, 0)
    assert rows["S2"].first_associated_shipment_id is None


def test_priority_tiers(spark):
    costs = {"S1": 99.0, "S2": 100.0, "S3": 1000.0, "S4": 15000.0, "S5": 20000.0, "S6": None}
    want = {"S1": "Normal", "S2": "NDD_Pilot", "S3": "NDD", "S4": "SDD_Pilot", "S5": "SDD", "S6": "Normal",
            "S7": "Normal"}
    snaps = [B.snapshot(k) for k in want]
    journals = [B.journal(k, "2026-01-21 00:00:00", "x") for k in want]
    reqs = [B.request(f"Q{k}", [k], cost=c) for k, c in costs.items()]
    got = {r.shipment_id: r.shipment_priority_flag for r in build(spark, snaps, journals, requests=reqs).collect()}
    assert got == want


def test_dormant_variants_change_only_their_columns(spark, sf001):
    from trackfold.plans import enrichment, milestones
    from trackfold.plans.fact import shipment_fact_all_variants

    f = shipment_fact_all_variants(spark, sf001)
    assert f.columns == FACT_COLUMN_NAMES
    rows = f.select("shipment_id", "cs_notes", "hub_notes", "first_mh_tc_outscan_datetime",
                    "first_mh_tc_receive_datetime", "customer_address_id",
                    "shipment_destination_facility_id").distinct()
    notes = {r.shipment_id: (r.cs_notes, r.hub_notes) for r in enrichment.notes_by_type(spark, sf001).collect()}
    outscan = {r.shipment_id: r.first_mh_tc_outscan_time for r in milestones.outscan_milestones(spark, sf001).collect()}
    receipt = {r.shipment_id: r.first_mh_tc_receive_time
               for r in milestones.first_hub_receipt_any_case(spark, sf001).collect()}
    undirected = {r.shipment_id: (r.customer_address_id, r.shipment_destination_facility_id)
                  for r in enrichment.undirected_geo(spark, sf001).collect()}
    n = 0
    for r in rows.collect():
        n += 1
        assert (r.cs_notes, r.hub_notes) == notes[r.shipment_id]
        assert r.first_mh_tc_outscan_datetime == outscan[r.shipment_id]
        assert r.first_mh_tc_receive_datetime == receipt[r.shipment_id]
        assert (r.customer_address_id, r.shipment_destination_facility_id) == undirected[r.shipment_id]
    assert n > 1000


def test_helpers_for_event_times_and_integer_parts(spark):
    from trackfold.functions.columns import scale_when, to_event_time, truncate_to_int

    df = spark.createDataFrame([(1767225600, "2026-01-01 00:00:00", "not a time", 2.9, -2.9)],
                               "s long, t string, bad string, w double, n double")
    r = df.select(
        to_event_time(F.col("s"), "s").alias("a"),
        to_event_time(F.col("s") * 1000, "ms").alias("b"),
        to_event_time(F.col("t")).alias("c"),
        to_event_time(F.col("bad")).alias("d"),
        truncate_to_int(F.col("w")).alias("e"),
        truncate_to_int(F.col("n")).alias("f"),
        scale_when(F.col("w"), F.lit(True), 6, 5).alias("g"),
    ).collect()[0]
    assert r.a == r.b == r.c and r.d is None
    assert (r.e, r.f) == (2, -2)
    assert r.g == 2.9 * 6 / 5
