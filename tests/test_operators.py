"""Operators checked against brute-force answers on small hand-built inputs."""

import os
import random
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests import builders as B
from tests.compare import assert_same_rows
from trackfold.functions import rules as R
from trackfold.operators import audits as A
from trackfold.operators.components import connected_components
from trackfold.operators.enrich import attach_return_links
from trackfold.operators.milestones import milestone_rollup, standard_milestones
from trackfold.sources.schemas import SchemaMismatch
from trackfold.sources.tables import Tables, read_declared


def test_notes_by_type_repeats_later_matches(spark):
    notes = [{"type": "Hub Notes", "flag": "h1"}, {"type": "Hub Notes", "flag": "h2"},
             {"type": "CS Notes", "flag": "a"}, {"type": "CS Notes", "flag": "ignored"}]
    snaps = [B.snapshot("S1", notes=notes), B.snapshot("S2", notes=[]), B.snapshot("S3", notes=None),
             B.snapshot("S4", notes=[{"type": "Other", "flag": "x"}])]
    df = B.table(spark, "shipment_snapshot", snaps).select(
        "entityid", R.notes_by_type(F.col("data.notes"), "CS Notes").alias("cs"),
        R.notes_by_type(F.col("data.notes"), "Hub Notes").alias("hub"))
    got = {r.entityid: (r.cs, r.hub) for r in df.collect()}
    assert got == {"S1": ("a-a-a", "h1-h2"), "S2": (None, None), "S3": (None, None), "S4": ("", "")}


def test_coverage_audit_of_empty_range_is_one_row(spark):
    events = spark.createDataFrame([("E1", 20260105)], "eventid string, day int")
    row = A.coverage_audit(events, 20270101, 20270131).collect()
    assert [tuple(r) for r in row] == [(0, None, None)]


def test_bad_id_audit_is_case_sensitive(spark):
    events = spark.createDataFrame(
        [("S1", 20260105), ("s2", 20260106), ("S3", 20260107), ("S3", 20260107), ("E4", 20260108), (None, 20260109)],
        "eventid string, day int")
    assert tuple(A.bad_id_audit(events, 20260101, 20260131).collect()[0]) == (3, 20260105, 20260107)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    members = {}
    for n, c in comp.items():
        members.setdefault(c, []).append(n)
    return [(n, min(members[c]), len(members[c])) for n, c in comp.items()]


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    ids = [f"N{i:03d}" for i in range(120)]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(90)]
    # a long chain, which label propagation would need many rounds for
    edges += [(f"C{i:03d}", f"C{i + 1:03d}") for i in range(40)]
    edges += [("N000", "N000"), ("N001", "N002"), ("N001", "N002")]
    nodes = ids + [f"C{i:03d}" for i in range(41)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in ids], "node string"),
        spark.createDataFrame(edges, "a string, b string"),
    )
    assert_same_rows(got, _union_find(nodes, edges), ["node", "component_id", "component_size"])


def test_rollup_ignores_row_order_and_partitioning(spark, sf001):
    from trackfold.sources.tables import Tables

    journal = Tables(spark, sf001).shipment_journal
    a = milestone_rollup(journal, standard_milestones())
    b = milestone_rollup(journal.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5)), standard_milestones())
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_first_is_never_after_last(spark, sf001):
    from trackfold.sources.tables import Tables

    r = milestone_rollup(Tables(spark, sf001).shipment_journal, standard_milestones())
    pairs = [("delivered_time", "last_delivered_time"), ("first_ofd_time", "last_ofd_time"),
             ("received_time", "received_last_time"), ("dh_receive_time", "last_dh_receive_time")]
    for first, last in pairs:
        assert r.where(F.col(first) > F.col(last)).isEmpty()


def test_declared_schema_is_enforced(spark):
    folder = tempfile.mkdtemp(prefix="trackfold-schema-")
    path = os.path.join(folder, "event_minor.parquet")
    spark.createDataFrame([("E1", "20260101")], "eventid string, day string").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="day"):
        read_declared(spark, path, "event_minor")
    missing = os.path.join(folder, "missing.parquet")
    spark.createDataFrame([("E1",)], "eventid string").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing"):
        read_declared(spark, missing, "event_minor")


def test_dwell_uses_first_outscan_at_or_after_first_receipt(spark, tmp_path):
    from trackfold.plans.reports import hub_dwell_times

    hub = {"id": 9, "type": "MOTHER_HUB"}
    rows = [
        B.journal("S1", "2026-02-01 10:05:00", "sent", current_address=hub),      # before arrival, same hour
        B.journal("S1", "2026-02-01 10:20:00", "Received", current_address=hub),  # arrival
        B.journal("S1", "2026-02-01 10:50:00", "sent", current_address=hub),      # departure, same hour
        B.journal("S1", "2026-02-01 12:00:00", "sent", current_address=hub),
        B.journal("S2", "2026-02-01 10:30:00", "received", current_address=hub),
        B.journal("S2", "2026-02-01 09:00:00", "sent", current_address=hub),      # earlier hour: ignored
        B.journal("S2", "2026-02-01 13:30:00", "SENT", current_address=hub),      # departure, later hour
        B.journal("S3", "2026-02-01 10:30:00", "received", current_address=hub),  # no departure: no visit
    ]
    folder = str(tmp_path)
    B.table(spark, "shipment_journal", rows).write.parquet(os.path.join(folder, "shipment_journal.parquet"))
    r = hub_dwell_times(spark, folder).collect()
    assert len(r) == 1 and r[0].hub_id == 9 and r[0].visits == 2
    assert abs(r[0].max_dwell_hours - 3.0) < 1e-9
    assert abs(r[0].avg_dwell_hours - (0.5 + 3.0) / 2) < 1e-9


def test_one_retyped_file_among_many_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="trackfold-schema-")
    rows = spark.range(40).selectExpr(
        "concat('SH', id) AS shipment_id", "cast(id AS double) AS volumetric_weight", "'t' AS vendor_tracking_id",
        "timestamp_seconds(id) AS profiled_at", "id AS profiler_hub_id",
    )
    path = os.path.join(folder, "volumetric.parquet")
    rows.repartition(12).write.parquet(path)
    assert Tables(spark, folder).volumetric.count() == 40
    time.sleep(0.01)
    rows.limit(1).withColumn("volumetric_weight", F.lit("1.5")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="volumetric"):
        Tables(spark, folder).volumetric


def test_copies_of_a_shipment_with_many_links_are_dealt_over_tasks(spark):
    counts = {"busy": 2501, "edge": 100, "one": 1, "elsewhere": 3}
    links = spark.createDataFrame(list(counts.items()), "associated_id string, link_count long")
    df = spark.createDataFrame([("busy",), ("busy",), ("edge",), ("one",), ("none",), (None,)], "shipment_id string")
    want = {("busy", True): 5002, ("edge", True): 100, ("one", True): 1, ("none", False): 1, (None, False): 1}
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        for chunk in (100, 2501, 1_000_000):
            got = attach_return_links(df, links, chunk=chunk)
            assert got.columns == ["shipment_id", "linked"]
            assert {(r[0], r[1]): r["count"] for r in got.groupBy("shipment_id", "linked").count().collect()} == want
        per_task = attach_return_links(df, links, chunk=100).where("shipment_id = 'busy'").groupBy(F.spark_partition_id()).count()
        sizes = [r["count"] for r in per_task.collect()]
        assert len(sizes) > 3 and max(sizes) < 2501
    finally:
        spark.conf.set(merging, before)
