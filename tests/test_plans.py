"""Plan shapes that matter at scale, read from the physical plans Spark produces."""

import os
import re
import tempfile

from trackfold.operators import audits as A
from trackfold.plans import fact, milestones, network
from trackfold.plans.fact import write_event_feed
from trackfold.sources.tables import Tables, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count(plan: str, node: str) -> int:
    return len(re.findall(r"\b" + node + r"\b", plan))


def test_fact_plan_has_no_cartesian_product_or_python(spark, sf001):
    plan = _plan(fact.build_fact(Tables(spark, sf001)))
    for node in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert _count(plan, node) == 0, node
    # the lookups are broadcast (two roles each)
    assert _count(plan, "BroadcastHashJoin") >= 4
    # the journal is scanned once
    assert len(re.findall(r"shipment_journal\.parquet", plan)) == 1


def test_fact_scan_reads_only_needed_fields(spark, sf001):
    plan = fact.build_fact(Tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    journal_schema = re.search(r"shipment_journal\.parquet.*?ReadSchema: (struct<[^\n]*?>)(?:,|\s|$)", plan, re.S)
    assert journal_schema is not None
    # the journal's tracking id and destination are never read by the fold
    assert "vendor_tracking_id" not in journal_schema.group(1)
    assert "destination_address" not in journal_schema.group(1)


def test_fact_leaves_the_list_of_notes_unread(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        plan = _plan(fact.build_fact(Tables(spark, sf001)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = re.findall(r"shipment_snapshot\.parquet[^\n]*ReadSchema: ([^\n]*)", plan)
    assert any("design_sla" in scan for scan in scans)
    assert not any("notes:" in scan for scan in scans)


def test_milestone_fold_is_one_hash_aggregate(spark, sf001):
    plan = _plan(milestones.journal_milestone_rollup(spark, sf001))
    assert _count(plan, "SortAggregate") == 0
    assert _count(plan, "Exchange") == 1


def _exchanges(df) -> list[str]:
    """The keys of the exchanges that ran, each once however often its rows were read."""
    df.collect()
    final = re.sub(r"#\d+L?", "", _plan(df).split("== Initial Plan ==")[0])
    return sorted(re.findall(r"(?<!, )\bExchange hashpartitioning\((.*?), \d+\)", final))


def test_status_history_moves_each_journal_row_once(spark, sf001):
    # one exchange for the length of each history, one for the rows
    assert _exchanges(milestones.shipment_status_history(spark, sf001)) == ["shipment_id", "shipment_id, _slice"]


def test_lost_shipment_search_moves_each_journal_row_once(spark, sf001):
    exchanges = _exchanges(network.lost_shipment_search(spark, sf001))
    assert exchanges.count("shipment_id, _slice") == 1
    # stays are only counted per status and range of hours, or within one range
    assert not {"_state, _lasted", "entityid, updatedat"} & set(exchanges)


def test_late_delivery_causes_move_each_journal_row_once(spark, sf001):
    exchanges = _exchanges(network.late_delivery_causes(spark, sf001))
    assert exchanges.count("shipment_id, _slice") == 1
    # lengths of histories and worst steps, both one row per shipment
    assert exchanges.count("shipment_id") == 2


def test_day_range_audits_prune_partitions(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="trackfold-plan-"), "events")
    written = write_event_feed(spark, table_path(sf001, "event_minor"), target)
    plan = _plan(A.bad_id_audit(written, 20260209, 20260214))
    assert re.search(r"PartitionFilters: \[[^\]]*day", plan)
