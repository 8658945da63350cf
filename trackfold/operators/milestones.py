"""Fold a status journal into per-entity milestones in one aggregation.

A milestone is a conditional ``min`` (first time), ``max`` (last time) or
count over the journal rows of one entity.  All measures are computed by a
single ``groupBy(key).agg(...)``: Spark plans a partial aggregate before the
shuffle and a final one after it, so each task ships at most one row per entity
and a key holding a large share of all rows (a looping test shipment) costs no
more shuffle than any other key.  Every measure is a fixed-width buffer, so the
plan stays a code-generated hash aggregate.

Conditions read the journal row, never the current state.  Status case is
meaningful: some measures compare the status after lower-casing, others
compare it exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfold.functions.rules import DEFAULT_RULES, RuleSet

# Lower-cased statuses that count as a receipt scan at a hub.
RECEIVED = ("received", "undelivered_not_attended", "error")
# Exact statuses of the case-sensitive first mother-hub receipt.
RECEIVED_EXACT = ("Received", "Undelivered_Not_Attended", "Error")


def journal_projection(journal: DataFrame, key: str = "entityid") -> DataFrame:
    """Narrow the journal to the fields milestones read; nested pruning reaches the scan.

    Columns: ``_key``; ``_envelope`` (updatedat, when the version was
    recorded); ``_payload`` (data.updated_at, the payload's own clock) and
    ``_payload_s`` (that clock truncated to seconds); ``_status`` and its
    lower-cased ``_folded``; ``_hub`` (current hub type); ``_stype`` (shipment
    type); ``_vendor``; ``_src_type`` (source address type).
    """
    return journal.selectExpr(
        f"`{key}` AS _key",
        "updatedat AS _envelope",
        "data.updated_at AS _payload",
        "date_trunc('second', data.updated_at) AS _payload_s",
        "data.status AS _status",
        "lower(data.status) AS _folded",
        "data.current_address.type AS _hub",
        "data.shipment_type AS _stype",
        "data.vendor_id AS _vendor",
        "data.source_address.type AS _src_type",
    )


def sql_literal(value) -> str:
    """A Spark SQL literal for a string or number."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def sql_in(column: str, values) -> str:
    return f"{column} IN ({', '.join(sql_literal(v) for v in values)})"


@dataclass(frozen=True)
class Milestone:
    """One measure over the journal projection.

    ``kind`` is 'min', 'max' or 'count'; ``condition`` is a SQL predicate over
    the projected columns, and ``clock`` the projected time column (ignored for
    counts).  A NULL condition never matches.  Each measure is built as one
    SQL expression, so declaring it costs a single call into the JVM.
    """

    name: str
    kind: str
    condition: str
    clock: str | None = None

    def sql(self) -> str:
        if self.kind == "count":
            return f"count_if(coalesce({self.condition}, false))"
        if self.kind in ("min", "max"):
            return f"{self.kind}(CASE WHEN {self.condition} THEN {self.clock} END)"
        raise ValueError(f"unknown milestone kind {self.kind!r}")

    def column(self) -> Column:
        return F.expr(self.sql()).alias(self.name)


def _is(*values: str) -> str:
    return sql_in("_folded", values)


def _exact(*values: str) -> str:
    return sql_in("_status", values)


def _at(cond: str, *hubs: str) -> str:
    return f"({cond}) AND {sql_in('_hub', hubs)}"


E, P, Ps = "_envelope", "_payload", "_payload_s"


def standard_milestones(rules: RuleSet = DEFAULT_RULES) -> list[Milestone]:
    """The 33 measures of the shipment fact, in fact order of the journal fold."""
    third_party_attempt = (f"_folded = 'undelivered_attempted' AND NOT "
                           f"{sql_in('_vendor', rules.own_fleet_vendors)}")
    delivered = _is("delivered", "delivery_update")
    received = _is(*RECEIVED)
    return [
        Milestone("dispatched_to_vendor_time", "min", _is("dispatched_to_vendor"), E),
        Milestone("delivered_time", "min", delivered, Ps),
        Milestone("last_delivered_time", "max", delivered, Ps),
        Milestone("first_delivery_update_time", "min", _is("delivery_update"), Ps),
        Milestone("last_delivery_update_time", "max", _is("delivery_update"), Ps),
        Milestone("first_dispatched_to_merchant_time", "min", _is("dispatched_to_merchant"), Ps),
        Milestone("tpl_first_ofd_time", "min", third_party_attempt, P),
        Milestone("tpl_last_ofd_time", "max", third_party_attempt, P),
        Milestone("first_ofd_time", "min", _is("out_for_delivery"), E),
        Milestone("last_ofd_time", "max", _is("out_for_delivery"), E),
        Milestone("first_rfp_time", "min", _is("ready_for_pickup"), E),
        Milestone("last_rfp_time", "max", _is("ready_for_pickup"), E),
        Milestone("first_picksheet_creation_time", "min", _is("pickup_addedtopickupsheet"), E),
        Milestone("last_picksheet_creation_time", "max", _is("pickup_addedtopickupsheet"), E),
        Milestone("first_rvp_pickup_time", "min", _is("pickup_out_for_pickup"), E),
        Milestone("last_rvp_pickup_time", "max", _is("pickup_out_for_pickup"), E),
        Milestone("received_time", "min", received, E),
        Milestone("dh_receive_time", "min", _at(received, "DELIVERY_HUB", "BULK_HUB"), E),
        Milestone("last_dh_receive_time", "max", _at(received, "DELIVERY_HUB", "BULK_HUB"), E),
        Milestone("first_received_pc_time", "min", _at(received, "PICKUP_CENTER"), E),
        Milestone("last_received_pc_time", "max", _at(received, "PICKUP_CENTER"), E),
        Milestone("rto_first_received_time", "min",
                  f"_folded = 'received' AND {sql_in('_stype', ('approved_rto', 'unapproved_rto'))}", E),
        Milestone("first_mh_tc_receive_time", "min", _at(_exact(*RECEIVED_EXACT), "MOTHER_HUB"), E),
        Milestone("last_mh_tc_receive_time", "max", _at(received, "MOTHER_HUB"), E),
        Milestone("received_last_time", "max", received, E),
        Milestone("fsd_number_of_ofd_attempts", "count", _exact("Out_For_Delivery", "out_for_delivery")),
        Milestone("out_for_pickup_attempts", "count",
                  f"_status = 'pickup_out_for_pickup' AND _src_type LIKE {sql_literal(rules.non_fulfilled_pattern)}"),
        Milestone("rto_create_time", "min", "_stype LIKE '%rto'", E),
        Milestone("rto_complete_time", "min",
                  _is("returned_to_seller", "received_by_merchant", "delivered", "delivery_update"), E),
        Milestone("shipment_rvp_pk_number_of_attempts", "count", _exact("PICKUP_Out_For_Pickup")),
        Milestone("received_at_source_facility", "min", _exact("expected"), E),
        Milestone("reverse_pickup_hub_time", "min", _at(_exact("Expected"), "DELIVERY_HUB"), E),
        Milestone("received_at_origin_facility", "min", _exact("pickup_complete"), E),
    ]


def outscan_milestones() -> list[Milestone]:
    """First and last outscan ('sent') from mother hubs and from delivery or bulk hubs."""
    sent = _is("sent")
    return [
        Milestone("first_mh_tc_outscan_time", "min", _at(sent, "MOTHER_HUB"), E),
        Milestone("last_mh_tc_outscan_time", "max", _at(sent, "MOTHER_HUB"), E),
        Milestone("first_dh_outscan_time", "min", _at(sent, "DELIVERY_HUB", "BULK_HUB"), E),
        Milestone("last_dh_outscan_time", "max", _at(sent, "DELIVERY_HUB", "BULK_HUB"), E),
    ]


def first_hub_receipt_any_case() -> Milestone:
    """First mother-hub receipt with a case-insensitive status test."""
    return Milestone("first_mh_tc_receive_time", "min", _at(_is(*RECEIVED), "MOTHER_HUB"), E)


def select_milestones(names: Iterable[str], rules: RuleSet = DEFAULT_RULES) -> list[Milestone]:
    by_name = {m.name: m for m in standard_milestones(rules)}
    return [by_name[n] for n in names]


def milestone_rollup(journal: DataFrame, milestones: Sequence[Milestone] | None = None,
                     key: str = "entityid", key_alias: str = "shipment_id") -> DataFrame:
    """One row per journal entity with every requested milestone, in one pass."""
    specs = list(milestones) if milestones is not None else standard_milestones()
    narrow = journal_projection(journal, key)
    return narrow.groupBy(F.col("_key").alias(key_alias)).agg(*[m.column() for m in specs])


def merged_milestones(rollups: DataFrame, milestones: Sequence[Milestone] | None = None,
                      key: str = "shipment_id") -> DataFrame:
    """One row per entity from the milestones of several parts of its journal."""
    specs = list(milestones) if milestones is not None else standard_milestones()
    merge = {"min": F.min, "max": F.max, "count": F.sum}
    return rollups.groupBy(key).agg(*[merge[m.kind](m.name).alias(m.name) for m in specs])
