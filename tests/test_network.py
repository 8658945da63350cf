"""Jobs over status histories, on small made-up journals with missing ids, hubs and statuses."""

from tests.builders import journal, snapshot, table, ts
from trackfold.plans import network


def _folder(spark, tmp_path, shipments, versions) -> str:
    table(spark, "shipment_snapshot", shipments).write.parquet(str(tmp_path / "shipment_snapshot.parquet"))
    table(spark, "shipment_journal", versions).write.parquet(str(tmp_path / "shipment_journal.parquet"))
    return str(tmp_path)


def _at(hub) -> dict:
    return {"current_address": {"id": hub, "type": "MOTHER_HUB"}}


def test_lost_shipments_keep_their_last_known_hub(spark, tmp_path):
    versions = [journal("moved", "2026-02-01 00:00:00", "received"), journal("moved", "2026-02-01 02:00:00", "Delivered"),
                journal("moved", "2026-02-09 00:00:00", "delivered")]
    for entity in ("a", "b", "no hub", None):
        hub = None if entity == "no hub" else 5
        versions += [journal(entity, "2026-02-01 00:00:00", None, **_at(4 if hub else None)),
                     journal(entity, "2026-02-01 01:00:00", "received", **_at(hub)),
                     journal(entity, "2026-02-01 02:00:00", "Received", **_at(None))]
    versions.append(journal("b", "2026-02-08 23:30:00", "received", **_at(6)))  # half an hour before the last scan
    folder = _folder(spark, tmp_path, [snapshot("a", value={"value": 9.5})], versions * 2)
    found = network.lost_shipment_search(spark, folder, share="0.5").collect()
    assert {(r.shipment_id, r.last_hub_id, r.shipment_value) for r in found} == {
        ("a", 5, 9.5), ("no hub", None, None), (None, None, None)}
    assert len(found) == 3 and {(r.status, r.limit_hours) for r in found} == {("Received", 1.0)}
    assert {r.last_scan_at for r in found} == {ts("2026-02-01 02:00:00").replace(tzinfo=None)}


def test_causes_of_late_deliveries_end_at_the_first_delivery(spark, tmp_path):
    versions = []
    for entity in ("slow", "early", "direct", None):
        start = [] if entity == "direct" else [
            journal(entity, "2026-02-01 00:00:00", None, **_at(1)),
            journal(entity, f"2026-02-01 0{5 if entity == 'slow' else 1}:00:00", "Received", **_at(None)),
            journal(entity, "2026-02-01 06:00:00", "sent", **_at(3))]
        versions += [*start, journal(entity, "2026-02-01 07:00:00", "Delivered", **_at(4)),
                     journal(entity, "2026-03-01 00:00:00", "received", **_at(5)),  # a long step after the delivery
                     journal(entity, "2026-03-02 00:00:00", "delivered", **_at(6))]
    late, kept = ts("2026-02-01 05:00:00"), ts("2026-02-02 00:00:00")
    shipments = [snapshot(e, customer_sla=kept if e == "early" else late) for e in ("slow", "early", "direct", "unseen")]
    folder = _folder(spark, tmp_path, shipments, versions * 2)
    found = {r.shipment_id: tuple(r)[1:] for r in network.late_delivery_causes(spark, folder).collect()}
    assert found == {
        "slow": (2.0, 1, None, "received", 1, 5.0, 1.0),
        "direct": (2.0, None, None, None, None, None, None),
    }
