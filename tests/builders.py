"""Build small input tables with the declared schemas from plain dicts.

Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from trackfold.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(rows, schema=SCHEMAS[name])


def snapshot(entityid: str, updatedat="2026-02-01 00:00:00", **data) -> dict:
    base = {
        "status": "received",
        "shipment_type": "forward",
        "vendor_id": 300,
        "vendor_tracking_id": f"TR{entityid}",
        "current_address": {"id": 7, "type": "MOTHER_HUB"},
        "source_address": {"id": 1, "type": "WAREHOUSE", "pincode": "100001"},
        "destination_address": {"id": 2, "type": "CUSTOMER", "pincode": "100002"},
        "created_at": ts("2026-01-20 00:00:00"),
        "customer_sla": ts("2026-01-25 00:00:00"),
    }
    base.update(data)
    return {"entityid": entityid, "updatedat": ts(updatedat), "data": base}


def journal(entityid: str, updatedat: str, status: str | None, payload: str | None = None, **data) -> dict:
    base = {
        "status": status,
        "shipment_type": "forward",
        "vendor_id": 300,
        "updated_at": ts(payload) if payload else ts(updatedat),
        "current_address": {"id": 7, "type": "MOTHER_HUB"},
        "source_address": {"id": 1, "type": "WAREHOUSE", "pincode": "100001"},
    }
    base.update(data)
    return {"entityid": entityid, "updatedat": ts(updatedat), "data": base}


def geo(pincode: str, zone: str | None, lt: str | None, city: str | None, state: str | None) -> dict:
    return {"entityid": f"G{pincode}", "updatedat": ts("2026-01-01 00:00:00"),
            "data": {"pincode": pincode, "zone": zone, "local_territory": lt, "city": city, "state": state}}


def facility(fid: int, mh: int | None, serviceability: str | None) -> dict:
    return {"facility_id": fid, "mh_facility_id": mh, "serviceability": serviceability}


def weight(shipment_id: str, w: float | None) -> dict:
    return {"shipment_id": shipment_id, "volumetric_weight": w}


def request(rid: str, ids: list[str] | None, merchant="M1", ref="A1", vas=None, cost=None, offering=None) -> dict:
    return {"entityid": rid, "updatedat": ts("2026-01-01 00:00:00"),
            "data": {"reference_ids": ids, "merchant_id": merchant, "merchant_reference_id": ref,
                     "vas_ids": vas, "cost_of_breach": {"value": cost}, "logistics_service_offering": offering}}


def note(note_id: str, tid: str | None, cs: str | None = "cs", hub: str | None = "hub") -> dict:
    return {"note_id": note_id, "vendor_tracking_id": tid, "cs_notes": cs, "hub_notes": hub}
