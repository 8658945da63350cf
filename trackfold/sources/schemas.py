"""Declared schemas of the input tables.

Reading with an explicit schema keeps Spark from inferring types file by file
and lets the scan prune nested fields.  ``check_schema`` refuses a source whose
physical schema lacks a declared field or stores it with another type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S = StringType()
I = IntegerType()
L = LongType()
D = DoubleType()
TS = TimestampType()

_hub = _struct(("id", L), ("type", S))
_endpoint = _struct(("id", L), ("type", S), ("pincode", S))
_money = _struct(("value", D))

SNAPSHOT_DATA = _struct(
    ("status", S),
    ("shipment_type", S),
    ("vendor_id", I),
    ("vendor_tracking_id", S),
    ("current_address", _hub),
    ("source_address", _endpoint),
    ("destination_address", _endpoint),
    ("assigned_address", _struct(("id", L))),
    ("associated_shipment_ids", ArrayType(S)),
    ("shipment_items", ArrayType(_struct(("seller_id", S), ("item_id", S)))),
    ("attributes", ArrayType(S)),
    ("size", S),
    ("shipping_category", S),
    ("payment_type", S),
    (
        "payment",
        _struct(
            ("amount_collected", _money),
            (
                "payment_details",
                ArrayType(
                    _struct(("mode", S), ("device_id", S), ("transaction_id", S), ("agent_id", S))
                ),
            ),
        ),
    ),
    ("shipment_weight", _struct(("physical", D), ("updated_by", S))),
    ("sender_weight", _struct(("physical", D))),
    ("system_weight", _struct(("physical", D))),
    ("value", _money),
    ("amount_to_collect", _money),
    ("shipment_charge", _struct(("total_charge", _money))),
    ("created_at", TS),
    ("design_sla", TS),
    ("actual_sla", TS),
    ("customer_sla", TS),
    ("notes", ArrayType(_struct(("type", S), ("flag", S)))),
)

JOURNAL_DATA = _struct(
    ("status", S),
    ("shipment_type", S),
    ("vendor_id", I),
    ("updated_at", TS),
    ("vendor_tracking_id", S),
    ("current_address", _hub),
    ("source_address", _endpoint),
    ("destination_address", _endpoint),
)

GEO_DATA = _struct(
    ("pincode", S), ("zone", S), ("local_territory", S), ("city", S), ("state", S)
)

REQUEST_DATA = _struct(
    ("reference_ids", ArrayType(S)),
    ("merchant_id", S),
    ("merchant_reference_id", S),
    ("vas_ids", ArrayType(S)),
    ("cost_of_breach", _money),
    ("logistics_service_offering", ArrayType(S)),
)


def _envelope(data: StructType) -> StructType:
    return _struct(("entityid", S), ("updatedat", TS), ("data", data))


EVENT_FEED = _struct(
    ("eventid", S),
    ("day", I),
    ("shipment_id", S),
    ("event_name", S),
    ("warehouse_id", L),
    ("event_ts", TS),
    ("ingested_at", TS),
)

SCHEMAS: dict[str, StructType] = {
    "shipment_snapshot": _envelope(SNAPSHOT_DATA),
    "shipment_journal": _envelope(JOURNAL_DATA),
    "geo": _envelope(GEO_DATA),
    "logistics_request": _envelope(REQUEST_DATA),
    "facility_hub": _struct(("facility_id", L), ("mh_facility_id", L), ("serviceability", S)),
    "source_facility": _struct(("pincode", S), ("source_facility_id", L), ("hub_type", S)),
    "volumetric": _struct(
        ("shipment_id", S),
        ("volumetric_weight", D),
        ("vendor_tracking_id", S),
        ("profiled_at", TS),
        ("profiler_hub_id", L),
    ),
    "shipment_notes": _struct(
        ("note_id", S), ("vendor_tracking_id", S), ("cs_notes", S), ("hub_notes", S), ("created_at", TS)
    ),
    "event_minor": EVENT_FEED,
    "event_major": EVENT_FEED,
}


class SchemaMismatch(ValueError):
    """A source does not carry a declared field with its declared type."""


def _type_name(t: DataType) -> str:
    return t.simpleString()


def schema_problems(declared: DataType, actual: DataType, path: str = "") -> list[str]:
    """List every declared field that the actual schema lacks or types differently.

    Extra fields in the source are allowed; nullability is not compared.
    """
    if isinstance(declared, StructType):
        if not isinstance(actual, StructType):
            return [f"{path or '<root>'}: expected struct, found {_type_name(actual)}"]
        present = {f.name: f.dataType for f in actual.fields}
        problems: list[str] = []
        for f in declared.fields:
            sub = f"{path}.{f.name}" if path else f.name
            if f.name not in present:
                problems.append(f"{sub}: missing")
            else:
                problems.extend(schema_problems(f.dataType, present[f.name], sub))
        return problems
    if isinstance(declared, ArrayType):
        if not isinstance(actual, ArrayType):
            return [f"{path}: expected {_type_name(declared)}, found {_type_name(actual)}"]
        return schema_problems(declared.elementType, actual.elementType, path + "[]")
    if declared != actual:
        return [f"{path}: expected {_type_name(declared)}, found {_type_name(actual)}"]
    return []


def check_schema(declared: StructType, actual: StructType, source: str) -> None:
    problems = schema_problems(declared, actual)
    if problems:
        raise SchemaMismatch(f"{source} does not match its declared schema: " + "; ".join(problems))


__all__ = [
    "SCHEMAS",
    "SNAPSHOT_DATA",
    "JOURNAL_DATA",
    "GEO_DATA",
    "REQUEST_DATA",
    "EVENT_FEED",
    "SchemaMismatch",
    "schema_problems",
    "check_schema",
]
