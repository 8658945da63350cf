"""Shipment business rules as Column expressions.

Each rule is a ``when`` chain: the first true branch wins and a NULL condition
falls through to the next branch, as in SQL.  Literal lists and thresholds live
in ``RuleSet`` so a deployment can change them without touching the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackfold.functions.columns import element_or_null, flag, join_tags, scale_when, truncate_to_int


@dataclass(frozen=True)
class RuleSet:
    """Parameters of the shipment rules, with the network's current values as defaults."""

    # Cities whose pairs make a metro lane, compared upper-cased.
    metro_cities: tuple[str, ...] = (
        "CHENNAI", "MUMBAI", "NEW DELHI", "KOLKATA", "BANGALORE", "HYDERABAD", "AHMEDABAD", "PUNE",
    )
    # Destination states that make a remote (Jammu and Kashmir / North-East) lane, upper-cased.
    remote_states: tuple[str, ...] = (
        "SIKKIM", "ASSAM", "MANIPUR", "MEGHALAYA", "MIZORAM", "ARUNACHAL PRADESH", "NAGALAND",
        "TRIPURA", "JAMMU AND KASHMIR",
    )
    # Statuses after which a shipment is no longer pending, compared lower-cased.
    terminal_statuses: tuple[str, ...] = (
        "lost", "reshipped", "not_received", "delivered", "delivery_update", "received_by_merchant",
        "returned_to_seller", "damaged", "pickup_leg_completed", "pickup_leg_complete",
    )
    # Statuses for which the destination mother hub is reported as -1, compared lower-cased.
    returned_statuses: tuple[str, ...] = (
        "received_by_ekl", "returned_to_ekl", "received_by_merchant", "returned_to_seller",
    )
    # Carriers of the own fleet.
    own_fleet_vendors: tuple[int, ...] = (200, 207)
    # Carriers whose volumetric weight is scaled by 6/5.
    scaled_volumetric_vendors: tuple[int, ...] = (196, 198, 202, 204)
    volumetric_scale_num: int = 6
    volumetric_scale_den: int = 5
    # Breach-cost thresholds of the priority tiers, highest first.
    priority_tiers: tuple[tuple[float, str], ...] = (
        (20000.0, "SDD"), (15000.0, "SDD_Pilot"), (1000.0, "NDD"), (100.0, "NDD_Pilot"),
    )
    default_priority: str = "Normal"
    # Seller accounts treated as the WSR programme besides the seller named 'wsr'.
    extra_wsr_ids: tuple[str, ...] = ()
    # Hub types at which a linked return keeps the shipment's own type.
    pickup_hub_types: tuple[str, ...] = ("PL_FACILITY", "PICKUP_HUB")
    # Shipment types whose associated ids mark return links.
    linker_types: tuple[str, ...] = ("approved_rto", "unapproved_rto", "rvp")
    unassigned_tracking_id: str = "not_assigned"
    non_fulfilled_pattern: str = "%NON_FBF%"


DEFAULT_RULES = RuleSet()


def _upper_eq(a: Column, b: Column) -> Column:
    return F.upper(a) == F.upper(b)


def seller_programme(seller: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """'WSR', 'MYN' or 'JBN' for the named seller programmes, else NULL."""
    wsr = F.lower(seller) == "wsr"
    if rules.extra_wsr_ids:
        wsr = wsr | seller.isin(list(rules.extra_wsr_ids))
    return (
        F.when(wsr, "WSR")
        .when(F.lower(seller) == "myn", "MYN")
        .when(F.upper(seller) == "JBN_209", "JBN")
    )


def seller_type(src_type: Column, dst_type: Column, seller: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Warehouse-fulfilled ('FA'), non-fulfilled ('Non-FA') or a named programme."""
    s, d = F.lower(src_type), F.lower(dst_type)
    programme = seller_programme(seller, rules)
    return (
        F.when(s == "mp_non_fbf_seller", "Non-FA")
        .when(s == "warehouse", F.coalesce(programme, F.lit("FA")))
        .when(
            s == "customer",
            F.coalesce(programme, F.when(d == "warehouse", "FA").otherwise("Non-FA")),
        )
    )


def fulfilment_flag(src_type: Column, dst_type: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """0 for non-fulfilled sellers; 1 for customer-to-warehouse shipments; else 0."""
    return (
        F.when(src_type.like(rules.non_fulfilled_pattern), F.lit(0))
        .when((F.upper(src_type) == "CUSTOMER") & (F.lower(dst_type) == "warehouse"), F.lit(1))
        .otherwise(F.lit(0))
    )


def handling_flags(attributes: Column) -> tuple[Column, Column, Column]:
    """Dangerous, flash and fragile 0/1 flags from substrings of the joined tags."""
    tags = join_tags(attributes)
    return (
        flag(tags.contains("dangerous")),
        flag(F.upper(tags).contains("FLASH")),
        flag(tags.contains("ragile")),
    )


def priority_tier(cost: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Priority tier from the breach cost; a NULL cost is the default tier."""
    expr = None
    for threshold, name in rules.priority_tiers:
        cond = cost >= F.lit(threshold)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(rules.default_priority)


def service_options(offering: Column) -> tuple[Column, Column]:
    """Service tier (element 1) and surface-mandatory flag (element 2) of the offering list."""
    return element_or_null(offering, 1), element_or_null(offering, 2)


def reverse_shipment_type(shipment_type: Column, vas_type: Column) -> Column:
    """For reverse pickups: 'PREXO' for product exchange, 'Replacement', else 'Pickup_Only'."""
    return F.when(
        shipment_type == "rvp",
        F.when(vas_type == "Product Exchange", "PREXO")
        .when(vas_type == "Replacement", "Replacement")
        .otherwise("Pickup_Only"),
    )


def effective_shipment_type(linked: Column, hub_type: Column, shipment_type: Column,
                            rules: RuleSet = DEFAULT_RULES) -> Column:
    """'merchant_return' for a linked shipment away from pickup facilities, else its own type."""
    return F.when(
        linked & hub_type.isNotNull() & ~hub_type.isin(list(rules.pickup_hub_types)),
        F.lit("merchant_return"),
    ).otherwise(shipment_type)


def finance_zone(src_lt: Column, dst_lt: Column, src_city: Column, dst_city: Column,
                 src_zone: Column, dst_zone: Column) -> Column:
    return (
        F.when(_upper_eq(src_lt, dst_lt) | _upper_eq(src_city, dst_city), "INTRACITY")
        .when(_upper_eq(src_zone, dst_zone), "INTRAZONE")
        .when(F.upper(src_zone) != F.upper(dst_zone), "INTERZONE")
        .otherwise("Missing")
    )


def territory_zone(src_lt: Column, dst_lt: Column, src_zone: Column, dst_zone: Column) -> Column:
    """Finance zone without the same-city test."""
    return (
        F.when(_upper_eq(src_lt, dst_lt), "INTRACITY")
        .when(_upper_eq(src_zone, dst_zone), "INTRAZONE")
        .when(F.upper(src_zone) != F.upper(dst_zone), "INTERZONE")
        .otherwise("Missing")
    )


def lane_class(src_lt: Column, dst_lt: Column, src_city: Column, dst_city: Column,
               src_zone: Column, dst_zone: Column, dst_state: Column,
               rules: RuleSet = DEFAULT_RULES) -> Column:
    metros = list(rules.metro_cities)
    return (
        F.when(_upper_eq(src_lt, dst_lt) | _upper_eq(src_city, dst_city), "LOCAL")
        .when(_upper_eq(src_zone, dst_zone), "ZONAL")
        .when(
            F.upper(src_city).isin(metros) & F.upper(dst_city).isin(metros) & (src_city != dst_city),
            "METRO",
        )
        .when(F.upper(dst_state).isin(list(rules.remote_states)), "JK_NE")
        .otherwise("ROI")
    )


def carrier_class(tracking_id: Column, vendor_id: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """'VNF' without a carrier tracking id, 'FSD' for the own fleet, else '3PL'."""
    return (
        F.when(tracking_id.isNull() | (tracking_id == rules.unassigned_tracking_id), "VNF")
        .when(vendor_id.isin(list(rules.own_fleet_vendors)), "FSD")
        .otherwise("3PL")
    )


def pending_flag(status: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """0 for a terminal status (case-insensitive), else 1, also for NULL."""
    return F.when(F.lower(status).isin(list(rules.terminal_statuses)), F.lit(0)).otherwise(F.lit(1))


def adjusted_volumetric_weight(vendor_id: Column, weight: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    """Volumetric weight multiplied, then divided, by the carrier's scale."""
    return scale_when(weight, vendor_id.isin(list(rules.scaled_volumetric_vendors)),
                      rules.volumetric_scale_num, rules.volumetric_scale_den)


def billable_weight(adjusted: Column, physical: Column) -> tuple[Column, Column]:
    """Billable weight and its type, comparing integer parts (a NULL physical weight counts as 0)."""
    volumetric_wins = truncate_to_int(adjusted) > F.coalesce(truncate_to_int(physical), F.lit(0))
    return (
        F.when(volumetric_wins, adjusted).otherwise(physical),
        F.when(volumetric_wins, F.lit("Volumetric")).otherwise(F.lit("Physical")),
    )


def customer_address_id(shipment_type: Column, src_id: Column, dst_id: Column) -> Column:
    """Destination id, or the source id for reverse pickups and unknown types."""
    return F.when(shipment_type != "rvp", dst_id).otherwise(src_id)


def reverse_roles(shipment_type: Column, dst_id: Column) -> tuple[Column, Column]:
    """Destination facility and reverse pickup hub (-1), set for reverse pickups only."""
    is_rvp = shipment_type == "rvp"
    return F.when(is_rvp, dst_id), F.when(is_rvp, F.lit(-1).cast("bigint"))


def destination_mother_hub(status: Column, dst_hub: Column, rules: RuleSet = DEFAULT_RULES) -> Column:
    return F.when(
        F.lower(status).isin(list(rules.returned_statuses)), F.lit(-1).cast("bigint")
    ).otherwise(dst_hub)


def dispatch_time(src_type: Column, expected_at: Column, created_at: Column,
                  rules: RuleSet = DEFAULT_RULES) -> Column:
    """Source-facility arrival for non-fulfilled sellers (no fallback), else creation time."""
    return F.when(src_type.like(rules.non_fulfilled_pattern), expected_at).otherwise(created_at)


def sole_associated_id(ids: Column) -> Column:
    return F.when(F.size(ids) == 1, element_or_null(ids, 0))


def notes_by_type(notes: Column, note_type: str, slots: int = 3) -> Column:
    """Join with '-' the flags that fill ``slots`` slots of a note type.

    Slot i holds the flag of the first note at a position from i to ``slots``
    whose type is ``note_type``; empty slots are skipped, no match gives '' and
    a NULL or empty list gives NULL.
    """
    def slot(i: int) -> Column:
        expr = None
        for j in range(i, slots):
            note = element_or_null(notes, j)
            cond = note.getField("type") == note_type
            flag_value = note.getField("flag")
            expr = F.when(cond, flag_value) if expr is None else expr.when(cond, flag_value)
        return expr

    parts = [slot(i) for i in range(slots)]
    return F.when(F.size(notes) > 0, F.concat_ws("-", *parts))


def origin_facility_fallback(src_id: Column, fallback_hub_type: Column, fallback_facility_id: Column,
                             fallback_type: str = "PL_FACILITY") -> Column:
    """Source address id unless missing or 0, else a fallback facility of the given hub type."""
    return (
        F.when(src_id.isNotNull() & (src_id != 0), src_id)
        .when(fallback_hub_type == fallback_type, fallback_facility_id)
    )
