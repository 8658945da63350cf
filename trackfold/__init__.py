"""trackfold: shipment tracking analytics on Spark.

Folds shipment status histories into milestones, enriches nested shipment
snapshots with geography, hub, weight, request, note and return data,
classifies them with configurable business rules into one wide fact table,
and audits event and lookup tables for coverage gaps, malformed ids and
duplicate keys.  Everything is expressed as DataFrame transformations so that
Catalyst plans the work and the cluster runs it.
"""

__version__ = "0.1.0"
