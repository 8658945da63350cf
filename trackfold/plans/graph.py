"""Return chains: shipments connected through associated shipment ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.operators.components import connected_components
from trackfold.sources.tables import Tables


def return_chain_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group shipments into chains (a delivery, its return, its replacement, ...).

    Nodes are every snapshot shipment and every associated id it lists; each
    listing is an undirected edge.  Every node is labelled with the smallest id
    of its connected component and the component's size.
    """
    s = Tables(spark, folder).shipment_snapshot
    edges = s.select(
        F.col("entityid").alias("a"), F.explode(F.col("data.associated_shipment_ids")).alias("b")
    )
    nodes = s.select(F.col("entityid").alias("node"))
    return connected_components(nodes, edges).select(
        F.col("node").alias("shipment_id"), "component_id", "component_size"
    )
