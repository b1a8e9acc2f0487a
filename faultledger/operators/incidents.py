"""Record linkage that groups related outages into incidents using connected components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultledger.functions.measures import total
from faultledger.operators.cleaning import known
from faultledger.operators.components import connected_components
from faultledger.operators.intervals import with_overlap_group
from faultledger.operators.skew import with_group_aggregate
from faultledger.sources.schemas import FEEDER_KEY, OUTAGE_KEY, TIME_COLUMNS
from faultledger.sources.scratch import materialise

# Placeholder values that mean "not assigned yet" and are ignored when linking by identifier.
PLACEHOLDER_IDENTIFIERS = ("TBA",)


def link_incidents(
    outages: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_IDENTIFIERS
) -> DataFrame:
    """Return one row per incident: a set of one company's outages that are linked directly or transitively.

    Outages are linked if they share an identifier or overlap in time on the same feeder. Most have no links,
    so they skip the aggregation and become single-outage incidents.
    """
    # monotonically_increasing_id is non-deterministic, so materialise the node IDs before they are referenced.
    nodes = materialise(
        known(outages, "edb")
        .select(*FEEDER_KEY, "interruption_identifier", *TIME_COLUMNS, "saidi_value")
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = materialise(
        connected_components(_build_incident_edges(nodes, placeholders))
    )
    linked_incidents = (
        nodes.join(components, "node")
        .groupBy("edb", "component")
        .agg(
            F.min("start_datetime").alias("first_start"),
            F.max("end_datetime").alias("last_end"),
            F.count("*").alias("outages"),
            F.count_distinct("feeder_id").alias("feeders"),
            total("saidi_value").alias("total_saidi"),
        )
        .drop("component")
    )
    singleton_incidents = nodes.join(components, "node", "left_anti").select(
        "edb",
        F.col("start_datetime").alias("first_start"),
        F.col("end_datetime").alias("last_end"),
        F.lit(1).alias("outages"),
        F.col("feeder_id").isNotNull().cast("long").alias("feeders"),
        F.coalesce("saidi_value", F.lit(0.0)).alias("total_saidi"),
    )
    return linked_incidents.unionByName(singleton_incidents)


def _build_incident_edges(nodes: DataFrame, placeholders: Sequence[str]) -> DataFrame:
    """Link each outage to the first node of its overlap group and of its identifier, avoiding all-pairs edges."""
    feeder_nodes = known(nodes, *FEEDER_KEY).select(*FEEDER_KEY, *TIME_COLUMNS, "node")
    overlap_edges = with_overlap_group(
        feeder_nodes, FEEDER_KEY, "node", join_touching=False
    ).select("node", "spell")
    identified_nodes = known(nodes, *OUTAGE_KEY).filter(
        ~F.col("interruption_identifier").isin(list(placeholders))
    )
    identifier_edges = with_group_aggregate(
        identified_nodes, OUTAGE_KEY, "first", F.min("node")
    ).select("node", "first")
    return overlap_edges.union(identifier_edges).toDF("a", "b")
