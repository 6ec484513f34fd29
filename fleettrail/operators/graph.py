"""Graph analysis of transitive links between users, devices and serial numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import (
    has_known_device,
    has_user,
    has_event_time,
    is_event_type,
)
from fleettrail.functions.text import has_text
from fleettrail.operators.components import connected_components
from fleettrail.operators.joins import join_null_safe
from fleettrail.operators.reachability import compute_earliest_arrival
from fleettrail.scratch import materialize
from fleettrail.vocabulary import ACCEPTED_VERDICT, DOWNLOAD

_USER = "USER"
_DEVICE = "DEVICE"
_SERIAL = "SERIAL"


def _node(node_type: str, id_col: str) -> Column:
    return F.concat(F.lit(f"{node_type}:"), id_col)


def _node_parts() -> list[Column]:
    parts = F.split("node", ":", 2)
    return [parts[0].alias("node_type"), parts[1].alias("node_id")]


def _with_component_totals(edges: DataFrame) -> DataFrame:
    """Return each node with its connected component's minimum device id and node counts."""
    nodes = materialize(connected_components(edges).select(*_node_parts(), "component"))
    is_device = F.col("node_type") == _DEVICE
    totals = nodes.groupBy("component").agg(
        F.min(F.when(is_device, F.col("node_id"))).alias("smallest_device"),
        F.count_if(is_device).alias("device_count"),
        F.count_if(~is_device).alias("other_count"),
    )
    return join_null_safe(nodes, totals, ["component"], "inner")


def user_device_components(events: DataFrame) -> DataFrame:
    """Group users and devices into connected components based on shared usage."""
    edges = events.filter(has_user() & has_known_device()).select(
        _node(_USER, "user_email").alias("a"),
        _node(_DEVICE, "directory_device_id").alias("b"),
    )
    return _with_component_totals(edges).select(
        "node_type",
        "node_id",
        F.col("smallest_device").alias("component_id"),
        F.col("other_count").alias("user_count"),
        "device_count",
    )


def resolve_device_identities(observations: DataFrame) -> DataFrame:
    """Map directory ids that are transitively linked by serial number to a canonical id.

    `observations` must have `directory_device_id` and `serial_number` columns.
    """
    device = _node(_DEVICE, "directory_device_id")
    # A self-loop keeps devices without a serial number in the graph.
    neighbor = F.when(
        has_text("serial_number"), _node(_SERIAL, "serial_number")
    ).otherwise(device)
    edges = observations.filter(has_known_device()).select(
        device.alias("a"), neighbor.alias("b")
    )
    return (
        _with_component_totals(edges)
        .filter(F.col("node_type") == _DEVICE)
        .select(
            F.col("node_id").alias("directory_device_id"),
            F.col("smallest_device").alias("canonical_id"),
            F.col("device_count").alias("id_count"),
            F.col("other_count").alias("serial_count"),
        )
    )


def trace_exposure(events: DataFrame) -> DataFrame:
    """Return the earliest time an accepted download could have reached each user and device.

    Exposure propagates between a user and a device through any shared event at or after the
    exposure time.
    """
    events = events.filter(has_event_time() & has_user() & has_known_device())
    user = _node(_USER, "user_email")
    device = _node(_DEVICE, "directory_device_id")
    event_micros = F.unix_micros("event_time")
    sources = materialize(
        events.filter(
            is_event_type(DOWNLOAD) & (F.col("download_danger") == ACCEPTED_VERDICT)
        )
        .groupBy(device.alias("node"))
        .agg(F.min(event_micros).alias("since"))
    )
    temporal_edges = materialize(
        events.filter(event_micros >= sources.agg(F.min("since")).scalar())
        .select(user.alias("a"), device.alias("b"), event_micros.alias("at"))
        .distinct()
    )
    return (
        compute_earliest_arrival(sources, temporal_edges)
        .join(sources.withColumnRenamed("since", "downloaded_at"), "node", "left")
        .select(
            *_node_parts(),
            F.timestamp_micros("since").alias("exposed_at"),
            F.col("downloaded_at").isNotNull().alias("is_source"),
        )
    )
