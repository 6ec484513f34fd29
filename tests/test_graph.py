"""Tests for graph operators on longer chains than any in the fleet dataset."""

import random

import pytest

from fleettrail.operators import graph
from fleettrail.operators.reachability import compute_earliest_arrival
from tests.support import (
    make_accepted_events,
    timestamp_at,
    create_df,
    settings,
    collect_sorted_tuples,
)

# Limit each task to a few hundred edges at a time.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
}


def make_chain_events(num_edges):
    """Build events one minute apart that link device 0, user 0, device 1, user 1 and so on."""
    return [
        {
            "user_email": f"u{i // 2:04d}",
            "directory_device_id": f"d{(i + 1) // 2:04d}",
            "event_time": timestamp_at(minutes=i),
        }
        for i in range(num_edges)
    ]


@pytest.mark.parametrize(
    "layout", [{}, SMALL_PARTITIONS_CONF], ids=["in few tasks", "scattered"]
)
def test_missing_edge_splits_long_chain_into_two_components(spark, layout):
    events = make_chain_events(2000)
    del events[1199]
    with settings(spark, layout):
        nodes_df = graph.user_device_components(
            create_df(spark, "accepted_events", make_accepted_events(*events))
        )
    component_sizes_df = nodes_df.groupBy(
        "component_id", "user_count", "device_count"
    ).count()
    assert collect_sorted_tuples(component_sizes_df, "*") == [
        ("d0000", 600, 600, 1200),
        ("d0600", 400, 401, 801),
    ]


def test_exposure_never_propagates_backward_in_time(spark):
    events = make_chain_events(16)
    events[2] |= {"event_type": "DOWNLOAD", "download_danger": "accepted"}
    events[5]["event_time"] = events[4]["event_time"]
    events[13]["event_time"] = timestamp_at()
    exposed_df = graph.trace_exposure(
        create_df(spark, "accepted_events", make_accepted_events(*events))
    )
    expected_nodes = [f"{prefix}{i:04d}" for i in range(1, 7) for prefix in "du"]
    expected_minutes = [2, 2, 3, 4, 4, 6, 7, 8, 9, 10, 11, 12]
    assert dict(collect_sorted_tuples(exposed_df, "node_id", "exposed_at")) == {
        node: timestamp_at(minutes=minute)
        for node, minute in zip(expected_nodes, expected_minutes, strict=True)
    }
    assert collect_sorted_tuples(exposed_df.filter("is_source"), "node_id") == [
        ("d0001",)
    ]


def test_exposure_propagates_across_thousands_of_hops(spark):
    events = make_chain_events(4000)
    events[0] |= {"event_type": "DOWNLOAD", "download_danger": "accepted"}
    exposed_df = graph.trace_exposure(
        create_df(spark, "accepted_events", make_accepted_events(*events))
    )
    exposure_times = [
        time for (time,) in collect_sorted_tuples(exposed_df, "exposed_at")
    ]
    assert exposure_times == [
        timestamp_at(),
        *(event["event_time"] for event in events),
    ]


@pytest.mark.parametrize(
    "layout", [{}, SMALL_PARTITIONS_CONF], ids=["in few tasks", "scattered"]
)
def test_chronological_replay_finds_earliest_arrival_with_tied_timestamps(
    spark, layout
):
    rng = random.Random(3)
    edges = [
        (str(rng.randrange(150)), str(rng.randrange(150)), rng.randrange(4))
        for _ in range(260)
    ]
    source_times = {"0": 0, "1": 0, "2": 1, "3": 3}
    expected = dict(source_times)
    for _ in edges:
        for a, b, time in edges:
            if min(expected.get(a, 9), expected.get(b, 9)) <= time:
                expected |= {node: min(expected.get(node, 9), time) for node in (a, b)}

    with settings(spark, layout):
        arrivals_df = compute_earliest_arrival(
            spark.createDataFrame(
                list(source_times.items()), "node string, since long"
            ),
            spark.createDataFrame(edges, "a string, b string, at long"),
            single_link_steps=0,
        )
    assert 50 < len(expected) < 150
    assert dict(collect_sorted_tuples(arrivals_df, "node", "since")) == expected
