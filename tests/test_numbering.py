"""Tests for global row numbering and surrogate ID assignment."""

from pyspark.sql import functions as F

from fleettrail.operators.numbering import number_rows
from fleettrail.sinks.reporting_store import ReportingStore
from tests.support import (
    make_accepted_events,
    create_df,
    settings,
    collect_sorted_tuples,
)


def test_row_numbers_continue_across_partitions(spark):
    df = spark.range(100).withColumn("weight", F.lit(3))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        unweighted_df = number_rows(df, [F.desc("id")], "number", first=10)
        weighted_df = number_rows(df, ["id"], "number", weight="weight")
    assert collect_sorted_tuples(unweighted_df, "id", "number") == [
        (n, 109 - n) for n in range(100)
    ]
    assert collect_sorted_tuples(weighted_df, "id", "number") == [
        (n, 3 * n + 1) for n in range(100)
    ]


def test_activity_ids_follow_arrival_order_regardless_of_event_ids(spark, output):
    store = ReportingStore(spark, output)
    loads = {"dense": (2, 1, 3), "empty": (), "sparse": (12, 11, 2**63 - 1, -(2**63))}
    for load_id, event_ids in loads.items():
        events = make_accepted_events(
            *({"event_id": event_id} for event_id in event_ids)
        )
        store.append_activity(create_df(spark, "accepted_events", events), load_id)
    expected = enumerate((*loads["dense"], *loads["sparse"]), 1)
    assert collect_sorted_tuples(
        store.activity.read(), "activity_id", "event_id"
    ) == list(expected)
