"""Earliest arrival times over time-respecting paths in a temporal contact graph.

Each iteration proposes candidate arrival times and materializes a table with one row per reached
node. The algorithm converges when no candidate improves on a known arrival time.
"""

import itertools
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.operators.joins import union_all
from fleettrail.scratch import materialize

# Shared accounts keep nearly all paths shorter than this, and single-hop steps are cheapest.
_SINGLE_HOP_STEPS = 12


def compute_earliest_arrival(
    sources: DataFrame, contacts: DataFrame, single_link_steps: int = _SINGLE_HOP_STEPS
) -> DataFrame:
    """Return each reachable `node` with its earliest arrival time, `since`.

    `sources` has the same two columns. A contact between the string nodes `a` and `b` reaches
    either one at time `at` if the other has been reached by then. Times are integers.
    """
    known_time = F.min("since")
    candidate_time = F.min("offer")
    aggregations = (
        F.least(known_time, candidate_time).alias("since"),
        (known_time.isNull() | (candidate_time < known_time)).alias("is_news"),
    )
    reached = sources.select("node", "since", F.lit(True).alias("is_news"))
    for step in itertools.count():
        if reached.filter("is_news").isEmpty():
            return reached.drop("is_news")
        propagate = (
            _propagate_one_hop if step < single_link_steps else _propagate_multi_hop
        )
        candidates = union_all(reached, propagate(contacts, reached))
        reached = materialize(candidates.groupBy("node").agg(*aggregations))


def _propagate_one_hop(contacts: DataFrame, reached: DataFrame) -> DataFrame:
    """Return candidate arrival times for neighbours of the nodes updated in the previous step."""
    return (
        contacts.selectExpr("stack(2, a, b, b, a) as (node, neighbour)", "at")
        .join(reached.filter("is_news"), "node")
        .filter("at >= since")
        .selectExpr("neighbour as node", "at as offer")
    )


def _propagate_multi_hop(contacts: DataFrame, reached: DataFrame) -> DataFrame:
    """Return multi-hop candidate arrival times by scanning each time-range partition in order.

    A path then needs at most one step per partition, regardless of its hop count.
    """

    # Nested so that Spark serializes it by value and executors need not install the package.
    def scan_partition(batches):
        visited = set()
        current_time = None
        adjacency = defaultdict(list)
        for batch in batches:
            nodes, arrival_times = [], []
            for a, b, contact_time, endpoint_reached in zip(
                *batch.to_pydict().values()
            ):
                if contact_time != current_time:
                    current_time = contact_time
                    adjacency = defaultdict(list)
                adjacency[a].append(b)
                adjacency[b].append(a)
                stack = (
                    [a, b] if endpoint_reached or a in visited or b in visited else []
                )
                while stack:
                    node = stack.pop()
                    stack += adjacency.pop(node, [])
                    if node not in visited:
                        visited.add(node)
                        nodes.append(node)
                        arrival_times.append(contact_time)
            yield pa.record_batch(
                {
                    "node": pa.array(nodes, batch["a"].type),
                    "offer": pa.array(arrival_times, pa.int64()),
                }
            )

    for endpoint in "ab":
        arrivals = reached.selectExpr(f"node as {endpoint}", "since")
        contacts = contacts.join(arrivals, endpoint, "left").select(
            *contacts.columns, F.expr("(since <= at) is true").alias(f"has_{endpoint}")
        )
    return (
        contacts.filter("not (has_a and has_b)")
        .selectExpr("a", "b", "at", "has_a or has_b as is_live")
        .repartitionByRange("at", "a", "b")
        .sortWithinPartitions("at")
        .mapInArrow(scan_partition, "node string, offer long")
    )
