"""Serialize events into signed requests for sending or replay; the inverse of admission."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import ARRIVAL_ORDER
from fleettrail.functions.ids import stable_uuid
from fleettrail.functions.signing import request_signature
from fleettrail.functions.wire import write_event
from fleettrail.operators.admission import MAX_BODY_BYTES
from fleettrail.operators.ordered import OrderedGroups, running_count
from fleettrail.schemas import EVENT_FIELDS
from fleettrail.sources.policies import effective_policy_value, with_signing_keys

# `is_signed` is determined by `key_id`, so it does not affect the grouping.
_QUEUE_KEY = ("key_id", "directory_device_id", "is_signed")


def pack_batches(events: DataFrame, policies: DataFrame) -> DataFrame:
    """Batch each device's events by its policy's batch size, signing where a key is available.

    The policy limits the batch size, which bounds the `collect_list` arrays. Signing keys are
    joined again at the end so that they are never stored in an intermediate table.
    """
    batch_config = with_signing_keys(policies).select(
        "key_id", "batch_size", "signing_key"
    )
    events = events.join(batch_config, "key_id", "left").select(
        "key_id",
        *ARRIVAL_ORDER,
        *EVENT_FIELDS,
        effective_policy_value("batch_size").alias("batch_size"),
        F.col("signing_key").isNotNull().alias("is_signed"),
    )
    batch_no = F.floor((F.col("place") - 1) / F.col("batch_size")) + 1
    sorted_json = F.sort_array(F.collect_list(F.struct("place", "event_json")))[
        "event_json"
    ]
    batches = (
        OrderedGroups(events, _QUEUE_KEY, ARRIVAL_ORDER)
        .scan(events, place=running_count())
        .withColumn("event_json", write_event())
        .groupBy(*_QUEUE_KEY, batch_no.alias("batch_no"))
        .agg(
            F.min_by("event_id", "place").alias("first_event_id"),
            F.max_by("event_id", "place").alias("last_event_id"),
            F.count("*").alias("event_count"),
            F.unix_seconds(F.max("received_at")).cast("string").alias("ts_header"),
            F.concat(
                F.lit('{"events":['), F.array_join(sorted_json, ","), F.lit("]}")
            ).alias("body"),
        )
    )
    return batches.join(batch_config, "key_id", "left").select(
        "first_event_id",
        "last_event_id",
        "key_id",
        "directory_device_id",
        "batch_no",
        "event_count",
        "ts_header",
        "is_signed",
        "body",
        request_signature("signing_key", "ts_header", "body").alias("signature"),
        (F.octet_length("body") > MAX_BODY_BYTES).alias("is_oversize"),
    )


def unsendable_reason() -> Column:
    """Return why the collector would reject a batch (UNSIGNED, OVERSIZE or both), or null."""
    reasons = F.when(~F.col("is_signed"), "UNSIGNED"), F.when(
        F.col("is_oversize"), "OVERSIZE"
    )
    return F.nullif(F.concat_ws(", ", *reasons), F.lit(""))


def to_requests(batches: DataFrame) -> DataFrame:
    """Add the `request_id` and `received_at` columns the collector needs to replay the batches."""
    return batches.withColumns(
        {
            "request_id": stable_uuid("batch", "key_id", "first_event_id", "ts_header"),
            "received_at": F.timestamp_seconds(F.col("ts_header").cast("long")),
        }
    )
