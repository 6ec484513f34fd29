"""Build the device dimension and user history, and detect inactive devices."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import has_device, has_user, has_event_time
from fleettrail.functions.times import DAY, micros_between
from fleettrail.operators.clock import resolve_as_of_time
from fleettrail.operators.joins import join_null_safe, union_all
from fleettrail.operators.ordered import (
    OrderedGroups,
    next_value,
    previous_non_null,
    running_count,
)
from fleettrail.operators.store_rows import to_store_rows
from fleettrail.schemas import STRING, TIMESTAMP, make_schema
from fleettrail.vocabulary import DEVICE_TYPE

DEVICES = make_schema(
    directory_device_id=STRING,
    device_serial=STRING,
    org_unit=STRING,
    school=STRING,
    device_type=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    last_internal_ip=STRING,
    last_public_ip=STRING,
    last_user_email=STRING,
)

# Devices table column -> store column whose latest non-null value it holds.
_LAST_KNOWN_COLUMNS = {
    "device_serial": "device_serial",
    "org_unit": "org_unit",
    "school": "school",
    "last_internal_ip": "internal_ip",
    "last_public_ip": "public_ip",
    "last_user_email": "user_email",
}


def build_device_dimension(
    events: DataFrame, sessions: DataFrame | None = None
) -> DataFrame:
    """Build the devices table from events and optional session starts; events take precedence."""
    observations = to_store_rows(events).selectExpr(
        "directory_device_id",
        *_LAST_KNOWN_COLUMNS.values(),
        "received_at as seen_at",
        "event_id",
    )
    sort_key = F.struct("seen_at", "event_id")
    if sessions is not None:
        session_starts = sessions.withColumnRenamed("session_start_time", "seen_at")
        observations = union_all(observations, session_starts)
        sort_key = F.struct(
            F.col("event_id").isNotNull(), "seen_at", "event_id", "session_id"
        )

    def last_non_null(source: str) -> Column:
        return F.max_by(source, F.when(F.col(source).isNotNull(), sort_key))

    return (
        observations.groupBy("directory_device_id")
        .agg(
            F.lit(DEVICE_TYPE).alias("device_type"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            *(
                last_non_null(source).alias(name)
                for name, source in _LAST_KNOWN_COLUMNS.items()
            ),
        )
        .select(*DEVICES.names)
    )


def device_user_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's user; a period ends when the next begins."""
    sort_columns = ("event_time", "event_id")
    df = events.filter(has_event_time() & has_device() & has_user()).select(
        "directory_device_id", *sort_columns, "user_email"
    )
    by_device = OrderedGroups(df, ["directory_device_id"], sort_columns)
    df = by_device.scan(
        df, holder=previous_non_null("user_email"), next_time=next_value("event_time")
    )
    user_changed = ~F.col("user_email").eqNullSafe(F.col("holder"))
    has_ended = F.count("next_time") == F.count("*")
    return (
        by_device.scan(df, period_no=running_count(user_changed))
        .groupBy("directory_device_id", "period_no", "user_email")
        .agg(
            F.min("event_time").alias("valid_from"),
            F.when(has_ended, F.max("next_time")).alias("valid_to"),
            F.max("event_time").alias("last_seen"),
            F.count("*").alias("event_count"),
        )
    )


def silent_devices(
    devices: DataFrame,
    events: DataFrame,
    activity: DataFrame,
    as_of: datetime.datetime | None = None,
    days: int = 7,
) -> DataFrame:
    """Find managed devices that have no id, never reported, or last reported over `days` ago."""
    last_contacts = (
        events.select("directory_device_id", "received_at")
        .union(activity.select("directory_device_id", "created_at"))
        .filter(has_device())
        .groupBy("directory_device_id")
        .agg(F.max("received_at").alias("last_contact"))
    )
    reason = (
        F.when(~has_device(), "NO_ID")
        .when(F.col("last_contact").isNull(), "NEVER")
        .when(
            micros_between("last_contact", resolve_as_of_time(as_of, events))
            > days * DAY,
            "SILENT",
        )
    )
    return (
        join_null_safe(devices, last_contacts, ["directory_device_id"], "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("device_key", "directory_device_id", "school", "last_contact", "reason")
    )
