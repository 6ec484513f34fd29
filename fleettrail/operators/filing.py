"""Assign events to landing zone partitions.

A device sends a few dozen records a day, so partitioning by device and date would create billions
of small files. Each key's devices are instead hashed by id into a fixed number of buckets. An
event's partition therefore depends only on its request, not on the other data in the same load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.folder_names import (
    device_bucket,
    is_encodable_key,
    encode_key_folder,
)
from fleettrail.functions.times import utc_date

PARTITION_COLUMNS = ("key", "devices", "landing_date")
# Buckets per key and day. Directory names encode the count, so readers do not need this setting.
DEVICE_BUCKETS_SETTING = "spark.fleettrail.deviceBuckets"
_DEFAULT_DEVICE_BUCKETS = 4


def partition_events(events: DataFrame) -> DataFrame:
    """Add `PARTITION_COLUMNS` and rebalance by them. Events must include their request context."""
    num_buckets = int(
        events.sparkSession.conf.get(
            DEVICE_BUCKETS_SETTING, str(_DEFAULT_DEVICE_BUCKETS)
        )
    )
    is_mixed = F.col("mixes_devices") | ~is_encodable_key("key_id")
    partition_exprs = {
        "key": encode_key_folder("key_id"),
        "devices": device_bucket("device_folder", num_buckets, is_mixed),
        "landing_date": utc_date("received_at"),
    }
    # Rebalancing splits a hot device's skewed partition across several tasks.
    return events.withColumns(partition_exprs).hint("rebalance", *PARTITION_COLUMNS)
