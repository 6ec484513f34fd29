"""Event delivery health checks, based on device configuration and observed traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import has_device, has_event_time
from fleettrail.functions.text import blank_to_null
from fleettrail.functions.times import SECOND, seconds_between, utc_date
from fleettrail.functions.wire import read_batch
from fleettrail.operators.admission import explode_events, is_admitted
from fleettrail.operators.rate_limit import TokenBucket
from fleettrail.operators.replays import DEDUP_COLUMNS
from fleettrail.sources.keys import build_key_registry
from fleettrail.sources.policies import (
    NUMERIC_POLICY_SETTINGS,
    effective_policy_value,
    collects_titles,
    with_signing_keys,
)


def audit_policies(
    devices: DataFrame,
    policies: DataFrame,
    settings: DataFrame,
    bucket: TokenBucket = TokenBucket(),
) -> DataFrame:
    """Report the effective policy and its collector compatibility for each policy or device key."""
    collector_keys = build_key_registry(settings).selectExpr(
        "key_id", "signing_key as collector_key"
    )
    signing_status = (
        F.when(F.col("has_policy").isNull(), "NO_POLICY")
        .when(F.col("signing_key").isNull(), "CANNOT_SIGN")
        .when(F.col("collector_key").isNull(), "UNKNOWN_KEY")
        .when(F.col("signing_key") != F.col("collector_key"), "WRONG_SECRET")
        .otherwise("OK")
    )
    clamped = [
        F.when(effective_policy_value(name) != F.col(name), name)
        for name in NUMERIC_POLICY_SETTINGS
    ]
    peak_rate = (
        F.col("device_count") * 1000 / effective_policy_value("flush_interval_ms")
    )
    return (
        with_signing_keys(policies)
        .withColumn("has_policy", F.lit(True))
        .join(collector_keys, "key_id", "left")
        .join(
            devices.groupBy("key_id").agg(F.count("*").alias("device_count")),
            "key_id",
            "full",
        )
        .fillna({"device_count": 0})
        .select(
            "key_id",
            "device_count",
            signing_status.alias("signing"),
            *(
                effective_policy_value(name).alias(name)
                for name in NUMERIC_POLICY_SETTINGS
            ),
            collects_titles().alias("collect_titles"),
            F.array_compact(F.array(*clamped)).alias("clamped_settings"),
            peak_rate.alias("peak_requests_per_second"),
            (peak_rate > SECOND / bucket.refill_micros).alias("can_exceed_rate_limit"),
        )
    )


def refused_event_outcomes(validated: DataFrame) -> DataFrame:
    """Count events rejected by `validate_requests` and how many were accepted in another attempt.

    Counts are grouped by each event's first rejection. Events are matched on the deduplication
    key, so only those with a timestamp and in a well-formed body are counted. A retry does not
    have to contain the same batch.
    """
    parsed = validated.withColumn("events", F.coalesce("events", read_batch("body")))
    attempts = explode_events(parsed, "request_id", "received_at", "key_id", "status")
    attempt = F.struct("received_at", "request_id", "key_id", "status")
    delay = seconds_between("refusal.received_at", "admitted_at")
    return (
        attempts.filter(has_event_time())
        .groupBy(*DEDUP_COLUMNS)
        .agg(
            F.min(F.when(~is_admitted(), attempt)).alias("refusal"),
            F.min(F.when(is_admitted(), F.col("received_at"))).alias("admitted_at"),
        )
        .filter(F.col("refusal").isNotNull())
        .groupBy(
            utc_date("refusal.received_at").alias("refused_date"),
            blank_to_null("refusal.key_id").alias("key_id"),
            F.col("refusal.status").alias("status"),
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count("admitted_at").alias("delivered_count"),
            F.count_if(F.col("admitted_at").isNull()).alias("missing_count"),
            F.max(F.when(delay >= 0, delay)).alias("longest_delay_seconds"),
        )
    )


def migration_progress(events: DataFrame, legacy_events: DataFrame) -> DataFrame:
    """Summarize each device's legacy and current collector traffic and its migration stage."""
    current = events.select(
        "directory_device_id", F.col("received_at").alias("current_at")
    )
    legacy = legacy_events.selectExpr(
        "device.directory_device_id", "received_at as legacy_at"
    )
    stage = (
        F.when(F.col("current_count") == 0, "LEGACY_ONLY")
        .when(F.col("legacy_count") == 0, "CURRENT_ONLY")
        .when(F.col("last_legacy_at") < F.col("first_current_at"), "MOVED")
        .otherwise("BOTH")
    )
    return (
        current.unionByName(legacy, allowMissingColumns=True)
        .filter(has_device())
        .groupBy("directory_device_id")
        .agg(
            F.count("legacy_at").alias("legacy_count"),
            F.count("current_at").alias("current_count"),
            F.max("legacy_at").alias("last_legacy_at"),
            F.min("current_at").alias("first_current_at"),
        )
        .withColumn("stage", stage)
    )
