"""Check the reporting store's constraints, which file-based storage does not enforce."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.events import has_device
from fleettrail.functions.text import utf16_length
from fleettrail.vocabulary import UNKNOWN_DEVICE

REQUIRED_COLUMNS = ("session_id", "directory_device_id", "event_type", "event_time")

# Maximum length the store accepts for each event column, in UTF-16 code units.
MAX_COLUMN_LENGTHS = {
    "event_type": 32,
    "user_email": 320,
    "directory_device_id": 128,
    "serial_number": 128,
    "internal_ip": 64,
    "azure_client_ip": 64,
    "org_unit": 256,
    "school": 256,
    "url": 2048,
    "domain": 512,
    "title": 1024,
    "download_file_name": 512,
    "download_mime": 256,
    "download_danger": 64,
    "download_state": 64,
    "extension_version": 64,
}


def _is_too_long(value: Column, limit: int) -> Column:
    # Check the byte length first: it is cheap and an upper bound on the UTF-16 length.
    return (F.octet_length(value) > limit) & (utf16_length(value) > limit)


def first_oversized_column(**overrides: Column) -> Column:
    """Return the name of the first column exceeding its maximum length, or null.

    `overrides` are expressions to check in place of the columns with the same names.
    """
    return F.coalesce(
        *(
            F.when(_is_too_long(overrides.get(name, F.col(name)), limit), name)
            for name, limit in MAX_COLUMN_LENGTHS.items()
        )
    )


def satisfies_constraints() -> Column:
    """Check that all required columns are non-null and no column exceeds its maximum length."""
    return (
        reduce(and_, map(F.isnotnull, REQUIRED_COLUMNS))
        & first_oversized_column().isNull()
    )


def with_violations(events: DataFrame) -> DataFrame:
    """Add `violations`: the `column_name`, `rule` and `actual_length` of each failed constraint."""

    def build_violation(name: str, rule: str, length: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(rule).alias("rule"),
            length.cast("int").alias("actual_length"),
        )

    missing = [
        F.when(F.col(name).isNull(), build_violation(name, "REQUIRED", F.lit(None)))
        for name in REQUIRED_COLUMNS
    ]
    too_long = [
        F.when(
            _is_too_long(F.col(name), limit),
            build_violation(name, "TOO_LONG", utf16_length(name)),
        )
        for name, limit in MAX_COLUMN_LENGTHS.items()
    ]
    return events.withColumn(
        "violations", F.array_compact(F.array(*missing, *too_long))
    )


def _find_duplicate_keys(df: DataFrame, key_col: str, finding: str) -> DataFrame:
    """Return one finding for each duplicated value of `key_col`."""
    return (
        df.groupBy(F.lit(finding).alias("finding"), F.col(key_col).alias("key_value"))
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def audit_integrity(
    sessions: DataFrame, activity: DataFrame, devices: DataFrame
) -> DataFrame:
    """Report duplicate keys and referential integrity violations between activity and sessions."""
    activity_counts = activity.groupBy(
        "session_id", F.col("directory_device_id").alias("used_on")
    ).count()
    session_lookup = sessions.select(
        "session_id", F.col("directory_device_id").alias("opened_on")
    )
    activity_device = F.col("used_on")
    session_device = F.col("opened_on")
    both_known = (activity_device != UNKNOWN_DEVICE) & (
        session_device != UNKNOWN_DEVICE
    )
    finding = (
        F.when(session_device.isNull(), "ORPHAN_ACTIVITY")
        .when(activity_device.isNull(), "EMPTY_SESSION")
        .when(both_known & (activity_device != session_device), "DEVICE_MISMATCH")
    )
    referential_violations = (
        activity_counts.join(session_lookup, "session_id", "full")
        .filter(finding.isNotNull())
        .groupBy(finding.alias("finding"), F.col("session_id").alias("key_value"))
        .agg(F.coalesce(F.sum("count"), F.lit(1)).alias("row_count"))
    )
    return referential_violations.unionByName(
        _find_duplicate_keys(
            devices.filter(has_device()), "directory_device_id", "DUPLICATE_DEVICE"
        )
    ).unionByName(_find_duplicate_keys(sessions, "session_id", "DUPLICATE_SESSION"))
