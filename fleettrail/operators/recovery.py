"""Reconciliation of landed files with the stores loaded from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.binding import with_computed_column
from fleettrail.functions.events import has_event_time
from fleettrail.functions.ids import stable_uuid
from fleettrail.functions.times import DAY, add_micros, utc_date, utc_midnight
from fleettrail.operators.joins import join_null_safe, union_all
from fleettrail.operators.ordered import OrderedGroups, running_count
from fleettrail.operators.pruning import DatePruner
from fleettrail.schemas import EVENT_FIELDS, NORMALIZED_FIELDS
from fleettrail.scratch import materialize
from fleettrail.sources.landed import (
    NORMALIZED,
    RAW,
    select_event_files,
    extract_device_id,
    split_lines,
)
from fleettrail.vocabulary import UNKNOWN_DEVICE, UNKNOWN_TYPE

# A raw line counts as stored if an activity row matches it on these columns.
EVENT_MATCH_KEY = (
    "session_id",
    "directory_device_id",
    "user_email",
    "event_type",
    "event_time",
)
STORE_DEFAULTS = {"directory_device_id": UNKNOWN_DEVICE, "event_type": UNKNOWN_TYPE}


def find_missing_from_store(raw_events: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the timestamped raw events that have no matching activity row.

    The store generates a session ID for events without one, so those events match any session.
    """
    timed_events = raw_events.filter(has_event_time())
    stored_keys = (
        activity.filter(
            DatePruner(timed_events, utc_date("event_time")).are_near("event_time")
        )
        .withColumn("session_id", F.explode(F.array("session_id", F.lit(None))))
        .select(F.struct(*EVENT_MATCH_KEY).alias("_identity"))
        .distinct()
    )
    key_columns = [
        F.coalesce(name, F.lit(STORE_DEFAULTS.get(name))).alias(name)
        for name in EVENT_MATCH_KEY
    ]
    keyed_events = timed_events.withColumn("_identity", F.struct(*key_columns))
    return join_null_safe(keyed_events, stored_keys, ["_identity"], "left_anti").drop(
        "_identity"
    )


def find_missing_from_normalized(
    raw_events: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the valid raw events left unmatched by a one-to-one match with normalized records.

    A record matches an event with the same key ID and equal values in all shared fields.
    Duplicate events are matched in file and line order.
    """
    shared_fields = [
        name
        for name in NORMALIZED_FIELDS
        if name in EVENT_FIELDS and name != "session_id"
    ]

    def build_join_key(key_col: str, serial_col: str) -> Column:
        extra_fields = {
            "key": F.col(key_col),
            "serial": F.col(serial_col),
            "session_id": F.lower("session_id"),
        }
        return F.struct(
            *shared_fields, *(value.alias(name) for name, value in extra_fields.items())
        )

    normalized = records.withColumn(
        "_identity", build_join_key("key_folder", "device_serial")
    )
    events = materialize(
        raw_events.filter("is_valid").withColumn(
            "_identity", build_join_key("key_id", "serial_number")
        )
    )
    by_join_key = OrderedGroups(events, ["_identity"], ["file_path", "line_no"])
    counts = normalized.filter("is_valid").groupBy("_identity").count()
    return (
        join_null_safe(
            by_join_key.scan(events, _copy=running_count()),
            counts,
            ["_identity"],
            "left",
        )
        .filter(F.col("_copy") > F.coalesce("count", F.lit(0)))
        .select(*raw_events.columns)
    )


def to_admitted_events(raw_events: DataFrame, landing_log: DataFrame) -> DataFrame:
    """Enrich raw events with their file's request metadata from the landing log.

    For files missing from the log, the request ID is derived from the file path, and
    `received_at` is the event time clamped to the landing date.
    """
    midnight = utc_midnight("landing_date")
    arrival = F.coalesce("received_at", "event_time")
    return raw_events.join(landing_log, "file_path", "left").withColumns(
        {
            "request_id": F.coalesce("request_id", stable_uuid("file", "file_path")),
            "event_id": F.col("line_no").cast("long") - 1,
            "received_at": F.least(
                F.greatest(arrival, midnight), add_micros(midnight, DAY - 1)
            ),
        }
    )


def diff_records(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return records whose counts differ between the files and the table, compared null-safely.

    `surplus` is the record's count in the files minus its count in the table.
    """
    signed_records = union_all(
        landed.withColumn("surplus", F.lit(1)),
        stored.select(*landed.columns).withColumn("surplus", F.lit(-1)),
    )
    net_counts = signed_records.groupBy(*landed.columns).agg(
        F.sum("surplus").alias("surplus")
    )
    return net_counts.filter("surplus != 0")


def expand_missing_records(differences: DataFrame) -> DataFrame:
    """Explode the output of `diff_records` into one row per occurrence missing from the table."""
    occurrence = F.explode(F.sequence(F.lit(1), "surplus"))
    return (
        differences.filter("surplus > 0")
        .withColumn("_copy", occurrence)
        .drop("surplus", "_copy")
    )


def repair_summary(
    before: DataFrame, differences: DataFrame, after: DataFrame
) -> DataFrame:
    """Count hunting records per day and key in the files, and in the table before and after repair.

    The count for the files is the `before` count plus the surplus from `diff_records`.
    """
    sources = {"before": before, "differences": differences, "after": after}
    records = union_all(
        *(df.withColumn("place", F.lit(name)) for name, df in sources.items())
    )
    counts = {name: F.count_if(F.col("place") == name) for name in ("before", "after")}
    surplus = F.coalesce("surplus", F.lit(0))
    missing_record_time = F.when(surplus > 0, F.col("collector_time"))
    return records.groupBy(
        utc_date("collector_time").alias("landing_date"), "key_id"
    ).agg(
        (counts["before"] + F.sum(surplus)).alias("normalized_count"),
        counts["before"].alias("hunting_before"),
        (counts["after"] - counts["before"]).alias("restored_count"),
        counts["after"].alias("hunting_after"),
        F.min(missing_record_time).alias("gap_start"),
        F.max(missing_record_time).alias("gap_end"),
    )


def reconcile(files: DataFrame, activity: DataFrame) -> DataFrame:
    """Compare event counts per day and device across raw files, normalized files and the store."""

    def get_device_lines(container: str) -> DataFrame:
        lines = split_lines(select_event_files(files, container))
        return (
            with_computed_column(
                lines, "directory_device_id", extract_device_id(container)
            )
            .filter(F.col("directory_device_id").isNotNull())
            .select("landing_date", "directory_device_id", F.lit(container))
        )

    landing_dates = materialize(
        select_event_files(files, RAW).select("landing_date").distinct()
    )
    activity = activity.filter(
        DatePruner(landing_dates, "landing_date").are_near("created_at")
    )
    stored = activity.select(
        utc_date("created_at"), "directory_device_id", F.lit("stored")
    )
    counts = [
        F.count_if(F.col("place") == source).alias(f"{source}_count")
        for source in (RAW, NORMALIZED, "stored")
    ]
    raw_count = F.col("raw_count")
    return (
        get_device_lines(RAW)
        .union(get_device_lines(NORMALIZED))
        .union(stored)
        .toDF("landing_date", "directory_device_id", "place")
        .groupBy("landing_date", "directory_device_id")
        .agg(*counts)
        .join(landing_dates, "landing_date", "left_semi")
        .withColumn(
            "is_consistent",
            (raw_count == F.col("normalized_count"))
            & (raw_count == F.col("stored_count")),
        )
    )


def compaction_summary(
    files: DataFrame, bad_lines: DataFrame, records: DataFrame
) -> DataFrame:
    """Summarize the normalized files read, their bad lines and their records per day and key."""
    kind = F.col("kind")
    files_and_bad_lines = (
        files.filter(F.col("skipped") == 0)
        .select("landing_date", "key_id", F.lit("file"))
        .union(bad_lines.select("landing_date", "key_folder", F.lit("bad")))
        .toDF("landing_date", "key_folder", "kind")
    )
    return (
        records.withColumn("kind", F.lit("record"))
        .unionByName(files_and_bad_lines, allowMissingColumns=True)
        .groupBy("landing_date", F.col("key_folder").alias("key_id"))
        .agg(
            F.count_if(kind == "file").alias("file_count"),
            F.count_if(kind == "bad").alias("bad_line_count"),
            F.count_if(kind == "record").alias("record_count"),
            F.count_if(F.col("event_category") == "ACTIVITY").alias("activity_count"),
            F.count_distinct("user_email").alias("user_count"),
            F.min("collector_time").alias("first_collector_time"),
            F.max("collector_time").alias("last_collector_time"),
        )
    )


def landing_summary(lines: DataFrame) -> DataFrame:
    """Summarize raw zone line counts and event time ranges per key, device and day."""
    event_time = F.col("fields.event_time").try_cast("timestamp")
    field_count_matches = F.array_size(F.json_object_keys("line")).eqNullSafe(
        len(EVENT_FIELDS)
    )
    return lines.groupBy("key_id", "device_folder", "landing_date").agg(
        F.count("*").alias("line_count"),
        F.count_if(~field_count_matches).alias("extra_line_count"),
        F.min(event_time).alias("first_event_time"),
        F.max(event_time).alias("last_event_time"),
    )
