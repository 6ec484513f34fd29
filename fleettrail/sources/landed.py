"""Parse landed files: per-request object store files and this library's landing zone files.

The parsers take the output of `whole_files` or `object_store.read_folder`. Files with an
unrecognized path or an invalid date in the path are ignored.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.concurrency import repartition_across_cores
from fleettrail.functions import plain_json as plain
from fleettrail.functions import strict_json as js
from fleettrail.functions.binding import array_to_struct, let, with_computed_column
from fleettrail.functions.legacy_records import split_record
from fleettrail.functions.legacy_wire import read_legacy_batch
from fleettrail.functions.times import parse_iso_time
from fleettrail.functions.wire import PLAIN_EVENT_SHAPE, read_event
from fleettrail.schemas import EVENT_FIELDS, NORMALIZED_FIELDS, make_string_schema
from fleettrail.vocabulary import UNKNOWN_DEVICE

# Container names: the top-level directory for each of the three file types.
RAW = "raw"
NORMALIZED = "normalized"
LEGACY = "legacy"

# CONTAINER/KEY/DEVICE/yyyy/MM/dd/NAME.jsonl, where DEVICE may be empty or contain slashes.
_REQUEST_PATH_PATTERN = (
    r"(?s)\A[a-z]+/([^/]+)/(.*)/((?!0000)\d{4}/\d\d/\d\d)/[^/]+\.jsonl\z"
)
_ZONE_PATH_PATTERN = (
    r"\A[a-z]+/load=[^/]+/key=[^/]+/devices=[^/]+/landing_date=([^/]+)/part-[^/]+\z"
)
_LEGACY_HOUR_PATTERN = r"dt=((?!0000)\d{4}-\d\d-\d\d)/hour=([01]\d|2[0-3])"
_LEGACY_REQUEST_PATH_PATTERN = rf"\Alegacy/{_LEGACY_HOUR_PATTERN}/events-[^/]+\.jsonl\z"
_LEGACY_ZONE_PATH_PATTERN = rf"\Alegacy/load=[^/]+/{_LEGACY_HOUR_PATTERN}/part-[^/]+\z"
_PATH_DATE_PATTERN = r"(\d{4}[/-]\d\d[/-]\d\d)(?:/hour=\d\d)?/[^/]+\z"

_PLAIN_RECORD_PATTERN = plain.object_shape(
    dict.fromkeys(NORMALIZED_FIELDS.values(), plain.OPTIONAL_STRING)
)


def whole_files(files: DataFrame) -> DataFrame:
    """Add default landing zone columns to whole-file rows of `file_path` and `file_text`.

    A landing zone row holds a single record instead. It carries its record offset in the file
    (`skipped`), plus `filed_key` and `filed_device`, which its path does not provide.
    """
    null_string = F.lit(None).cast("string")
    return files.withColumns(
        {"skipped": F.lit(0), "filed_key": null_string, "filed_device": null_string}
    )


def filter_landed_since(
    files: DataFrame, start_date: datetime.date | None
) -> DataFrame:
    """Keep files landed on or after `start_date`, filtering by path to avoid reading the rest."""
    path_date = F.translate(
        F.regexp_extract("file_path", _PATH_DATE_PATTERN, 1), "/", "-"
    )
    return files.filter(path_date >= start_date.isoformat()) if start_date else files


def select_event_files(files: DataFrame, container: str) -> DataFrame:
    """Select the raw or normalized files and add `key_id`, `device_folder` and `landing_date`."""
    key_id, device, request_date = (
        F.regexp_extract("file_path", _REQUEST_PATH_PATTERN, n) for n in (1, 2, 3)
    )
    is_request_file = F.col("file_path").endswith(".jsonl")
    zone_date = F.regexp_extract("file_path", _ZONE_PATH_PATTERN, 1)
    landing_date = F.when(
        is_request_file, F.translate(request_date, "/", "-")
    ).otherwise(zone_date)
    return (
        files.filter(F.col("file_path").startswith(f"{container}/"))
        .withColumns(
            {
                "key_id": F.coalesce("filed_key", key_id),
                "device_folder": F.coalesce("filed_device", device),
                "landing_date": landing_date.try_cast("date"),
            }
        )
        .filter(F.col("landing_date").isNotNull())
        .drop("filed_key", "filed_device")
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty `line`. `line_no` is 1-based per file and counts empty lines."""
    lines = (
        files.select(
            "*", F.posexplode(F.split("file_text", "\n")).alias("line_no", "line")
        )
        .filter(F.col("line") != "")
        .withColumn("line_no", F.col("skipped") + F.col("line_no") + 1)
        .drop("file_text", "skipped")
    )
    return repartition_across_cores(lines, "file_path", "line_no")


def parse_raw_events(files: DataFrame) -> DataFrame:
    """Parse each line of the raw files into event fields, which are null unless `is_valid`."""
    lines = split_lines(select_event_files(files, RAW))
    events = with_computed_column(lines, "event", read_event("line"))
    return events.select(
        *lines.columns, F.col("event").isNotNull().alias("is_valid"), "event.*"
    )


def parse_normalized_records(files: DataFrame) -> DataFrame:
    """Parse each line of the normalized files, setting `is_valid` if it is a JSON object.

    Records have their own `key_id` field, so the key from the path is returned as `key_folder`.
    """
    lines = split_lines(select_event_files(files, NORMALIZED)).withColumnRenamed(
        "key_id", "key_folder"
    )
    values = F.transform(
        js.get_members(js.parse_object("line"), NORMALIZED_FIELDS.values()), js.as_text
    )
    fields = F.when(
        _PLAIN_RECORD_PATTERN.fits("line"),
        _PLAIN_RECORD_PATTERN.read("line").cast(make_string_schema(NORMALIZED_FIELDS)),
    ).otherwise(array_to_struct(values, NORMALIZED_FIELDS))

    def parse_field(name: str) -> Column:
        text = F.col("fields")[name]
        return parse_iso_time(text) if NORMALIZED_FIELDS[name].endswith("_t") else text

    return with_computed_column(lines, "fields", fields).select(
        *lines.columns,
        F.col("fields").isNotNull().alias("is_valid"),
        *(parse_field(name).alias(name) for name in NORMALIZED_FIELDS),
    )


def extract_device_id(container: str) -> Column:
    """Return the device id in `line` or `unknown`; null unless `line` is a single JSON object."""
    is_raw = container == RAW
    pattern, fields = (
        (PLAIN_EVENT_SHAPE, EVENT_FIELDS)
        if is_raw
        else (_PLAIN_RECORD_PATTERN, NORMALIZED_FIELDS)
    )
    field = fields["directory_device_id"]
    default_id = F.lit(UNKNOWN_DEVICE)
    full_parse_id = let(
        js.get_members(js.parse_object("line"), [field], any_case=is_raw),
        lambda values: F.when(
            values.isNotNull(), F.coalesce(js.as_string(values[0]), default_id)
        ),
    )
    fast_path_id = F.coalesce(pattern.read("line")[field], default_id)
    return F.when(pattern.fits("line"), fast_path_id).otherwise(full_parse_id)


def parse_legacy_files(files: DataFrame) -> DataFrame:
    """Parse legacy files into date, hour, `key_id`, `client` and `events` (null if corrupt).

    Each record in a landing zone file is treated as a separate file named `PATH#NUMBER`.
    """
    path = F.col("file_path")
    is_zone_file = path.rlike(_LEGACY_ZONE_PATH_PATTERN)
    numbered_path = F.when(
        is_zone_file, F.format_string("%s#%d", path, F.col("skipped") + 1)
    )
    requests = files.filter(
        path.startswith(f"{LEGACY}/")
        & (is_zone_file | path.rlike(_LEGACY_REQUEST_PATH_PATTERN))
    ).select(numbered_path.otherwise(path).alias("file_path"), "file_text")
    date, hour = (
        F.regexp_extract(path, _LEGACY_HOUR_PATTERN, group) for group in (1, 2)
    )
    files_with_metadata = (
        repartition_across_cores(requests, "file_path")
        .withColumns(
            {
                "landing_date": date.try_cast("date"),
                "landing_hour": hour.try_cast("int"),
            }
        )
        .filter(F.col("landing_date").isNotNull())
        .withColumns(split_record("file_text"))
    )
    return with_computed_column(
        files_with_metadata, "events", read_legacy_batch("body")
    ).drop("body")


def explode_legacy_events(parsed_files: DataFrame) -> DataFrame:
    """Explode the output of `parse_legacy_files` to one row per event, skipping corrupt files."""
    metadata_cols = ["landing_date", "landing_hour", "key_id", "client"]
    events = parsed_files.select(
        "file_path",
        *metadata_cols,
        F.posexplode("events").alias("event_index", "event"),
    )
    return events.select(
        "file_path",
        "event_index",
        *metadata_cols,
        "event.event_type",
        "event.observed_at",
        "event.device.user_email",
        "event.device.directory_device_id",
        "event.device.serial_number",
        js.as_string(
            js.get_members(js.parse_object("event.payload"), ["url"])[0]
        ).alias("url"),
    )
