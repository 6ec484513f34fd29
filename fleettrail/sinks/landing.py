"""Immutable gzipped landing zones: events by key, device and day; legacy bodies by day and hour."""

import datetime
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleettrail.concurrency import run_concurrently
from fleettrail.folders import Folder
from fleettrail.functions import strict_json as js
from fleettrail.functions.binding import with_computed_column
from fleettrail.functions.folder_names import (
    bucket_contains_device,
    is_mixed_bucket,
    encode_key_folder,
    decode_key_folder,
)
from fleettrail.functions.legacy_records import (
    RECORD_SEPARATOR,
    split_record,
    unescape,
    serialize_record,
)
from fleettrail.functions.times import utc_date, utc_hour
from fleettrail.functions.wire import write_raw_event
from fleettrail.operators.filing import PARTITION_COLUMNS
from fleettrail.schemas import (
    DATE,
    EVENT_FIELDS,
    INT,
    NORMALIZED_FIELDS,
    STRING,
    make_schema,
    make_string_schema,
)
from fleettrail.scratch import materialize
from fleettrail.sinks.loads import LoadDirectory
from fleettrail.sinks.tables import empty_dataframe
from fleettrail.vocabulary import UNKNOWN_DEVICE

_DEVICE = "directory_device_id"


class _TextZone(LoadDirectory):
    _SEPARATOR = "\n"
    _WRITE_OPTIONS = {
        # Repeated field names make uncompressed text many times larger than equivalent Parquet.
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        # Gzip is not splittable, so each file is read by a single task.
        "maxRecordsPerFile": "100000",
    }

    def _write_text(self, records: DataFrame, path: str) -> None:
        """Write the `value` column as text, partitioned by all other columns."""
        (
            records.write.mode("append")
            .options(**self._WRITE_OPTIONS)
            .partitionBy(*records.drop("value").columns)
            .text(path, lineSep=self._SEPARATOR)
        )

    def _read_text(self, schema: StructType, paths: list[str]) -> DataFrame:
        """Read the columns in `schema`, plus each record's source file URI as `file_path`."""
        # With no partition directories, Spark would look for the partition columns in the text.
        if not any(
            "=" in name for path in paths for name in Folder(self.spark, path).names()
        ):
            return empty_dataframe(
                self.spark, StructType([*schema, *make_schema(file_path=STRING)])
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        records = reader.text(paths, lineSep=self._SEPARATOR)
        return records.select(*schema.names, "_metadata.file_path")

    def _numbered(
        self, schema: StructType, date_col: str, since: datetime.date | None
    ) -> DataFrame:
        """Read the records, adding each one's zero-based offset within its file as `skipped`.

        A single task reads each gzipped file sequentially, so its records get consecutive IDs.
        """
        records = self._read_text(schema, self._paths())
        records = records.filter(F.col(date_col) >= since) if since else records
        records = materialize(
            records.withColumn("skipped", F.monotonically_increasing_id())
        )
        first_ids = materialize(
            records.groupBy("file_path").agg(F.min("skipped").alias("first"))
        )
        offset = (F.col("skipped") - F.col("first")).cast("int")
        return (
            records.join(first_ids, "file_path")
            .withColumn("skipped", offset)
            .drop("first")
        )


class LandingZone(_TextZone, ABC):
    """JSON Lines under `load=.../key=.../devices=.../landing_date=.../`, clustered by device.

    An event is partitioned by the device of the first event in its request, which nearly always
    matches the device in its own line. Requests where they differ go to `devices=mixed-...`, and
    the load's small `_mixed` index table records the key and device assigned to each such line.
    """

    # Maps each declared field's column name to its JSON field name.
    fields: Mapping[str, str]

    _PLACE = make_schema(key=STRING, devices=STRING, landing_date=DATE)
    _LINES = StructType([*make_schema(value=STRING), *_PLACE])
    _MIXED = StructType(
        [*_PLACE, *make_schema(digest=STRING, key_id=STRING, device_folder=STRING)]
    )
    _SAME_LINE = [*PARTITION_COLUMNS, "digest"]
    # Undeclared fields may hold numbers of any length.
    _JSON_OPTIONS = {"maxNumLen": str(2**31 - 1)}

    @abstractmethod
    def line(self) -> Column:
        """Return an expression that serializes a row as a JSON line."""

    def land(
        self,
        events: DataFrame,
        load_id: str | None = None,
        mixed_events: DataFrame | None = None,
    ) -> None:
        """Write one line for each row produced by `partition_events`.

        If the mixed-bucket rows are already available, pass them as `mixed_events` to save a scan.
        """
        line = self.line()
        lines = events.withColumn("value", line).sortWithinPartitions(
            *PARTITION_COLUMNS, "device_folder", "received_at", "request_id", "event_id"
        )
        mixed_events = (
            events.filter(is_mixed_bucket("devices"))
            if mixed_events is None
            else mixed_events
        )
        mixed_events = self._with_digest(mixed_events.withColumn("value", line))

        def write_load(path: str) -> None:
            run_concurrently(
                self.spark,
                lambda: self._write_text(lines.select(*self._LINES.names), path),
                lambda: mixed_events.select(*self._MIXED.names).write.parquet(
                    f"{path}/_mixed"
                ),
            )

        self.commit(load_id, write_load)

    def folder(self, load_id: str) -> Column:
        """Return an expression for a row's partition directory within the given load."""
        segments = (F.concat_ws("=", F.lit(name), name) for name in PARTITION_COLUMNS)
        return F.concat_ws("/", F.lit(self.find(load_id).path), *segments)

    def read(
        self,
        *load_ids: str,
        key_id: str | None = None,
        device_folder: str | None = None,
        landing_date: datetime.date | None = None,
        fields: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read the given loads, or all loads by default.

        Returns `key_id`, `device_folder`, `landing_date`, `line` and `fields`, a struct of the
        requested fields (all declared fields by default) as strings. Filtering by key, device or
        date prunes partitions.
        """
        paths = self._paths(*load_ids)
        partition_filter = F.lit(True)
        if key_id is not None:
            partition_filter &= F.col("key") == encode_key_folder(F.lit(key_id))
        if device_folder is not None:
            partition_filter &= bucket_contains_device("devices", device_folder)
        if landing_date is not None:
            partition_filter &= F.col("landing_date") == landing_date
        lines = (
            self._read_text(self._LINES, paths)
            .drop("file_path")
            .filter(partition_filter)
        )
        # Identical lines can be assigned to different devices; `_mixed` has one row per occurrence.
        resolved_mixed = self._with_digest(
            lines.filter(is_mixed_bucket("devices")).distinct()
        ).join(self._read_mixed(paths).filter(partition_filter), self._SAME_LINE)
        events = self._with_filing(lines, resolved_mixed, fields or self.fields).select(
            "key_id",
            "device_folder",
            "landing_date",
            F.col("value").alias("line"),
            "fields",
        )
        return (
            events
            if device_folder is None
            else events.filter(events.device_folder == device_folder)
        )

    def read_numbered(self, since: datetime.date | None = None) -> DataFrame:
        """Read lines as `file_text`, with file path, offset, `filed_key` and `filed_device`."""
        lines = self._numbered(self._LINES, "landing_date", since)

        def number_duplicates(df: DataFrame, *order_by: str) -> DataFrame:
            window = Window.partitionBy(*self._SAME_LINE).orderBy(*order_by)
            return df.withColumn("copy", F.row_number().over(window))

        mixed_lines = self._with_digest(lines.filter(is_mixed_bucket("devices")))
        resolved_mixed = number_duplicates(mixed_lines, "file_path", "skipped").join(
            number_duplicates(
                self._read_mixed(self._paths()), "device_folder", "key_id"
            ),
            [*self._SAME_LINE, "copy"],
            "left",
        )
        renames = {
            "value": "file_text",
            "key_id": "filed_key",
            "device_folder": "filed_device",
        }
        events = self._with_filing(lines, resolved_mixed, ())
        return events.select("file_path", "skipped", *renames).withColumnsRenamed(
            renames
        )

    def _read_mixed(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self._MIXED)
        return self.spark.read.schema(self._MIXED).parquet(
            *(f"{p}/_mixed/p*" for p in paths)
        )

    def _with_filing(
        self, lines: DataFrame, resolved_mixed: DataFrame, field_names: Iterable[str]
    ) -> DataFrame:
        """Add the `fields`, `key_id` and `device_folder` columns.

        `resolved_mixed` holds the mixed-bucket lines, already joined to their key and device.
        """
        is_mixed = is_mixed_bucket("devices")
        fields = {name: self.fields[name] for name in (*field_names, _DEVICE)}
        declared_fields = F.from_json(
            "value", make_string_schema(fields.values()), self._JSON_OPTIONS
        )
        parsed = with_computed_column(
            lines.filter(~is_mixed).unionByName(
                resolved_mixed, allowMissingColumns=True
            ),
            "fields",
            declared_fields.cast(make_string_schema(fields)),
        )
        device = F.coalesce("device_folder", f"fields.{_DEVICE}", F.lit(UNKNOWN_DEVICE))
        key_id = F.coalesce("key_id", decode_key_folder("key"))
        return parsed.withColumns({"key_id": key_id, "device_folder": device})

    @staticmethod
    def _with_digest(lines: DataFrame) -> DataFrame:
        return lines.withColumn("digest", F.sha2("value", 256))


class RawZone(LandingZone):
    """Landing zone for events as they were sent, including undeclared fields."""

    fields = EVENT_FIELDS

    def line(self) -> Column:
        return write_raw_event()


class NormalizedZone(LandingZone):
    """Landing zone for the hunting records produced by `normalize`."""

    fields = NORMALIZED_FIELDS

    def line(self) -> Column:
        return js.serialize_object(NORMALIZED_FIELDS)

    def read_records(self) -> DataFrame:
        """Read all records with their fields cast to the hunting table's types."""
        timestamp_cols = [
            name for name, field in self.fields.items() if field.endswith("_t")
        ]
        records = self.read().select("fields.*")
        return records.withColumns(
            {name: F.col(name).try_cast("timestamp") for name in timestamp_cols}
        )


class LegacyLandingZone(_TextZone):
    """Request bodies with key and client in `load=.../dt=.../hour=.../`; see `legacy_records`."""

    _SEPARATOR = RECORD_SEPARATOR
    _RECORDS = make_schema(value=STRING, dt=DATE, hour=INT)

    def land(self, requests: DataFrame, load_id: str) -> None:
        records = requests.select(
            utc_date("received_at").alias("dt"),
            F.format_string("%02d", utc_hour("received_at")).alias("hour"),
            serialize_record().alias("value"),
        ).hint("rebalance", "dt", "hour")
        self.commit(load_id, lambda path: self._write_text(records, path))

    def read_numbered(self, since: datetime.date | None = None) -> DataFrame:
        """Read records as `file_text`, with file path and offset."""
        records = self._numbered(self._RECORDS, "dt", since)
        return records.select("file_path", "skipped", F.col("value").alias("file_text"))

    def read(self) -> DataFrame:
        """Return one row per request body, with its landing date, hour, key and client."""
        records = self._read_text(self._RECORDS, self._paths()).withColumns(
            split_record("value")
        )
        return records.select(
            F.col("dt").alias("landing_date"),
            F.col("hour").alias("landing_hour"),
            unescape("key_id").alias("key_id"),
            unescape("client").alias("client"),
            "body",
        )
