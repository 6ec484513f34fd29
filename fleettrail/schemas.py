"""Input table schemas and field name mappings for the file formats."""

from collections.abc import Iterable, Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def make_string_schema(column_names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return make_schema(**dict.fromkeys(column_names, STRING))


# Declared event fields: maps each column name to its field name in request bodies and raw files.
EVENT_FIELDS = {
    "event_type": "eventType",
    "event_time": "eventTimeUtc",
    "session_id": "sessionId",
    "user_email": "userEmail",
    "directory_device_id": "directoryDeviceId",
    "serial_number": "serialNumber",
    "internal_ip": "internalIp",
    "internal_ip_confidence": "internalIpConfidence",
    "claimed_public_ip": "publicIp",
    "org_unit": "orgUnit",
    "school": "school",
    "url": "url",
    "domain": "domain",
    "title": "title",
    "download_file_name": "downloadFileName",
    "download_mime": "downloadMime",
    "download_danger": "downloadDanger",
    "download_state": "downloadState",
    "extension_version": "extensionVersion",
}

# Hunting record fields: maps each column name to its field name in normalized files.
NORMALIZED_FIELDS = {
    "event_type": "EventType_s",
    "event_time": "EventTimeUtc_t",
    "user_email": "UserEmail_s",
    "directory_device_id": "DirectoryDeviceId_s",
    "device_serial": "DeviceSerial_s",
    "session_id": "SessionId_g",
    "url": "Url_s",
    "domain": "Domain_s",
    "title": "Title_s",
    "download_file_name": "DownloadFileName_s",
    "download_mime": "DownloadMime_s",
    "download_danger": "DownloadDanger_s",
    "download_state": "DownloadState_s",
    "internal_ip": "InternalIp_s",
    "public_ip": "PublicIp_s",
    "attribution_confidence": "AttributionConfidence_s",
    "extension_version": "ExtensionVersion_s",
    "collector_time": "CollectorTimeUtc_t",
    "key_id": "KeyId_s",
    "client_ip": "ClientIp_s",
    "event_category": "EventCategory_s",
}

TABLE_SCHEMAS = {
    "browser_signals": make_schema(
        signal_id=LONG,
        device_key=LONG,
        signal_time=TIMESTAMP,
        signal_type=STRING,
        user_email=STRING,
        ice_candidate=STRING,
        url=STRING,
        title=STRING,
        download_file_name=STRING,
        download_mime=STRING,
        download_danger=STRING,
        download_state=STRING,
    ),
    "managed_devices": make_schema(
        device_key=LONG,
        directory_device_id=STRING,
        serial_number=STRING,
        org_unit=STRING,
        school=STRING,
        extension_version=STRING,
        key_id=STRING,
    ),
    "device_policies": make_schema(
        key_id=STRING,
        shared_secret=STRING,
        batch_size=INT,
        flush_interval_ms=INT,
        collect_titles=BOOLEAN,
        inactivity_timeout_minutes=INT,
    ),
    "collector_settings": make_schema(setting_name=STRING, setting_value=STRING),
    "request_envelopes": make_schema(
        request_id=STRING,
        received_at=TIMESTAMP,
        key_id=STRING,
        ts_header=STRING,
        signature=STRING,
        forwarded_for=STRING,
        azure_client_ip=STRING,
        client=STRING,
        body=STRING,
    ),
    "legacy_envelopes": make_schema(
        request_id=STRING,
        received_at=TIMESTAMP,
        key_id=STRING,
        ts_header=STRING,
        signature=STRING,
        client=STRING,
        body=STRING,
    ),
    "accepted_events": make_schema(
        event_id=LONG,
        request_id=STRING,
        received_at=TIMESTAMP,
        key_id=STRING,
        forwarded_for=STRING,
        azure_client_ip=STRING,
        **{
            name: TIMESTAMP if name == "event_time" else STRING for name in EVENT_FIELDS
        },
        extra_json=STRING,
    ),
    "legacy_events": make_schema(
        received_at=TIMESTAMP,
        event_type=STRING,
        observed_at=TIMESTAMP,
        payload=STRING,
        device=make_schema(
            directory_device_id=STRING, serial_number=STRING, user_email=STRING
        ),
    ),
    "stored_sessions": make_schema(
        session_id=STRING,
        directory_device_id=STRING,
        device_serial=STRING,
        user_email=STRING,
        session_start_time=TIMESTAMP,
        last_seen=TIMESTAMP,
        internal_ip=STRING,
        public_ip=STRING,
        attribution_confidence=STRING,
        extension_version=STRING,
        org_unit=STRING,
        school=STRING,
        is_active=BOOLEAN,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    "stored_activity": make_schema(
        activity_id=LONG,
        session_id=STRING,
        directory_device_id=STRING,
        user_email=STRING,
        event_type=STRING,
        event_time=TIMESTAMP,
        url=STRING,
        domain=STRING,
        title=STRING,
        download_file_name=STRING,
        download_mime=STRING,
        download_danger=STRING,
        download_state=STRING,
        internal_ip=STRING,
        public_ip=STRING,
        correlation_id=STRING,
        created_at=TIMESTAMP,
    ),
    "landed_files": make_schema(file_path=STRING, file_text=STRING),
    "landing_log": make_schema(
        file_path=STRING,
        request_id=STRING,
        received_at=TIMESTAMP,
        forwarded_for=STRING,
        azure_client_ip=STRING,
    ),
    "address_lookups": make_schema(
        lookup_id=LONG, seen_at=TIMESTAMP, internal_ip=STRING, public_ip=STRING
    ),
}

SESSIONS_SCHEMA = TABLE_SCHEMAS["stored_sessions"]
ACTIVITY = TABLE_SCHEMAS["stored_activity"]


def project_schema(table_name: str, column_names: Sequence[str]) -> StructType:
    """Return the schema of the selected columns of an input table, in the given order."""
    return StructType([TABLE_SCHEMAS[table_name][name] for name in column_names])
