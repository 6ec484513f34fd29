"""Parsers for the legacy collector's request bodies and payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.functions import plain_json as plain
from fleettrail.functions import strict_json as js
from fleettrail.functions.binding import array_to_struct, built_once, let
from fleettrail.functions.times import parse_iso_time
from fleettrail.functions.wire import null_if_any_null, extract_events
from fleettrail.schemas import make_string_schema

# JSON field names for a legacy event, its device, and the payload values extracted as columns.
_EVENT_FIELDS = ("type", "observedAt", "payload", "device")
_DEVICE_FIELDS = {
    "directory_device_id": "directoryDeviceId",
    "serial_number": "serialNumber",
    "user_email": "userEmail",
}
PAYLOAD_FIELDS = {
    "url": "url",
    "title": "title",
    "download_state": "state",
    "download_danger": "danger",
}

_PLAIN_EVENT_SHAPE = plain.object_shape(
    {
        "type": plain.STRING,
        "observedAt": plain.STRING,
        "payload": plain.flat_object_shape("string"),
        "device": plain.object_shape(
            dict.fromkeys(_DEVICE_FIELDS.values(), plain.OPTIONAL_STRING)
        ),
    }
)
_PLAIN_BATCH_SHAPE = plain.object_shape(
    {"events": plain.array_shape(_PLAIN_EVENT_SHAPE)}
)
_PLAIN_PAYLOAD_SHAPE = plain.flat_object_shape(
    make_string_schema(PAYLOAD_FIELDS.values()).simpleString()
)


@built_once
def read_legacy_batch(body: str) -> Column:
    """Parse a legacy body into an array of events, or null if any part is malformed.

    Each event is a struct of `event_type`, `observed_at`, `payload` (JSON text) and `device`.
    Unlike in the current format, an object without `events` is malformed.
    """
    plain_events = F.transform(
        _PLAIN_BATCH_SHAPE.read(body)["events"], _parse_plain_event
    )
    generic_events = F.transform(
        extract_events(body, if_absent=F.lit(None)), _parse_generic_event
    )
    return null_if_any_null(
        F.when(_PLAIN_BATCH_SHAPE.fits(body), plain_events).otherwise(generic_events)
    )


def _parse_plain_event(fields: Column) -> Column:
    def build_event(observed_at: Column) -> Column:
        event = F.struct(
            F.coalesce(fields["type"], F.lit("")).alias("event_type"),
            observed_at.alias("observed_at"),
            fields["payload"].alias("payload"),
            fields["device"].cast(make_string_schema(_DEVICE_FIELDS)).alias("device"),
        )
        return F.when(fields["observedAt"].isNull() | observed_at.isNotNull(), event)

    return let(parse_iso_time(fields["observedAt"]), build_event)


def _parse_generic_event(members: Column) -> Column:
    def build_event(values: Column) -> Column:
        event_type, observed_at, payload, device = (
            values[index] for index in range(len(_EVENT_FIELDS))
        )
        event = F.struct(
            F.when(event_type.isNull(), "")
            .otherwise(js.as_string(event_type))
            .alias("event_type"),
            parse_iso_time(js.as_string(observed_at)).alias("observed_at"),
            F.when(js.is_object(payload), js.as_text(payload)).alias("payload"),
            js.get_string_members(js.as_object(device), _DEVICE_FIELDS).alias("device"),
        )

        def validate_event(parsed: Column) -> Column:
            is_valid = (
                js.is_optional_string(event_type)
                & (observed_at.isNull() | parsed["observed_at"].isNotNull())
                & (payload.isNull() | parsed["payload"].isNotNull())
                & (device.isNull() | parsed["device"].isNotNull())
            )
            return F.when(is_valid, parsed)

        return let(event, validate_event)

    return F.when(
        members.isNotNull(),
        let(js.get_members(members, _EVENT_FIELDS, any_case=True), build_event),
    )


@built_once
def read_payload(payload: str) -> Column:
    """Parse a payload into a struct of `PAYLOAD_FIELDS`, formatted for the hunting table.

    Strings are unquoted, booleans become `True` or `False`, and other values remain JSON text.
    """

    def format_value(value: Column) -> Column:
        return (
            F.when(value == "true", "True")
            .when(value == "false", "False")
            .otherwise(js.as_text(value))
        )

    plain_fields = _PLAIN_PAYLOAD_SHAPE.read(payload).cast(
        make_string_schema(PAYLOAD_FIELDS)
    )
    values = F.transform(
        js.get_members(js.parse_object(payload), PAYLOAD_FIELDS.values()), format_value
    )
    return F.when(_PLAIN_PAYLOAD_SHAPE.fits(payload), plain_fields).otherwise(
        array_to_struct(values, PAYLOAD_FIELDS)
    )
