"""Parsing and serialization of the current collector's request bodies and event objects.

An event object's declared fields must be absent, null or strings, and their names are matched
case-insensitively. Its time must be an ISO timestamp and its session ID a UUID. It is parsed into
a struct of the declared fields, followed by the undeclared ones as `extra_names` and `extra_json`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleettrail.functions import plain_json as plain
from fleettrail.functions import strict_json as js
from fleettrail.functions.binding import built_once, let
from fleettrail.functions.ids import is_uuid
from fleettrail.functions.times import parse_iso_time
from fleettrail.schemas import EVENT_FIELDS, STRING, make_string_schema

PLAIN_EVENT_SHAPE = plain.object_shape(
    dict.fromkeys(EVENT_FIELDS.values(), plain.OPTIONAL_STRING)
)
_PLAIN_BATCH_SHAPE = plain.object_shape(
    {"events": plain.array_shape(PLAIN_EVENT_SHAPE)}
)


@built_once
def read_event(text: str) -> Column:
    """Parse `text` into an event struct; return null unless it is exactly one valid event object."""
    return F.when(
        PLAIN_EVENT_SHAPE.fits(text), _parse_plain_event(PLAIN_EVENT_SHAPE.read(text))
    ).otherwise(let(js.parse_object(text), _parse_generic_event))


@built_once
def read_batch(body: str) -> Column:
    """Parse a `{"events": [...]}` body into an array of events, or null if any part is malformed.

    A null document, or an object whose `events` is absent or null, is treated as an empty batch.
    """
    plain_objects = F.coalesce(_PLAIN_BATCH_SHAPE.read(body)["events"], F.array())
    return null_if_any_null(
        F.when(
            _PLAIN_BATCH_SHAPE.fits(body),
            F.transform(plain_objects, _parse_plain_event),
        ).otherwise(
            F.transform(
                extract_events(body, if_absent=F.lit("[]")), _parse_generic_event
            )
        )
    )


def _parse_plain_event(fields: Column) -> Column:
    empty_names = F.array().cast(ArrayType(STRING))
    null_json = F.lit(None).cast(STRING)
    return _build_typed_event(fields, empty_names, null_json)


def _parse_generic_event(members: Column) -> Column:
    extras = js.drop_members(members, EVENT_FIELDS.values())
    extra_json = F.concat(F.lit("{"), js.serialize_members(extras), F.lit("}"))
    return _build_typed_event(
        js.get_string_members(members, EVENT_FIELDS),
        js.member_names(extras),
        extra_json,
    )


def _build_typed_event(
    fields: Column, extra_names: Column, extra_json: Column
) -> Column:
    """Build a typed event from a struct of strings in declared order, or null if any is invalid."""

    def validate_and_build(raw_event: Column, event_time: Column) -> Column:
        session_id = raw_event["session_id"]
        is_valid = (raw_event["event_time"].isNull() | event_time.isNotNull()) & (
            session_id.isNull() | is_uuid(session_id)
        )
        event = (
            raw_event.withField("event_time", event_time)
            .withField("session_id", F.lower(session_id))
            .withField("extra_names", extra_names)
            .withField("extra_json", extra_json)
        )
        return F.when(is_valid, event)

    return let(
        fields.cast(make_string_schema(EVENT_FIELDS)),
        lambda raw: let(
            parse_iso_time(raw["event_time"]), lambda ts: validate_and_build(raw, ts)
        ),
    )


def extract_events(body: str, if_absent: Column) -> Column:
    """Return the members of each object in the body's `events` array, or null if it has none."""

    def get_events_json(members: Column) -> Column:
        value = js.get_members(members, ["events"], any_case=True)[0]
        return F.when(members.isNotNull(), F.coalesce(value, if_absent))

    value = F.when(js.is_null_document(body), "null").otherwise(
        let(js.parse_object(body), get_events_json)
    )
    return let(
        value, lambda text: js.as_objects(F.when(text == "null", "[]").otherwise(text))
    )


def null_if_any_null(events: Column) -> Column:
    """Return the array, or null if any element is null, so one invalid event rejects the batch."""
    return let(events, lambda array: F.when(F.forall(array, F.isnotnull), array))


@built_once
def write_event() -> Column:
    """Serialize the row's declared fields as a JSON event object."""
    return js.serialize_object(EVENT_FIELDS)


@built_once
def write_raw_event() -> Column:
    """Serialize the row as a JSON event object, including the undeclared fields in `extra_json`."""
    extras = js.serialize_members(
        js.drop_members(js.parse_object("extra_json"), EVENT_FIELDS.values())
    )
    # The last declared field is a string or null, so only the closing brace is trimmed.
    json_prefix = F.rtrim(write_event(), F.lit("}"))
    merged_json = F.concat(F.concat_ws(",", json_prefix, extras), F.lit("}"))
    return F.when(F.col("extra_json").isNull(), write_event()).otherwise(merged_json)
