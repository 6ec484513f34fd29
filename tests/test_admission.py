"""Tests for the collectors' request validation. All secrets are dummy test values."""

import base64
import json

import pytest

from fleettrail.operators import admission
from fleettrail.operators.admission import AdmissionRules
from fleettrail.operators.packing import pack_batches
from fleettrail.plans.admission import batch_parse, request_admission
from fleettrail.plans.collection import ingest_requests, pack_signed_batches
from fleettrail.schemas import EVENT_FIELDS
from fleettrail.sinks.errors import ErrorTable
from tests.brute_force import sign
from tests.support import (
    make_accepted_events,
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_rows,
    session_id,
    collect_sorted_tuples,
)

SECRET = b"made-up secret"
ENCODED_SECRET = base64.b64encode(SECRET).decode()
SETTINGS = [
    {"setting_name": name, "setting_value": ENCODED_SECRET}
    for name in ("HMAC_KEYS__key", "HmacKeys__key")
]
LOGIN = {"eventType": "LOGIN", "eventTimeUtc": "2025-09-20T12:00:00Z"}


def request(request_id, *events, body=None, age=0, **overrides):
    body = json.dumps({"events": events}) if body is None else body
    ts_header = str(int(timestamp_at(seconds=-age).timestamp()))
    signed_fields = {
        "ts_header": ts_header,
        "signature": sign(SECRET, ts_header, body),
        "body": body,
    }
    return {
        "request_id": request_id,
        "received_at": timestamp_at(),
        "key_id": "key",
        **signed_fields,
        **overrides,
    }


@pytest.fixture
def verdicts(spark):
    def validate(*requests, **rules):
        validated_df = admission.validate_requests(
            create_df(spark, "request_envelopes", requests),
            create_df(spark, "collector_settings", SETTINGS),
            AdmissionRules(**rules),
        )
        return {
            request_id: result
            for request_id, *result in collect_sorted_tuples(
                validated_df, "request_id", "status", "error"
            )
        }

    return validate


def test_first_failed_check_determines_response(verdicts):
    assert verdicts(
        request("sound", LOGIN),
        request("at the skew limit", LOGIN, age=300),
        request("stale", LOGIN, age=600, signature="forged"),
        request("no header", body="x" * 999, signature=" "),
        request("too large", body="x" * 101, signature="forged"),
        request("at the size limit", body="x" * 100),
        request("forged", body="broken", signature="forged"),
        request("tampered", LOGIN) | {"body": json.dumps({"events": [LOGIN]}).lower()},
        request("other key", LOGIN, key_id="Key"),
        request("empty"),
        max_body_bytes=100,
    ) == {
        "sound": [202, None],
        "at the skew limit": [202, None],
        "stale": [401, "X-Timestamp exceeds allowed skew."],
        "no header": [400, "Missing required headers"],
        "too large": [413, "Payload exceeds MAX_BODY_BYTES"],
        "at the size limit": [400, "Invalid JSON"],
        "forged": [401, "Invalid signature."],
        "tampered": [401, "Invalid signature."],
        "other key": [401, "Unknown key id."],
        "empty": [400, "Batch empty"],
    }


def test_event_type_and_time_are_required_only_in_strict_mode(verdicts):
    requests = [
        request("no type", LOGIN, {}),
        request("no time", {"eventType": "LOGIN"}),
    ]
    assert verdicts(*requests) == {"no type": [202, None], "no time": [202, None]}
    assert verdicts(*requests, strict=True) == {
        "no type": [400, "Event at index 1 is missing EventType."],
        "no time": [400, "Event at index 0 is missing EventTime."],
    }


def test_rate_limit_allows_burst_of_thirty_requests_per_key(spark):
    burst = [request(f"burst {i:02d}") for i in range(31)]
    other_requests = [
        request("other key", key_id="other"),
        request("too soon", received_at=timestamp_at(microseconds=99_999)),
        request("refilled", received_at=timestamp_at(microseconds=100_000)),
    ]
    limiter = admission.apply_rate_limit(
        create_df(spark, "request_envelopes", burst + other_requests)
    )
    assert collect_sorted_tuples(limiter.refused(), "request_id") == [
        ("burst 30",),
        ("too soon",),
    ]


def test_token_bucket_state_carries_over_only_to_later_requests(spark):
    burst_df = create_df(
        spark, "request_envelopes", [request(str(i)) for i in range(30)]
    )
    bucket_levels_df = admission.apply_rate_limit(burst_df).levels()
    for received_at, allowed in (
        (timestamp_at(milliseconds=50), False),
        (timestamp_at(days=-1), True),
    ):
        next_batch_df = create_df(
            spark, "request_envelopes", [request("next", received_at=received_at)]
        )
        decisions_df = admission.apply_rate_limit(
            next_batch_df, carried=bucket_levels_df
        ).decisions()
        assert collect_sorted_tuples(decisions_df, "allowed") == [(allowed,)]


def test_legacy_requests_use_legacy_validation_rules(spark):
    valid_request = request("sound", {"type": "HEARTBEAT"})
    requests = [
        valid_request,
        valid_request
        | {"request_id": "padded", "signature": valid_request["signature"] + " "},
        request("empty"),
        request("no events field", body="{}"),
    ]
    validated_df = admission.validate_legacy_requests(
        create_df(spark, "legacy_envelopes", requests),
        create_df(spark, "collector_settings", SETTINGS),
    )
    expected_statuses = {
        "sound": 202,
        "padded": 401,
        "empty": 400,
        "no events field": 500,
    }
    assert (
        dict(collect_sorted_tuples(validated_df, "request_id", "status"))
        == expected_statuses
    )


def test_fallback_keys_json_is_ignored_if_any_value_is_not_a_string(spark):
    settings = [
        {"setting_name": "HMAC_KEYS_JSON", "setting_value": '{"key":"abcd","other":1}'}
    ]
    usage_df = admission.signing_key_usage(
        create_df(spark, "collector_settings", settings),
        create_df(spark, "request_envelopes", [request("r")]),
    )
    assert collect_sorted_tuples(usage_df, "key_id", "tier") == [("key", "UNKNOWN")]


def test_packed_batches_pass_validation_and_round_trip_events(spark):
    event = {
        "event_time": timestamp_at(microseconds=7),
        "session_id": session_id(1),
        "title": 'é"\\\n😀',
    }
    events_df = create_df(
        spark, "accepted_events", make_accepted_events(*[event, {"url": ""}] * 3)
    )
    policy = {"key_id": "key", "shared_secret": ENCODED_SECRET, "batch_size": 4}
    batches = collect_rows(
        pack_batches(events_df, create_df(spark, "device_policies", [policy]))
    )
    requests = [
        request(
            str(b["batch_no"]),
            body=b["body"],
            ts_header=b["ts_header"],
            signature=b["signature"],
        )
        for b in batches
    ]
    validated_df = admission.validate_requests(
        create_df(spark, "request_envelopes", requests),
        create_df(spark, "collector_settings", SETTINGS),
    )
    assert collect_sorted_tuples(validated_df, "status", "event_count") == [
        (202, 2),
        (202, 4),
    ]
    assert_same_rows(
        admission.explode_events(validated_df).select(*EVENT_FIELDS),
        events_df.select(*EVENT_FIELDS),
    )


def test_outbox_packed_twice_is_ingested_once(spark, data, output):
    data_dir = data(
        accepted_events=make_accepted_events({}, {}, {}, {"key_id": "no policy"}),
        device_policies=[
            {"key_id": "key", "shared_secret": ENCODED_SECRET, "batch_size": 2}
        ],
        collector_settings=SETTINGS,
    )
    for _ in range(2):
        pack_signed_batches(spark, data_dir, output)
    receipts_df = ingest_requests(spark, data_dir, requests_path=f"{output}/outbox")
    assert collect_sorted_tuples(receipts_df, "status", "hunting_writes") == [
        (202, 1),
        (202, 2),
    ]


def test_rejected_requests_are_logged_once(spark, data, output):
    requests = [request("sound", LOGIN), request("empty")]
    data_dir = data(request_envelopes=requests, collector_settings=SETTINGS)
    for _ in range(2):
        request_admission(spark, data_dir, output)
    assert collect_sorted_tuples(ErrorTable(spark, f"{output}/errors").read(), "*") == [
        (timestamp_at(), "empty", "Admission", "400", "Batch empty", None)
    ]


def test_malformed_requests_are_quarantined_with_full_payload(spark, data, output):
    batch_parse(
        spark,
        data(request_envelopes=[request("a", LOGIN), request("b", body="{")]),
        output,
    )
    quarantine_df = ErrorTable(spark, f"{output}/quarantine").read()
    assert collect_sorted_tuples(quarantine_df, "correlation_id", "payload") == [
        ("b", "{")
    ]
