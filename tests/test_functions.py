"""Unit tests for column expressions. All secrets and malformed strings are synthetic."""

import base64
import datetime
import json
import time
import uuid

import pytest
from pyspark.sql import functions as F

from fleettrail.functions import network, signing, text, times
from fleettrail.functions import strict_json as js
from fleettrail.functions.events import attribution_confidence, event_category
from fleettrail.functions.ids import stable_uuid
from fleettrail.functions.wire import read_batch
from tests.brute_force import sign
from tests.support import (
    make_accepted_events,
    create_df,
    collect_rows,
    session_id,
    collect_sorted_tuples,
)


@pytest.fixture
def check(spark):
    """Assert that an expression on a string column maps each key of `cases` to its value."""

    def assert_expression(expression, cases):
        input_df = spark.createDataFrame([(case,) for case in cases], "given string")
        results = collect_rows(
            input_df.withColumn("result", expression(F.col("given")))
        )
        assert {row["given"]: row["result"] for row in results} == cases

    return assert_expression


def test_is_blank_matches_unicode_whitespace(check):
    blank_cases = dict.fromkeys([None, "", " \t\n", "\u00a0\u3000\u0085"], True)
    check(text.is_blank, blank_cases | dict.fromkeys([" a ", "\u200b", "\x1f"], False))


def test_trim_space_preserves_inner_whitespace(check):
    check(text.trim_space, {"\u00a0 a\nb\t": "a\nb", " ": "", "x": "x", None: None})


def test_length_counts_utf16_code_units(check):
    check(text.utf16_length, {"é": 1, "😀 ": 3, "": 0, None: None})


def test_parse_iso_time_accepts_only_valid_timestamps(check):
    expected_time = datetime.datetime(2025, 9, 20, 10, tzinfo=datetime.UTC)
    valid = {
        "2025-09-20T10:00:00": expected_time,
        "2025-09-20T15:30:00+05:30": expected_time,
        "2025-09-20T10:00:00.9999999Z": expected_time.replace(microsecond=999_999),
    }
    invalid = [
        "2025-09-20",
        "2025-02-29T10:00:00",
        "2025-09-20T10:00:00Z\n",
        "now",
        "",
        None,
    ]
    check(times.parse_iso_time, valid | dict.fromkeys(invalid))


def test_utc_date_and_hour_handle_offsets_and_pre_epoch_timestamps(check):
    def format_date_and_hour(col):
        timestamp = col.cast("timestamp")
        return F.concat_ws(
            " ", times.utc_date(timestamp), times.utc_hour(timestamp).cast("string")
        )

    cases = {
        "1969-12-31T23:59:59.5Z": "1969-12-31 23",
        "2025-09-20T01:00:00+02:00": "2025-09-19 23",
    }
    check(format_date_and_hour, cases)


def test_extracts_host_from_url(check):
    hosts = {
        "https://Example.test:8443/a b": "Example.test",
        "http://u:p@w@host.test:/x@y": "host.test",
        "http://[::1]:80?q": "[::1]",
        "app+x://bücher.test#é": "bücher.test",
    }
    check(
        network.url_host,
        hosts | dict.fromkeys(["about:blank", "file:///x", "http://:80", None]),
    )


def test_private_ip_addresses_have_high_confidence(check):
    cases = {
        **dict.fromkeys(
            ["udp 10.0.0.1 8.8.8.8", "172.16.0.1", "172.31.0.1", "192.168.1.1"], "HIGH"
        ),
        **dict.fromkeys(
            ["8.8.8.8 10.0.0.1", "172.15.0.1", "172.32.0.1", "110.0.0.1"], "LOW"
        ),
        **dict.fromkeys(["host.local", "1.2.3", None], "UNAVAILABLE"),
    }
    check(
        lambda col: network.address_confidence(network.extract_first_ipv4(col)), cases
    )


def test_derives_attribution_confidence_and_event_category(spark):
    attributed_event = {
        "user_email": "a",
        "directory_device_id": "d",
        "session_id": session_id(1),
    }
    events = make_accepted_events(
        attributed_event | {"event_type": "NAVIGATION"},
        attributed_event
        | {"event_type": "DOWNLOAD", "session_id": None, "serial_number": "S"},
        attributed_event | {"event_type": "navigation", "directory_device_id": " "},
        attributed_event | {"user_email": "\t", "serial_number": "S"},
    )
    classified_df = create_df(spark, "accepted_events", events).withColumns(
        {"confidence": attribution_confidence(), "category": event_category()}
    )
    assert collect_sorted_tuples(
        classified_df, "event_id", "confidence", "category"
    ) == [
        (1, "HIGH", "ACTIVITY"),
        (2, "MEDIUM", "ACTIVITY"),
        (3, "LOW", "SESSION"),
        (4, "LOW", "SESSION"),
    ]


def test_stable_ids_are_distinct_uuids(spark):
    ids = [
        row.id
        for row in spark.range(50).select(stable_uuid("x", "id").alias("id")).collect()
    ]
    assert len(set(ids)) == 50
    assert all(
        str(uuid.UUID(value)) == value and uuid.UUID(value).version == 3
        for value in ids
    )


def test_base64_must_be_padded(check):
    valid = {"YQ==": b"a", "Y W\r\n\tJj": b"abc", "": b""}
    check(
        signing.decode_base64,
        valid | dict.fromkeys(["abc", "a=bc", "a===", "ab-_", None]),
    )


def test_request_signature_matches_stdlib_hmac(check):
    def compute_signature(col):
        key = signing.signing_key(signing.decode_base64(col))
        return signing.request_signature(key, F.lit("17"), F.lit("bödy"))

    secrets = [bytes(range(length)) for length in (0, 1, 63, 64, 65, 200)]
    check(
        compute_signature,
        {base64.b64encode(s).decode(): sign(s, "17", "bödy") for s in secrets},
    )


def test_parse_object_accepts_only_a_single_strict_json_object(check):
    valid = ["{}", ' {"a" : [1, {"b": null}]}\n', '{"end":0}', '{"a":1,"a":2}']
    invalid = [
        '{"a":1} x',
        '{"a":1}}',
        "{},{}",
        '{},{"end":0}]',
        "{1:2}",
        '{"a":01}',
        '{"a":NaN}',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(
        [*invalid, "[]", "null", "", None], False
    )
    check(lambda col: js.parse_object(col).isNotNull(), cases)


def test_serialize_members_preserves_types_and_number_formatting(check):
    members = [
        '"a":"1","b":1.50,"c":[1e3,":",{"d":"2:"}]',
        '"":null,"q\\"":"]\\\\","t":true',
    ]
    check(
        lambda col: js.serialize_members(js.parse_object(col)),
        {f"{{{m}}}": m for m in members},
    )


def test_malicious_bodies_parse_in_linear_time(spark):
    size = 1_000_000
    wide_body = json.dumps({"events": [{f"f{n}": n for n in range(size // 20)}]})
    bodies = [
        '"' + '\\"' * size,
        '{"a":' + "1" * size + ":",
        "[" * size,
        " " * size,
        wide_body,
    ]
    bodies_df = spark.createDataFrame(
        list(enumerate(bodies)), "number int, body string"
    )
    start_time = time.monotonic()
    sizes_df = bodies_df.withColumn("size", F.array_size(read_batch("body")))
    assert [size for _, size in collect_sorted_tuples(sizes_df, "number", "size")] == [
        None
    ] * 4 + [1]
    assert time.monotonic() - start_time < 60
