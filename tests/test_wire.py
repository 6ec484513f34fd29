"""Fuzz tests comparing both request body parsers with the standard library's JSON parser."""

import json
import random

import pytest

from fleettrail.functions import plain_json as plain
from fleettrail.functions.legacy_wire import read_legacy_batch
from fleettrail.functions.wire import read_batch
from tests.brute_force import load_json, parse_batch
from tests.support import collect_rows, session_id, collect_sorted_tuples

TIME = "2025-09-20T10:00:00.5+02:00"
EVENT = {
    "eventType": "LOGIN",
    "eventTimeUtc": TIME,
    "sessionId": session_id(1),
    "title": 'é"\n',
}
LEGACY_EVENT = {
    "type": "x",
    "observedAt": TIME,
    "payload": {"url": "é", "title": None},
    "device": {"userEmail": "a", "serialNumber": None},
}
FUZZ_FRAGMENTS = [
    *'{}[]",:\\ \t\x001eA',
    "",
    "",
    "null",
    '"title":null,',
    '"events":[],',
    '"device":{},',
]


def generate_fuzzed_bodies(event, count=3000):
    """Mutate a compact JSON body with one or two deletions, replacements or insertions per variant."""
    rng = random.Random(5)
    base_body = json.dumps({"events": [event, {}]}, separators=(",", ":"))
    bodies = {base_body, "{}", '{"events":[]}'}
    for _ in range(count):
        body = base_body
        for _ in range(rng.choice((1, 1, 2))):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(FUZZ_FRAGMENTS)
                + body[offset + rng.randrange(2) :]
            )
        bodies.add(body)
    return [(body,) for body in bodies]


def normalize_event(event, legacy):
    if not legacy:
        return event | {
            "extra_json": event["extra_json"] and load_json(event["extra_json"])
        }
    null_device = dict.fromkeys(("directory_device_id", "serial_number", "user_email"))
    device = event.pop("device") or null_device
    return event | device | {"payload": load_json(event["payload"] or "{}")}


@pytest.mark.parametrize(
    ("event", "read", "legacy"),
    [(EVENT, read_batch, False), (LEGACY_EVENT, read_legacy_batch, True)],
    ids=["current", "legacy"],
)
def test_parser_matches_reference_on_fuzzed_bodies(spark, event, read, legacy):
    bodies_df = spark.createDataFrame(generate_fuzzed_bodies(event), "body string")
    rows = collect_rows(bodies_df.withColumn("events", read("body")))
    for row in rows:
        events = row["events"] and [
            normalize_event(event, legacy) for event in row["events"]
        ]
        assert events == parse_batch(row["body"], legacy), row["body"]
    assert sum(row["events"] is not None for row in rows) > 100


def test_shape_matches_only_compact_json_with_expected_keys_and_string_values(spark):
    shape = plain.array_shape(
        plain.object_shape({"a": plain.OPTIONAL_STRING, "ab": plain.STRING})
    )
    matching = ["[]", '[{},{"a":null,"ab":"\\u00e9\\""}]', '[{"a":"1","a":"2"}]']
    non_matching = [
        "[{},]",
        "[{}{}]",
        "[] ",
        '[{"A":""}]',
        '[{"a":1}]',
        '[{"ab":null}]',
        '[{"a":"\\x"}]',
    ]
    json_df = spark.createDataFrame(
        [(text,) for text in matching + non_matching], "text string"
    )
    assert collect_sorted_tuples(json_df.filter(shape.fits("text")), "text") == [
        (t,) for t in sorted(matching)
    ]
