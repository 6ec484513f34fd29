"""Test the collectors with validly signed requests containing synthetic malicious payloads."""

import base64

from fleettrail.plans.collection import ingest_requests, legacy_ingest
from fleettrail.plans.landed_files import store_reconciliation
from fleettrail.sinks.delivery import EventStores
from tests.brute_force import sign
from tests.support import timestamp_at, collect_sorted_tuples

SECRET = b"made-up secret"
MALICIOUS_KEY_ID = "../*{a,b}[%\x00:="
SETTINGS = [
    {
        "setting_name": prefix + MALICIOUS_KEY_ID,
        "setting_value": base64.b64encode(SECRET).decode(),
    }
    for prefix in ("HMAC_KEYS__", "HmacKeys__")
]
# The min and max representable timestamps, and a date skipped by the Julian-Gregorian cutover.
EXTREME_TIMESTAMPS = (
    "0001-01-01T00:00:00+14:00",
    "9999-12-31T23:59:59-14:00",
    "1582-10-10T00:00:00Z",
)
MALICIOUS_STRINGS = (
    r"\u0000",
    r"\ud800",
    r"\r\n\u2028\u001e",
    r"$1\\",
    "../../..",
    "%s%n",
)
UNDECLARED_FIELDS = (
    '"n":1e999999',
    f'"n":{"9" * 5000}',
    f'"deep":{"[" * 900}{"]" * 900}',
)
DEEPLY_NESTED_FIELD = f'"deep":{"[" * 100_000}{"]" * 100_000}'


def make_signed_requests(*json_fragments):
    ts_header = str(int(timestamp_at().timestamp()))
    bodies = (f'{{"events":[{{{fragment}}}]}}' for fragment in json_fragments)
    return [
        {
            "request_id": f"{i:02d}",
            "received_at": timestamp_at(),
            "key_id": MALICIOUS_KEY_ID,
            "ts_header": ts_header,
            "signature": sign(SECRET, ts_header, body),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def test_collector_ingests_parseable_malicious_payloads(spark, data, output):
    valid_fragments = [
        *(f'"eventTimeUtc":"{timestamp}"' for timestamp in EXTREME_TIMESTAMPS),
        *(
            f'"directoryDeviceId":"{text}","{text}":"{text}"'
            for text in MALICIOUS_STRINGS
        ),
        *UNDECLARED_FIELDS,
    ]
    data_dir = data(
        request_envelopes=make_signed_requests(*valid_fragments, DEEPLY_NESTED_FIELD),
        collector_settings=SETTINGS,
    )
    receipts_df = ingest_requests(spark, data_dir, output)
    write_results = collect_sorted_tuples(
        receipts_df, "status", "sql_writes", "hunting_writes"
    )
    assert write_results == [(202, 2, 1)] * len(valid_fragments) + [(400, 0, 0)]

    assert EventStores(spark, output).raw.read(key_id=MALICIOUS_KEY_ID).count() == len(
        valid_fragments
    )
    reconciliation_df = store_reconciliation(
        spark, data_dir, folder=output, store_dir=f"{output}/reporting"
    )
    assert collect_sorted_tuples(
        reconciliation_df.groupBy("is_consistent").sum("raw_count"), "*"
    ) == [(True, len(valid_fragments))]


def test_legacy_collector_ingests_parseable_malicious_payloads(spark, data):
    valid_fragments = [
        *(f'"observedAt":"{timestamp}"' for timestamp in EXTREME_TIMESTAMPS),
        *(f'"payload":{{"url":["{text}"],"{text}":1}}' for text in MALICIOUS_STRINGS),
        *(f'"payload":{{{field}}}' for field in UNDECLARED_FIELDS),
    ]
    data_dir = data(
        legacy_envelopes=make_signed_requests(*valid_fragments, DEEPLY_NESTED_FIELD),
        collector_settings=SETTINGS,
    )
    assert legacy_ingest(spark, data_dir).count() == len(valid_fragments)
