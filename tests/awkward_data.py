"""Small random tables sampled from a few edge-case values, so ties and boundary cases are common.

All data is synthetic, including the users, the secrets and the deliberately malformed request
bodies, files and addresses.
"""

import base64
import datetime
import json
import random

from fleettrail.schemas import ACTIVITY, EVENT_FIELDS, NORMALIZED_FIELDS
from tests.brute_force import sign
from tests.support import timestamp_at, session_id

MINUTE_MICROS = 60_000_000
# Gaps in microseconds: zero, typical values, and values on either side of every time threshold.
_GAPS_MICROS = (
    *[0] * 8,
    *[1, 1_000_000, 30_000_000] * 3,
    *(
        MINUTE_MICROS,
        MINUTE_MICROS + 1,
        5 * MINUTE_MICROS,
        5 * MINUTE_MICROS + 1,
        10 * MINUTE_MICROS - 1,
        10 * MINUTE_MICROS,
    ),
    *(20 * MINUTE_MICROS, 20 * MINUTE_MICROS + 1),
)
_USERS = (
    *["ann@x.test"] * 8,
    "Ann@X.test ",
    "bo@x.test",
    "bo@x.test",
    "ÉVA@x.test",
    "",
    " ",
    None,
)
_DEVICES = (
    *["d1"] * 9,
    "d2",
    "d2",
    "d3",
    "D1",
    "unknown",
    "",
    " ",
    "a/b c%=*~",
    "_007",
    None,
)
_TYPES = (
    *["NAVIGATION"] * 9,
    *["DOWNLOAD"] * 7,
    *["HEARTBEAT"] * 5,
    *("SESSION_START", "LOGIN", "LOGIN", "navigation", " ", None),
)
_URLS = (
    *["https://portal.test/"] * 5,
    "HTTPS://Portal.TEST:8443/a b",
    "http://u:p@w@host.test:/x@y",
    "http://[::1]:80?q",
    "ftp://bücher.test#é",
    "http://a:b:80",
    "https://:80/",
    "file:///tmp/x",
    "http://user@/",
    "about:blank",
    " http://late.test",
    'http://quote.test/"\\\n',
    "",
    *[None] * 5,
)
_VERDICTS = ("safe", "accepted", "accepted", "file", "file", "SAFE", " ", "", None)
_EXTRAS = (
    *[None] * 12,
    '{"tabId":1.50,"tabId":-2e3,"Tab":{"url":"x:","n":[1,":",null]}}',
    '{"":null, "q\\"":"\\u00e9\\ud83d\\ude00]"}',
    '{"URL":"declared after all"}',
    "{}",
    "[1]",
    "null",
    '{"a":1} x',
    "{'a':1}",
)

_SECRETS = {
    "k1": b"first secret",
    "k2": bytes(range(200)),
    "k/3 ": b"plain text \xc3\xbc",
    "k4": b"map",
}
_EVENT_TEMPLATE = '{"eventType":"LOGIN","eventTimeUtc":"2025-09-20T10:00:00Z"%s}'
_EDGE_CASE_EVENTS = (
    *("{}", "null", "[]", '"text"', '""', "7"),
    '{"EVENTTYPE":"a","eventType":"b","EventType":"LOGOUT"}',
    '{"eventType":7,"eventType":"last counts"}',
    '{"\\u0065ventType":"escaped name","title":"a\\"b\\\\c\\n\\u00e9:"}',
    *(
        _EVENT_TEMPLATE % f',"title":{value}'
        for value in ("1", "true", "{}", '["a"]', '"1"', '"null"', '":"')
    ),
    *(
        _EVENT_TEMPLATE % f',"x":{value}'
        for value in ("01", "1.", "+1", "-", "1e", "NaN", "1 2", "tru", '"\t"')
    ),
    *(
        _EVENT_TEMPLATE % f",{member}"
        for member in ("1:2", '"x" : -0.0e+1 , "X":[{}]', '"x":1e999', "")
    ),
    *(
        _EVENT_TEMPLATE % f',"sessionId":"{text}"'
        for text in (
            "",
            session_id(1).upper(),
            session_id(1) + "\\n",
            session_id(1).replace("-", ""),
        )
    ),
    *(
        '{"eventType":"LOGIN","eventTimeUtc":"%s"}' % text
        for text in (
            *(
                "2025-09-20T10:00:00",
                "2025-09-20T10:00:00.1234567891-05:30",
                "0001-01-01T00:00:00Z",
            ),
            *(
                "2025-02-29T10:00:00Z",
                "2025-09-20T24:00:00Z",
                "2025-09-20T10:00:60Z",
                "2025-09-20",
            ),
            *(
                "2025-09-20 10:00:00Z",
                "2025-09-20T10:00:00.Z",
                "0000-01-01T00:00:00Z",
                "",
            ),
        )
    ),
)
_EDGE_CASE_LEGACY_EVENTS = (
    *(
        "{}",
        "null",
        '{"type":null}',
        '{"type":1}',
        '{"observedAt":null}',
        '{"observedAt":"soon"}',
    ),
    *(
        '{"payload":null}',
        '{"payload":[]}',
        '{"payload":"{}"}',
        '{"device":null}',
        '{"device":{}}',
    ),
    '{"device":{"userEmail":5}}',
    '{"TYPE":"x","Device":{"USEREMAIL":"a","userEmail":"b","other":5},"Payload":{"URL":"no"}}',
    '{"observedAt":"0001-01-01T00:00:00Z",\n\t"payload":{"url":"a","url":1.50,"state":true}}',
    '{"payload":{"url":{"a":["é",1e3]},"title":"true","state":null,"danger":false}}',
)
_EDGE_CASE_BODIES = (
    *(None, "", " null\n", "{}", "[]", "7", '""', '{"events":null}', '{"events":[]}'),
    *(
        '{"events":"[]"}',
        '{"events":{}}',
        '{"events":[{}]}}',
        '{"events":[{}]} x',
        '{"events":[{},]}',
    ),
    *(
        '{"events":[{}]},{"end":0}]',
        '{"events":[{}]},{}',
        "{'events':[{}]}",
        '﻿{"events":[{}]}',
    ),
    *(
        '{"events":7,"EVENTS":[{}]}',
        '{"events":[{}],"Events":null}',
        '{"a":"b","events" :\t[ {} ]}',
    ),
    '{"events":[{"title":"cut short',
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    generator = _RandomDataGenerator(rng)
    history = [
        generator.event(event_id, time)
        for event_id, time in generator.timeline(120, timestamp_at(days=-12))
    ]
    events = generator.events(history)
    return {
        "browser_signals": generator.signals(),
        "managed_devices": generator.devices(),
        "device_policies": _build_policies(),
        "collector_settings": _settings(),
        "request_envelopes": generator.requests(legacy=False),
        "legacy_envelopes": generator.requests(legacy=True),
        "accepted_events": events,
        "legacy_events": generator.legacy_events(),
        "stored_sessions": generator.sessions(),
        "stored_activity": [_to_activity_row(event) for event in history[:100]],
        "landed_files": generator.files(history[70:]),
        "address_lookups": generator.lookups(events),
    }


def _encode_secret(key_id: str) -> str:
    return base64.encodebytes(_SECRETS[key_id]).decode()


def _build_policies() -> list[dict]:
    columns = (
        "key_id",
        "shared_secret",
        "batch_size",
        "collect_titles",
        "inactivity_timeout_minutes",
    )
    policies = (
        ("k1", _encode_secret("k1"), 7, False, 1),
        ("k2", _encode_secret("k2"), 0, None, 9999),
        ("k/3 ", "not base64", None, True, None),
        ("k4", " ", 900, False, 10),
    )
    return [dict(zip(columns, policy)) for policy in policies]


def _settings() -> list[dict]:
    fallbacks = json.dumps(
        {"k1": "overruled", "k4": _encode_secret("k4"), "none": None, "empty": ""}
    )
    settings = {
        "HMAC_KEYS__k1": _encode_secret("k1"),
        "HMAC_KEYS__k2": _encode_secret("k2"),
        "HMAC_KEYS__k/3 ": _SECRETS["k/3 "].decode(),
        "HMAC_KEYS__k4": " ",
        "HMAC_KEYS__unpadded": "abc",
        "HMAC_KEYS__retired": None,
        "HMAC_KEYS__ ": "blank id",
        "HMAC_KEYS_JSON": '{"k4":"repeated",' + fallbacks[1:],
        "HmacKeys__k1": _encode_secret("k1"),
        "HmacKeys__k2": _encode_secret("k2"),
        "HmacKeys__k/3 ": _SECRETS["k/3 "].decode(),
    }
    return [
        {"setting_name": name, "setting_value": value}
        for name, value in settings.items()
    ]


def _to_json(row: dict, fields: dict[str, str]) -> str:
    return json.dumps(
        {field: row.get(name) for name, field in fields.items()},
        default=datetime.datetime.isoformat,
    )


def _to_activity_row(event: dict) -> dict:
    defaults = {
        "activity_id": 3 * event["event_id"],
        "session_id": session_id(1000 + event["event_id"]),
        "directory_device_id": "unknown",
        "event_type": "UNKNOWN",
        "event_time": event["received_at"],
        "public_ip": event["azure_client_ip"],
        "correlation_id": event["request_id"],
        "created_at": event["received_at"],
    }
    return {
        name: defaults.get(name) if event.get(name) is None else event[name]
        for name in ACTIVITY.names
    }


class _RandomDataGenerator:
    def __init__(self, source: random.Random):
        self.source = source

    def one_of(self, *values):
        return self.source.choice(values)

    def rarely(self, default, *rare_values, chance=0.03):
        return self.one_of(*rare_values) if self.source.random() < chance else default

    def shuffled(self, rows: list) -> list:
        return self.source.sample(rows, len(rows))

    def pause(self, gaps=_GAPS_MICROS) -> datetime.timedelta:
        return datetime.timedelta(microseconds=self.one_of(*gaps))

    def timeline(self, count: int, time: datetime.datetime, gaps=_GAPS_MICROS):
        """Yield (id, timestamp) pairs with shuffled ids and non-decreasing timestamps."""
        for row_id in self.shuffled(list(range(1, count + 1))):
            time += self.rarely(
                self.pause(gaps), datetime.timedelta(hours=31), chance=0.012
            )
            yield row_id, time

    def event(self, event_id: int, time: datetime.datetime) -> dict:
        event_time = self.rarely(
            time,
            None,
            time - self.pause(),
            timestamp_at(days=-9999),
            timestamp_at(days=400),
            chance=0.2,
        )
        return {
            "event_id": event_id,
            "request_id": self.rarely(f"{time:%j-%H%M}-{event_id % 2}", "long-running"),
            "received_at": time,
            "key_id": self.one_of("k1", "k1", *_SECRETS, "no policy"),
            "forwarded_for": self.one_of("10.0.0.1", " a b\t, c", ",x", "", None),
            "azure_client_ip": self.one_of(*["192.0.2.1"] * 5, "192.0.2.2", None),
            "event_type": self.rarely(self.one_of(*_TYPES), "LOGOUT", "SESSION_END"),
            "event_time": event_time,
            "session_id": self.one_of(
                *[session_id(time.day)] * 6,
                session_id(time.hour),
                session_id(event_id),
                None,
            ),
            "user_email": self.rarely(
                self.one_of(*_USERS), f"u{event_id % 9}", "d1", chance=0.1
            ),
            "directory_device_id": self.rarely(
                self.one_of(*_DEVICES), "é" * 128, "x" * 129
            ),
            "serial_number": self.rarely(None, "S1", "s1 ", "d1", "", chance=0.1),
            "internal_ip": self.one_of(*["10.0.0.1"] * 4, "10.0.0.2", "", None),
            "claimed_public_ip": "198.51.100.9",
            "org_unit": self.one_of("/a", "/b", "", None),
            "school": self.one_of("North", "North", "North", "north", None),
            "url": self.rarely(
                self.one_of(*_URLS), f"https://day{time.day}.test/", chance=0.2
            ),
            "domain": self.rarely(None, "Own.Test", " ", "", chance=0.15),
            "title": self.rarely(
                self.one_of("Title", "", None), "😀" * 512, "😀" * 512 + " "
            ),
            "download_file_name": self.one_of("a.pdf", "b.exe", "", None),
            "download_mime": self.one_of("application/pdf", "", None),
            "download_danger": self.one_of(*_VERDICTS),
            "download_state": self.one_of("in_progress", "complete", " ", None),
            "extension_version": self.one_of(f"1.{time.day // 3}", "1.10}", " ", None),
            "extra_json": self.one_of(*_EXTRAS),
        }

    def events(self, history: list[dict]) -> list[dict]:
        events = [
            self.event(event_id, time)
            for event_id, time in self.timeline(600, timestamp_at())
        ]
        last_received_at = events[-1]["received_at"]
        duplicates = [
            event | {"received_at": last_received_at}
            for event in self.source.sample(events, 30)
        ]
        periodic_events = [
            history[0]
            | {
                "event_type": "NAVIGATION",
                "session_id": session_id(77),
                "domain": f"tick{jitter}.test",
            }
            | {
                "event_time": timestamp_at(seconds=100 * step + jitter * (step % 2)),
                "received_at": last_received_at,
            }
            for jitter in (0, 9, 11)
            for step in (*range(11), 3)
        ]
        identity_chain_events = [
            events[i]
            | {"user_email": f"far{i // 2}", "serial_number": f"F{i // 2}"}
            | {"directory_device_id": f"far{(i + 1) // 2}"}
            for i in range(12)
            if i != 7
        ]
        extra_events = (
            event | {"event_id": -i}
            for i, event in enumerate(
                duplicates + periodic_events + identity_chain_events
            )
        )
        return self.shuffled([*events, *extra_events])

    def sessions(self) -> list[dict]:
        return [
            {
                "session_id": session_id(session_number),
                "directory_device_id": self.one_of("d1", "D1 ", "d2", "unknown"),
                "device_serial": self.one_of("S1", "s2 ", "É", "", None),
                "user_email": self.one_of(*_USERS),
                "internal_ip": self.one_of("fe80::A", "FE80::a ", None),
                "public_ip": self.one_of("192.0.2.1", "", None),
                "attribution_confidence": "HIGH",
                "org_unit": self.one_of("/a", None),
                "school": self.one_of("North", "", None),
                "is_active": self.one_of(True, True, False),
                "session_start_time": time - self.pause(),
                **dict.fromkeys(("last_seen", "created_at", "updated_at"), time),
            }
            for session_number, time in self.timeline(24, timestamp_at(minutes=-30))
        ]

    def signals(self) -> list[dict]:
        ice_candidates = (
            "a 10.0.0.1 b 8.8.8.8",
            "1.2.3 172.31.0.1.9",
            "172.32.0.1",
            "172.016.0.1",
            "x1192.168.0.1",
        )
        signals = [
            {
                "signal_id": 1000 * device_key + signal_number,
                "device_key": device_key,
                "signal_time": time,
                "signal_type": self.rarely(
                    "NAVIGATION", "HEARTBEAT", "DOWNLOAD", "SUSPEND", chance=0.5
                ),
                "user_email": self.rarely(_USERS[-device_key], *_USERS, chance=0.25),
                "ice_candidate": self.one_of(
                    *ice_candidates, "192.168.999.1", "١.٢.٣.٤", "", None
                ),
                "url": self.one_of(*_URLS),
                "title": self.one_of("Title", "", None),
                "download_file_name": self.one_of("a.pdf", "", None),
                "download_danger": self.one_of(*_VERDICTS),
            }
            for device_key, count in enumerate(
                (300, 40, 40, 20, 20, 20, 2, 2, 1, 1, 1, 1), start=1
            )
            for signal_number, time in self.timeline(count, timestamp_at())
        ]
        return self.shuffled(signals)

    def devices(self) -> list[dict]:
        return [
            {
                "device_key": device_key,
                "directory_device_id": device_id,
                "serial_number": self.one_of("S1", "S9", "", None),
                "school": self.one_of("North", "", None),
                "key_id": self.one_of(*_SECRETS, "no policy", None),
            }
            for device_key, device_id in enumerate(
                ("never", "d1", "d1", "", " ", None, "unknown", "far0")
            )
        ]

    def lookups(self, events: list[dict]) -> list[dict]:
        lookups = [
            {
                "lookup_id": lookup_id,
                "seen_at": event["received_at"]
                + self.pause((0, -1, 20 * MINUTE_MICROS, 20 * MINUTE_MICROS + 1)),
                "internal_ip": event["internal_ip"],
                "public_ip": event["azure_client_ip"],
            }
            for lookup_id, event in enumerate(events[:150])
        ]
        return lookups + lookups[:5]

    def legacy_event(self, time: datetime.datetime) -> dict:
        device = {
            "directory_device_id": self.one_of(*_DEVICES),
            "user_email": self.one_of(*_USERS),
        }
        payloads = (
            '{"url":"a","url":"b","title":1.50,"danger":true}',
            '{"state":[1,"é"],"URL":"x"}',
        )
        return {
            "received_at": time,
            "event_type": self.one_of(*_TYPES),
            "observed_at": self.one_of(None, time - self.pause(), time + self.pause()),
            "payload": self.one_of(*payloads * 5, *_EXTRAS),
            "device": self.rarely(device, None, chance=0.2),
        }

    def legacy_events(self) -> list[dict]:
        events = [
            self.legacy_event(time) for _, time in self.timeline(60, timestamp_at())
        ]
        return events + events[-6:]

    def bodies(self, legacy: bool) -> list[str | None]:
        def make_valid_event() -> str:
            if legacy:
                return self.one_of(*_EDGE_CASE_LEGACY_EVENTS[-3:])
            return _to_json(
                self.event(self.source.randrange(9), timestamp_at() + self.pause()),
                EVENT_FIELDS,
            )

        edge_case_batches = [
            [make_valid_event(), event]
            for event in (_EDGE_CASE_LEGACY_EVENTS if legacy else _EDGE_CASE_EVENTS)
        ]
        valid_batches = [
            [make_valid_event() for _ in range(self.one_of(1, 2, 6))] for _ in range(40)
        ]
        return [
            *_EDGE_CASE_BODIES,
            *(
                '{"events":[%s]}' % ",".join(events)
                for events in edge_case_batches + valid_batches
            ),
        ]

    def request(
        self, time: datetime.datetime, key_id: str, body: str | None, fault_rate: float
    ) -> dict:
        seconds = int(time.timestamp())
        edge_case_headers = (
            *(str(seconds + skew) for skew in (-301, -300, 300, 301)),
            *(
                f" +00{seconds}\n",
                time.isoformat(),
                f"{time:%Y-%m-%dT%H:%M:%S}",
                f"{seconds}.0",
            ),
            *(str(seconds * 1000), "9" * 25, "-9223372036854775808", " ", None),
        )
        header = self.rarely(str(seconds), *edge_case_headers, chance=fault_rate)
        signature = sign(_SECRETS[key_id], header, body)
        return {
            "request_id": f"{self.source.getrandbits(48):012x}",
            "received_at": time,
            "key_id": self.rarely(
                key_id, "K1", "none", "empty", "", None, chance=fault_rate / 3
            ),
            "ts_header": header,
            "signature": self.rarely(
                signature, f" {signature} ", "forged", "", chance=fault_rate / 2
            ),
            "client": self.one_of("agent", "agent", "a\tb\n%09", "", None),
            "body": body,
        }

    def requests(self, legacy: bool) -> list[dict]:
        bodies = self.bodies(legacy)
        cases = [(body, 0.0) for body in bodies] + [
            (body, 0.6) for body in bodies[-40:] * 2
        ]
        requests = [
            self.request(
                time,
                self.one_of("k1", "k2") if not fault_rate else self.one_of(*_SECRETS),
                body,
                fault_rate,
            )
            for (_, time), (body, fault_rate) in zip(
                self.timeline(len(cases), timestamp_at()), self.shuffled(cases)
            )
        ]
        if legacy:
            return requests
        burst_start = requests[len(requests) // 2]["received_at"]
        burst_gaps = (*[0] * 30, *[1, 33_333, 99_999, 100_000, 100_001] * 3, 750_000)
        burst_requests = [
            self.request(time, "k1", "{}", 0.1)
            for _, time in self.timeline(400, burst_start, burst_gaps)
        ]
        large_requests = [
            self.request(
                timestamp_at(),
                "k2",
                '{"events":[{"x":"%s"}]}' % ("é" * 524_277 + "x" * padding),
                0.0,
            )
            for padding in (1, 2)
        ]
        ip_fields = {
            "azure_client_ip": "192.0.2.1",
            "forwarded_for": "10.0.0.1, 192.0.2.1",
        }
        return [
            request | ip_fields
            for request in self.shuffled(requests + burst_requests + large_requests)
        ]

    def files(self, events: list[dict]) -> list[dict]:
        files = {}
        for start in range(0, len(events), 5):
            batch = events[start : start + 5]
            date_path = self.rarely(
                f"{batch[0]['received_at']:%Y/%m/%d}",
                "2025/02/30",
                "25/9/1",
                chance=0.1,
            )
            key_id = self.one_of("k1", "k2")
            device_id = self.one_of("d1", "", "a/b c")
            relative_path = f"{key_id}/{device_id}/{date_path}/{start}.jsonl"
            for container, fields in (
                ("raw", EVENT_FIELDS),
                ("normalized", NORMALIZED_FIELDS),
            ):
                metadata = {
                    "collector_time": self.one_of(
                        timestamp_at(seconds=start), "soon", 7
                    ),
                    "event_category": "ACTIVITY",
                }
                lines = [_to_json(event | metadata, fields) for event in batch]
                lines += self.source.sample(
                    ("", "\r", "[1]", lines[0], lines[0][:-9], lines[0] + "\r"), 2
                )
                files[f"{container}/{relative_path}"] = self.rarely(
                    "\n".join(self.shuffled(lines)), "", chance=0.1
                )
        files["raw/k1/odd/2025/09/20/0.jsonl"] = "\n".join(_EDGE_CASE_EVENTS)
        files["raw/k1/2025/09/20/no device.jsonl"] = files[
            "notes/k1/d/2025/09/20/0.jsonl"
        ] = "{}"
        trailers = (
            "\tkeyId=\tclient=",
            "\tkeyId=k1\tclient=a\n\n",
            "\tkeyId=k1\tclient=a\tb",
            "",
        )
        for i, body in enumerate(self.bodies(legacy=True)):
            partition_path = self.rarely(
                "dt=2025-09-20/hour=07",
                "dt=2025-09-31/hour=07",
                "dt=2025-09-20/hour=24",
            )
            trailer = self.rarely("\tkeyId=k1\tclient=agent\n", *trailers, chance=0.15)
            files[f"legacy/{partition_path}/events-{i}.jsonl"] = (body or "") + trailer
        return [{"file_path": path, "file_text": text} for path, text in files.items()]
