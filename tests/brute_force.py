"""Row-by-row versions of the jobs that parse JSON or check signatures, on the standard library.

Each public function is named like its job, takes the data folder and returns the rows.
"""

import base64
import datetime
import hmac
import itertools
import json
import re
from collections import Counter, defaultdict

from fleettrail.operators.constraints import MAX_COLUMN_LENGTHS
from fleettrail.schemas import EVENT_FIELDS, NORMALIZED_FIELDS
from tests.support import read_table_rows

_WHITESPACE = "".join(
    chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F
)
_EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)
_MICROSECOND = datetime.timedelta(microseconds=1)
_DECLARED_FIELDS = {field.lower() for field in EVENT_FIELDS.values()}
_DEDUP_KEY = (
    "session_id",
    "directory_device_id",
    "user_email",
    "event_type",
    "event_time",
)


class Number(float):
    """A JSON number that remembers its spelling."""

    def __init__(self, text):
        self.text = text


def _is_blank(text):
    return not (text or "").strip(_WHITESPACE)


def _require(condition):
    if not condition:
        raise ValueError


def _parse_or_none(parse, *arguments):
    try:
        return parse(*arguments)
    except ValueError:
        return None


def _in_order_of_last_mention(pairs):
    members = {}
    for name, value in pairs:
        members.pop(name, None)
        members[name] = value
    return members


def load_json(text):
    return json.loads(
        text or "",
        object_pairs_hook=_in_order_of_last_mention,
        parse_int=Number,
        parse_float=Number,
        parse_constant=lambda _: _require(False),
    )


def _object(text):
    value = _parse_or_none(load_json, text)
    return value if isinstance(value, dict) else None


def _lowercase_keys(members):
    _require(isinstance(members, dict))
    return {name.lower(): value for name, value in members.items()}


def _get_string(members, name):
    value = members.get(name.lower())
    _require(value is None or isinstance(value, str))
    return value


def _time(text):
    shape = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
    _require(isinstance(text, str) and re.fullmatch(shape, text, re.ASCII))
    time = datetime.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=datetime.UTC)


def _drop_declared_fields(members):
    return {
        name: value
        for name, value in members.items()
        if name.lower() not in _DECLARED_FIELDS
    }


def parse_undeclared_fields(extra_json):
    return _drop_declared_fields(_object(extra_json) or {})


def parse_event(members):
    lowered = _lowercase_keys(members)
    event = {name: _get_string(lowered, field) for name, field in EVENT_FIELDS.items()}
    if event["event_time"] is not None:
        event["event_time"] = _time(event["event_time"])
    if event["session_id"] is not None:
        event["session_id"] = event["session_id"].lower()
        _require(
            re.fullmatch(
                r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", event["session_id"]
            )
        )
    extras = _drop_declared_fields(members)
    return {**event, "extra_names": sorted(extras), "extra_json": extras or None}


def _parse_legacy_event(members):
    lowered = _lowercase_keys(members)
    device = _lowercase_keys(lowered.get("device", {}))
    _require(isinstance(lowered.get("payload", {}), dict))
    return {
        "event_type": _get_string(lowered, "type") if "type" in lowered else "",
        "observed_at": (
            _time(lowered["observedat"]) if "observedat" in lowered else None
        ),
        "user_email": _get_string(device, "userEmail"),
        "directory_device_id": _get_string(device, "directoryDeviceId"),
        "serial_number": _get_string(device, "serialNumber"),
        "payload": lowered.get("payload", {}),
    }


def parse_batch(body, legacy=False):
    """The events of a body, or None if it is malformed."""

    def parse():
        document = load_json(body)
        members = {"events": None} if document is None else _lowercase_keys(document)
        _require("events" in members or not legacy)
        events = members.get("events")
        _require(events is None or isinstance(events, list))
        return [
            (_parse_legacy_event if legacy else parse_event)(event)
            for event in events or ()
        ]

    return _parse_or_none(parse)


def _decode_base64(text):
    packed = re.sub(r"[ \t\r\n]", "", text or "")
    is_base64 = re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", packed) and len(packed) % 4 == 0
    return base64.b64decode(packed) if is_base64 and text is not None else None


def sign(secret, timestamp, body):
    message = f"{timestamp}\n{body or ''}".encode()
    return base64.b64encode(hmac.digest(secret, message, "sha256")).decode()


def _settings(data_dir):
    return {
        r["setting_name"]: r["setting_value"]
        for r in read_table_rows(data_dir, "collector_settings")
    }


def _load_key_registry(data_dir):
    """Key id to tier and secret text."""
    settings = _settings(data_dir)
    fallbacks = _object(settings.get("HMAC_KEYS_JSON")) or {}
    if not all(value is None or isinstance(value, str) for value in fallbacks.values()):
        fallbacks = {}
    keys = {
        key: ("UNKNOWN" if text is None else "MAP", text)
        for key, text in fallbacks.items()
    }
    for name, text in settings.items():
        if name.startswith("HMAC_KEYS__"):
            key = name.removeprefix("HMAC_KEYS__")
            keys[key] = (
                keys.get(key, ("UNKNOWN", None))
                if _is_blank(text)
                else ("DIRECT", text)
            )
    return defaultdict(lambda: ("UNKNOWN", None), keys)


def _decode_secret(text):
    return text.encode() if _decode_base64(text) is None else _decode_base64(text)


def _to_epoch_micros(time):
    return (time - _EPOCH) // _MICROSECOND


def _parse_int(text):
    text = (text or "").strip(_WHITESPACE)
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None


def _has_missing_headers(request):
    return any(
        _is_blank(request[name]) for name in ("key_id", "ts_header", "signature")
    )


def _get_signature_error(request, registry):
    if _has_missing_headers(request):
        return "Missing required HMAC headers."
    seconds = _parse_int(request["ts_header"])
    time = _parse_or_none(_time, request["ts_header"].strip(_WHITESPACE))
    if seconds is not None and -62135596800 <= seconds <= 253402300799:
        time = _EPOCH + datetime.timedelta(seconds=seconds)
    if time is None:
        return "Invalid X-Timestamp header."
    if abs(time - request["received_at"]) > datetime.timedelta(seconds=300):
        return "X-Timestamp exceeds allowed skew."
    _, text = registry[request["key_id"]]
    if text is None:
        return "Unknown key id."
    expected = sign(_decode_secret(text), request["ts_header"], request["body"])
    return (
        None
        if request["signature"].strip(_WHITESPACE) == expected
        else "Invalid signature."
    )


def _validate_requests(data_dir):
    registry = _load_key_registry(data_dir)
    buckets = {}

    def takes_token(request):
        now = _to_epoch_micros(request["received_at"])
        level, since = buckets.get(request["key_id"], (3_000_000, now))
        level = min(3_000_000, level + now - since)
        buckets[request["key_id"]] = (
            level - 100_000 if level >= 100_000 else level,
            now,
        )
        return level >= 100_000

    def judge(request):
        if _has_missing_headers(request):
            return 400, "Missing required headers", []
        if not takes_token(request):
            return 429, "Rate limit exceeded", []
        if len((request["body"] or "").encode()) > 1_048_576:
            return 413, "Payload exceeds MAX_BODY_BYTES", []
        if error := _get_signature_error(request, registry):
            return 401, error, []
        if events := parse_batch(request["body"]):
            return 202, None, events
        return 400, "Invalid JSON" if events is None else "Batch empty", []

    requests = read_table_rows(data_dir, "request_envelopes")
    for request in sorted(requests, key=lambda r: (r["received_at"], r["request_id"])):
        status, error, events = judge(request)
        yield request | dict(
            status=status, error=error, events=events, event_count=len(events)
        )


def _validate_legacy_requests(data_dir):
    settings = _settings(data_dir)
    for request in read_table_rows(data_dir, "legacy_envelopes"):
        secret = _decode_base64(settings.get(f"HmacKeys__{request['key_id'] or ''}"))
        seconds = _parse_int(request["ts_header"])
        status, events = 401, None
        if (
            None not in (secret, seconds)
            and abs(seconds - _to_epoch_micros(request["received_at"]) // 1_000_000)
            <= 300
            and request["signature"]
            == sign(secret, request["ts_header"], request["body"])
        ):
            events = parse_batch(request["body"], legacy=True)
            status = 500 if events is None else 202 if events else 400
        yield request | dict(
            status=status, events=events or [], event_count=len(events or [])
        )


def _select_columns(row, *names):
    return {name: row[name] for name in names}


def _group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def signing_key_usage(data_dir):
    registry = _load_key_registry(data_dir)
    claims = dict(
        _group_by(read_table_rows(data_dir, "request_envelopes"), lambda r: r["key_id"])
    )
    for key in {*registry, *claims}:
        tier, text = registry[key]
        times = [request["received_at"] for request in claims.get(key, ())]
        if not _is_blank(key):
            yield dict(
                key_id=key,
                tier=tier,
                is_base64=None if text is None else _decode_base64(text) is not None,
                secret_bytes=None if text is None else len(_decode_secret(text)),
                request_count=len(times),
                last_request_at=max(times, default=None),
            )


def signature_verify(data_dir):
    registry = _load_key_registry(data_dir)
    for request in read_table_rows(data_dir, "request_envelopes"):
        error = _get_signature_error(request, registry)
        yield dict(
            request_id=request["request_id"], is_valid=error is None, error=error
        )


def request_admission(data_dir):
    return (
        _select_columns(r, "request_id", "status", "error", "event_count")
        for r in _validate_requests(data_dir)
    )


def legacy_admission(data_dir):
    return (
        _select_columns(r, "request_id", "status", "event_count")
        for r in _validate_legacy_requests(data_dir)
    )


def admission_funnel(data_dir):
    def day_and_key(request):
        key = None if _is_blank(request["key_id"]) else request["key_id"]
        return request["received_at"].date(), key

    for collector, judged in (
        ("current", _validate_requests(data_dir)),
        ("legacy", _validate_legacy_requests(data_dir)),
    ):
        for (date, key), of_key in _group_by(judged, day_and_key):
            for status, requests in _group_by(of_key, lambda r: r["status"]):
                yield dict(
                    collector=collector,
                    received_date=date,
                    key_id=key,
                    status=status,
                    request_count=len(requests),
                    event_count=sum(r["event_count"] for r in requests),
                    body_bytes=sum(len((r["body"] or "").encode()) for r in requests),
                    request_share=len(requests) / len(of_key),
                )


def refused_event_outcomes(data_dir):
    refusals, admissions = {}, {}
    for request in _validate_requests(data_dir):
        for event in parse_batch(request["body"]) or ():
            if event["event_time"]:
                firsts = admissions if request["status"] == 202 else refusals
                firsts.setdefault(tuple(event[name] for name in _DEDUP_KEY), request)

    def first_refusal(event):
        request = refusals[event]
        key = None if _is_blank(request["key_id"]) else request["key_id"]
        return request["received_at"].date(), key, request["status"]

    for values, events in _group_by(refusals, first_refusal):
        delays = [
            (
                admissions[event]["received_at"] - refusals[event]["received_at"]
            ).total_seconds()
            for event in events
            if event in admissions
        ]
        yield dict(
            zip(("refused_date", "key_id", "status"), values),
            event_count=len(events),
            delivered_count=len(delays),
            missing_count=len(events) - len(delays),
            longest_delay_seconds=max(
                (delay for delay in delays if delay >= 0), default=None
            ),
        )


def batch_parse(data_dir):
    for request in read_table_rows(data_dir, "request_envelopes"):
        for index, event in enumerate(parse_batch(request["body"]) or ()):
            yield dict(request_id=request["request_id"], event_index=index, **event)


def batch_schema_validate(data_dir):
    def check(events):
        if events is None:
            return None, "Invalid JSON"
        if not events:
            return None, "Batch must include at least one event."
        for index, event in enumerate(events):
            if _is_blank(event["event_type"]):
                return index, f"Event at index {index} is missing EventType."
            if event["event_time"] is None:
                return index, f"Event at index {index} is missing EventTime."
        return None, None

    for request in read_table_rows(data_dir, "request_envelopes"):
        index, error = check(parse_batch(request["body"]))
        yield dict(
            request_id=request["request_id"],
            is_valid=not error,
            bad_index=index,
            error=error,
        )


def _is_within_length_limits(row):
    return all(
        len((row[name] or "").encode("utf-16-le")) <= 2 * limit
        for name, limit in MAX_COLUMN_LENGTHS.items()
    )


def ingest_requests(data_dir):
    for request in _validate_requests(data_dir):
        count = request["event_count"]
        yield dict(
            request_id=request["request_id"],
            status=request["status"],
            accepted=count,
            sql_writes=(
                2 * count
                if all(_is_within_length_limits(request | e) for e in request["events"])
                else 0
            ),
            hunting_writes=count,
            raw_path=request["status"] == 202,
        )


def stream_ingest_requests(data_dir):
    def confidence(event):
        if _is_blank(event["user_email"]):
            return "LOW"
        if event["session_id"] and not _is_blank(event["directory_device_id"]):
            return "HIGH"
        return "LOW" if _is_blank(event["serial_number"]) else "MEDIUM"

    own = (
        "event_type",
        "event_time",
        "session_id",
        "user_email",
        "directory_device_id",
        "url",
    )
    for request in _validate_requests(data_dir):
        for index, event in enumerate(request["events"]):
            is_activity = event["event_type"] in ("NAVIGATION", "DOWNLOAD")
            yield dict(
                request_id=request["request_id"],
                event_index=index,
                key_id=request["key_id"],
                collector_time=request["received_at"],
                **_select_columns(event, *own),
                public_ip=request["azure_client_ip"],
                attribution_confidence=confidence(event),
                event_category="ACTIVITY" if is_activity else "SESSION",
            )


def _json_text(value):
    if isinstance(value, dict):
        return "{%s}" % ",".join(
            f"{_json_text(k)}:{_json_text(v)}" for k, v in value.items()
        )
    if isinstance(value, list):
        return "[%s]" % ",".join(map(_json_text, value))
    return (
        value.text
        if isinstance(value, Number)
        else json.dumps(value, ensure_ascii=False)
    )


def _extract_payload_columns(payload):
    def spelled(value):
        if isinstance(value, bool):
            return str(value)
        return value if value is None or isinstance(value, str) else _json_text(value)

    names = {
        "url": "url",
        "title": "title",
        "download_state": "state",
        "download_danger": "danger",
    }
    return {column: spelled(payload.get(name)) for column, name in names.items()}


def legacy_ingest(data_dir):
    unset = (None, datetime.datetime.min.replace(tzinfo=datetime.UTC))
    for request in _validate_legacy_requests(data_dir):
        for index, event in enumerate(request["events"]):
            observed = event["observed_at"]
            yield dict(
                request_id=request["request_id"],
                event_index=index,
                time_generated=(
                    request["received_at"] if observed in unset else observed
                ),
                event_type=event["event_type"],
                **_extract_payload_columns(event["payload"]),
                **_select_columns(event, "user_email", "directory_device_id"),
                payload_json=event["payload"],
                source="browser-extension",
            )


def stream_legacy_ingest(data_dir):
    def place(request):
        time = request["received_at"]
        client = request["client"]
        return (
            time.date(),
            time.hour,
            request["key_id"],
            "unknown" if client is None else client,
        )

    admitted = (
        request
        for request in _validate_legacy_requests(data_dir)
        if request["status"] == 202
    )
    for values, requests in _group_by(admitted, place):
        yield dict(
            zip(("landing_date", "landing_hour", "key_id", "client"), values),
            request_count=len(requests),
            body_bytes=sum(len(request["body"].encode()) for request in requests),
            record_count=sum(request["event_count"] for request in requests),
        )


def unified_hunting_records(data_dir):
    copied = ("event_type", "url", "title", "download_state", "download_danger")
    for event in read_table_rows(data_dir, "accepted_events"):
        yield dict(
            collector="current",
            time_generated=event["event_time"] or event["received_at"],
            **_select_columns(event, *copied, "user_email", "directory_device_id"),
        )
    for event in read_table_rows(data_dir, "legacy_events"):
        device = event["device"] or defaultdict(lambda: None)
        yield dict(
            collector="legacy",
            time_generated=event["observed_at"] or event["received_at"],
            event_type=event["event_type"],
            **_extract_payload_columns(_object(event["payload"]) or {}),
            **_select_columns(device, "user_email", "directory_device_id"),
        )


def undeclared_fields_audit(data_dir):
    fields = (
        event | {"field_name": name}
        for event in read_table_rows(data_dir, "accepted_events")
        for name in _object(event["extra_json"]) or ()
    )
    for (version, name), events in _group_by(
        fields, lambda e: (e["extension_version"], e["field_name"])
    ):
        devices = {event["directory_device_id"] for event in events}
        yield dict(
            extension_version=version,
            field_name=name,
            event_count=len(events),
            device_count=sum(not _is_blank(device) for device in devices),
            first_seen=min(event["received_at"] for event in events),
            last_seen=max(event["received_at"] for event in events),
        )


def _load_events_by_arrival(data_dir):
    events = read_table_rows(data_dir, "accepted_events")
    return sorted(events, key=lambda event: (event["received_at"], event["event_id"]))


def raw_landing(data_dir):
    folders = {}

    def place(event):
        device = folders.setdefault(event["request_id"], event["directory_device_id"])
        return (
            event["key_id"],
            "unknown" if device is None else device,
            event["received_at"].date(),
        )

    for values, events in _group_by(_load_events_by_arrival(data_dir), place):
        times = [event["event_time"] for event in events if event["event_time"]]
        yield dict(
            zip(("key_id", "device_folder", "landing_date"), values),
            line_count=len(events),
            extra_line_count=sum(
                bool(parse_undeclared_fields(e["extra_json"])) for e in events
            ),
            first_event_time=min(times, default=None),
            last_event_time=max(times, default=None),
        )


def load_policy_secrets(data_dir):
    policies = read_table_rows(data_dir, "device_policies")
    return {
        p["key_id"]: _decode_base64(p["shared_secret"])
        for p in policies
        if not _is_blank(p["shared_secret"])
    }


def policy_audit(data_dir):
    policies = {
        policy["key_id"]: policy
        for policy in read_table_rows(data_dir, "device_policies")
    }
    devices = Counter(
        device["key_id"] for device in read_table_rows(data_dir, "managed_devices")
    )
    secrets = load_policy_secrets(data_dir)
    registry = _load_key_registry(data_dir)
    ranges = {
        "batch_size": (1, 50, 500),
        "flush_interval_ms": (5_000, 30_000, 600_000),
        "inactivity_timeout_minutes": (5, 20, 240),
    }

    def signing(key):
        if secrets.get(key) is None:
            return "CANNOT_SIGN" if key in policies else "NO_POLICY"
        _, text = registry[key]
        if text is None or _is_blank(key):
            return "UNKNOWN_KEY"
        return (
            "OK"
            if sign(secrets[key], 0, "") == sign(_decode_secret(text), 0, "")
            else "WRONG_SECRET"
        )

    for key in {*policies, *devices}:
        given = {
            name: value
            for name, value in policies.get(key, {}).items()
            if value is not None
        }
        numbers = {
            name: min(max(given.get(name, default), lowest), highest)
            for name, (lowest, default, highest) in ranges.items()
        }
        yield dict(
            key_id=key,
            device_count=devices[key],
            signing=signing(key),
            **numbers,
            collect_titles=given.get("collect_titles", True),
            clamped_settings=[
                name for name, n in numbers.items() if given.get(name, n) != n
            ],
            peak_requests_per_second=1000 * devices[key] / numbers["flush_interval_ms"],
            can_exceed_rate_limit=100 * devices[key] > numbers["flush_interval_ms"],
        )


def pack_signed_batches(data_dir):
    sizes = {
        p["key_id"]: p["batch_size"]
        for p in read_table_rows(data_dir, "device_policies")
    }
    secrets = load_policy_secrets(data_dir)
    queues = _group_by(
        _load_events_by_arrival(data_dir),
        lambda e: (e["key_id"], e["directory_device_id"]),
    )
    for (key, device), queue in queues:
        size = 50 if sizes.get(key) is None else min(max(sizes[key], 1), 500)
        for start in range(0, len(queue), size):
            batch = queue[start : start + size]
            yield dict(
                first_event_id=batch[0]["event_id"],
                last_event_id=batch[-1]["event_id"],
                key_id=key,
                directory_device_id=device,
                batch_no=start // size + 1,
                event_count=len(batch),
                ts_header=str(_to_epoch_micros(batch[-1]["received_at"]) // 1_000_000),
                is_signed=secrets.get(key) is not None,
                body=[_select_columns(event, *EVENT_FIELDS) for event in batch],
                signature=secrets.get(key) is not None,
                is_oversize=True,
            )


def _iter_event_files(data_dir, container):
    shape = container + r"/([^/]+)/(.*)/(\d{4})/(\d\d)/(\d\d)/[^/]+\.jsonl"
    for file in read_table_rows(data_dir, "landed_files"):
        if match := re.fullmatch(shape, file["file_path"], re.ASCII | re.DOTALL):
            if date := _parse_or_none(datetime.date, *map(int, match.groups()[2:])):
                lines = enumerate(file["file_text"].split("\n"), start=1)
                place = dict(key_id=match[1], device_folder=match[2], landing_date=date)
                yield file | place | {
                    "lines": {number: line for number, line in lines if line}
                }


def landed_raw_read(data_dir):
    shown = (
        *(
            "event_type",
            "event_time",
            "session_id",
            "user_email",
            "directory_device_id",
        ),
        *("serial_number", "internal_ip", "url", "title", "download_danger"),
    )
    for file in _iter_event_files(data_dir, "raw"):
        for number, line in file["lines"].items():
            event = _parse_or_none(parse_event, _object(line))
            yield dict(
                file_path=file["file_path"],
                line_no=number,
                **_select_columns(file, "key_id", "device_folder", "landing_date"),
                is_valid=event is not None,
                **_select_columns(event or dict.fromkeys(shown), *shown),
            )


def legacy_raw_read(data_dir):
    path_shape = r"legacy/dt=(\d{4})-(\d\d)-(\d\d)/hour=(\d\d)/events-[^/]+\.jsonl"
    text_shape = r"(.*)\tkeyId=([^\t\n]*)\tclient=([^\t\n]*)\n?"
    for file in read_table_rows(data_dir, "landed_files"):
        path = re.fullmatch(path_shape, file["file_path"], re.ASCII)
        text = re.fullmatch(text_shape, file["file_text"], re.DOTALL)
        landed = (
            path
            and text
            and _parse_or_none(datetime.datetime, *map(int, path.groups()))
        )
        for index, event in enumerate(
            landed and parse_batch(text[1], legacy=True) or ()
        ):
            url = event.pop("payload").get("url")
            yield dict(
                file_path=file["file_path"],
                event_index=index,
                landing_date=landed.date(),
                landing_hour=landed.hour,
                key_id=text[2],
                client=text[3],
                **event,
                url=url if isinstance(url, str) else None,
            )


def normalized_files_compact(data_dir):
    time_field = NORMALIZED_FIELDS["collector_time"]
    groups = _group_by(
        _iter_event_files(data_dir, "normalized"),
        lambda f: (f["landing_date"], f["key_id"]),
    )
    for (date, key), files in groups:
        lines = [_object(line) for file in files for line in file["lines"].values()]
        records = [line for line in lines if line is not None]
        times = list(
            filter(
                None,
                (_parse_or_none(_time, record.get(time_field)) for record in records),
            )
        )
        yield dict(
            landing_date=date,
            key_id=key,
            file_count=len(files),
            bad_line_count=len(lines) - len(records),
            record_count=len(records),
            activity_count=sum(
                record.get("EventCategory_s") == "ACTIVITY" for record in records
            ),
            user_count=len({record.get("UserEmail_s") for record in records} - {None}),
            first_collector_time=min(times, default=None),
            last_collector_time=max(times, default=None),
        )


def raw_backfill(data_dir):
    identity = ("directory_device_id", "user_email", "event_type", "event_time")
    stored = {
        (session, *_select_columns(row, *identity).values())
        for row in read_table_rows(data_dir, "stored_activity")
        for session in (row["session_id"], None)
    }
    defaults = {"directory_device_id": "unknown", "event_type": "UNKNOWN"}
    for line in landed_raw_read(data_dir):
        line |= {name: value for name, value in defaults.items() if line[name] is None}
        if (
            line["event_time"]
            and tuple(_select_columns(line, *_DEDUP_KEY).values()) not in stored
        ):
            yield _select_columns(line, "file_path", "line_no", "session_id", *identity)


def normalized_backfill(data_dir):
    shared = {
        name: NORMALIZED_FIELDS[name]
        for name in EVENT_FIELDS
        if name in NORMALIZED_FIELDS
    }
    shared["serial_number"] = NORMALIZED_FIELDS["device_serial"]
    unclaimed = Counter()
    for file in _iter_event_files(data_dir, "normalized"):
        for record in map(_object, file["lines"].values()):
            if record is not None:
                values = {name: record.get(field) for name, field in shared.items()}
                values["session_id"] = (
                    values["session_id"] and values["session_id"].lower()
                )
                values["event_time"] = _parse_or_none(_time, values["event_time"])
                unclaimed[file["key_id"], *values.values()] += 1
    raw = {
        file["file_path"]: file["lines"] for file in _iter_event_files(data_dir, "raw")
    }
    for line in sorted(
        landed_raw_read(data_dir), key=lambda x: (x["file_path"], x["line_no"])
    ):
        if line["is_valid"]:
            event = parse_event(load_json(raw[line["file_path"]][line["line_no"]]))
            identity = line["key_id"], *_select_columns(event, *shared).values()
            unclaimed[identity] -= 1
            if unclaimed[identity] < 0:
                yield _select_columns(
                    line, "file_path", "line_no", "key_id", *_DEDUP_KEY
                )


def get_admitted_events(data_dir):
    """The events of the admitted requests as rows of `accepted_events`, with `storable`."""
    context = (
        "request_id",
        "received_at",
        "key_id",
        "forwarded_for",
        "azure_client_ip",
    )
    numbers = itertools.count(1)
    for request in sorted(
        _validate_requests(data_dir), key=lambda r: (r["received_at"], r["request_id"])
    ):
        storable = True
        for event in request["events"]:
            storable = storable and _is_within_length_limits(request | event)
            own = _select_columns(request, *context) | _select_columns(
                event, *EVENT_FIELDS
            )
            yield {"event_id": next(numbers), **own}, storable


def store_reconciliation(data_dir):
    counts = defaultdict(Counter)
    for container, fields in (("raw", EVENT_FIELDS), ("normalized", NORMALIZED_FIELDS)):
        field = fields["directory_device_id"]
        for file in _iter_event_files(data_dir, container):
            for line in map(_object, file["lines"].values()):
                if line is not None:
                    in_any_case = _lowercase_keys(line).get(field.lower())
                    device = in_any_case if container == "raw" else line.get(field)
                    device = device if isinstance(device, str) else "unknown"
                    counts[file["landing_date"], device][container] += 1
    for row in read_table_rows(data_dir, "stored_activity"):
        counts[row["created_at"].date(), row["directory_device_id"]]["stored"] += 1
    days = {file["landing_date"] for file in _iter_event_files(data_dir, "raw")}
    for (date, device), found in counts.items():
        if date in days:
            yield dict(
                landing_date=date,
                directory_device_id=device,
                **{
                    f"{place}_count": found[place]
                    for place in ("raw", "normalized", "stored")
                },
                is_consistent=found["raw"] == found["normalized"] == found["stored"],
            )


REFERENCE_JOBS = {
    job.__name__: job
    for job in (
        signing_key_usage,
        signature_verify,
        request_admission,
        legacy_admission,
        admission_funnel,
        refused_event_outcomes,
        batch_parse,
        batch_schema_validate,
        ingest_requests,
        stream_ingest_requests,
        legacy_ingest,
        stream_legacy_ingest,
        unified_hunting_records,
        undeclared_fields_audit,
        raw_landing,
        policy_audit,
        pack_signed_batches,
        landed_raw_read,
        legacy_raw_read,
        normalized_files_compact,
        raw_backfill,
        normalized_backfill,
        store_reconciliation,
    )
}


def normalize_row(row: dict, secrets: dict[str, bytes | None]) -> dict:
    """A job's row with the values whose spelling is free reduced to what they mean."""
    meanings = {
        "raw_path": lambda path: path is not None,
        "extra_json": lambda text: text and load_json(text),
        "payload_json": load_json,
        "is_oversize": lambda flag: flag == (len(row["body"].encode()) > 1_048_576),
        "body": lambda body: [
            _select_columns(event, *EVENT_FIELDS) for event in parse_batch(body)
        ],
        "signature": lambda signature: signature is not None
        and signature == sign(secrets[row["key_id"]], row["ts_header"], row["body"]),
    }
    return {
        name: meanings[name](value) if name in meanings else value
        for name, value in row.items()
    }
