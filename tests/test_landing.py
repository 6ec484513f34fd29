"""Test that landing zones limit file counts and support lookups by key, device and date."""

import gzip
import json
from pathlib import Path

import pytest

from fleettrail.operators.filing import DEVICE_BUCKETS_SETTING, partition_events
from fleettrail.operators.recovery import landing_summary
from fleettrail.operators.requests import with_request_context
from fleettrail.sinks.landing import LegacyLandingZone, RawZone
from tests.support import (
    make_accepted_events,
    timestamp_at,
    create_df,
    settings,
    collect_sorted_tuples,
)

EDGE_CASE_NAMES = [
    "",
    " ",
    "a/b",
    "..",
    "007",
    "~",
    "~~",
    "%2F*+",
    "__HIVE_DEFAULT_PARTITION__",
    "é" * 300,
]


@pytest.fixture
def zone(spark, output):
    return RawZone(spark, output)


@pytest.fixture
def land(spark, zone):
    """Write events to the raw zone as one load and return them with their partition columns."""

    def land_events(events, load_id="one"):
        events_df = create_df(spark, "accepted_events", make_accepted_events(*events))
        partitioned_df = partition_events(with_request_context(events_df))
        zone.land(partitioned_df, load_id)
        return partitioned_df

    return land_events


def read_titles(partition_dir):
    contents = (
        gzip.decompress(file.read_bytes())
        for file in Path(partition_dir).glob("part-*")
    )
    return [
        json.loads(line)["title"]
        for content in contents
        for line in content.splitlines()
    ]


def test_edge_case_key_and_device_ids_round_trip_through_partition_paths(zone, land):
    partitioned_df = land(
        {"key_id": name, "directory_device_id": name, "title": name}
        for name in EDGE_CASE_NAMES
    )

    columns = ("key_id", "device_folder", "fields.title")
    assert collect_sorted_tuples(zone.read(), *columns) == [
        (name,) * 3 for name in sorted(EDGE_CASE_NAMES)
    ]
    for name in EDGE_CASE_NAMES[0], EDGE_CASE_NAMES[-1]:
        lines_df = zone.read(
            key_id=name, device_folder=name, landing_date=timestamp_at().date()
        )
        assert collect_sorted_tuples(lines_df, *columns) == [(name,) * 3]
    for title, partition_dir in collect_sorted_tuples(
        partitioned_df.withColumn("path", zone.folder("one")), "title", "path"
    ):
        assert read_titles(partition_dir) == [title]


def test_files_are_bucketed_and_sorted_by_device(output, land):
    land(
        {"directory_device_id": f"d{n % 50:02d}", "title": f"{n % 50:02d} {n:03d}"}
        for n in range(200)
    )
    files = Path(output).glob("load=*/key=key/devices=*/landing_date=2025-09-20/part-*")
    titles_per_file = [read_titles(file.parent) for file in files]
    assert len(titles_per_file) == 4 and all(
        titles == sorted(titles) for titles in titles_per_file
    )
    assert sum(len({title[:2] for title in titles}) for titles in titles_per_file) == 50
    assert sum(map(len, titles_per_file)) == 200


def test_device_bucket_is_independent_of_load_size(land):
    events = [{"directory_device_id": f"d{n}"} for n in range(3000)]
    (bucket_assignment,) = collect_sorted_tuples(
        land(events[7:8], "small"), "device_folder", "devices"
    )
    assert bucket_assignment in collect_sorted_tuples(
        land(events, "large"), "device_folder", "devices"
    )


def test_bucket_count_is_configurable_and_lookup_scans_one_bucket(
    spark, output, zone, land
):
    with settings(spark, {DEVICE_BUCKETS_SETTING: "16"}):
        land({"directory_device_id": f"d{n}", "title": f"d{n}"} for n in range(160))
    partition_dirs = list(Path(output).glob("load=*/key=key/devices=*/landing_date=*"))
    assert len(partition_dirs) == 16

    # Corrupt the other buckets so that scanning them would fail checksum validation.
    for partition_dir in partition_dirs:
        if "d7" not in read_titles(partition_dir):
            next(partition_dir.glob("part-*")).write_text("damaged")
    assert collect_sorted_tuples(zone.read(device_folder="d7"), "fields.title") == [
        ("d7",)
    ]


def test_duplicate_lines_are_partitioned_by_first_device_in_their_request(zone, land):
    devices_by_request = {"one": ["a", "b", "b"], "two": [None, "b"], "three": ["b"]}
    events = [
        {"request_id": request_id, "directory_device_id": device}
        for request_id, devices in devices_by_request.items()
        for device in devices
    ]
    land(events, "one")
    land(events[:2], "two")
    expected_first_load = [
        ("a", "a"),
        ("a", "b"),
        ("a", "b"),
        ("b", "b"),
        ("unknown", None),
        ("unknown", "b"),
    ]
    columns = ("device_folder", "fields.directory_device_id")
    assert collect_sorted_tuples(zone.read("one"), *columns) == expected_first_load
    assert (
        collect_sorted_tuples(zone.read(device_folder="a"), *columns)
        == [("a", "a")] * 2 + [("a", "b")] * 3
    )


def test_oversized_number_in_undeclared_field_does_not_break_parsing(zone, land):
    land(
        [
            {
                "directory_device_id": "d",
                "event_time": timestamp_at(),
                "extra_json": f'{{"n":{"1" * 5000}}}',
            }
        ]
    )
    assert collect_sorted_tuples(landing_summary(zone.read()), "*") == [
        ("key", "d", timestamp_at().date(), 1, 1, timestamp_at(), timestamp_at())
    ]


def test_legacy_bodies_land_unchanged(spark, output):
    body = '{\n\t"events": []\r\n}'
    requests = [
        {"received_at": timestamp_at(), "key_id": "key", "body": body, "client": client}
        for client in (None, "tab\tline\n\x1e%09")
    ]
    zone = LegacyLandingZone(spark, output)
    zone.land(create_df(spark, "legacy_envelopes", requests), "one")
    assert collect_sorted_tuples(zone.read(), "client", "body") == [
        ("tab\tline\n\x1e%09", body),
        ("unknown", body),
    ]
    (file,) = Path(output).glob("load=*/dt=2025-09-20/hour=12/part-*")
    assert f"{body}\tkeyId=key\tclient=unknown\n".encode() in gzip.decompress(
        file.read_bytes()
    )
