"""Boundary tests for reports and threat-hunting queries, with hand-computed expected results."""

import pytest

from fleettrail.plans import JOBS
from tests.support import make_accepted_events, timestamp_at, collect_sorted_tuples

TODAY = timestamp_at().date()
TOMORROW = timestamp_at(days=1).date()
MIDNIGHT = timestamp_at(hours=12)
BEFORE_MIDNIGHT = timestamp_at(hours=12, microseconds=-1)
COLUMN_ALIASES = {
    "user": "user_email",
    "device": "directory_device_id",
    "session": "session_id",
}


@pytest.fixture
def run(spark, data):
    def run_job(job, columns, **tables):
        return collect_sorted_tuples(JOBS[job](spark, data(**tables)), *columns.split())

    return run_job


def row(**values):
    return {COLUMN_ALIASES.get(name, name): value for name, value in values.items()}


def event(kind, time, session="s", **values):
    return row(event_type=kind, event_time=time, session=session, **values)


def visit(time, **values):
    return event("NAVIGATION", time, **values)


def make_download_event(time, danger=None, **values):
    return event("DOWNLOAD", time, download_danger=danger, **values)


def add_activity_ids(*rows):
    return [
        {"activity_id": activity_id, **record}
        for activity_id, record in enumerate(rows, 1)
    ]


def test_daily_device_usage_splits_at_midnight_and_counts_blank_users(run):
    activity = add_activity_ids(
        visit(timestamp_at(), device="d", user=""),
        make_download_event(BEFORE_MIDNIGHT, device="d", user="a", session="t"),
        event("navigation", timestamp_at(), device="d", user="A", session="orphan"),
        visit(MIDNIGHT, device="d", session="orphan"),
    )
    sessions = [
        row(session="s", device_serial="Z"),
        row(session="t", device_serial="a"),
    ]
    assert run(
        "device_usage_daily", "*", stored_activity=activity, stored_sessions=sessions
    ) == [
        (TODAY, "d", "a", 3, 3, 1, 1, timestamp_at(), BEFORE_MIDNIGHT),
        (TOMORROW, "d", None, 0, 1, 1, 0, MIDNIGHT, MIDNIGHT),
    ]


def test_login_history_reports_first_login_and_last_logout_or_session_end(run):
    event_types = ("LOGIN", "LOGIN", "LOGOUT", "LOGOUT", "SESSION_END")
    activity = [
        event(event_type, timestamp_at(hours=hour))
        for hour, event_type in enumerate(event_types)
    ]
    activity += [
        event("LOGOUT", timestamp_at(), "t"),
        event("LOGIN", timestamp_at(), "orphan"),
    ]
    assert run(
        "device_login_history",
        "session_id login_time logout_time session_end_time",
        stored_activity=add_activity_ids(*activity),
        stored_sessions=[row(session=session_id) for session_id in "stu"],
    ) == [
        ("s", timestamp_at(), timestamp_at(hours=3), timestamp_at(hours=4)),
        ("t", None, timestamp_at(), timestamp_at()),
        ("u", None, None, None),
    ]


def test_user_email_variants_are_counted_separately_unless_normalized(run):
    user_ips = [
        ("ä", "x"),
        ("ä", None),
        ("Ä ", "X "),
        (" ä", None),
        (None, None),
        (" ", None),
    ]
    sessions = [row(user=user, device="d", internal_ip=ip) for user, ip in user_ips]
    columns = "user_email session_count internal_ip_count"
    assert run("user_device_attribution", columns, stored_sessions=sessions) == [
        (None, 1, 0),
        (" ", 1, 0),
        (" ä", 1, 0),
        ("Ä ", 1, 1),
        ("ä", 2, 1),
    ]
    columns += " spelling_count"
    assert run("user_device_attribution_folded", columns, stored_sessions=sessions) == [
        (None, 1, 0, 0),
        ("", 1, 0, 1),
        (" ä", 1, 0, 1),
        ("ä", 3, 1, 2),
    ]


def test_domain_usage_includes_visits_with_null_user_or_domain(run):
    activity = add_activity_ids(
        visit(
            timestamp_at(),
            user="a",
            device="d",
            domain="X.test",
            url="https://other.test",
        ),
        visit(
            BEFORE_MIDNIGHT,
            user="a",
            device="e",
            domain=" ",
            url="http://me@x.TEST:80/p",
        ),
        visit(MIDNIGHT, user="a", device="d", domain="x.test"),
        visit(timestamp_at(), device="d", url="about:blank"),
        make_download_event(timestamp_at(), user="a", device="d", domain="x.test"),
    )
    assert run("domain_usage_by_user", "*", stored_activity=activity) == [
        (TODAY, None, None, 1, 1, timestamp_at(), timestamp_at()),
        (TODAY, "a", "x.test", 2, 2, timestamp_at(), BEFORE_MIDNIGHT),
        (TOMORROW, "a", "x.test", 1, 1, MIDNIGHT, MIDNIGHT),
    ]


def test_session_timeline_is_ordered_by_time_then_id(run):
    activity = add_activity_ids(
        visit(timestamp_at()),
        visit(timestamp_at()),
        visit(timestamp_at(seconds=-1)),
        visit(timestamp_at(), session="t"),
    )
    steps = run("session_timeline", "activity_id step_no", stored_activity=activity)
    assert steps == [(1, 2), (2, 3), (3, 1), (4, 1)]


def test_rollup_distinguishes_null_school_from_grand_total(run):
    activity = add_activity_ids(
        visit(timestamp_at(), user="a", device="d"),
        visit(MIDNIGHT, user="a", device="d"),
        make_download_event(
            timestamp_at(), user=" ", device="unknown", session="orphan"
        ),
    )
    sessions = [row(session="s", school="North", org_unit="u")]
    assert run(
        "school_usage_rollup", "*", stored_activity=activity, stored_sessions=sessions
    ) == [
        ("ALL", None, None, None, 1, 1, 2, 2, 1),
        ("DAY", None, None, TODAY, 0, 0, 1, 0, 1),
        ("DAY", "North", "u", TODAY, 1, 1, 1, 1, 0),
        ("DAY", "North", "u", TOMORROW, 1, 1, 1, 1, 0),
        ("SCHOOL", None, None, None, 0, 0, 1, 0, 1),
        ("SCHOOL", "North", None, None, 1, 1, 1, 2, 0),
        ("UNIT", None, None, None, 0, 0, 1, 0, 1),
        ("UNIT", "North", "u", None, 1, 1, 1, 2, 0),
    ]


def test_dwell_time_includes_gap_equal_to_timeout(run):
    activity = add_activity_ids(
        event("HEARTBEAT", timestamp_at(minutes=-1)),
        visit(timestamp_at(), user="a", domain="x.test"),
        visit(timestamp_at(minutes=20), user="a", domain="y.test"),
        event("HEARTBEAT", timestamp_at(minutes=40, microseconds=1)),
        visit(timestamp_at(minutes=41, microseconds=1), user=" ", domain="z.test"),
        event("HEARTBEAT", timestamp_at(minutes=45)),
    )
    dwell_times = run("domain_dwell_time", "*", stored_activity=activity)
    assert dwell_times == [("a", "x.test", 1, 1200), ("a", "y.test", 1, 60)]


def test_dangerous_downloads_match_verdicts_exactly_and_rank_null_times_last(run):
    flagged = [
        (None, "file"),
        (timestamp_at(), "SAFE"),
        (timestamp_at(), "url"),
        (MIDNIGHT, "safe "),
    ]
    unflagged = [(timestamp_at(), danger) for danger in ("safe", "accepted", " ", None)]
    events = make_accepted_events(
        *(make_download_event(*pair) for pair in flagged + unflagged)
    )
    ranks = run("dangerous_downloads", "event_id recency_rank", accepted_events=events)
    assert ranks == [(1, 4), (2, 2), (3, 3), (4, 1)]


def test_domain_first_visited_exactly_24_hours_ago_is_not_new(run):
    visit_times = {
        "day": timestamp_at(hours=-24),
        "less": timestamp_at(hours=-24, microseconds=1),
        "now": timestamp_at(),
    }
    visit_times |= {"ahead": timestamp_at(microseconds=1), "known": timestamp_at()}
    events = make_accepted_events(
        *(
            visit(time, domain=domain, received_at=timestamp_at())
            for domain, time in visit_times.items()
        )
    )
    activity = add_activity_ids(visit(timestamp_at(days=-2), domain="KNOWN"))
    new_domains = run(
        "new_domains_24h", "domain", accepted_events=events, stored_activity=activity
    )
    assert new_domains == [("less",), ("now",)]


def test_device_timeline_falls_back_to_received_at_for_null_event_time(run):
    times = (timestamp_at(seconds=2.5), None, timestamp_at(seconds=2))
    events = make_accepted_events(
        *(visit(time, device="d") for time in times), visit(timestamp_at(), device=" ")
    )
    steps = run(
        "device_timeline", "step_no event_id gap_seconds", accepted_events=events
    )
    assert steps == [(1, 2, None), (2, 3, 0), (3, 1, 0.5)]


def test_user_correlation_requires_two_distinct_non_blank_devices(run):
    user_device_pairs = ("ad", "aD", "ad", "bd", "bd", "b ", " d", " e")
    events = make_accepted_events(
        *(row(user=user, device=device) for user, device in user_device_pairs)
    )
    users = run("user_device_correlation", "*", accepted_events=events)
    assert users == [("a", 2, ["D", "d"], None, None)]


def test_legacy_record_exactly_thirty_minutes_old_is_not_recent(run):
    just_after_cutoff = timestamp_at(minutes=-30, microseconds=1)
    times = (
        timestamp_at(minutes=-30),
        just_after_cutoff,
        None,
        timestamp_at(),
        MIDNIGHT,
    )
    events = [{"received_at": timestamp_at(), "observed_at": time} for time in times]
    recent_records = run(
        "recent_legacy_records", "recency_rank time_generated", legacy_events=events
    )
    assert recent_records == [
        (1, MIDNIGHT),
        (2, timestamp_at()),
        (2, timestamp_at()),
        (4, just_after_cutoff),
    ]


def test_address_lookup_window_bounds_are_inclusive(run):
    device_ips = [("d", "net"), ("e", "net"), ("f", "other")]
    events = [
        visit(timestamp_at(), device=device, internal_ip="i", azure_client_ip=public_ip)
        for device, public_ip in device_ips
    ]
    times = (
        timestamp_at(microseconds=-1),
        timestamp_at(),
        timestamp_at(minutes=20),
        timestamp_at(minutes=20, microseconds=1),
    )
    lookups = [
        {
            "lookup_id": lookup_id,
            "seen_at": time,
            "internal_ip": "i",
            "public_ip": "net",
        }
        for lookup_id, time in enumerate(times)
    ]
    assert run(
        "address_to_user_lookup",
        "lookup_id event_id candidate_devices",
        accepted_events=make_accepted_events(*events),
        address_lookups=lookups * 2,
    ) == [(0, None, 0), (1, 2, 2), (2, 2, 2), (3, None, 0)]


def test_state_changes_are_attributed_to_latest_preceding_download(run):
    events = make_accepted_events(
        make_download_event(timestamp_at(), "file"),
        make_download_event(timestamp_at(), url="first"),
        visit(timestamp_at(), url="page"),
        make_download_event(
            timestamp_at(seconds=1), "file", url="second", download_state="in_progress"
        ),
        *[
            make_download_event(
                timestamp_at(seconds=2), "accepted", download_state="complete"
            )
        ]
        * 2,
        make_download_event(timestamp_at(seconds=3), download_state=" "),
    )
    columns = "url change_count final_state was_flagged was_accepted referrer_url"
    assert run("download_provenance", columns, accepted_events=events) == [
        ("first", 0, None, False, False, None),
        ("second", 2, "complete", True, True, "page"),
    ]


def test_sessions_sharing_a_boundary_overlap_if_devices_differ(run):
    events = make_accepted_events(
        visit(timestamp_at(), user="a", device="d"),
        visit(MIDNIGHT, user="a", device="d"),
        visit(MIDNIGHT, user="a", device="e", session="touches"),
        visit(timestamp_at(microseconds=-1), user="a", device="e", session="misses"),
        visit(timestamp_at(), user="a", device="d", session="same device"),
    )
    overlaps = run(
        "overlapping_user_sessions", "session_id overlap_count", accepted_events=events
    )
    assert overlaps == [("s", 1), ("touches", 1)]


def test_periodicity_requires_ten_visits_and_at_most_ten_percent_variation(run):
    def make_visits(domain, gaps):
        return [
            visit(timestamp_at(seconds=sum(gaps[:n])), domain=domain)
            for n in range(len(gaps) + 1)
        ]

    gaps_by_domain = {
        "ten": [5] * 9,
        "nine": [5] * 8,
        "tenth": [9, 11] * 5,
        "more": [89, 111] * 5,
    }
    events = make_accepted_events(
        *(
            record
            for pair in gaps_by_domain.items()
            for record in make_visits(*pair) * 2
        )
    )
    periodic_domains = run(
        "periodic_visits", "domain visit_count gap_variation", accepted_events=events
    )
    assert periodic_domains == [("ten", 10, 0), ("tenth", 11, 0.1)]


def test_heartbeat_interval_of_exactly_ten_minutes_is_a_gap(run):
    heartbeat_times = (
        timestamp_at(),
        timestamp_at(seconds=600),
        timestamp_at(seconds=1200, microseconds=-1),
    )
    visit_times = (
        timestamp_at(),
        timestamp_at(microseconds=1),
        timestamp_at(seconds=600),
    )
    events = make_accepted_events(
        *(event("HEARTBEAT", time) for time in heartbeat_times),
        *map(visit, visit_times),
    )
    assert run("heartbeat_gaps", "*", accepted_events=events) == [
        ("s", *heartbeat_times[:2], 1, 1)
    ]


def test_sessions_sharing_a_boundary_are_concurrent(run):
    session_hours = [("s", 0), ("s", 1), ("t", 1), ("t", 2), ("u", 2), ("u", 12)]
    events = make_accepted_events(
        *(
            visit(timestamp_at(hours=hour), session=session)
            for session, hour in session_hours
        )
    )
    peaks = run("peak_concurrent_sessions", "*", accepted_events=events)
    assert peaks == [
        (None, TODAY, 3, 2, timestamp_at(hours=1)),
        (None, TOMORROW, 1, 1, MIDNIGHT),
    ]


def test_successor_key_ties_are_broken_by_key_id(run):
    device_keys = [
        ("d", "old"),
        ("e", "old"),
        ("f", "old"),
        ("d", "z"),
        ("e", "y"),
        (" ", "x"),
    ]
    events = make_accepted_events(
        *(
            row(device=device, key_id=key, received_at=timestamp_at())
            for device, key in device_keys
        )
    )
    columns = "key_id devices_seen devices_current devices_moved successor_key_id"
    assert run("key_rotation_progress", columns, accepted_events=events) == [
        ("old", 3, 1, 2, "y"),
        ("y", 1, 1, 0, None),
        ("z", 1, 1, 0, None),
    ]


def test_extension_version_is_forward_filled_over_inactive_days(run):
    reports = [
        ("1", timestamp_at()),
        ("2", BEFORE_MIDNIGHT),
        ("3", timestamp_at(hours=36)),
    ]
    events = make_accepted_events(
        *(row(device="d", extension_version=v, received_at=t) for v, t in reports)
    )
    assert run("extension_version_rollout", "*", accepted_events=events) == [
        (TODAY, "2", 1, 1),
        (TOMORROW, "2", 1, 0),
        (timestamp_at(days=2).date(), "3", 1, 1),
    ]


def test_device_last_seen_exactly_seven_days_ago_is_still_active(run):
    device_ids = ("week", "longer", "never", " ")
    events = row(received_at=timestamp_at()), row(
        device="week", received_at=timestamp_at(days=-7)
    )
    assert run(
        "silent_devices",
        "directory_device_id reason",
        managed_devices=[
            row(device_key=key, device=device_id)
            for key, device_id in enumerate(device_ids)
        ],
        accepted_events=make_accepted_events(*events),
        stored_activity=add_activity_ids(
            row(device="longer", created_at=timestamp_at(days=-7, microseconds=-1))
        ),
    ) == [(" ", "NO_ID"), ("longer", "SILENT"), ("never", "NEVER")]


def test_device_is_migrated_only_if_legacy_events_end_strictly_earlier(run):
    last_legacy_times = {
        "tie": timestamp_at(),
        "moved": timestamp_at(microseconds=-1),
        "old": timestamp_at(),
    }
    current_events = (
        row(device=device_id, received_at=timestamp_at())
        for device_id in ("tie", "moved", "new")
    )
    assert run(
        "legacy_migration_progress",
        "directory_device_id stage",
        legacy_events=[
            {"received_at": t, "device": row(device=device_id)}
            for device_id, t in last_legacy_times.items()
        ],
        accepted_events=make_accepted_events(*current_events),
    ) == [
        ("moved", "MOVED"),
        ("new", "CURRENT_ONLY"),
        ("old", "LEGACY_ONLY"),
        ("tie", "BOTH"),
    ]
