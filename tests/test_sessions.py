"""Tests for sessionizing signals and merging events into the sessions table."""

import pytest

from fleettrail.operators import sessionize
from fleettrail.operators.store_rows import to_session_rows, merge_sessions
from tests.support import (
    make_accepted_events,
    timestamp_at,
    create_df,
    session_id,
    collect_sorted_tuples,
)


@pytest.fixture
def assign(spark):
    """Return a function that sessionizes one device's signals, given as (time, type, user) tuples."""

    def sessionize_signals(*signals):
        rows = [
            dict(
                signal_id=index,
                device_key=1,
                signal_time=time,
                signal_type=signal_type,
                user_email=user,
            )
            for index, (time, signal_type, user) in enumerate(signals)
        ]
        return sessionize.assign_sessions(create_df(spark, "browser_signals", rows))

    return sessionize_signals


def test_gap_starts_new_session_only_when_timeout_is_exceeded(assign):
    times = (
        timestamp_at(),
        timestamp_at(minutes=20),
        timestamp_at(minutes=40, microseconds=1),
    )
    sessions_df = sessionize.summarize_sessions(
        assign(*((time, "HEARTBEAT", "a") for time in times))
    )
    assert collect_sorted_tuples(
        sessions_df, "session_no", "start_reason", "signal_count"
    ) == [
        (1, "FIRST", 2),
        (2, "TIMEOUT", 1),
    ]


def test_user_change_starts_new_session_and_empty_user_is_null(assign):
    sessionized_df = assign(
        *(
            (timestamp_at(), "HEARTBEAT", user)
            for user in ("a", "b", "a", "", None, " ")
        )
    )
    assert collect_sorted_tuples(
        sessionize.summarize_sessions(sessionized_df), "session_no", "user_email"
    ) == list(enumerate(["a", "b", "a", None, " "], start=1))


def test_emits_lifecycle_events_for_suspend_and_user_change(assign):
    sessionized_df = assign(
        (timestamp_at(), "SUSPEND", "a"),
        (timestamp_at(), "NAVIGATION", None),
        (timestamp_at(), "SUSPEND", None),
        (timestamp_at(), "HEARTBEAT", "b"),
    )
    events_df = sessionize.lifecycle_events(sessionized_df)
    assert collect_sorted_tuples(
        events_df, "signal_id", "step", "session_no", "event_type", "user_email"
    ) == [
        (1, 3, 1, "SESSION_START", None),
        (1, 5, 1, "NAVIGATION", None),
        (2, 5, 1, "SESSION_END", None),
        (3, 1, 1, "SESSION_END", "b"),
        (3, 2, 1, "LOGOUT", "b"),
        (3, 3, 2, "SESSION_START", "b"),
        (3, 4, 2, "LOGIN", "b"),
        (3, 5, 2, "HEARTBEAT", "b"),
    ]
    assert events_df.select("session_no", "session_id").distinct().count() == 2


def test_first_event_sets_session_attributes_and_only_later_events_close_session(spark):
    logout_only_id = session_id(1)
    reopened_id = session_id(2)
    events = make_accepted_events(
        {"session_id": logout_only_id, "event_type": "LOGOUT", "user_email": "a"},
        {"session_id": reopened_id, "event_type": "LOGIN"},
        {"session_id": reopened_id, "event_type": "SESSION_END"},
        {
            "session_id": reopened_id,
            "event_type": "NAVIGATION",
            "user_email": "too late",
        },
    )
    sessions_df = merge_sessions(
        to_session_rows(create_df(spark, "accepted_events", events))
    )
    assert collect_sorted_tuples(
        sessions_df, "session_id", "is_active", "user_email", "last_seen"
    ) == [
        (logout_only_id, True, "a", timestamp_at(seconds=1)),
        (reopened_id, False, None, timestamp_at(seconds=4)),
    ]
