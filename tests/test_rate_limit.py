"""Tests that rate limiting a continuously active key is exact and only inspects its bursts."""

import random

import pytest

from fleettrail.operators.ordered import MIN_HOT_ROWS_SETTING
from fleettrail.operators.rate_limit import RateLimiter
from tests.support import timestamp_at, create_df, settings, collect_sorted_tuples


def simulate_token_bucket(arrival_times):
    """Yield whether each request is allowed, tracking tokens as microseconds of refill time."""
    balance_micros, previous_time = 3_000_000, 0
    for time in arrival_times:
        balance_micros = min(balance_micros + time - previous_time, 3_000_000)
        previous_time = time
        yield balance_micros >= 100_000
        balance_micros -= 100_000 * (balance_micros >= 100_000)


@pytest.mark.parametrize("min_hot_rows", ["0", "100000"])
def test_matches_token_bucket_and_only_scans_and_flags_bursts(spark, min_hot_rows):
    rng = random.Random(0)
    arrival_times = [rng.randrange(600_000_000) for _ in range(2500)]
    arrival_times += [
        second * 1_000_000 + rng.randrange(2_000_000) for second in [70, 400] * 90
    ]
    arrival_times.sort()
    rows = [
        {
            "request_id": f"{index:05d}",
            "key_id": "key",
            "received_at": timestamp_at(microseconds=time),
        }
        for index, time in enumerate(arrival_times)
    ]
    with settings(spark, {MIN_HOT_ROWS_SETTING: min_hot_rows}):
        limiter = RateLimiter(
            requests_df := create_df(spark, "request_envelopes", rows)
        )
        decisions = collect_sorted_tuples(limiter.decisions(), "request_id", "allowed")
    assert [allowed for _, allowed in decisions] == list(
        simulate_token_bucket(arrival_times)
    )
    assert 0 < limiter._floods.count() < limiter._slots.count() / 8
    throttle_candidates = collect_sorted_tuples(
        requests_df.filter(limiter.may_be_refused()), "received_at"
    )
    assert {time.minute for (time,) in throttle_candidates} == {1, 6}
