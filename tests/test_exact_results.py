"""Compare every job that has an exact result with an independent reference implementation."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from fleettrail.operators.ordered import MIN_HOT_ROWS_SETTING
from fleettrail.plans import JOBS
from tests.expected import EXACT_JOBS, assert_matches_reference
from tests.support import settings

# Jobs that process each group's rows in order and therefore handle hot keys separately.
ORDERED_JOBS = (
    "address_to_user_lookup",
    "device_timeline",
    "device_user_history",
    "domain_dwell_time",
    "download_provenance",
    "emit_device_events",
    "heartbeat_gaps",
    "inactivity_sessions",
    "legacy_history_import",
    "normalized_backfill",
    "overlapping_user_sessions",
    "pack_signed_batches",
    "peak_concurrent_sessions",
    "periodic_visits",
    "rate_limit_replay",
    "session_resolve",
    "session_timeline",
    "session_timeout_sweep",
    "stream_download_alerts",
    "stream_rate_limit",
    "stream_session_lifecycle",
    "stream_silent_session_alerts",
)
SMALL_BLOCKS_CONF = {MIN_HOT_ROWS_SETTING: "0", "spark.sql.shuffle.partitions": "30"}
CASES = [
    *(
        (scenario, job)
        for scenario in ("realistic", "awkward", "empty")
        for job in EXACT_JOBS
    ),
    *(("hot", job) for job in ORDERED_JOBS),
]


@pytest.fixture(scope="module")
def checks(request, spark, fleet_data, awkward_data, no_data):
    """Check a scenario's selected jobs concurrently, since a single job leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_result
    ]
    data_dirs = dict(
        realistic=fleet_data, awkward=awkward_data, empty=no_data, hot=awkward_data
    )

    def check_job(job, data_dir):
        assert_matches_reference(job, JOBS[job](spark, data_dir), data_dir)

    @cache
    def check_scenario(scenario):
        jobs = [case["job"] for case in selected_cases if case["situation"] == scenario]
        conf_overrides = SMALL_BLOCKS_CONF if scenario == "hot" else {}
        with settings(spark, conf_overrides), ThreadPoolExecutor(max_workers=6) as pool:
            return {
                job: pool.submit(check_job, job, data_dirs[scenario])
                for job in reversed(jobs)
            }

    return check_scenario


@pytest.mark.parametrize(("situation", "job"), CASES)
def test_result(checks, situation, job):
    checks(situation)[job].result()
