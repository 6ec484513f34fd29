"""Tests for the physical plan properties that let jobs scale to a large fleet."""

import re

import pytest

from fleettrail.plans import JOBS
from tests.support import settings

# Disable automatic broadcast joins to simulate large tables, and avoid truncating the printed plan.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "9999",
}


@pytest.fixture
def plan(spark, awkward_data, capsys):
    def explain(job, conf_overrides=NO_BROADCAST_CONF, **parameters):
        with settings(spark, conf_overrides):
            JOBS[job](spark, awkward_data, **parameters).explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"- Exchange ", plan_text))


@pytest.mark.parametrize(
    "job",
    [
        "address_to_user_lookup",
        "extension_version_rollout",
        "new_domains_24h",
        "overlapping_user_sessions",
        "peak_concurrent_sessions",
        "session_timeout_sweep",
        "silent_devices",
        "store_reconciliation",
    ],
)
def test_plan_has_no_cartesian_product_broadcast_or_python_udf(plan, job):
    assert not re.search("Cartesian|Broadcast|EvalPython", plan(job))


@pytest.mark.parametrize(
    "job",
    [
        "approx_domain_reach",
        "device_timeline",
        "heartbeat_gaps",
        "inactivity_sessions",
        "periodic_visits",
        "replay_dedup",
        "session_resolve",
        "session_timeline",
        "session_times",
    ],
)
def test_plan_has_single_shuffle(plan, job):
    assert count_shuffles(plan(job)) == 1


@pytest.mark.parametrize(
    ("job", "parameters", "pushed"),
    [
        ("domain_usage_by_user", {}, "EqualTo(event_type,NAVIGATION)"),
        ("active_sessions", {}, "EqualTo(is_active,true)"),
        (
            "device_timeline",
            {"directory_device_id": "d1"},
            "EqualTo(directory_device_id,d1)",
        ),
        ("recent_domains_by_user", {}, "LessThanOrEqual(event_time,"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan, job, parameters, pushed):
    scans = " ".join(re.findall(r"PushedFilters: .*", plan(job, **parameters)))
    assert pushed in scans
    assert "title:string" not in scans


def test_signature_verification_does_not_shuffle_request_bodies(plan):
    requests_plan = plan("signature_verify", {}).partition("BroadcastExchange")[0]
    assert "body" in requests_plan and count_shuffles(requests_plan) == 0
