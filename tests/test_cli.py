"""Tests for running jobs from the command line."""

import pytest

from fleettrail.cli import build_parser, main
from fleettrail.plans import JOBS
from tests.support import make_accepted_events, timestamp_at, collect_sorted_tuples


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(capsys, job):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "--help"])
    assert "--data-dir" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, data, output):
    visit = {"event_type": "NAVIGATION", "user_email": "a"}
    events = make_accepted_events(
        *(
            visit | {"domain": f"{n}.test", "event_time": timestamp_at(hours=n)}
            for n in range(3)
        )
    )
    options = ["--as-of", "2025-09-20T13:00", "--top", "1", "--result-dir", output]
    main(
        [
            "recent_domains_by_user",
            "--data-dir",
            data(accepted_events=events),
            *options,
        ],
        spark,
    )
    assert collect_sorted_tuples(spark.read.parquet(output), "domain") == [("1.test",)]


def test_streaming_job_processes_available_input_and_stops(
    spark, data, no_data, tmp_path, capsys
):
    event = {"event_time": timestamp_at(), "user_email": "sent twice"}
    inbox = str(tmp_path / "inbox")
    data_dir = data(accepted_events=make_accepted_events(event, event))
    spark.read.parquet(f"{data_dir}/accepted_events.parquet").write.parquet(inbox)
    main(["stream_replay_dedup", "--data-dir", no_data, "--inbox", inbox], spark)
    assert capsys.readouterr().out.count("sent twice") == 1
