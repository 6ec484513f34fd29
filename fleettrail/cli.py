"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import dataclasses
import datetime
import inspect
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleettrail.plans import JOBS
from fleettrail.session import build_session
from fleettrail.sinks.isolation import DailyOutage

_OPTION_PARSERS = {
    datetime.date: datetime.date.fromisoformat,
    datetime.datetime: datetime.datetime.fromisoformat,
    DailyOutage: DailyOutage.parse,
}

# Help text for shared options. Job-specific options are documented in the job's docstring.
_HELP = {
    "output_dir": "folder of the job's stores; without it, a new one under spark.checkpoint.dir",
    "events_path": "read the new events from here instead of the data folder",
    "requests_path": "read the requests from here instead of the data folder",
    "settings_path": "read the collector's settings from here instead of the data folder",
    "folder": "read the files below this folder instead of the table landed_files",
    "since": "take only the files that landed on this day, yyyy-MM-dd, or later",
    "as_of": "the ISO time that stands for now, UTC unless it has an offset",
    "timeout_minutes": "the longest pause within a session",
    "strict": "refuse batches with an event that lacks its type or time",
    "max_body_bytes": "the largest body that is admitted",
    "max_skew_seconds": "how far a request's timestamp may lie from its arrival",
    "capacity": "the tokens that a key's bucket holds",
    "refill_micros": "the microseconds in which a bucket gains one token",
    "reporting_outages": "daily times, HH:MM-HH:MM in UTC, at which the reporting store is down",
    "hunting_outages": "daily times, HH:MM-HH:MM in UTC, at which the hunting table is down",
    "inbox": "stream the Parquet files that appear here instead of replaying the input table",
    "continuous": "keep watching the inbox instead of stopping when it is used up",
    "interval_seconds": "the time between the micro-batches of a continuous stream",
    "max_bytes_per_batch": "the most bytes of the inbox that one micro-batch takes",
    "replay_batches": "the fewest micro-batches in which the input table is replayed",
    "replay_rows": "the most rows in a replayed micro-batch",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options["job"]]
    spark = spark or build_session(options["master"])
    result_df = job(spark, options["data_dir"], **_build_job_arguments(job, options))
    if options["result_dir"]:
        result_df.write.parquet(options["result_dir"])
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleettrail")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--result-dir", help="write the result here instead of showing it"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless the launcher sets it"
        )
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.annotation):
                for field in dataclasses.fields(parameter.annotation):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: type, default: object
) -> None:
    if isinstance(option_type, types.UnionType):
        option_type = typing.get_args(option_type)[0]
    if option_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(option_type) is Sequence:
        (item_type,) = typing.get_args(option_type)
        kwargs = {"type": _OPTION_PARSERS.get(item_type, item_type), "nargs": "*"}
    else:
        kwargs = {"type": _OPTION_PARSERS.get(option_type, option_type)}
    display_default = (
        " ".join(map(str, default)) if isinstance(default, tuple) else default
    )
    help_text = _HELP.get(name, "") + (
        "" if default is None else f" (default: {display_default})"
    )
    parser.add_argument(
        "--" + name.replace("_", "-"), default=default, help=help_text.strip(), **kwargs
    )


def _build_job_arguments(
    job: Callable[..., DataFrame], options: dict[str, object]
) -> dict[str, object]:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            return param_type(
                **{
                    field.name: options[field.name]
                    for field in dataclasses.fields(param_type)
                }
            )
        return options[parameter.name]

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_job_parameters(job)
    }
