"""Threat hunting jobs. Where a job accepts `as_of`, it defaults to the latest arrival time."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleettrail.operators import graph, hunting, intervals, sequences
from fleettrail.sources.tables import read_table
from fleettrail.vocabulary import HARMLESS_VERDICTS, TIMEOUT_MINUTES


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accepted_events")


def recent_domains_by_user(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime.datetime | None = None,
    top: int = 10
) -> DataFrame:
    """List the `top` domains that each user visited most recently.

    Visits after `as_of` are excluded so that future timestamps from clock skew do not rank first.
    Each domain has its rank, last visit time and total visit count; ties are broken by name.
    """
    return hunting.recent_domains_by_user(_events(spark, data_dir), as_of, top)


def dangerous_downloads(
    spark: SparkSession, data_dir: str, *, harmless: Sequence[str] = HARMLESS_VERDICTS
) -> DataFrame:
    """List the downloads that the browser flagged, ranked newest first.

    A download event is flagged if it has a verdict that does not exactly match any in `harmless`.
    Events without a timestamp rank last.
    """
    return hunting.dangerous_downloads(_events(spark, data_dir), harmless)


def new_domains_24h(
    spark: SparkSession, data_dir: str, *, as_of: datetime.datetime | None = None
) -> DataFrame:
    """List the domains first visited within the last 24 hours.

    Searches both stored activity and new events by event time rather than arrival time. Returns
    each domain's first and last visit times, visit count and user count.
    """
    activity = read_table(spark, data_dir, "stored_activity")
    return hunting.find_new_domains(_events(spark, data_dir), activity, as_of, hours=24)


def device_timeline(
    spark: SparkSession, data_dir: str, *, directory_device_id: str | None = None
) -> DataFrame:
    """Build a chronological event timeline for every device, or for the given device only.

    Events are numbered per device and include the seconds since the previous event. Events
    without an event time fall back to their arrival time.
    """
    return hunting.device_timeline(_events(spark, data_dir), directory_device_id)


def user_device_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users seen on multiple devices, which may indicate shared or compromised accounts.

    Returns each user's sorted device list and first and last event times.
    """
    return hunting.user_device_correlation(_events(spark, data_dir))


def recent_legacy_records(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime.datetime | None = None,
    minutes: int = 30
) -> DataFrame:
    """List the legacy collector's recent records, to verify that it is receiving data.

    The lookback window defaults to 30 minutes. Records are ranked newest first, and ties share a
    rank. Records with future timestamps from clock skew are included.
    """
    legacy_events = read_table(spark, data_dir, "legacy_events")
    return hunting.recent_legacy_records(legacy_events, as_of, minutes)


def address_to_user_lookup(
    spark: SparkSession, data_dir: str, *, window_minutes: int = TIMEOUT_MINUTES.default
) -> DataFrame:
    """Resolve IP addresses from network alerts to users and devices with a point-in-time lookup.

    Each lookup matches the latest event with the same internal and public IP in the window ending
    at `seen_at`, or gets nulls if there is none. IPs are reassigned between devices, so a match is
    ambiguous when `candidate_devices` is greater than one.
    """
    lookups = read_table(spark, data_dir, "address_lookups")
    return intervals.look_up_addresses(
        lookups, _events(spark, data_dir), window_minutes
    )


def download_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each download from its events, with its outcome and originating page.

    Returns one row per download start: its change count, final state, whether the browser warned,
    whether the user accepted it anyway, and the preceding page visited in the same session.
    """
    return sequences.download_provenance(_events(spark, data_dir))


def overlapping_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that were active on different devices at the same time.

    An interval runs from the first to the last activity event per session, user and device. Returns
    the intervals that touch or overlap the same user's intervals on other devices, with the
    overlap count.
    """
    return intervals.overlapping_user_sessions(_events(spark, data_dir))


def periodic_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    min_visits: int = 10,
    max_variation: float = 0.1
) -> DataFrame:
    """Detect possible beaconing: sessions that visit a domain at highly regular intervals.

    A (session, domain) pair is returned if it has at least `min_visits` distinct visit times and
    the intervals between them have a coefficient of variation (stddev / mean) of at most
    `max_variation`.
    """
    return sequences.periodic_visits(
        _events(spark, data_dir), min_visits, max_variation
    )


def user_device_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-device graph, to scope an incident.

    Returns one row per user and per device with its component, identified by its smallest device
    id, and the component's user and device counts.
    """
    return graph.user_device_components(_events(spark, data_dir))


def download_exposure_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the users and devices potentially exposed to flagged downloads that a user accepted.

    Each such download exposes its device, marked by `is_source`. Exposure then propagates
    transitively, forward in time, whenever a user and a device appear in the same event. Returns
    each exposed user and device with its earliest possible exposure time.
    """
    return graph.trace_exposure(_events(spark, data_dir))
