"""Resolve a job's as-of time from a parameter or the data, never from the wall clock."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Instant = datetime.datetime | Column | None


def resolve_as_of_time(
    as_of: Instant, df: DataFrame, timestamp_col: str = "received_at"
) -> Column:
    """Return `as_of` (UTC if naive), defaulting to the latest `timestamp_col` value in `df`.

    Both are returned as literals to allow predicate pushdown. A Column is returned unchanged.
    """
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        (latest_micros,) = df.agg(F.unix_micros(F.max(timestamp_col))).first()
        return F.timestamp_micros(F.lit(latest_micros).cast("long"))
    tz_aware = as_of if as_of.tzinfo else as_of.replace(tzinfo=datetime.UTC)
    return F.lit(tz_aware.isoformat()).cast("timestamp")
