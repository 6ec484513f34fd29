"""UTC timestamp, date and hour functions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.functions.binding import ColumnOrName, to_column

# Durations in microseconds, the unit of all time arithmetic here.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?"


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss[.fraction][Z|+hh:mm|-hh:mm]` as a timestamp, or null if invalid.

    Values without an offset are treated as UTC.
    """
    text = to_column(text)
    return (
        F.when(text.rlike(_LOCAL_TIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d)\z"), text)
        .when(text.rlike(_LOCAL_TIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
        .try_cast("timestamp")
    )


def time_bucket(timestamp: ColumnOrName, width: int) -> Column:
    """Floor `timestamp` to a bucket of `width` microseconds, returning epoch microseconds."""
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(width))


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    return F.pmod(
        F.floor(F.unix_seconds(timestamp) / (HOUR // SECOND)), F.lit(24)
    ).cast("int")


def utc_midnight(date: ColumnOrName) -> Column:
    return F.timestamp_micros(F.unix_date(date).cast("long") * DAY)


def add_micros(timestamp: ColumnOrName, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / SECOND
