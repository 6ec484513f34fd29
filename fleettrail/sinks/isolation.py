"""Failure isolation for writes, so that an unavailable store does not fail the job."""

import datetime
import logging
import re
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.functions.binding import ColumnOrName
from fleettrail.functions.times import DAY, HOUR, MINUTE, SECOND

_log = logging.getLogger(__name__)

# Matches the errors Spark raises on job cancellation or shutdown.
_SHUTDOWN_ERROR_PATTERN = re.compile(
    r"SPARK_JOB_CANCELLED|Interrupt(?:ed)?(?:IO)?Exception|SparkContext (?:was|has been) shut ?down"
)


def write_with_retries(
    write_fn: Callable[[], object], max_attempts: int = 2
) -> str | None:
    """Run an idempotent write with retries; return None on success, else the last error message.

    Retrying keeps repeated executor loss from being treated as a store failure. Shutdown errors
    are not store failures either: they are re-raised so that the restarted job repeats the write.
    """
    for _ in range(max_attempts):
        try:
            write_fn()
            return None
        except (OSError, Py4JJavaError, PySparkException) as error:
            if _SHUTDOWN_ERROR_PATTERN.search(str(error)):
                raise
            _log.warning("a write to a store failed", exc_info=True)
            cause = error.java_exception if isinstance(error, Py4JJavaError) else error
            reason = str(cause).partition("\n")[0] or type(error).__name__
    return reason


class DailyOutage(NamedTuple):
    """A daily UTC window `[start, end)` during which a store accepts no writes."""

    start: datetime.time
    end: datetime.time

    @classmethod
    def parse(cls, text: str) -> "DailyOutage":
        """Parse `HH:MM-HH:MM`. If the end precedes the start, the window spans midnight."""
        return cls(*map(datetime.time.fromisoformat, text.split("-")))

    def __str__(self) -> str:
        return f"{self.start:%H:%M}-{self.end:%H:%M}"

    def covers(self, timestamp: ColumnOrName) -> Column:
        start, end = (
            t.hour * HOUR + t.minute * MINUTE + t.second * SECOND for t in self
        )
        return (
            F.pmod(F.unix_micros(timestamp) - start, F.lit(DAY)) < (end - start) % DAY
        )


def is_during_outage(outages: Sequence[DailyOutage], timestamp: ColumnOrName) -> Column:
    return reduce(or_, (outage.covers(timestamp) for outage in outages), F.lit(False))
