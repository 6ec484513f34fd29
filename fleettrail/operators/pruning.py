"""Pruning predicates that limit scans of historical data to the dates affected by new rows."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.binding import ColumnOrName
from fleettrail.functions.times import DAY


class DatePruner:
    """Builds pruning predicates from the distinct values of `date_cols` in `df`.

    Partition pruning and page skipping require literals, so the dates are collected to the driver.
    Their number is bounded by the date range, not the row count.
    """

    def __init__(self, df: DataFrame, *date_cols: ColumnOrName):
        # Collect epoch days, because a bad clock can report a year outside Python's date range.
        epoch_days = (
            df.select(F.explode(F.array(*map(F.unix_date, date_cols))))
            .dropna()
            .distinct()
        )
        self._days = sorted(day for (day,) in epoch_days.collect())

    def include(self, date_col: str) -> Column:
        """Return a predicate matching rows where `date_col` is one of the collected dates."""
        dates_sql = ", ".join(f"date_from_unix_date({day})" for day in self._days)
        return F.expr(f"{date_col} in ({dates_sql})" if dates_sql else "false")

    def are_near(
        self, start_col: str, end_col: str | None = None, margin: int = 0
    ) -> Column:
        """Match timestamps or intervals within `margin` microseconds of any collected date."""
        consecutive = itertools.groupby(
            enumerate(self._days), lambda pair: pair[1] - pair[0]
        )
        date_ranges = ([day for _, day in pairs] for _, pairs in consecutive)
        conditions = [
            f"{end_col or start_col} >= timestamp_micros({days[0] * DAY - margin})"
            f" and {start_col} < timestamp_micros({(days[-1] + 1) * DAY + margin})"
            for days in date_ranges
        ]
        return F.expr(_balanced_or(conditions or ["false"]))


def _balanced_or(conditions: list[str]) -> str:
    """Build a balanced OR tree; a chain of thousands would overflow the optimizer's stack."""
    mid = len(conditions) // 2
    return (
        f"({_balanced_or(conditions[:mid])}) or ({_balanced_or(conditions[mid:])})"
        if mid
        else conditions[0]
    )
