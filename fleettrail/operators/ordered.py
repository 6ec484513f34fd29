"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task, so `OrderedGroups` first counts rows per
group to detect skew. Normal groups use a plain window. Hot groups are range-partitioned into
consecutive blocks: the window runs within each block, and a one-row summary per block carries the
aggregates across block boundaries. Both paths produce the same results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleettrail.functions.binding import ColumnOrName, to_column
from fleettrail.operators.joins import join_null_safe
from fleettrail.scratch import materialize

# Groups of up to this many rows are never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.fleettrail.minHotGroupRows"
_MIN_HOT_ROWS = 100_000
_BLOCKS_PER_PARTITION = 4

_BLOCK = "_block"
_UNSPLIT_BLOCK = -1


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how a running aggregate is computed within a block and combined across blocks."""

    within_block: Callable[[WindowSpec], Column]
    summarize_block: Callable[[Column], Column]
    across_blocks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum of `value`, including the current row. `value` must not be null."""
    return RunningAggregate(
        lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_frame(window, -1)),
        lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Return the cumulative count of rows matching `condition`, or the row number if omitted."""
    return running_sum(
        F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def last_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(
        lambda window: F.last(value, True).over(_cumulative_frame(window, 0)),
        lambda sort_key: F.max_by(
            value, F.when(to_column(value).isNotNull(), sort_key)
        ),
        lambda summary, window: F.last(summary, True).over(
            _cumulative_frame(window, -1)
        ),
        F.coalesce,
    )


def previous_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return replace(
        last_non_null(value),
        within_block=lambda window: F.last(value, True).over(
            _cumulative_frame(window, -1)
        ),
    )


def previous_max(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum value before the current row."""
    return RunningAggregate(
        lambda window: F.max(value).over(_cumulative_frame(window, -1)),
        lambda _: F.max(value),
        lambda summary, window: F.max(summary).over(_cumulative_frame(window, -1)),
        F.greatest,
    )


def next_value(value: ColumnOrName) -> RunningAggregate:
    """Return the next row's value, or null for the group's last row. `value` must not be null."""
    return RunningAggregate(
        lambda window: F.lead(value).over(window),
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, window: F.lead(summary).over(window),
        F.coalesce,
    )


class OrderedGroups:
    """Groups rows by `keys` and sorts them by `order_by`, which must be unique within a group.

    `sized_like` is only used to count rows for skew detection. It can be any cheap DataFrame with
    roughly the same group sizes as the data passed to `scan`, such as its source table.
    Pass None when group sizes are bounded by construction.
    """

    def __init__(
        self, sized_like: DataFrame | None, keys: Sequence[str], order_by: Sequence[str]
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._hot_hashes, self._block_count = [], 0
        if sized_like is not None:
            self._hot_hashes, self._block_count = _find_hot_groups(
                sized_like, self._keys
            )

    @property
    def has_hot_groups(self) -> bool:
        return bool(self._hot_hashes)

    def scan(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add a column for each named running aggregate. The result can be scanned again."""
        if not self.has_hot_groups:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {name: agg.within_block(window) for name, agg in aggs.items()}
            )

        if _BLOCK not in df.columns:
            df = self._split(df)
        block_keys = [*self._keys, _BLOCK]
        window = Window.partitionBy(*block_keys).orderBy(*self._order)
        carry_aggs = {f"_carried_{name}": agg for name, agg in aggs.items()}
        combined_cols = {
            name: agg.combine(agg.within_block(window), F.col(f"_carried_{name}"))
            for name, agg in aggs.items()
        }
        joined = join_null_safe(df, self._carry(df, carry_aggs), block_keys, "left")
        return joined.withColumns(combined_cols).drop(*carry_aggs)

    def _split(self, df: DataFrame) -> DataFrame:
        # Materialize the blocks because range partition bounds can change between evaluations.
        is_hot = F.xxhash64(*self._keys).isin(self._hot_hashes)
        blocks = materialize(
            df.filter(is_hot)
            .repartitionByRange(self._block_count, *self._keys, *self._order)
            .withColumn(_BLOCK, F.spark_partition_id())
        )
        return (
            df.filter(~is_hot)
            .withColumn(_BLOCK, F.lit(_UNSPLIT_BLOCK))
            .unionByName(blocks)
        )

    def _carry(self, df: DataFrame, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the values carried into each block of a hot group from its other blocks."""
        sort_key = F.struct(*self._order)
        window = Window.partitionBy(*self._keys).orderBy(_BLOCK)
        return materialize(
            df.filter(F.col(_BLOCK) != _UNSPLIT_BLOCK)
            .groupBy(*self._keys, _BLOCK)
            .agg(
                *(
                    agg.summarize_block(sort_key).alias(name)
                    for name, agg in aggs.items()
                )
            )
            .withColumns(
                {
                    name: agg.across_blocks(F.col(name), window)
                    for name, agg in aggs.items()
                }
            )
        )


def _find_hot_groups(df: DataFrame, keys: list[str]) -> tuple[list[int], int]:
    """Return hashes of groups larger than an average shuffle partition, and their block count."""
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS)))
    # The limit is safe: fewer than `num_partitions` groups can exceed the average partition size.
    largest_groups = (
        df.groupBy(F.xxhash64(*keys))
        .count()
        .filter(F.col("count") > min_rows)
        .orderBy(F.desc("count"))
        .take(num_partitions)
    )
    if not largest_groups:
        return [], 0
    avg_partition_rows = df.count() / num_partitions
    hot_groups = {
        key_hash: size for key_hash, size in largest_groups if size > avg_partition_rows
    }
    return list(hot_groups), math.ceil(
        _BLOCKS_PER_PARTITION * sum(hot_groups.values()) / avg_partition_rows
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per group. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
