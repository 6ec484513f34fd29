"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleettrail.functions.binding import ColumnOrName
from fleettrail.scratch import materialize

_BLOCK = "_block"


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    first: int = 1,
    weight: str | None = None,
) -> DataFrame:
    """Assign consecutive row numbers in `order_by` order, starting at `first`.

    Rows are numbered within sorted range partitions (blocks), then shifted by a per-block offset.
    If a `weight` column is given, each row reserves that many numbers and is assigned the lowest.
    """
    blocks = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _BLOCK: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    start, size = F.min(output_col), F.count("*")
    if weight:
        window = (
            Window.partitionBy(_BLOCK)
            .orderBy(output_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        blocks = blocks.withColumn(
            output_col, F.sum(weight).over(window) - F.col(weight)
        )
        start, size = F.lit(0), F.sum(weight)

    # Only one offset per shuffle partition is collected and inlined in the plan, at any data size.
    offsets = {}
    for block, block_start, block_size in sorted(
        blocks.groupBy(_BLOCK).agg(start, size).collect()
    ):
        offsets[block] = first - block_start
        first += block_size
    offsets_sql = ", ".join(
        f"{offsets.get(block, 0)}L" for block in range(max(offsets, default=0) + 1)
    )
    offset = F.expr(f"array({offsets_sql})[{_BLOCK}]")
    return blocks.select(*df.columns, (F.col(output_col) + offset).alias(output_col))
