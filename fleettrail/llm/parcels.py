"""Reduce shuffle size by packing many small values into one row of lists per destination."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from fleettrail.llm.arrays import to_list_array, run_offsets


def pack_messages(
    sender: int, dest_ids: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Build one message row per destination: integer `to` and `sender`, plus a list per column."""
    order = np.argsort(
        dest_ids.astype(np.min_scalar_type(dest_ids.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(dest_ids[order])
    header = {
        "to": dest_ids[order[offsets[:-1]]].astype(np.int32),
        "sender": np.full(len(offsets) - 1, sender, np.int32),
    }
    payload = {
        name: to_list_array(values.take(order), offsets)
        for name, values in columns.items()
    }
    return pa.table(header | payload)


def unpack_messages(messages: pa.Table, *col_names: str) -> list[np.ndarray]:
    """Flatten messages into an array of each value's sender, then one array per named column."""
    lengths = pc.list_value_length(messages[col_names[0]]).to_numpy()
    values = (
        np.array(pc.list_flatten(messages[name]).to_numpy()) for name in col_names
    )
    return [np.repeat(messages["sender"].to_numpy(), lengths), *values]


def deliver(df: DataFrame, dest_col: str = "to") -> GroupedData:
    """Group rows by destination id, distributing the ids evenly across shuffle partitions."""
    return df.repartitionById(get_shuffle_partitions(df), dest_col).groupBy(dest_col)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
