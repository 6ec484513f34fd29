"""Deterministic identifiers that are stable across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.functions.binding import ColumnOrName, to_column


def is_uuid(text: ColumnOrName) -> Column:
    return to_column(text).rlike(
        r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
    )


def stable_uuid(namespace: str, *parts: ColumnOrName) -> Column:
    """Return a name-based (version 3) UUID of `parts` that is distinct for each namespace."""
    name = F.concat_ws(
        ":", F.lit(namespace), *(to_column(part).cast("string") for part in parts)
    )
    return F.regexp_replace(
        F.md5(name), r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
