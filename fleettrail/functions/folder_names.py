"""Partition folder names for landed events. Every key ID and device ID maps to a valid name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.functions.binding import ColumnOrName, to_column

# File systems limit names to 255 bytes, and encoding expands each byte to at most three.
_MAX_ENCODABLE_KEY_BYTES = 80
_EMPTY_KEY_MARKER = "~"
_HASHED_KEY_PREFIX = "~~"
_MIXED = "mixed-"


def encode_key_folder(key_id: ColumnOrName) -> Column:
    """Percent-encode the key ID with `~` as the escape character, or hash it if it is too long.

    Spark's own escaping would lose empty strings and fail the job on long ones.
    """
    encoded = F.replace(F.url_encode(key_id), F.lit("*"), F.lit("%2A"))
    # Spark treats some names with a leading or trailing underscore specially.
    encoded = F.replace(
        F.regexp_replace(encoded, r"\A_|_\z", "%5F"), F.lit("%"), F.lit("~")
    )
    return (
        F.when(to_column(key_id) == "", _EMPTY_KEY_MARKER)
        .when(is_encodable_key(key_id), encoded)
        .otherwise(F.concat(F.lit(_HASHED_KEY_PREFIX), F.sha2(key_id, 256)))
    )


def is_encodable_key(key_id: ColumnOrName) -> Column:
    return F.octet_length(key_id) <= _MAX_ENCODABLE_KEY_BYTES


def decode_key_folder(name: ColumnOrName) -> Column:
    """Invert `encode_key_folder`. Hashed names are returned unchanged."""
    name = to_column(name)
    return (
        F.when(name == _EMPTY_KEY_MARKER, "")
        .when(name.startswith(_HASHED_KEY_PREFIX), name)
        .otherwise(F.try_url_decode(F.replace(name, F.lit("~"), F.lit("%"))))
    )


def device_bucket(
    device_id: ColumnOrName, num_buckets: int, is_mixed: Column
) -> Column:
    """Return the folder name of the device's hash bucket, such as `3of4` or `mixed-3of4`."""
    prefix = F.when(is_mixed, _MIXED).otherwise("")
    return F.concat(
        prefix,
        (F.crc32(device_id) % num_buckets).cast("string"),
        F.lit(f"of{num_buckets}"),
    )


def is_mixed_bucket(bucket_name: ColumnOrName) -> Column:
    return to_column(bucket_name).startswith(_MIXED)


def bucket_contains_device(bucket_name: ColumnOrName, device_id: str) -> Column:
    bucket_id, num_buckets = (
        F.regexp_extract(bucket_name, r"(\d+)of(\d+)", n).cast("long") for n in (1, 2)
    )
    return F.crc32(F.lit(device_id)) % num_buckets == bucket_id
