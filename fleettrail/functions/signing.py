"""HMAC-SHA256 (RFC 2104) from built-in functions.

The padded keys are prepared once per secret, so signing a row costs two hashes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.functions.binding import ColumnOrName, to_column, let

# Block size of SHA-256, and the bytes with which HMAC masks the key.
_BLOCK_BYTES = 64
_INNER_MASK = 0x36
_OUTER_MASK = 0x5C


def decode_base64(text: ColumnOrName) -> Column:
    """The bytes of padded standard base64, ignoring spaces, tabs and line breaks; else null."""
    packed = F.regexp_replace(text, r"[ \t\r\n]", "")
    is_base64 = packed.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z") & (F.length(packed) % 4 == 0)
    return F.when(is_base64, F.unbase64(packed))


def signing_key(secret: Column) -> Column:
    """The `inner` and `outer` padded keys of a secret's bytes; null without a secret."""
    digits = F.when(F.length(secret) > _BLOCK_BYTES, F.sha2(secret, 256)).otherwise(
        F.hex(secret)
    )
    block = F.regexp_extract_all(F.rpad(digits, 2 * _BLOCK_BYTES, "0"), F.lit(".."), 0)
    padded = let(
        block,
        lambda pairs: F.struct(
            _xor_with_mask(pairs, _INNER_MASK).alias("inner"),
            _xor_with_mask(pairs, _OUTER_MASK).alias("outer"),
        ),
    )
    return F.when(secret.isNotNull(), padded)


def _xor_with_mask(hex_pairs: Column, mask: int) -> Column:
    def mask_byte(pair: Column) -> Column:
        return F.lpad(F.hex(F.conv(pair, 16, 10).cast("int").bitwiseXOR(mask)), 2, "0")

    return F.unhex(F.array_join(F.transform(hex_pairs, mask_byte), ""))


def request_signature(
    key: ColumnOrName, timestamp: ColumnOrName, body: ColumnOrName
) -> Column:
    """Base64 of the HMAC over the timestamp, a line feed and the body (null is empty)."""
    key = to_column(key)
    message = F.concat(timestamp, F.lit("\n"), F.coalesce(body, F.lit(""))).cast(
        "binary"
    )
    inner_hash = F.unhex(F.sha2(F.concat(key["inner"], message), 256))
    return F.base64(F.unhex(F.sha2(F.concat(key["outer"], inner_hash), 256)))
