"""Build signing key registries from the collector settings.

Secrets are exposed only as padded HMAC keys in the `signing_key` column, which the
operators drop immediately after verifying a signature.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions import strict_json as js
from fleettrail.functions.binding import let
from fleettrail.functions.signing import decode_base64, signing_key
from fleettrail.functions.text import blank_to_null, has_text

# Names of the settings that hold secrets.
_DIRECT_SETTING_PREFIX = "HMAC_KEYS__"
_FALLBACK_SETTING = "HMAC_KEYS_JSON"
_LEGACY_SETTING_PREFIX = "HmacKeys__"


def build_key_registry(settings: DataFrame) -> DataFrame:
    """Return `key_id`, `tier`, `is_base64`, `secret_bytes` and `signing_key` per configured key.

    A non-blank per-key setting (DIRECT) takes precedence over the fallback JSON entry (MAP).
    A key with neither has no secret (UNKNOWN). Non-base64 secrets are used as UTF-8 bytes.
    """
    direct_secrets = _filter_by_prefix(settings, _DIRECT_SETTING_PREFIX).select(
        "key_id", blank_to_null("setting_value").alias("own")
    )
    fallback_secrets = (
        settings.filter(F.col("setting_name") == _FALLBACK_SETTING)
        .select(
            F.posexplode(let(js.parse_object("setting_value"), _string_map_or_null))
        )
        .select(
            js.as_string(F.col("key")).alias("key_id"),
            js.as_string(F.col("value")).alias("fallback"),
            "pos",
        )
    )
    secrets = (
        direct_secrets.unionByName(fallback_secrets, allowMissingColumns=True)
        .filter(has_text("key_id"))
        .groupBy("key_id")
        .agg(F.max("own").alias("own"), F.max_by("fallback", "pos").alias("fallback"))
        .withColumn("text", F.coalesce("own", "fallback"))
        .withColumn("decoded", decode_base64("text"))
    )
    has_secret = F.col("text").isNotNull()
    secret = F.coalesce("decoded", F.col("text").cast("binary"))
    tier = (
        F.when(F.col("own").isNotNull(), "DIRECT")
        .when(has_secret, "MAP")
        .otherwise("UNKNOWN")
    )
    return secrets.select(
        "key_id",
        tier.alias("tier"),
        F.when(has_secret, F.col("decoded").isNotNull()).alias("is_base64"),
        F.length(secret).alias("secret_bytes"),
        signing_key(secret).alias("signing_key"),
    )


def build_legacy_key_registry(settings: DataFrame) -> DataFrame:
    """Return `key_id` and `signing_key` for the legacy collector, which requires base64 secrets."""
    return _filter_by_prefix(settings, _LEGACY_SETTING_PREFIX).select(
        "key_id", signing_key(decode_base64("setting_value")).alias("signing_key")
    )


def _filter_by_prefix(settings: DataFrame, prefix: str) -> DataFrame:
    key_id = F.substr("setting_name", F.lit(len(prefix) + 1))
    return settings.filter(F.col("setting_name").startswith(prefix)).withColumn(
        "key_id", key_id
    )


def _string_map_or_null(members: Column) -> Column:
    return F.when(F.forall(F.map_values(members), js.is_optional_string), members)
