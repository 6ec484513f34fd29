"""Effective managed policy for a device, with defaults applied and numeric settings clamped.

The expressions also work after an outer join, where a missing policy leaves its columns null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.signing import decode_base64, signing_key
from fleettrail.functions.text import blank_to_null
from fleettrail.vocabulary import BATCH_SIZE, FLUSH_INTERVAL_MS, TIMEOUT_MINUTES

NUMERIC_POLICY_SETTINGS = {
    "batch_size": BATCH_SIZE,
    "flush_interval_ms": FLUSH_INTERVAL_MS,
    "inactivity_timeout_minutes": TIMEOUT_MINUTES,
}


def effective_policy_value(setting_name: str) -> Column:
    """Return a setting from `NUMERIC_POLICY_SETTINGS`, defaulted and clamped to its bounds."""
    bounds = NUMERIC_POLICY_SETTINGS[setting_name]
    value = F.coalesce(setting_name, F.lit(bounds.default))
    return F.least(F.greatest(value, F.lit(bounds.lowest)), F.lit(bounds.highest))


def collects_titles() -> Column:
    return F.coalesce("collect_titles", F.lit(True))


def with_signing_keys(policies: DataFrame) -> DataFrame:
    """Replace `shared_secret` with `signing_key`, which is null unless the secret is base64."""
    secret = decode_base64(blank_to_null("shared_secret"))
    return policies.withColumn("signing_key", signing_key(secret)).drop("shared_secret")
