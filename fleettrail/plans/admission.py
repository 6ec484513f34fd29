"""Jobs that validate requests without storing their events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.collectors import log_rejected_requests
from fleettrail.operators import admission, delivery_health
from fleettrail.operators.admission import AdmissionRules
from fleettrail.operators.rate_limit import TokenBucket
from fleettrail.scratch import new_checkpoint_path, materialize
from fleettrail.sinks.errors import ErrorTable, to_error_rows
from fleettrail.sinks.tables import publish
from fleettrail.sources.tables import read_table


def signing_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret source and usage of each signing key in the settings or requests.

    `tier` is DIRECT for a key with its own setting, MAP for one in the fallback object, and
    UNKNOWN for one without a secret. This reveals both unused keys and devices that sign with a
    key the collector lacks. Only a secret's length and whether it is base64 are exposed.
    """
    return admission.signing_key_usage(
        read_table(spark, data_dir, "collector_settings"),
        read_table(spark, data_dir, "request_envelopes"),
    )


def signature_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each request's timestamp and signature, and report the reason for any failure.

    The checks run in this order: the three headers are present, the timestamp is epoch seconds or
    ISO format, it is within five minutes of the arrival time, the key has a secret, and the
    signature is the HMAC-SHA256 of the timestamp, a line feed and the body.
    """
    verified = admission.verify_signatures(
        read_table(spark, data_dir, "request_envelopes"),
        read_table(spark, data_dir, "collector_settings"),
    )
    error = F.col("signature_error")
    return verified.select(
        "request_id", error.isNull().alias("is_valid"), error.alias("error")
    )


def rate_limit_replay(
    spark: SparkSession, data_dir: str, *, bucket: TokenBucket = TokenBucket()
) -> DataFrame:
    """Replay each key's token bucket to find throttled requests.

    By default a bucket holds 30 tokens and refills at 10 per second. Rate limiting runs before
    signature verification, so it applies to every request with the required headers, even a forged
    one. Returns each such request with `allowed` and the number of whole tokens remaining.
    """
    requests = read_table(spark, data_dir, "request_envelopes")
    return admission.apply_rate_limit(requests, bucket).decisions().drop("received_at")


def request_admission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: AdmissionRules = AdmissionRules(),
) -> DataFrame:
    """Assign an HTTP status to each request, and log rejected requests to `errors`.

    The first failed check sets the status: missing headers 400, rate limit 429, body too large
    413, bad timestamp or signature 401, malformed or empty batch 400. All other requests are
    admitted with 202, and only those have an `event_count` above 0.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "admission")
    requests = read_table(spark, data_dir, "request_envelopes")
    validated = admission.validate_requests(
        requests, read_table(spark, data_dir, "collector_settings"), rules
    )
    validated = materialize(
        validated.select("request_id", "status", "error", "event_count", "received_at")
    )
    log_rejected_requests(ErrorTable(spark, f"{output_dir}/errors"), validated)
    return validated.drop("received_at")


def legacy_admission(
    spark: SparkSession,
    data_dir: str,
    *,
    max_skew_seconds: int = admission.MAX_SKEW_SECONDS,
) -> DataFrame:
    """Assign an HTTP status to each legacy request using the legacy collector's rules.

    The status is 401 unless the key has a base64 secret, the timestamp is recent epoch seconds and
    the signature matches exactly. Authenticated requests get 500 for a malformed body, 400 for an
    empty batch and 202 otherwise. There are no rate or size limits.
    """
    return admission.validate_legacy_requests(
        read_table(spark, data_dir, "legacy_envelopes"),
        read_table(spark, data_dir, "collector_settings"),
        max_skew_seconds,
    ).select("request_id", "status", "event_count")


def admission_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count both collectors' requests per day, key and status, to show where traffic is lost.

    Each row also includes the events admitted, the bytes received and the status's share of that
    key's daily requests. Requests without a key are grouped under a null key.
    """
    settings = read_table(spark, data_dir, "collector_settings")
    return admission.admission_funnel(
        current=admission.validate_requests(
            read_table(spark, data_dir, "request_envelopes"), settings
        ),
        legacy=admission.validate_legacy_requests(
            read_table(spark, data_dir, "legacy_envelopes"), settings
        ),
    )


def refused_event_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected events that were admitted on a retry and those that are still missing.

    Devices requeue rejected batches, so a rejection does not always mean data loss. Each distinct
    event is counted once, under the day, key and status of its first rejection.
    `longest_delay_seconds` is the maximum delay from first rejection to admission. Events without
    a timestamp or in a malformed body cannot be matched across attempts and are excluded.
    """
    validated = admission.validate_requests(
        read_table(spark, data_dir, "request_envelopes"),
        read_table(spark, data_dir, "collector_settings"),
    )
    return delivery_health.refused_event_outcomes(validated)


def batch_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse request bodies into typed events, and publish malformed bodies to `quarantine`.

    Returns one row per event with its position in the body, its schema fields, and any extra
    fields as `extra_names` and `extra_json`. One invalid event makes the whole body malformed.
    Headers, rate limits and size limits are not checked.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "parse")
    requests = read_table(spark, data_dir, "request_envelopes")
    is_malformed = F.col("events").isNull()
    parsed = materialize(
        admission.parse_bodies(requests).select(
            "request_id",
            "received_at",
            "events",
            F.when(is_malformed, F.col("body")).alias("body"),
        )
    )
    malformed = to_error_rows(
        parsed.filter(is_malformed),
        layer="Parsing",
        code="MALFORMED_BODY",
        message=admission.INVALID_JSON,
        payload=F.col("body"),
    )
    publish(malformed, f"{output_dir}/quarantine")
    return admission.explode_events(parsed, "request_id")


def batch_schema_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every event in a batch has a type and timestamp, and report the first violation.

    The collector only enforces this in strict mode, so this job shows what strict mode would
    reject. Returns one row per request; malformed and empty batches are also invalid.
    """
    return admission.validate_batches(read_table(spark, data_dir, "request_envelopes"))
