"""Validate collector requests and record the reason for each rejection.

The rate limit is replayed without request bodies. Throttled ids are joined back only to requests
from the keys and minutes whose token bucket was exhausted, so that join never shuffles other
bodies, however many requests are throttled. Signing keys are joined without a hint, so Spark
broadcasts them as long as the table is small.
"""

from dataclasses import dataclass
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettrail.concurrency import repartition_across_cores
from fleettrail.functions.binding import built_once, let, with_computed_column
from fleettrail.functions.legacy_wire import read_legacy_batch
from fleettrail.functions.signing import request_signature
from fleettrail.functions.text import (
    blank_to_null,
    has_text,
    is_blank,
    trim_space,
    utf8_length,
)
from fleettrail.functions.times import SECOND, micros_between, parse_iso_time, utc_date
from fleettrail.functions.wire import read_batch
from fleettrail.operators.joins import union_all
from fleettrail.operators.rate_limit import RateLimiter, TokenBucket
from fleettrail.sources.keys import build_key_registry, build_legacy_key_registry

MAX_BODY_BYTES = 1_048_576
MAX_SKEW_SECONDS = 300
# The years 1 to 9999 in epoch seconds.
_VALID_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

# Error messages returned to clients.
MISSING_HEADERS = "Missing required headers"
RATE_EXCEEDED = "Rate limit exceeded"
TOO_LARGE = "Payload exceeds MAX_BODY_BYTES"
INVALID_JSON = "Invalid JSON"
EMPTY_BATCH = "Batch empty"
MISSING_HMAC_HEADERS = "Missing required HMAC headers."
INVALID_TIMESTAMP = "Invalid X-Timestamp header."
SKEW_EXCEEDED = "X-Timestamp exceeds allowed skew."
UNKNOWN_KEY = "Unknown key id."
INVALID_SIGNATURE = "Invalid signature."
NO_EVENTS = "Batch must include at least one event."
MISSING_TYPE = "Event at index %d is missing EventType."
MISSING_TIME = "Event at index %d is missing EventTime."


@dataclass(frozen=True)
class AdmissionRules:
    """Collector validation limits. `strict` also requires a type and timestamp on every event."""

    max_body_bytes: int = MAX_BODY_BYTES
    max_skew_seconds: int = MAX_SKEW_SECONDS
    strict: bool = False


@built_once
def has_headers() -> Column:
    return has_text("key_id") & has_text("ts_header") & has_text("signature")


def is_admitted() -> Column:
    return F.col("status") == HTTPStatus.ACCEPTED.value


def apply_rate_limit(
    requests: DataFrame,
    bucket: TokenBucket = TokenBucket(),
    carried: DataFrame | None = None,
) -> RateLimiter:
    """Replay the token buckets.

    Every request with the required headers consumes a token, even if its signature is invalid.
    """
    return RateLimiter(requests.filter(has_headers()), bucket, carried)


def verify_signatures(
    requests: DataFrame, settings: DataFrame, max_skew_seconds: int = MAX_SKEW_SECONDS
) -> DataFrame:
    """Add `signature_error`: the first timestamp or signature validation error, or null."""
    error = _signature_error(max_skew_seconds).alias("signature_error")
    return _with_credentials(requests, settings).select(*requests.columns, error)


def _with_credentials(requests: DataFrame, settings: DataFrame) -> DataFrame:
    """Parse the timestamp header into `_signed_at` and look up `signing_key` by `key_id`."""
    epoch_seconds = _parse_epoch_seconds(trim_space("ts_header"))
    signed_at = F.coalesce(
        F.when(
            epoch_seconds.between(*_VALID_EPOCH_RANGE),
            F.timestamp_seconds(epoch_seconds),
        ),
        parse_iso_time(trim_space("ts_header")),
    )
    keys = build_key_registry(settings).select("key_id", "signing_key")
    return requests.withColumn("_signed_at", signed_at).join(keys, "key_id", "left")


@built_once
def _signature_error(max_skew_seconds: int) -> Column:
    clock_skew = F.abs(micros_between("_signed_at", "received_at"))
    expected_signature = request_signature("signing_key", "ts_header", "body")
    return (
        F.when(~has_headers(), MISSING_HMAC_HEADERS)
        .when(F.col("_signed_at").isNull(), INVALID_TIMESTAMP)
        .when(clock_skew > max_skew_seconds * SECOND, SKEW_EXCEEDED)
        .when(F.col("signing_key").isNull(), UNKNOWN_KEY)
        .when(trim_space("signature") != expected_signature, INVALID_SIGNATURE)
    )


def _parse_epoch_seconds(text: Column) -> Column:
    return F.when(text.rlike(r"\A[+-]?\d++\z"), text).try_cast("long")


def validate_requests(
    requests: DataFrame,
    settings: DataFrame,
    rules: AdmissionRules = AdmissionRules(),
    limiter: RateLimiter | None = None,
) -> DataFrame:
    """Validate headers, rate limit, body size, signature and JSON, in that order.

    Adds `status`, `error`, `body_bytes`, `event_count` and, for accepted requests, `events`.
    A body is neither hashed nor parsed once an earlier check has failed.
    """
    limiter = limiter or apply_rate_limit(requests)
    throttled = limiter.refused().withColumn("_throttled", F.lit(True))
    may_be_throttled = limiter.may_be_refused()
    with_throttle_flag = union_all(
        requests.filter(may_be_throttled).join(throttled, "request_id", "left"),
        repartition_across_cores(requests.filter(~may_be_throttled), "request_id"),
    )
    with_keys = _with_credentials(with_throttle_flag, settings)
    early_rejection = (
        F.when(~has_headers(), _response(HTTPStatus.BAD_REQUEST, MISSING_HEADERS))
        .when(
            F.col("_throttled"), _response(HTTPStatus.TOO_MANY_REQUESTS, RATE_EXCEEDED)
        )
        .when(
            utf8_length("body") > rules.max_body_bytes,
            _response(HTTPStatus.REQUEST_ENTITY_TOO_LARGE, TOO_LARGE),
        )
        .otherwise(
            _error_response(
                HTTPStatus.UNAUTHORIZED, _signature_error(rules.max_skew_seconds)
            )
        )
    )
    parsed = with_computed_column(
        with_keys.withColumn("_unread", early_rejection),
        "_events",
        F.when(F.col("_unread").isNull(), read_batch("body")),
    )

    events = F.col("_events")
    body_error = F.when(events.isNull(), INVALID_JSON).when(
        F.size(events) == 0, EMPTY_BATCH
    )
    if rules.strict:
        body_error = body_error.otherwise(_first_incomplete_event(events)["error"])
    response = F.coalesce(
        "_unread",
        _error_response(HTTPStatus.BAD_REQUEST, body_error),
        _response(HTTPStatus.ACCEPTED),
    )
    validated = parsed.withColumn("_verdict", response).select(
        *requests.columns, "_verdict.*", events
    )
    return _with_admitted_events(validated)


def _response(status: HTTPStatus, error: Column | str | None = None) -> Column:
    return F.struct(
        F.lit(status.value).alias("status"), F.lit(error).cast("string").alias("error")
    )


def _error_response(status: HTTPStatus, error: Column) -> Column:
    """Return the response struct for `error`, or null if there is no error."""
    return let(
        error, lambda message: F.when(message.isNotNull(), _response(status, message))
    )


def _with_admitted_events(validated: DataFrame) -> DataFrame:
    return validated.withColumns(
        {
            "body_bytes": utf8_length("body"),
            "event_count": F.when(is_admitted(), F.size("_events"))
            .otherwise(0)
            .cast("long"),
            "events": F.when(is_admitted(), F.col("_events")),
        }
    ).drop("_events")


def validate_legacy_requests(
    requests: DataFrame, settings: DataFrame, max_skew_seconds: int = MAX_SKEW_SECONDS
) -> DataFrame:
    """Like `validate_requests`, but with the legacy collector's rules and no `error` column.

    The legacy collector has no rate or size limit, accepts only epoch seconds, does not trim the
    signature, and returns a server error for a malformed body.
    """
    keys = build_legacy_key_registry(settings).withColumnRenamed("key_id", "_key_id")
    received_seconds = F.unix_seconds("received_at")
    is_authenticated = _parse_epoch_seconds(trim_space("ts_header")).between(
        received_seconds - max_skew_seconds, received_seconds + max_skew_seconds
    ) & (F.col("signature") == request_signature("signing_key", "ts_header", "body"))
    with_keys = repartition_across_cores(requests, "request_id").join(
        keys, F.coalesce("key_id", F.lit("")) == F.col("_key_id"), "left"
    )
    parsed = with_computed_column(
        with_keys.withColumn(
            "_is_authentic", F.coalesce(is_authenticated, F.lit(False))
        ),
        "_events",
        F.when(F.col("_is_authentic"), read_legacy_batch("body")),
    )
    status = (
        F.when(~F.col("_is_authentic"), HTTPStatus.UNAUTHORIZED.value)
        .when(F.col("_events").isNull(), HTTPStatus.INTERNAL_SERVER_ERROR.value)
        .when(F.size("_events") == 0, HTTPStatus.BAD_REQUEST.value)
        .otherwise(HTTPStatus.ACCEPTED.value)
    )
    validated = parsed.select(*requests.columns, status.alias("status"), "_events")
    return _with_admitted_events(validated)


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse each body into `events`, keeping undeclared fields; null if the body is malformed."""
    return with_computed_column(
        repartition_across_cores(requests, "request_id"), "events", read_batch("body")
    )


def explode_events(requests: DataFrame, *request_columns: str) -> DataFrame:
    """Explode `events` into one row per event, with `event_index` and the given request columns."""
    events = requests.select(
        *request_columns, F.posexplode("events").alias("event_index", "event")
    )
    return events.select(*request_columns, "event_index", "event.*")


def validate_batches(requests: DataFrame) -> DataFrame:
    """Run only strict validation: a batch must have events, each with a type and a timestamp."""
    events = F.col("events")
    parsed = parse_bodies(requests)
    error = (
        F.when(events.isNull(), INVALID_JSON)
        .when(F.size(events) == 0, NO_EVENTS)
        .otherwise(F.col("offender.error"))
    )
    return parsed.withColumn("offender", _first_incomplete_event(events)).select(
        "request_id",
        error.isNull().alias("is_valid"),
        F.col("offender.index").alias("bad_index"),
        error.alias("error"),
    )


def _first_incomplete_event(events: Column) -> Column:
    """Return the `index` and `error` of the first event missing a type or timestamp, or null."""

    def validate_event(event: Column, index: Column) -> Column:
        error = F.when(
            is_blank(event["event_type"]), F.format_string(MISSING_TYPE, index)
        ).when(event["event_time"].isNull(), F.format_string(MISSING_TIME, index))
        return let(
            error,
            lambda message: F.when(
                message.isNotNull(),
                F.struct(index.alias("index"), message.alias("error")),
            ),
        )

    return F.get(F.array_compact(F.transform(events, validate_event)), 0)


def admission_funnel(**validated_by_collector: DataFrame) -> DataFrame:
    """Aggregate request, event and byte counts by collector, date, key and status."""
    labelled_dfs = [
        validated.select(
            F.lit(collector).alias("collector"),
            utc_date("received_at").alias("received_date"),
            blank_to_null("key_id").alias("key_id"),
            "status",
            "event_count",
            "body_bytes",
        )
        for collector, validated in validated_by_collector.items()
    ]
    requests = union_all(*labelled_dfs)
    group_keys = ["collector", "received_date", "key_id"]
    total_requests = F.sum("request_count").over(Window.partitionBy(*group_keys))
    return (
        requests.groupBy(*group_keys, "status")
        .agg(
            F.count("*").alias("request_count"),
            F.sum("event_count").alias("event_count"),
            F.sum("body_bytes").alias("body_bytes"),
        )
        .withColumn("request_share", F.col("request_count") / total_requests)
    )


def signing_key_usage(settings: DataFrame, requests: DataFrame) -> DataFrame:
    """Report the secret's source and the usage of every key configured or seen in a request."""
    usage = (
        requests.groupBy("key_id")
        .agg(
            F.count("*").alias("request_count"),
            F.max("received_at").alias("last_request_at"),
        )
        .filter(has_text("key_id"))
    )
    return (
        build_key_registry(settings)
        .drop("signing_key")
        .join(usage, "key_id", "full")
        .fillna({"tier": "UNKNOWN", "request_count": 0})
    )
