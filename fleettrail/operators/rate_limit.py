"""Exact replay of per-key token buckets, without processing each key's requests sequentially.

A bucket's only state is `full_at`, the time at which it will be full again. Time is divided
into slots of one refill interval. Within a slot the bucket gains at most one token, so the
slot's effect is determined by its first timestamp, last timestamp and request count.

Until a request is refused, that state is a running maximum, computed with window functions. Slot
aggregates are processed sequentially only within a burst (the `flood` column), which lasts from a
throttled slot until the bucket is guaranteed to be full again. Bursts are independent and have at
most ten slots per second and key. Each request is then allowed or refused based on the state at
the start of its slot and its position in the slot.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.functions.times import MINUTE, SECOND, time_bucket
from fleettrail.operators.ordered import (
    OrderedGroups,
    previous_max,
    last_non_null,
    previous_non_null,
    running_count,
    running_sum,
)
from fleettrail.schemas import LONG, STRING, make_schema
from fleettrail.scratch import materialize

BUCKET_STATE_SCHEMA = make_schema(key_id=STRING, full_at=LONG)
# Number of hash values for (key, minute) pairs, which bounds the collected list of throttled pairs.
_MINUTE_HASHES = 1 << 17


@dataclass(frozen=True)
class TokenBucket:
    """Holds up to `capacity` tokens and gains one every `refill_micros`."""

    capacity: int = 30
    refill_micros: int = SECOND // 10


class RateLimiter:
    """Applies per-key rate limits to `requests`, ordered by `received_at` and then `request_id`.

    `carried` is the initial bucket state, as returned by `levels` from a previous replay.
    """

    def __init__(
        self,
        requests: DataFrame,
        bucket: TokenBucket = TokenBucket(),
        carried: DataFrame | None = None,
    ):
        self._bucket = bucket
        self._requests = requests.select(
            "request_id",
            "key_id",
            "received_at",
            time_bucket("received_at", bucket.refill_micros).alias("slot"),
        )
        self._by_key = OrderedGroups(self._requests, ["key_id"], ["slot"])
        slots = materialize(self._assume_no_refusals(self._summarize(carried)))
        self._floods = materialize(self._walk(slots.filter(F.col("flood").isNotNull())))
        non_burst = slots.filter(F.col("flood").isNull()).withColumn(
            "granted", F.col("requests")
        )
        self._slots = self._floods.unionByName(non_burst.select(*self._floods.columns))

    def decisions(self) -> DataFrame:
        """Return every request with `allowed` and `tokens_left`."""
        return self._decide(self._slots)

    def refused(self) -> DataFrame:
        """Return the IDs of refused requests, evaluating only the throttled slots."""
        return (
            self._decide(self._dry_slots())
            .filter(~F.col("allowed"))
            .select("request_id")
        )

    def may_be_refused(self) -> Column:
        """Return a predicate matching every throttled key and minute, with few false positives."""

        def minute_hash(slot: Column) -> Column:
            return F.pmod(
                F.xxhash64("key_id", F.floor(slot / MINUTE)), F.lit(_MINUTE_HASHES)
            )

        throttled_hashes = (
            self._dry_slots().select(minute_hash(F.col("slot"))).distinct().collect()
        )
        request_hash = minute_hash(
            time_bucket("received_at", self._bucket.refill_micros)
        )
        return request_hash.isin([hash_value for (hash_value,) in throttled_hashes])

    def _dry_slots(self) -> DataFrame:
        return self._floods.filter(F.col("granted") < F.col("requests"))

    def levels(self) -> DataFrame:
        """Return the state of buckets not full after the last request, to seed the next replay."""
        next_full_at = F.col("full_at") + F.col("granted") * self._bucket.refill_micros
        latest_slot = self._slots.agg(F.max("slot")).scalar()
        return (
            self._slots.filter(F.coalesce(next_full_at > latest_slot, F.lit(True)))
            .groupBy("key_id")
            .agg(F.max(next_full_at).alias("full_at"))
        )

    def _summarize(self, carried: DataFrame | None) -> DataFrame:
        received_micros = F.unix_micros("received_at")
        slots = self._requests.groupBy("key_id", "slot").agg(
            F.min(received_micros).alias("first"),
            F.max(received_micros).alias("last"),
            F.count("*").alias("requests"),
        )
        if carried is not None:
            # Seed the initial state as an empty slot, which sorts first and consumes no tokens.
            slots = slots.unionByName(
                carried.select(
                    "key_id",
                    F.col("full_at").alias("first"),
                    F.col("full_at").alias("last"),
                    F.lit(0).alias("requests"),
                ),
                allowMissingColumns=True,
            )
        return materialize(slots) if self._by_key.has_hot_groups else slots

    def _assume_no_refusals(self, slots: DataFrame) -> DataFrame:
        """Estimate `full_at` assuming no refusals, and set `flood` where that assumption fails.

        The estimate is an upper bound on the true `full_at`. Wherever it shows a full bucket it is
        therefore exact, and it stays exact up to the first throttled slot.
        """
        capacity = self._bucket.capacity
        refill = self._bucket.refill_micros
        first = F.col("first")
        request_count = F.col("requests")
        scan = self._by_key.scan
        slots = scan(
            slots,
            place=running_count(),
            asked=running_sum(request_count),
            last_before=previous_non_null("last"),
        )
        slots = scan(
            slots,
            pauses=running_count(first - F.col("last_before") >= capacity * refill),
        )
        debt_micros = (F.col("asked") - request_count) * refill
        origin = F.struct("pauses", (first - debt_micros).alias("origin"))
        slots = scan(slots, peak=previous_max(origin))
        prior_full_at = F.when(
            F.col("peak.pauses") == F.col("pauses"), F.col("peak.origin") + debt_micros
        )
        full_at = F.col("full_at")
        slot_number = F.col("place")
        is_throttled = (request_count - capacity) * refill > F.col("last") - full_at
        slots = scan(
            slots.withColumn("full_at", F.greatest(first, prior_full_at)),
            last_full=last_non_null(F.when(full_at == first, slot_number)),
            last_dry=last_non_null(F.when(is_throttled, slot_number)),
        )
        burst_id = F.when(
            F.col("last_dry") >= F.col("last_full"), F.col("last_full")
        ).alias("flood")
        return slots.select(
            "key_id", "slot", "first", "last", "requests", "full_at", burst_id
        )

    def _walk(self, slots: DataFrame) -> DataFrame:
        """Replay each burst in order to compute the exact `full_at` and `granted` per slot."""
        capacity = self._bucket.capacity
        refill = self._bucket.refill_micros

        def replay_partition(batches):
            current_burst, full_at = None, 0
            for batch in batches:
                columns = (
                    batch[name].to_numpy(zero_copy_only=False).tolist()
                    for name in (
                        "key_id",
                        "flood",
                        "full_at",
                        "first",
                        "last",
                        "requests",
                    )
                )
                full_at_values, granted_counts = [], []
                for (
                    key_id,
                    burst_id,
                    estimated_full_at,
                    first,
                    last,
                    request_count,
                ) in zip(*columns):
                    if (key_id, burst_id) != current_burst:
                        full_at = estimated_full_at
                    # State implying negative tokens was carried over from later requests; ignore it.
                    if not first < full_at <= first + capacity * refill:
                        full_at = first
                    granted = min(request_count, capacity + (last - full_at) // refill)
                    full_at_values.append(full_at)
                    granted_counts.append(granted)
                    current_burst = (key_id, burst_id)
                    full_at = full_at + granted * refill
                yield (
                    batch.select(["key_id", "slot", "requests"])
                    .append_column("full_at", pa.array(full_at_values, pa.int64()))
                    .append_column("granted", pa.array(granted_counts, pa.int64()))
                )

        return (
            slots.repartition("key_id", "flood")
            .sortWithinPartitions("key_id", "slot")
            .mapInArrow(
                replay_partition,
                "key_id string, slot long, requests long, full_at long, granted long",
            )
        )

    def _decide(self, slots: DataFrame) -> DataFrame:
        # Only a hot key can have a hot slot.
        sizing_df = self._requests if self._by_key.has_hot_groups else None
        by_slot = OrderedGroups(
            sizing_df, ["key_id", "slot"], ["received_at", "request_id"]
        )
        requests = by_slot.scan(
            self._requests.join(slots, ["key_id", "slot"]),
            place=running_count(),
            received_before=previous_non_null("received_at"),
        )
        available = self._supply("received_at")
        consumed = F.least("place", available)
        consumed_before = F.least(F.col("place") - 1, self._supply("received_before"))
        return requests.select(
            "request_id",
            "key_id",
            "received_at",
            (consumed > consumed_before).alias("allowed"),
            (available - consumed).cast("int").alias("tokens_left"),
        )

    def _supply(self, time_col: str) -> Column:
        """Return the cumulative number of whole tokens available in a slot up to `time_col`."""
        refilled = F.floor(
            (F.unix_micros(time_col) - F.col("full_at")) / self._bucket.refill_micros
        )
        return self._bucket.capacity + refilled


def throttling_per_minute(decisions: DataFrame) -> DataFrame:
    """Count allowed and refused requests per key and minute, with the first refusal time."""
    is_refused = ~F.col("allowed")
    minute = F.timestamp_micros(time_bucket("received_at", 60 * SECOND))
    return decisions.groupBy("key_id", minute.alias("minute_start")).agg(
        F.count_if("allowed").alias("allowed_count"),
        F.count_if(is_refused).alias("refused_count"),
        F.min(F.when(is_refused, F.col("received_at"))).alias("first_refused_at"),
    )
