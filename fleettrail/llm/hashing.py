"""Vectorized 64-bit hashing of byte strings, and a hash table for batch lookups."""

import numpy as np

from fleettrail.llm.arrays import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each hash with an integer into a new, order-sensitive hash."""
    return mix64(
        hashes * GOLDEN_GAMMA + np.asarray(values).astype(np.uint64, copy=False)
    )


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to floats in [0, 1)."""
    return (hashes >> 11).view(np.int64) * 2.0**-53


def sliding_uint64(
    data: np.ndarray, byte_order: str = "<", beyond: int = 1
) -> np.ndarray:
    """Read a zero-padded uint64 at each byte offset, including `beyond` offsets past the end."""
    padded = np.concatenate([data, np.zeros(beyond + 7, np.uint8)])
    return np.ndarray(len(data) + beyond, f"{byte_order}u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span `data[start : start + length]`."""
    chunks = sliding_uint64(data)

    def hash_chunk(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine(
            mix64(chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]),
            remaining,
        )

    hashes = hash_chunk(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_chunk(
        starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of `n` consecutive hashes."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count]
    for shift in range(1, n):
        ngrams = combine(ngrams, hashes[shift : shift + count])
    return ngrams


class HashTable:
    """An array-backed linear probing table mapping up to `capacity` hashes to non-negative integers."""

    def __init__(self, capacity: int):
        num_slots = 1 << (2 * max(capacity, 1) - 1).bit_length()
        self.capacity, self.size = capacity, 0
        self._keys = np.zeros(num_slots, np.uint64)
        self._values = np.full(num_slots, -1, np.int32)

    @classmethod
    def numbering(cls, keys: np.ndarray) -> "HashTable":
        """Build a table from distinct keys to their indices; a low load factor keeps misses fast."""
        table = cls(4 * len(keys))
        table.add(keys, np.arange(len(keys)))
        return table

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if self.size + len(keys) > self.capacity:
            raise ValueError(f"the table holds only {self.capacity} keys")
        self.size += len(keys)
        slots = self._wrap(keys.view(np.int64))
        while len(keys):
            is_empty = self._values[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._wrap(slots[~inserted] + 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = self._wrap(keys.view(np.int64))
        result = self._values[slots]
        pending = np.flatnonzero((result >= 0) & (self._keys[slots] != keys))
        slots = slots[pending]
        while len(pending):
            slots = self._wrap(slots + 1)
            result[pending] = values = self._values[slots]
            is_collision = (values >= 0) & (self._keys[slots] != keys[pending])
            pending = pending[is_collision]
            slots = slots[is_collision]
        return result.astype(np.int64)

    def _wrap(self, slots: np.ndarray) -> np.ndarray:
        return slots & (len(self._keys) - 1)
