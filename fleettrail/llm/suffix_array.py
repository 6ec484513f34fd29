"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, some shift smaller than the period maps both into the cover sample.
Once the sampled suffixes are ranked, a comparison reads at most one period of bytes, even in
highly repetitive text, and each bucket of suffixes can be sorted independently.
"""

from collections.abc import Callable, Iterator

import numpy as np

from fleettrail.llm.arrays import run_start_mask, run_offsets
from fleettrail.llm.hashing import sliding_uint64

PERIOD = 64
# Every remainder modulo the period is the difference of two of these values.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_SLOT = np.full(PERIOD, -1)
_SLOT[list(COVER)] = np.arange(len(COVER))
_SAMPLED_AFTER = _SLOT[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD] >= 0
_SHIFT = np.argmax(
    _SAMPLED_AFTER[:, None, :] & _SAMPLED_AFTER[None, :, :], axis=2
).astype(np.uint8)


class _SuffixSortState:
    """Partially sorted suffix positions. `tied` holds the indices whose rank is not yet unique."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        self.ranks = np.zeros(len(positions), np.int64)
        self.tied = np.arange(len(positions))

    def refine(self, key_func: Callable[[np.ndarray], np.ndarray]) -> None:
        """Sort each group of tied positions by an additional key."""
        tied = self.tied
        if not len(tied):
            return
        positions = self.positions[tied]
        ranks = self.ranks[tied]
        keys = key_func(positions)
        order = np.argsort(keys)
        if ranks[0] != ranks[-1]:
            order = order[
                np.sort(ranks[order] << 32 | np.arange(len(tied))) & 0xFFFFFFFF
            ]
        is_group_start = run_start_mask(ranks) | run_start_mask(keys[order])
        self.positions[tied] = positions[order]
        self.ranks[tied] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        self.tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]


class SuffixSorter:
    """Sorts suffixes of `data`, using extra memory for the sample ranks and one bucket."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        self._chunks = sliding_uint64(data, ">", beyond=PERIOD)
        self._rng = np.random.default_rng(0)
        sample = np.add.outer(np.arange(0, len(data) + 1, PERIOD), COVER).ravel()
        self._sample_ranks = np.zeros(len(sample), np.int64)
        state, prefix_length = self._by_first_period(sample[sample < len(data)]), PERIOD
        self._sample_ranks[_sample_index(state.positions)] = state.ranks
        # The sample is periodic, so prefix doubling only looks up sampled positions.
        while len(tied := state.tied):
            state.refine(lambda positions: self._rank(positions + prefix_length))
            self._sample_ranks[_sample_index(state.positions[tied])] = state.ranks[tied]
            prefix_length *= 2

    def buckets(
        self, starts: np.ndarray, bucket_size: int = 1 << 16
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `starts` in consecutive buckets of about `bucket_size`."""
        num_buckets = -(-len(starts) // bucket_size)
        stride = min(bucket_size, 32)
        candidates = self._rng.choice(
            starts, min(len(starts), stride * num_buckets), replace=False
        )
        splitters = self._sort(candidates)[stride::stride]
        bucket_ids = np.empty(len(starts), np.min_scalar_type(len(splitters)))
        for offset in range(0, len(starts), bucket_size):
            batch = slice(offset, offset + bucket_size)
            bucket_ids[batch] = self._locate(starts[batch], splitters)
        for bucket_id in range(len(splitters) + 1):
            if len(members := starts[bucket_ids == bucket_id]):
                yield self._sort(members)

    def compare(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Compare `length` bytes lexicographically at each position pair, returning -1, 0 or 1."""
        signs = np.zeros(len(left), np.int8)
        pending = np.arange(len(left))
        for offset in range(0, length, 8):
            excess_bits = 8 * max(offset + 8 - length, 0)
            left_keys = self._chunk(left[pending] + offset) >> excess_bits
            right_keys = self._chunk(right[pending] + offset) >> excess_bits
            signs[pending] = (left_keys > right_keys).view(np.int8) - (
                left_keys < right_keys
            ).view(np.int8)
            pending = pending[left_keys == right_keys]
        return signs

    def _sort(self, starts: np.ndarray) -> np.ndarray:
        """Sort by the first `PERIOD` bytes, then quicksort all ties at once by sample rank."""
        state = self._by_first_period(starts)

        def compare_to_pivot(positions: np.ndarray) -> np.ndarray:
            group_offsets = run_offsets(state.ranks[state.tied])
            pivots = positions[
                self._rng.integers(group_offsets[:-1], group_offsets[1:])
            ]
            return self._break_tie(positions, np.repeat(pivots, np.diff(group_offsets)))

        while len(state.tied):
            state.refine(compare_to_pivot)
        return state.positions

    def _locate(self, starts: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Count the splitters that precede each suffix, using binary search."""
        keys = self._chunk(starts)
        splitter_keys = self._chunk(splitters)
        low = np.searchsorted(splitter_keys, keys, "left")
        high = np.searchsorted(splitter_keys, keys, "right")
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            pair = starts[pending], splitters[middle]
            signs = self.compare(*pair, PERIOD)
            is_greater = np.where(signs == 0, self._break_tie(*pair), signs) > 0
            low[pending[is_greater]], high[pending[~is_greater]] = (
                middle[is_greater] + 1,
                middle[~is_greater],
            )
            pending = pending[low[pending] < high[pending]]
        return low

    def _break_tie(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shift = _SHIFT[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _by_first_period(self, starts: np.ndarray) -> _SuffixSortState:
        state = _SuffixSortState(starts)
        for offset in range(0, PERIOD, 8):
            state.refine(
                lambda positions, offset=offset: self._chunk(positions + offset)
            )
        return state

    def _chunk(self, positions: np.ndarray) -> np.ndarray:
        return self._chunks[positions].astype(np.uint64)

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return sample ranks, negative past the end so the shorter tied suffix sorts first."""
        in_bounds = positions < self._size
        ranks = self._sample_ranks[_sample_index(np.where(in_bounds, positions, 0))]
        return np.where(in_bounds, ranks, self._size - 1 - positions)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _SLOT[positions % PERIOD]
