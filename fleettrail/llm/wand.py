"""An inverted index with block-max WAND search (Ding and Suel, 2011), vectorized across queries.

All posting lists are split into blocks at the same entry ids (Dimopoulos, Nepomnyachiy and Suel, 2013).
A query skips every entry range in which its block maxima sum to less than the threshold. In the
remaining ranges, WAND advances its cursors from pivot to pivot, using those maxima as upper bounds.
"""

import numpy as np

from fleettrail.llm.arrays import parent_indices, concat_ranges, run_offsets

_BLOCK_ENTRIES = 16
_LOW_32_BITS_MASK = 0xFFFFFFFF


class BlockMaxIndex:
    """Postings of `terms` in `entries`, both zero-based ids, each with a positive integer impact.

    An entry's score for a query is the sum of the impacts of the query terms it contains. A posting
    key packs the term into the high 32 bits and the entry into the low 32 bits. Search memory is
    proportional to the number of queries times `range_count`.
    """

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((entries, terms))
        self._keys = (terms << 32 | entries)[order]
        self._impacts = impacts[order]
        self._blocks = run_offsets(self._keys // _BLOCK_ENTRIES)
        self._block_of = parent_indices(np.diff(self._blocks))
        self._block_max = np.maximum.reduceat(self._impacts, self._blocks[:-1])
        first_keys = self._keys[self._blocks[:-1]]
        self._term_blocks = run_offsets(first_keys >> 32)
        self._range_of = (first_keys & _LOW_32_BITS_MASK) // _BLOCK_ENTRIES
        self.range_count = int(self._range_of.max()) + 1
        # A cursor packs its search id and its posting's rank by entry, so one sort orders all cursors.
        self._by_entry = np.argsort(entries[order], kind="stable")
        self._place = np.argsort(self._by_entry)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, entry, score) for scores >= `threshold`, given distinct (query, term) pairs."""
        block_counts = self._term_blocks[terms + 1] - self._term_blocks[terms]
        blocks = concat_ranges(self._term_blocks[terms], block_counts)
        search_ids = (
            np.repeat(queries * self.range_count, block_counts) + self._range_of[blocks]
        )
        is_candidate = np.bincount(search_ids, self._block_max[blocks]) >= threshold
        active = np.flatnonzero(is_candidate[search_ids])
        cursors = search_ids[active] << 32 | self._place[self._blocks[blocks[active]]]
        hits = [np.empty((3, 0), np.int64)]
        while len(cursors):
            cursors = self._step(np.sort(cursors), threshold, hits)
        search_ids, entries, scores = np.concatenate(hits, axis=1)
        return search_ids // self.range_count, entries, scores

    def _step(
        self, cursors: np.ndarray, threshold: int, hits: list[np.ndarray]
    ) -> np.ndarray:
        """Score and advance past each search's pivot, the first entry whose upper bound reaches `threshold`."""
        postings = self._by_entry[cursors & _LOW_32_BITS_MASK]
        keys = self._keys[postings]
        blocks = self._block_of[postings]
        offsets = run_offsets(cursors >> 32)
        cumulative_bounds = np.append(0, np.cumsum(self._block_max[blocks]))
        pivots = (
            np.searchsorted(
                cumulative_bounds, cumulative_bounds[offsets[:-1]] + threshold
            )
            - 1
        )
        has_pivot = pivots < offsets[1:]
        starts = offsets[:-1][has_pivot]
        ends = offsets[1:][has_pivot]
        pivots = pivots[has_pivot]

        cursor_keys = cursors & ~_LOW_32_BITS_MASK | keys & _LOW_32_BITS_MASK
        entries = keys[pivots] & _LOW_32_BITS_MASK
        pivot_ends = np.searchsorted(cursor_keys, cursor_keys[pivots], "right")
        to_advance = concat_ranges(starts, pivot_ends - starts)
        search_indices = parent_indices(pivot_ends - starts)
        target_keys = keys[to_advance] & ~_LOW_32_BITS_MASK | entries[search_indices]
        positions = np.searchsorted(self._keys, target_keys)
        matches = self._keys.take(positions, mode="clip") == target_keys
        impacts = self._impacts[positions[matches]]
        scores = np.bincount(search_indices[matches], impacts, len(pivots)).astype(
            np.int64
        )
        hits.append(
            np.stack([cursors[pivots] >> 32, entries, scores])[:, scores >= threshold]
        )

        next_postings = positions + matches
        in_block = next_postings < self._blocks[blocks[to_advance] + 1]
        advanced_cursors = (
            cursors[to_advance[in_block]] & ~_LOW_32_BITS_MASK
            | self._place[next_postings[in_block]]
        )
        return np.concatenate(
            [advanced_cursors, cursors[concat_ranges(pivot_ends, ends - pivot_ends)]]
        )
