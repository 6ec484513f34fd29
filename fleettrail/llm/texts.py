"""Text batches stored as contiguous UTF-8 byte arrays, with vectorized word splitting."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleettrail.llm.arrays import lengths_to_offsets, parent_indices, run_offsets
from fleettrail.llm.hashing import hash_spans

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

_IS_WORD_BYTE = bytes(
    byte >= 0x80 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)


class Spans(NamedTuple):
    """Ordered byte ranges of `data`. Text `i` has spans `offsets[i]` up to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def owners(self) -> np.ndarray:
        return parent_indices(np.diff(self.offsets))


class Texts(NamedTuple):
    """A batch of texts in one buffer, where text `i` is `data[offsets[i] : offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `mask` within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(
            self.data, starts, ends - starts, np.searchsorted(starts, self.offsets)
        )

    def cut(self, split_mask: np.ndarray) -> tuple["Texts", np.ndarray]:
        """Split before each marked byte, returning the parts and each text's offset into them."""
        bounds = np.append(split_mask, True)
        bounds[self.offsets] = True
        bounds = np.flatnonzero(bounds)
        return Texts(self.data, bounds), np.searchsorted(bounds, self.offsets)


def slice_by_bytes(
    column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return consecutive row slices, each smaller than `max_bytes` excluding its last text."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + 1
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def split_on_whitespace(column: pa.Array | pa.ChunkedArray) -> Spans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = Texts.of(column)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    return Texts(data, offsets).runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def split_alphanumeric_words(column: pa.Array) -> Spans:
    """Split texts into lowercase words.

    Delimiters are whitespace, punctuation and symbols in ASCII, Latin-1 and U+2000 to U+207F.
    """
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data
    word_mask = np.frombuffer(bytearray(data).translate(_IS_WORD_BYTE), bool)
    latin1_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero(data == 0xE2)
    punct_idx = punct_idx[data[punct_idx + 1] <= 0x81]
    word_mask[
        np.concatenate(
            [latin1_idx, latin1_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return texts.runs(word_mask)
