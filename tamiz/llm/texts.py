"""Text batches stored as a single UTF-8 byte array, so that word operations can be vectorised."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tamiz.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch. The spans of text `i` start at index `offsets[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one byte buffer, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.BinaryArray:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def between(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes in the inclusive ASCII range from `low` to `high`."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def lowered(self) -> TextBatch:
        """Return the texts with A-Z converted to lowercase."""
        return TextBatch(
            self.data + self.between("A", "Z") * np.uint8(32), self.offsets
        )

    def runs(self, mask: np.ndarray) -> WordSpans:
        """Return the maximal runs of bytes within each text for which `mask` is true."""
        starts, ends = find_true_runs(mask, self.offsets)
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> WordSpans:
        """Return the spans that match `WORD_PATTERN`."""
        return self.runs(~(self.between("\t", "\r") | (self.data == ord(" "))))

    def terms(self) -> WordSpans:
        """Return the runs of letters, digits and non-ASCII characters, i.e. words without ASCII punctuation."""
        return self.runs(
            self.between("a", "z")
            | self.between("A", "Z")
            | self.between("0", "9")
            | (self.data > 127)
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Extract the given byte ranges into a new batch with one text per range."""
        return TextBatch(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def limbs(self) -> np.ndarray:
        """Return the eight bytes at each position as a little-endian uint64, zero-padded past the end of the batch."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. The ranges must be non-empty."""
        limbs, lengths = self.limbs(), ends - starts
        hashes = mix64(
            (limbs[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        limb_idx = concat_ranges(1, tail_counts)
        span_idx = np.repeat(long_spans, tail_counts)
        tail_limbs = (
            limbs[starts[span_idx] + 8 * limb_idx]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - 8 * limb_idx, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_limbs ^ mix64(limb_idx)), lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes
