"""Suffix-array deduplication: remove every byte string that has an earlier occurrence.

Each shard builds a sparse suffix array over the anchors of its segments (see `repeats`), and a second
one over the reversed text from the same positions. Two windows are equal if and only if their anchors
are at the same offset and the longest common extensions in both directions reach the window boundaries.
Suffixes are sorted with mergesort, where each comparison is a binary search on polynomial prefix hashes.
The result is verified against the raw bytes and re-sorted with a new base if a hash collision corrupted it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tamiz.llm.arrays import (
    changes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tamiz.llm.repeats import (
    SHARD_STRETCHES,
    ByteUnits,
    SegmentBatch,
    WindowSearchConfig,
    covered_runs,
    to_batch_spans,
    with_repeats,
)
from tamiz.llm.tasks import Columns, map_text_batches
from tamiz.llm.texts import TextBatch

PRIME = (1 << 31) - 1


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, shard_stretches: int = SHARD_STRETCHES
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller id, or at a smaller offset in the same document,
    and may overlap the later one. Substrings are matched against the original input and never span documents.
    Returns `doc_id`, `n_bytes`, `removed` (the maximal removed byte ranges, end-exclusive) and `kept_bytes`,
    which is binary because a removal may split a multi-byte character.

    Null, empty and short texts have nothing removed. Every input row produces one output row, and identical
    rows do not count as earlier occurrences of each other. An anchor with more than `shard_stretches` segments
    is always split across tasks.
    """
    if length < 8:
        raise ValueError("strings must be at least 8 bytes long")
    search = WindowSearchConfig(
        ByteUnits,
        length,
        max(8, length // 24 * 8),
        _flag_duplicate_windows,
        shard_stretches,
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"
    return map_text_batches(with_repeats(docs, search), _remove_repeats_batch, schema)


def _remove_repeats_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
    texts = TextBatch.of(batch["text"])
    # A copy at a smaller offset in the same text is an earlier occurrence, so all periodic spans are removed.
    starts, ends = np.hstack(
        [to_batch_spans(batch[name], texts.offsets) for name in ("repeats", "echoes")]
    )
    covered, removed_spans = covered_runs((starts, ends), texts.offsets)
    deduplicated = TextBatch(
        texts.data[~covered],
        texts.offsets - np.searchsorted(np.flatnonzero(covered), texts.offsets),
    )
    sizes = np.diff(texts.offsets)
    yield {
        "doc_id": batch["doc_id"],
        "n_bytes": sizes,
        "removed": removed_spans,
        "kept_bytes": deduplicated.to_arrow(),
    }


@dataclass(frozen=True)
class SuffixArray:
    """Suffix indices in sorted order, and each suffix's longest common prefix (LCP) length with its predecessor."""

    order: np.ndarray
    shared: np.ndarray

    def classes(self, length: int | np.ndarray) -> np.ndarray:
        """Return a class id per suffix, equal for suffixes in the same bucket that share their first `length` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.shared < length)
        return class_ids

    def among(self, mask: np.ndarray) -> SuffixArray:
        """Return the suffix array filtered by `mask`, with the remaining suffixes reindexed."""
        ranks = np.flatnonzero(mask[self.order])
        lcp = np.minimum.reduceat(
            self.shared[: ranks[-1] + 1], np.append(0, ranks[:-1] + 1)
        )
        return SuffixArray(lengths_to_offsets(mask)[self.order[ranks]], lcp)


class HashedSuffixes:
    """The byte strings `data[starts[i]:ends[i]]`, with prefix hashes for logarithmic-time comparison."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        base: int,
        prime: int,
    ) -> None:
        self.data = np.append(data, np.uint8(0))
        self.starts = starts
        self.lengths = ends - starts
        self.prime = prime
        powers = np.ones(len(self.data), np.int64)
        for num_filled in (1 << bit for bit in range(len(data).bit_length())):
            next_powers = powers[num_filled : 2 * num_filled]
            next_powers[:] = self._reduced(
                powers[: len(next_powers)] * pow(base, num_filled, prime)
            )
        # Multipliers that align the hashes of suffixes with different start offsets to the same powers of the base.
        self.shifts = powers[len(data) - starts]
        # The prefix sums are not reduced modulo the prime: their differences are exact even if they overflow.
        self.prefix_hashes = lengths_to_offsets(powers * self.data)

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        multiples = values // self.prime
        multiples *= self.prime
        return np.subtract(values, multiples, out=multiples)

    def _prefix_hash(
        self, suffixes: np.ndarray | slice, lengths: np.ndarray
    ) -> np.ndarray:
        starts = self.starts[suffixes]
        return (
            self._reduced(
                self.prefix_hashes[starts + lengths] - self.prefix_hashes[starts]
            )
            * self.shifts[suffixes]
        )

    def _agree(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return (
            self._reduced(
                self._prefix_hash(left, lengths) - self._prefix_hash(right, lengths)
            )
            == 0
        )

    def fingerprints(self) -> np.ndarray:
        """Return the length and hash of each full suffix, packed into one integer."""
        return self.lengths << 32 | self._reduced(
            self._prefix_hash(slice(None), self.lengths)
        )

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair. A hash collision can make the result wrong."""
        high = np.minimum(self.lengths[left], self.lengths[right])
        low = np.where(self._agree(left, right, high), high, 0)
        while len(active := np.flatnonzero(high - low > 1)):
            middle = (low[active] + high[active]) // 2
            is_match = self._agree(left[active], right[active], middle)
            low[active[is_match]], high[active[~is_match]] = (
                middle[is_match],
                middle[~is_match],
            )
        return low

    def _byte_at(self, suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.where(
            positions < self.lengths[suffixes],
            self.data[self.starts[suffixes] + positions],
            np.int16(-1),
        )

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a negative, zero or positive value where the left suffix is less than, equal to or greater than the right."""
        lcp = self.extension(left, right)
        return self._byte_at(left, lcp) - self._byte_at(right, lcp)

    def confirms(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and has an LCP length of exactly `lcp`."""
        left_bytes = self._byte_at(left, lcp)
        right_bytes = self._byte_at(right, lcp)
        positions = concat_ranges(self.starts[left], lcp)
        distance = np.repeat(self.starts[right] - self.starts[left], lcp)
        return np.all((left_bytes < right_bytes) | (left_bytes < 0)) and np.array_equal(
            self.data[positions], self.data[positions + distance]
        )


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    bucket_offsets: np.ndarray,
    prime: int = PRIME,
) -> SuffixArray:
    """Sort the suffixes within each bucket. Verifying adjacent pairs is enough to validate the full order."""
    bucket_ids = parent_indices(np.diff(bucket_offsets))
    non_first = np.flatnonzero(~changes(bucket_ids))
    for attempt in count():
        suffixes = HashedSuffixes(
            data,
            starts,
            ends,
            int(np.random.default_rng(attempt).integers(2, prime)),
            prime,
        )
        # Group suffixes by fingerprint and sort only one representative per group.
        fingerprints = suffixes.fingerprints()
        by_fingerprint = np.lexsort((fingerprints, bucket_ids))
        group_offsets = run_offsets(bucket_ids, fingerprints[by_fingerprint])
        group_ids = np.empty(len(by_fingerprint), np.int64)
        group_ids[by_fingerprint] = parent_indices(np.diff(group_offsets))
        sorted_groups = group_ids[
            _mergesort(
                suffixes,
                by_fingerprint[group_offsets[:-1]],
                np.searchsorted(group_offsets, bucket_offsets),
            )
        ]
        order = by_fingerprint[
            concat_ranges(
                group_offsets[sorted_groups], np.diff(group_offsets)[sorted_groups]
            )
        ]
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.extension(order[non_first - 1], order[non_first])
        if suffixes.confirms(order[non_first - 1], order[non_first], lcp[non_first]):
            return SuffixArray(order, lcp)


def _mergesort(
    suffixes: HashedSuffixes, order: np.ndarray, bucket_offsets: np.ndarray
) -> np.ndarray:
    """Sort all buckets at once with bottom-up mergesort, merging each right run into its left run by binary search."""
    sizes = np.diff(bucket_offsets)
    positions = concat_ranges(0, sizes)
    bucket_ends = np.repeat(bucket_offsets[1:], sizes)
    for width in (1 << bit for bit in range(int(sizes.max() - 1).bit_length())):
        right_starts = np.flatnonzero(positions % (2 * width) == width)
        right_starts = right_starts[
            suffixes.compare(order[right_starts - 1], order[right_starts]) > 0
        ]
        lengths = np.minimum(width, bucket_ends[right_starts] - right_starts)
        right_indices = concat_ranges(right_starts, lengths)
        high = np.repeat(right_starts, lengths)
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            sorts_after = (
                suffixes.compare(order[middle], order[right_indices[active]]) <= 0
            )
            low[active[sorts_after]], high[active[~sorts_after]] = (
                middle[sorts_after] + 1,
                middle[~sorts_after],
            )
        order = np.insert(
            np.delete(order, right_indices),
            low - np.repeat(lengths_to_offsets(lengths)[:-1], lengths),
            order[right_indices],
        )
    return order


def _flag_duplicate_windows(segments: SegmentBatch) -> np.ndarray:
    data = segments.units.texts.data
    offsets = segments.units.offsets
    anchor_offsets = offsets[:-1] + segments.anchor_places
    window_counts = segments.window_counts
    forward = sort_suffixes(data, anchor_offsets, offsets[1:], segments.shard_offsets)
    backward = sort_suffixes(
        data[::-1],
        len(data) - anchor_offsets,
        len(data) - offsets[:-1],
        segments.shard_offsets,
    )

    positions = segments.starts + segments.anchor_places
    corpus_order = np.lexsort((positions, segments.doc_ids))
    ranks = np.empty(len(corpus_order), np.int64)
    ranks[corpus_order] = np.cumsum(
        changes(segments.doc_ids[corpus_order], positions[corpus_order])
    )

    # If a segment is identical to an earlier one, all its windows are duplicates and none is a first occurrence.
    suffix_lengths = offsets[1:] - anchor_offsets
    segment_keys = forward.classes(
        suffix_lengths[forward.order]
    ) << 32 | backward.classes(segments.anchor_places[backward.order])
    is_first = ~_has_earlier_copy(segment_keys, ranks)
    forward = forward.among(is_first)
    backward = backward.among(is_first)
    rows = np.flatnonzero(is_first)
    window_offsets = lengths_to_offsets(window_counts)
    is_duplicate = np.repeat(~is_first, window_counts)
    for prefix_length in range(int(segments.anchor_places.max()) + 1):
        # Compare the windows that start `prefix_length` bytes before their anchor.
        window_indices = segments.anchor_places[rows] - prefix_length
        valid = np.flatnonzero(
            (window_indices >= 0) & (window_indices < window_counts[rows])
        )
        window_keys = forward.classes(
            segments.window - prefix_length
        ) << 32 | backward.classes(prefix_length)
        is_duplicate[window_offsets[rows[valid]] + window_indices[valid]] = (
            _has_earlier_copy(window_keys[valid], ranks[rows[valid]])
        )
    return is_duplicate


def _has_earlier_copy(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    group_offsets = run_offsets(keys[order])
    min_ranks = np.empty_like(ranks)
    min_ranks[order] = np.repeat(
        np.minimum.reduceat(ranks[order], group_offsets[:-1]), np.diff(group_offsets)
    )
    return ranks > min_ranks
