"""Co-locate duplicate windows across a corpus without shuffling every window.

A window's *anchor* is its fixed-length substring with the lowest hash (winnowing; Schleimer et al. 2003).
Equal windows have equal anchors, and adjacent windows usually share one. A run of windows with the same
anchor is a *segment*. Only anchor hashes are counted across the corpus, and only segments whose anchor
occurs more than once are shuffled, partitioned by anchor. A matcher then compares the actual content in
each shard, so hashes only affect partitioning, never what is removed.

To handle skew, the segments of a hot anchor are salted across several shards. A window with an earlier
copy in its shard is resolved as a duplicate. The remaining windows, one per distinct content in each
shard, are compared in a second pass in which each window is its own anchor.

Text with a short period, such as padding, produces one segment per period, so a run of a single byte would
be shuffled a hundred times over. A *periodic segment*, one that equals the text one period to its left, is
therefore not shuffled. None of its windows is a first occurrence, even within its own text, so no other
result depends on it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tamiz.llm.arrays import (
    combine_hashes,
    changes,
    mix64,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from tamiz.llm.tasks import (
    GROUP_BATCH_BYTES,
    Columns,
    max_group_size,
    prepare_documents,
    map_groups,
    map_text_batches,
    values,
)
from tamiz.llm.texts import TextBatch
from tamiz.operators.shaping import derive, union_by_name, summarize
from tamiz.sources.workspace import ScratchScope

# Shards are as large as load balancing allows, within these bounds; a matcher holds a whole shard in memory.
MIN_SHARD_STRETCHES = 1 << 10
SHARD_STRETCHES = 1 << 15

# `version` is a hash of the text that distinguishes rows with the same id. Starts and ends are measured in units.
_DOCUMENT_KEY = ["doc_id", "version"]
_POSITION_SCHEMA = "doc_id long, version int, start int"

# Start and end offsets of ranges, in units from the start of a batch.
type Spans = tuple[np.ndarray, np.ndarray]


class ByteUnits:
    """Byte-level units. Windows must be at least eight bytes long."""

    def __init__(self, texts: TextBatch) -> None:
        self.texts, self.offsets = texts, texts.offsets

    def hashes(self, length: int) -> np.ndarray:
        """Return the hash of the `length` units starting at each position."""
        limbs = self.texts.limbs()
        return combine_hashes(
            mix64(limbs[: max(len(limbs) - 7, 0)]),
            [*range(0, length - 8, 8), length - 8],
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the content of the given unit ranges."""
        return self.texts.excerpts(starts, ends).to_arrow()

    def differ(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the units differ at each pair of positions."""
        return self.texts.data[left] != self.texts.data[right]


class WordUnits:
    """Word-level units. Whitespace between words is ignored."""

    def __init__(self, texts: TextBatch) -> None:
        self.texts, self.words = texts, texts.words()
        self.offsets = self.words.offsets

    def hashes(self, length: int) -> np.ndarray:
        """Return the hash of the `length` units starting at each position."""
        return combine_hashes(
            self.texts.hashes(self.words.starts, self.words.ends), range(length)
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the content of the given unit ranges."""
        return self.texts.excerpts(
            self.words.starts[starts], self.words.ends[ends - 1]
        ).to_arrow()

    def differ(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the units differ at each pair of positions."""
        return np.asarray(
            pc.not_equal(self.excerpts(left, left + 1), self.excerpts(right, right + 1))
        )


@dataclass(frozen=True)
class SegmentBatch:
    """Matcher input: the segments of one or more complete shards."""

    units: ByteUnits | WordUnits
    window: int
    shard_offsets: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    anchor_places: np.ndarray

    @property
    def window_counts(self) -> np.ndarray:
        """The number of windows in each segment."""
        return np.diff(self.units.offsets) - self.window + 1


@dataclass(frozen=True)
class WindowSearchConfig:
    """Settings for a duplicate window search. `matcher` flags each window that has an earlier copy, in segment order."""

    units: type[ByteUnits] | type[WordUnits]
    window: int
    anchor: int
    matcher: Callable[[SegmentBatch], np.ndarray]
    shard_stretches: int = SHARD_STRETCHES


class _WinnowedSegments(NamedTuple):
    """The row index, start, end, anchor position and anchor hash of each segment."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    anchors: np.ndarray

    @property
    def periods(self) -> np.ndarray:
        return np.diff(self.places, prepend=0)

    def without(self, drop_mask: np.ndarray) -> _WinnowedSegments:
        return (
            _WinnowedSegments(*(column[~drop_mask] for column in self))
            if drop_mask.any()
            else self
        )


def with_repeats(docs: DataFrame, search: WindowSearchConfig) -> DataFrame:
    """Return `doc_id`, `text` and two arrays of unit ranges, which may overlap and are null if both are empty.

    Every window in `repeats` has an earlier copy. `echoes` holds the periodic spans, whose windows skip
    matching; each equals the window `period` units to its left.
    """
    docs = derive(prepare_documents(docs), version="hash(text)")
    with ScratchScope(docs.sparkSession) as scratch:
        pass_results = [_match_windows(derive(docs, start="0"), search, scratch)]
        unresolved_df = pass_results[0].filter("text IS NOT NULL").drop("end", "period")
        if not unresolved_df.isEmpty():
            pass_results.append(
                _match_windows(
                    unresolved_df,
                    replace(search, anchor=search.window),
                    scratch,
                    last=True,
                )
            )
        spans_df = summarize(
            union_by_name(pass_results).filter("text IS NULL"),
            _DOCUMENT_KEY,
            repeats="collect_list(IF(period IS NULL, struct(start, end), NULL))",
            echoes="collect_list(IF(period IS NULL, NULL, struct(start, end, period)))",
        )
        return docs.join(scratch.result(spans_df), _DOCUMENT_KEY, "left").drop(
            "version"
        )


def to_batch_spans(span_lists: pa.ListArray, offsets: np.ndarray) -> Spans:
    """Convert text-relative ranges to batch-relative ranges."""
    spans = span_lists.flatten()
    base = np.repeat(offsets[:-1], span_lists.value_lengths().fill_null(0).to_numpy())
    return base + spans.field("start").to_numpy(), base + spans.field("end").to_numpy()


def propagate_to_periodic_spans(
    repeats: Spans, periodic_spans: pa.ListArray, offsets: np.ndarray, window: int
) -> Spans:
    """Return the duplicate window ranges after each periodic window inherits the flag of the window it repeats."""
    starts, ends = to_batch_spans(periodic_spans, offsets)
    if not len(starts):
        return repeats
    sources = np.arange(offsets[-1])
    counts = ends - starts - window + 1
    sources[concat_ranges(starts, counts)] -= np.repeat(
        periodic_spans.flatten().field("period").to_numpy(), counts
    )
    while not np.array_equal(next_sources := sources[sources], sources):
        sources = next_sources
    is_duplicate = _span_mask((repeats[0], repeats[1] - window + 1), offsets[-1])
    run_starts, run_ends = find_true_runs(is_duplicate[sources], offsets)
    return run_starts, run_ends + window - 1


def covered_runs(
    repeats: Spans, offsets: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return a mask of the units covered by `repeats`, and each text's maximal covered runs as (start, end)."""
    covered = _span_mask(repeats, offsets[-1])
    starts, ends = find_true_runs(covered, offsets)
    list_offsets = np.searchsorted(starts, offsets)
    base = np.repeat(offsets[:-1], np.diff(list_offsets))
    runs = pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"])
    return covered, pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), runs)


def _span_mask(spans: Spans, size: int) -> np.ndarray:
    max_ends = np.zeros(size, np.int64)
    np.maximum.at(max_ends, *spans)
    return np.maximum.accumulate(max_ends) > np.arange(size)


def _match_windows(
    pieces: DataFrame,
    search: WindowSearchConfig,
    scratch: ScratchScope,
    last: bool = False,
) -> DataFrame:
    """Run one matching pass and return the ranges of duplicate windows.

    Rows with a `text` are instead ranges that a salted shard could not resolve, and rows with a `period`
    are periodic spans.
    """
    with ScratchScope(scratch.spark) as count_scratch:
        schema = f"anchor long, {_POSITION_SCHEMA}, end int, period int"
        winnowed_df = count_scratch.table(
            map_text_batches(pieces, partial(_emit_anchors, search), schema)
        )
        anchors_df = winnowed_df.filter("anchor IS NOT NULL").select(
            "anchor", "doc_id", "start"
        )
        periodic_df = scratch.table(
            winnowed_df.filter("period IS NOT NULL").drop("anchor")
        )
        shard_size = min(
            search.shard_stretches,
            max(MIN_SHARD_STRETCHES, max_group_size(scratch.spark, anchors_df.count())),
        )
        # Cap the number of shards at the square root of the count, which also bounds group sizes in the last pass.
        shards_expr = (
            "1"
            if last
            else f"int(ceil(least(count(1) / {shard_size}, sqrt(count(1)))))"
        )
        counts_df = summarize(
            anchors_df, ["anchor"], recurs="count(1) > 1", shards=shards_expr
        )
        recurring_df = anchors_df.join(
            count_scratch.table(counts_df.filter("recurs").drop("recurs")), "anchor"
        )
        candidates_df = scratch.table(
            summarize(
                recurring_df,
                ["doc_id", "start"],
                wanted="collect_list(struct(anchor, shards))",
            )
        )
    segments_df = map_text_batches(
        pieces.join(candidates_df, ["doc_id", "start"]),
        partial(_emit_segments, search),
        f"anchor long, shard int, {_POSITION_SCHEMA}, anchor_place int, text binary",
    )
    matched_df = map_groups(
        segments_df,
        ["anchor", "shard"],
        partial(_resolve_shards, search),
        f"{_POSITION_SCHEMA}, end int, text binary",
    )
    return union_by_name([scratch.table(matched_df), periodic_df])


def _winnow(
    units: ByteUnits | WordUnits, search: WindowSearchConfig
) -> _WinnowedSegments:
    hashes = units.hashes(search.anchor)
    # Pack the position into the low 32 bits, so each minimum carries its position and the leftmost wins ties.
    min_keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    num_candidates = search.window - search.anchor + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step
    is_start = changes(min_keys)
    is_start[units.offsets[units.offsets < len(is_start)]] = True
    boundaries = np.append(np.flatnonzero(is_start), len(is_start))
    starts = boundaries[:-1]
    rows = np.searchsorted(units.offsets, starts, "right") - 1
    ends = np.minimum(boundaries[1:] + search.window - 1, units.offsets[rows + 1])
    has_window = ends - starts >= search.window
    positions = (min_keys[starts[has_window]] & 0xFFFFFFFF).astype(np.int64)
    return _WinnowedSegments(
        rows[has_window],
        starts[has_window],
        ends[has_window],
        positions,
        hashes[positions].view(np.int64),
    )


def _find_periodic_segments(
    units: ByteUnits | WordUnits, segments: _WinnowedSegments
) -> np.ndarray:
    """Flag segments that have the previous segment's anchor hash and equal the text one period to their left."""
    is_periodic = ~changes(segments.rows, segments.anchors)
    periods = segments.periods
    is_periodic &= segments.starts - periods >= units.offsets[segments.rows]
    if is_periodic.any():
        is_periodic[is_periodic] = _matches_at_distance(
            units,
            (segments.starts[is_periodic], segments.ends[is_periodic]),
            periods[is_periodic],
        )
    return is_periodic


def _matches_at_distance(
    units: ByteUnits | WordUnits, spans: Spans, distances: np.ndarray
) -> np.ndarray:
    """Return whether each span equals the range at its distance to the left. Spans must be in ascending order."""
    starts, ends = spans
    # Merge overlapping spans with the same distance so they are compared in one go.
    is_run_start = changes(distances) | (starts > np.roll(ends, 1))
    run_bounds = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    lengths = ends[run_bounds[1:] - 1] - starts[is_run_start]
    positions = concat_ranges(starts[is_run_start], lengths)
    cumulative_mismatches = lengths_to_offsets(
        units.differ(positions, positions - np.repeat(distances[is_run_start], lengths))
    )
    shifts = np.repeat(
        lengths_to_offsets(lengths)[:-1] - starts[is_run_start], np.diff(run_bounds)
    )
    return (
        cumulative_mismatches[starts + shifts] == cumulative_mismatches[ends + shifts]
    )


def _emit_anchors(
    search: WindowSearchConfig, pieces: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield each anchor with the `start` of its input row, then the periodic spans with a null anchor."""
    units = search.units(TextBatch.of(pieces["text"]))
    segments = _winnow(units, search)
    is_periodic = _find_periodic_segments(units, segments)
    rows, *_, anchors = segments.without(is_periodic)
    null_columns = dict.fromkeys(
        ["version", "end", "period"], pa.nulls(len(rows), pa.int32())
    )
    yield {
        "anchor": anchors,
        "doc_id": pieces["doc_id"].take(rows),
        "start": pieces["start"].take(rows),
        **null_columns,
    }
    if is_periodic.any():
        run_starts, run_ends = find_true_runs(
            is_periodic, run_offsets(segments.rows, segments.periods)
        )
        rows = segments.rows[run_starts]
        shifts = values(pieces, "start")[rows] - units.offsets[rows]
        yield {
            "anchor": pa.nulls(len(rows), pa.int64()),
            "doc_id": pieces["doc_id"].take(rows),
            "version": pieces["version"].take(rows),
            "start": segments.starts[run_starts] + shifts,
            "end": segments.ends[run_ends - 1] + shifts,
            "period": segments.periods[run_starts],
        }


def _emit_segments(
    search: WindowSearchConfig, pieces: pa.RecordBatch
) -> Iterator[Columns]:
    units = search.units(TextBatch.of(pieces["text"]))
    segments = _winnow(units, search)
    rows, starts, ends, anchor_positions, anchors = segments.without(
        _find_periodic_segments(units, segments)
    )
    candidates = pieces["wanted"].flatten()
    recurring_anchors, first_indices = np.unique(
        candidates.field("anchor").to_numpy(), return_index=True
    )
    lookup_indices = np.minimum(
        np.searchsorted(recurring_anchors, anchors), len(recurring_anchors) - 1
    )
    num_shards = candidates.field("shards").to_numpy()[first_indices[lookup_indices]]
    doc_ids = values(pieces, "doc_id")[rows]
    doc_starts = values(pieces, "start")[rows] + starts - units.offsets[rows]
    # Shard 0 holds all segments of an unsalted anchor; the shards of a salted anchor are numbered from 1.
    shard_ids = (
        mix64(mix64(doc_ids).view(np.int64) + doc_starts) % num_shards.astype(np.uint64)
    ).astype(np.int32) + (num_shards > 1)
    recurring_indices = np.flatnonzero(recurring_anchors[lookup_indices] == anchors)
    for chunk in batch_slices(
        lengths_to_offsets((ends - starts)[recurring_indices]), GROUP_BATCH_BYTES // 8
    ):
        indices = recurring_indices[chunk]
        yield {
            "anchor": anchors[indices],
            "shard": shard_ids[indices],
            "doc_id": doc_ids[indices],
            "version": pieces["version"].take(rows[indices]),
            "start": doc_starts[indices],
            "anchor_place": anchor_positions[indices] - starts[indices],
            "text": units.excerpts(starts[indices], ends[indices]),
        }


def _resolve_shards(
    search: WindowSearchConfig, rows: pa.RecordBatch, shard_offsets: np.ndarray
) -> Iterator[Columns]:
    units = search.units(TextBatch.of(rows["text"]))
    columns = (values(rows, name) for name in ("doc_id", "start", "anchor_place"))
    segments = SegmentBatch(units, search.window, shard_offsets, *columns)
    is_duplicate = search.matcher(segments)
    is_unresolved = ~is_duplicate & np.repeat(
        values(rows, "shard") > 0, segments.window_counts
    )
    window_offsets = lengths_to_offsets(segments.window_counts)
    for mask in (is_duplicate, is_unresolved):
        run_starts, run_ends = find_true_runs(mask, window_offsets)
        indices = np.searchsorted(window_offsets, run_starts, "right") - 1
        starts = run_starts - window_offsets[indices]
        ends = run_ends - window_offsets[indices] + search.window - 1
        base = units.offsets[indices]
        texts = (
            pa.nulls(len(indices), pa.binary())
            if mask is is_duplicate
            else units.excerpts(base + starts, base + ends)
        )
        yield {
            "doc_id": segments.doc_ids[indices],
            "version": rows["version"].take(indices),
            "start": segments.starts[indices] + starts,
            "end": segments.starts[indices] + ends,
            "text": texts,
        }
