"""Substring deduplication using Aho-Corasick automata built from phrases repeated across documents.

Phrases are sharded by anchor (see `repeats`). All documents are streamed, and each segment is routed to
the single shard whose automaton could match it, so the total work does not grow with the number of shards.
Each shard merges windows that always co-occur into passages, compiles the distinct repeated passages into
an automaton, and finds every exact match in its stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tamiz.llm.arrays import (
    changes,
    list_array,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
)
from tamiz.llm.repeats import (
    SHARD_STRETCHES,
    SegmentBatch,
    WindowSearchConfig,
    WordUnits,
    covered_runs,
    propagate_to_periodic_spans,
    to_batch_spans,
    with_repeats,
)
from tamiz.llm.tasks import Columns, map_text_batches
from tamiz.llm.texts import TextBatch

# Shards are batched into one automaton up to this many input words; small automata fit in the CPU cache.
_AUTOMATON_WORDS = 1 << 13
# Each word is encoded as two symbols, the first from a small alphabet, because a state scans its transitions linearly.
_HIGH_SYMBOL_COUNT = 64


def remove_repeated_phrases(
    docs: DataFrame, words: int = 13, shard_stretches: int = SHARD_STRETCHES
) -> DataFrame:
    """Remove every word covered by an n-gram of `words` words that also occurs in a document with a smaller id.

    Words are compared exactly, and phrases are matched against the original input. Returns `doc_id`,
    `n_words`, `removed` (maximal ranges of removed word indices, end-exclusive) and `kept_text` (the
    remaining words joined by single spaces).

    Nothing is removed from null, empty or short texts, and repeats within a single document are kept.
    Each input row produces one output row; rows with the same id are not deduplicated against each other.
    An anchor with more than `shard_stretches` segments is always split across tasks.
    """
    if words < 1:
        raise ValueError("a phrase needs at least one word")
    search = WindowSearchConfig(
        WordUnits, words, (words + 2) // 3, _flag_duplicate_windows, shard_stretches
    )
    schema = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept_text string"
    return map_text_batches(
        with_repeats(docs, search), partial(_remove_repeats_batch, words), schema
    )


def _remove_repeats_batch(window_size: int, docs: pa.RecordBatch) -> Iterator[Columns]:
    texts = TextBatch.of(docs["text"])
    words = texts.words()
    repeats = propagate_to_periodic_spans(
        to_batch_spans(docs["repeats"], words.offsets),
        docs["echoes"],
        words.offsets,
        window_size,
    )
    is_covered, removed_ranges = covered_runs(repeats, words.offsets)
    kept_words = (
        texts.excerpts(words.starts[~is_covered], words.ends[~is_covered])
        .to_arrow()
        .view(pa.string())
    )
    kept_text = pc.binary_join(
        list_array(lengths_to_offsets(~is_covered)[words.offsets], kept_words), " "
    )
    yield {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "removed": removed_ranges,
        "kept_text": kept_text,
    }


def _flag_duplicate_windows(segments: SegmentBatch) -> np.ndarray:
    units = segments.units
    window_size = segments.window
    encoded_words = _encode_words(units)
    window_starts = concat_ranges(units.offsets[:-1], segments.window_counts)
    doc_ids = segments.doc_ids[parent_indices(segments.window_counts)]
    first_windows, passage_sizes = _find_repeated_passages(
        units.hashes(window_size)[window_starts],
        lengths_to_offsets(segments.window_counts),
        doc_ids,
    )
    # Segments are concatenated, so a match may cross a segment boundary; its window indices are then not consecutive.
    word_to_window = np.full(units.offsets[-1], -1)
    word_to_window[window_starts] = np.arange(len(window_starts))

    is_duplicate = np.zeros(len(window_starts), bool)
    shard_bounds = units.offsets[segments.shard_offsets]
    passage_starts = window_starts[first_windows]
    for shard_slice in batch_slices(shard_bounds, _AUTOMATON_WORDS):
        start = shard_bounds[shard_slice.start]
        stop = shard_bounds[shard_slice.stop]
        passage_slice = slice(*np.searchsorted(passage_starts, [start, stop]))
        if passage_slice.start < passage_slice.stop:
            match_starts, match_lengths, pattern_ids = _find_occurrences(
                encoded_words[start:stop],
                passage_starts[passage_slice] - start,
                passage_sizes[passage_slice] + window_size - 1,
            )
            windows = word_to_window[start + match_starts]
            window_counts = match_lengths - window_size + 1
            is_valid = (windows >= 0) & (
                word_to_window[start + match_starts + window_counts - 1]
                == windows + window_counts - 1
            )
            min_doc_ids = np.full(
                passage_slice.stop - passage_slice.start, np.iinfo(np.int64).max
            )
            np.minimum.at(
                min_doc_ids, pattern_ids[is_valid], doc_ids[windows[is_valid]]
            )
            in_later_doc = is_valid & (doc_ids[windows] > min_doc_ids[pattern_ids])
            is_duplicate[
                concat_ranges(windows[in_later_doc], window_counts[in_later_doc])
            ] = True
    return is_duplicate


def _encode_words(units: WordUnits) -> np.ndarray:
    """Dictionary-encode each distinct word as a unique pair of 32-bit symbols packed into one integer."""
    words = units.texts.excerpts(units.words.starts, units.words.ends).to_arrow()
    word_ids = words.dictionary_encode().indices.to_numpy().astype("<i8")
    return (
        word_ids % _HIGH_SYMBOL_COUNT + 1
        | (word_ids // _HIGH_SYMBOL_COUNT + _HIGH_SYMBOL_COUNT + 1) << 32
    )


def _find_repeated_passages(
    hashes: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window index and window count of each passage whose hashes occur in multiple documents.

    Adjacent windows are merged if neither ever occurs without the other, so all occurrences of a window
    belong to identical passages.
    """
    order = np.argsort(hashes)
    is_group_start = changes(hashes[order])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    next_group_ids = np.roll(group_ids, -1)
    group_sizes = np.bincount(group_ids)
    next_group_ids[offsets[1:] - 1] = -1

    def varies_within_group(values: np.ndarray) -> np.ndarray:
        return (
            np.minimum.reduceat(values[order], group_starts)
            < np.maximum.reduceat(values[order], group_starts)
        )[group_ids]

    last_windows = np.flatnonzero(
        (next_group_ids < 0)
        | varies_within_group(next_group_ids)
        | (group_sizes[group_ids] != group_sizes[next_group_ids])
    )
    first_windows = np.append(0, last_windows[:-1] + 1)
    is_repeated = varies_within_group(doc_ids)[first_windows]
    return first_windows[is_repeated], (last_windows - first_windows + 1)[is_repeated]


def _find_occurrences(
    encoded_words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and pattern id of every occurrence of the given passages."""
    stream = encoded_words.tobytes().decode("utf-32-le", "surrogatepass")
    spans = zip((2 * starts).tolist(), (2 * (starts + lengths)).tolist(), strict=True)
    patterns = dict.fromkeys([stream[start:end] for start, end in spans])
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, pattern in enumerate(patterns):
        automaton.add_word(pattern, pattern_id)
    automaton.make_automaton()
    end_indices, pattern_ids = (
        np.fromiter(chain.from_iterable(automaton.iter(stream)), np.int64)
        .reshape(-1, 2)
        .T
    )
    match_lengths = np.fromiter(map(len, patterns), np.int64)[pattern_ids] // 2
    return (end_indices + 1) // 2 - match_lengths, match_lengths, pattern_ids
