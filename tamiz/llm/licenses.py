"""License detection by patience alignment of texts against license templates.

Words that occur exactly once in both the text and the template are anchors. Their longest increasing
subsequence defines the alignment, and the gaps between them are aligned recursively. A word only counts
when adjacent to another aligned word, so the template's bigrams locate candidate passages without false negatives.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tamiz.llm.arrays import combine_hashes, changes
from tamiz.llm.license_texts import TEMPLATES, LicenseTemplate
from tamiz.llm.tasks import prepare_documents, make_text_udf
from tamiz.llm.texts import TextBatch

# This many consecutive non-template words end a passage. A license grant may span several passages, a license name only one.
MAX_GAP = 30

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)

type Pair = tuple[int, int]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Find passages that contain at least `min_coverage` of a template's words, in template order.

    Case and ASCII punctuation are ignored. Returns `doc_id` and `matches` for every input row. Matches are
    (`license`, `coverage`, `start`, `end`), sorted best first, with end-exclusive code point offsets. When
    matches overlap, the one with the highest score (aligned words minus missing words) is kept; ties are
    broken by the earlier passage, then the earlier template. Null and empty texts have no matches.

    A license grant may be interrupted by any number of non-template words, and other matches may fall in its gaps
    of `MAX_GAP` words or more. A license name (a template whose words are all required) cannot span such a gap.
    """
    return_type = (
        "array<struct<license: string, coverage: double, start: long, end: long>>"
    )
    scan_udf = make_text_udf(
        partial(_scan, _TemplateIndex(templates, min_coverage)), return_type
    )
    return prepare_documents(docs).select("doc_id", scan_udf("text").alias("matches"))


def patience_align(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[Pair]:
    """Return the (text index, template index) pairs of aligned words, in ascending order."""
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, stop, template_start, template_stop = gaps.pop()
        # Equal words adjacent to an aligned pair can be aligned without an anchor.
        while (
            0 < start < stop
            and template_start < template_stop
            and text[start] == template[template_start]
        ):
            pairs.append((start, template_start))
            start, template_start = start + 1, template_start + 1
        while (
            start < stop < len(text)
            and template_start < template_stop
            and text[stop - 1] == template[template_stop - 1]
        ):
            stop, template_stop = stop - 1, template_stop - 1
            pairs.append((stop, template_stop))
        relative_anchors = _longest_increasing_subsequence(
            _find_anchors(text[start:stop], template[template_start:template_stop])
        )
        anchors = [(start + i, template_start + j) for i, j in relative_anchors]
        if anchors:
            pairs += anchors
            for left, right in zip(
                [(start - 1, template_start - 1), *anchors],
                [*anchors, (stop, template_stop)],
                strict=True,
            ):
                gaps.append((left[0] + 1, right[0], left[1] + 1, right[1]))
    return sorted(pairs)


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of words that occur exactly once in both sequences.

    If there are none, as in a repeated notice, fall back to the first occurrence of the rarest shared word.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    first_index = {word: j for j, word in reversed(list(enumerate(template)))}
    common = [
        (text_counts[word] * template_counts[word], i, first_index[word])
        for i, word in enumerate(text)
        if word in first_index
    ]
    return [(i, j) for n_pairings, i, j in common if n_pairings == 1] or [
        (i, j) for _, i, j in sorted(common)[:1]
    ]


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing template indices, by patience sorting. Expects pairs in text order."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1], chains[pile + 1 : pile + 2] = [pair[1]], [
            (pair, chains[pile])
        ]
    longest, node = [], chains[-1]
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]


class _Match(NamedTuple):
    """A template match, ordered best first.

    `first` and `last` are inclusive word indices, as are the bounds of `parts`, the segments between long gaps.
    """

    demerit: int
    first: int
    template: int
    last: int
    coverage: float
    parts: list[Pair]


def _hash_words(text: str) -> np.ndarray:
    texts = TextBatch.of(pa.array([text])).lowered()
    terms = texts.terms()
    return texts.hashes(terms.starts, terms.ends)


class _TemplateIndex:
    """Templates stored as word hashes, with a lookup table of which templates contain each bigram."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        template_hashes = [_hash_words(template.text) for template in templates]
        if (
            not template_hashes
            or min(map(len, template_hashes)) < 2
            or not 0 < min_coverage <= 1
        ):
            raise ValueError(
                "templates need at least two words, and the coverage must lie in (0, 1]"
            )
        self.licenses = [template.license for template in templates]
        self.words = [words.tolist() for words in template_hashes]
        self.required = [
            set(_hash_words(template.required).tolist()) for template in templates
        ]
        self.needed = [
            ceil(round(min_coverage * len(words), 9)) for words in template_hashes
        ]
        self.word_pairs = [combine_hashes(words, [0, 1]) for words in template_hashes]
        self.pairs = np.unique(np.concatenate(self.word_pairs))
        self.has_pair = np.array(
            [np.isin(self.pairs, bigrams) for bigrams in self.word_pairs]
        )

    def matches(
        self,
        template_id: int,
        hashes: np.ndarray,
        positions: np.ndarray,
        window_factor: int = 2,
    ) -> Iterator[_Match]:
        """Yield all matches among the words at `positions`. Overlapping windows keep the cost linear in the word count."""
        words = self.words[template_id]
        stride = window_factor * len(words)
        windows = [
            (offset, min(offset + 2 * stride, len(positions)))
            for offset in range(0, len(positions), stride)
        ]
        while windows:
            start, stop = windows.pop()
            if stop - start < self.needed[template_id]:
                continue
            pairs = patience_align(hashes[start:stop].tolist(), words)
            if not pairs:
                continue
            pair_set = set(pairs)
            aligned = [
                (i, j)
                for i, j in pairs
                if (i - 1, j - 1) in pair_set or (i + 1, j + 1) in pair_set
            ]
            first = start + (aligned or pairs)[0][0]
            last = start + (aligned or pairs)[-1][0]
            if len(aligned) >= self.needed[template_id] and self.required[
                template_id
            ] <= {words[j] for _, j in aligned}:
                indices = positions[[start + i for i, _ in aligned]]
                parts = [
                    (part[0], part[-1])
                    for part in np.split(
                        indices, np.flatnonzero(np.diff(indices) > MAX_GAP) + 1
                    )
                ]
                yield _Match(
                    len(words) - 2 * len(aligned),
                    indices[0],
                    template_id,
                    indices[-1],
                    len(aligned) / len(words),
                    parts,
                )
            windows += [(start, first), (last + 1, stop)]

    def spread_matches(
        self,
        template_id: int,
        hashes: np.ndarray,
        hits: np.ndarray,
        known_matches: list[_Match],
    ) -> list[_Match]:
        """Find matches that span gaps of any length, using one text's bigram hits outside `known_matches`.

        Each run of non-template words collapses to one placeholder, and the window size doubles until one window
        covers the remaining words.
        """
        matches = []
        pending = [
            (unmatched_hits, 2)
            for unmatched_hits in _hits_outside_matches(hits, known_matches)
        ]
        while pending:
            hits, window_factor = pending.pop()
            if not self._may_match(template_id, hashes, hits):
                continue
            positions = np.union1d(hits, hits + 1)
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            words = np.insert(hashes[positions], gaps, 0)
            positions = np.insert(positions, gaps, -1)
            matches += (
                new_matches := list(
                    self.matches(template_id, words, positions, window_factor)
                )
            )
            if 2 * window_factor * len(self.words[template_id]) < len(positions):
                pending += [
                    (unmatched_hits, 2 * window_factor)
                    for unmatched_hits in _hits_outside_matches(hits, new_matches)
                ]
        return matches

    def _may_match(
        self, template_id: int, hashes: np.ndarray, hits: np.ndarray
    ) -> bool:
        if 2 * len(hits) < self.needed[template_id]:
            return False
        words = hashes[hits[:, None] + [0, 1]].ravel()
        matched_bigrams = np.flatnonzero(
            np.isin(self.word_pairs[template_id], combine_hashes(words, [0, 1])[::2])
        )
        has_enough_words = (
            len(np.union1d(matched_bigrams, matched_bigrams + 1))
            >= self.needed[template_id]
        )
        return has_enough_words and self.required[template_id] <= set(words.tolist())


def _hits_outside_matches(
    hits: np.ndarray, matches: list[_Match]
) -> Iterator[np.ndarray]:
    """Yield the bigram hits before, between and after the given matches."""
    cursor = 0
    for first, last in sorted((match.first, match.last) for match in matches):
        yield hits[cursor : np.searchsorted(hits, first - 1)]
        cursor = max(cursor, np.searchsorted(hits, last + 1))
    yield hits[cursor:]


def _select_disjoint_matches(
    matches: list[_Match], occupied: np.ndarray
) -> list[_Match]:
    """Greedily select non-overlapping matches, best first.

    `occupied` is a reusable per-word mask. It must be all False on entry and is reset before returning.
    """
    selected = []
    for match in sorted(matches):
        if not any(occupied[first : last + 1].any() for first, last in match.parts):
            selected.append(match)
            for first, last in match.parts:
                occupied[first : last + 1] = True
    for match in selected:
        occupied[match.first : match.last + 1] = False
    return selected


def _scan(index: _TemplateIndex, column: pa.Array) -> pa.Array:
    texts = TextBatch.of(column).lowered()
    terms = texts.terms()
    hashes = texts.hashes(terms.starts, terms.ends)
    bigram_ids = (
        pc.index_in(combine_hashes(hashes, [0, 1]), pa.array(index.pairs))
        .fill_null(-1)
        .to_numpy()
    )
    hits = np.flatnonzero(bigram_ids >= 0)
    rows = np.searchsorted(terms.offsets, hits, "right") - 1
    within_row = hits + 1 < terms.offsets[rows + 1]

    matches_by_row: dict[int, list[_Match]] = {}
    gapped_by_row: dict[int, list[_Match]] = {}
    for template_id, in_template in enumerate(
        index.has_pair[:, bigram_ids[hits]] & within_row
    ):
        template_hits = hits[in_template]
        template_rows = rows[in_template]
        min_words = index.needed[template_id]
        for row, start, stop in _find_candidate_passages(
            template_hits, template_rows, min_words, MAX_GAP
        ):
            matches_by_row.setdefault(row, []).extend(
                index.matches(template_id, hashes[start:stop], np.arange(start, stop))
            )
        if index.required[template_id].issuperset(index.words[template_id]):
            continue
        for row, start, stop in _find_candidate_passages(
            template_hits, template_rows, min_words, len(hashes)
        ):
            known_matches = [
                match
                for match in matches_by_row.setdefault(row, [])
                if match.template == template_id
            ]
            row_hits = template_hits[
                slice(*np.searchsorted(template_hits, [start, stop - 1]))
            ]
            gapped_by_row.setdefault(row, []).extend(
                index.spread_matches(template_id, hashes, row_hits, known_matches)
            )

    results = [[] for _ in range(len(column))]
    occupied = np.zeros(len(hashes), bool)
    for row, matches in matches_by_row.items():
        byte_start, byte_end = texts.offsets[row : row + 2]
        character_starts = byte_start + np.flatnonzero(
            texts.data[byte_start:byte_end] >> 6 != 0b10
        )
        selected = _select_disjoint_matches(matches, occupied)
        if gapped_by_row.get(row):
            selected = _select_disjoint_matches(
                selected
                + [
                    match
                    for match in gapped_by_row[row]
                    if not _has_endpoint_inside_other(match, selected)
                ],
                occupied,
            )
        for match in selected:
            span = np.searchsorted(
                character_starts, [terms.starts[match.first], terms.ends[match.last]]
            )
            results[row].append(
                (index.licenses[match.template], match.coverage, *span.tolist())
            )
    return pa.array(results, pa.list_(_MATCH_TYPE))


def _has_endpoint_inside_other(match: _Match, others: list[_Match]) -> bool:
    """Return whether a match starts or ends inside another, as happens when it combines parts of two notices."""
    return any(
        other.first < match.first <= other.last
        or other.first <= match.last < other.last
        for other in others
    )


def _find_candidate_passages(
    hits: np.ndarray, rows: np.ndarray, min_words: int, max_gap: int
) -> list[list[int]]:
    """Return [row, start, stop] for each cluster of a template's bigram hits that covers at least `min_words` words."""
    if 2 * len(hits) < min_words:
        return []
    deltas = np.diff(hits, prepend=hits[0])
    is_cluster_start = changes(rows) | (deltas >= max_gap + 2)
    starts = np.flatnonzero(is_cluster_start)
    has_enough_words = (
        np.add.reduceat(np.where(is_cluster_start, 2, np.minimum(deltas, 2)), starts)
        >= min_words
    )
    return np.column_stack(
        [rows[starts], hits[starts], np.maximum.reduceat(hits, starts) + 2]
    )[has_enough_words].tolist()
