import hashlib
import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tamiz.llm import jobs, phrases, repeats
from tamiz.llm.phrases import remove_repeated_phrases
from tamiz.llm.repeats import ByteUnits, SegmentBatch, WindowSearchConfig, WordUnits
from tamiz.llm.suffixes import HashedSuffixes, remove_repeated_bytes, sort_suffixes
from tamiz.llm.texts import TextBatch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    words,
)
from tests.support import collect_sorted_rows


def make_corpus():
    shared_passage = generate_text(1, 30)
    base_text = generate_text(2, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(10 + n, n)} {shared_passage} {generate_text(50 + n, 20 - n)}"
            for n in range(20)
        ),
        *(replace_random_words(base_text, n, n % 4) for n in range(12)),
        base_text.replace(" ", "\n\t"),
        base_text.upper(),
        *("ha ho " * n for n in (7, 40, 90)),
        *(generate_text(n, 300, vocabulary=2) for n in range(4)),
        generate_text(3, 60_000) + " " + shared_passage,
    ]
    ids = random.Random(0).sample(range(-20, 10**12), len(texts))
    rows = list(zip(ids, texts, strict=True))
    return [
        *rows,
        rows[10],
        (ids[11], generate_text(4, 40) + " " + shared_passage),
        (None, base_text),
        (-50, base_text[:300]),
    ]


def find_repeated_positions(rows, length, within_document):
    """Yield each row's ID, its units (words or bytes) and the positions covered by duplicates of earlier windows."""
    first_seen = {}
    for doc_id, units in rows:
        for start in range(len(units) - length + 1):
            location = doc_id, start * within_document
            first_seen[units[start : start + length]] = min(
                location, first_seen.get(units[start : start + length], location)
            )
    for doc_id, units in rows:
        starts = range(len(units) - length + 1)
        duplicate_starts = [
            i
            for i in starts
            if first_seen[units[i : i + length]] < (doc_id, i * within_document)
        ]
        yield doc_id, units, {
            pos for i in duplicate_starts for pos in range(i, i + length)
        }


def runs(positions):
    grouped = (
        [pos for _, pos in run]
        for _, run in groupby(enumerate(sorted(positions)), lambda p: p[1] - p[0])
    )
    return [(run[0], run[-1] + 1) for run in grouped]


def reference_phrase_dedup(rows, length):
    tokenized = [
        (doc_id, tuple(words(text))) for doc_id, text in rows if doc_id is not None
    ]
    return sorted(
        (
            doc_id,
            len(units),
            runs(removed),
            " ".join(word for pos, word in enumerate(units) if pos not in removed),
        )
        for doc_id, units, removed in find_repeated_positions(
            tokenized, length, within_document=False
        )
    )


def reference_byte_dedup(rows, length):
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    return sorted(
        (
            doc_id,
            len(units),
            runs(removed),
            bytes(byte for pos, byte in enumerate(units) if pos not in removed),
        )
        for doc_id, units, removed in find_repeated_positions(
            encoded, length, within_document=True
        )
    )


@pytest.mark.parametrize(("length", "shard_stretches"), [(13, 1000), (13, 3), (2, 5)])
def test_phrase_removal_matches_brute_force(spark, length, shard_stretches):
    result = remove_repeated_phrases(
        make_documents(spark, make_corpus()), length, shard_stretches
    )
    assert collect_sorted_rows(result) == reference_phrase_dedup(make_corpus(), length)


@pytest.mark.parametrize(
    ("length", "shard_stretches"), [(100, 1000), (100, 3), (21, 5)]
)
def test_byte_removal_matches_brute_force(spark, length, shard_stretches):
    result = remove_repeated_bytes(
        make_documents(spark, make_corpus()), length, shard_stretches
    )
    assert collect_sorted_rows(result) == reference_byte_dedup(make_corpus(), length)


def make_periodic_text(seed):
    rng = random.Random(seed)
    patterns = (
        "".join(rng.choices("abc=é", k=rng.choice([1, 2, 3, 4, 7, 40])))
        for _ in range(rng.randrange(1, 6))
    )
    return "".join(
        pattern * (rng.randrange(400) // len(pattern) + 1)
        + rng.choice(["", "!", pattern[0]])
        for pattern in patterns
    )


def make_periodic_corpus(length):
    rows = [(n // 2 * 2 if n < 10 else n, make_periodic_text(n)) for n in range(200)]
    edge_cases = [
        "z" * 150 + "y" + "z" * 150,
        "q" * length,
        "r" * (length + 1),
        ("uvw" * 99)[:length],
        "vwu" * 99,
    ]
    return [*rows, *enumerate(edge_cases, 300), rows[20]]


@pytest.mark.parametrize(("length", "shard_stretches"), [(100, 1000), (21, 3)])
def test_byte_removal_matches_brute_force_on_near_periodic_text(
    spark, length, shard_stretches
):
    rows = make_periodic_corpus(length)
    assert collect_sorted_rows(
        remove_repeated_bytes(make_documents(spark, rows), length, shard_stretches)
    ) == reference_byte_dedup(rows, length)


@pytest.mark.parametrize(("length", "shard_stretches"), [(13, 1000), (6, 3)])
def test_phrase_removal_matches_brute_force_on_near_periodic_text(
    spark, length, shard_stretches
):
    rows = [
        (doc_id, " ".join(text).replace("a b", "a\n b", 9))
        for doc_id, text in make_periodic_corpus(length)
    ]
    result = remove_repeated_phrases(
        make_documents(spark, rows), length, shard_stretches
    )
    assert collect_sorted_rows(result) == reference_phrase_dedup(rows, length)


@pytest.mark.parametrize("unit", ["- ", "ha ho ", "0 1 2 3 4 "])
@pytest.mark.parametrize(
    "search",
    [
        WindowSearchConfig(ByteUnits, 100, 32, None),
        WindowSearchConfig(WordUnits, 13, 5, None),
    ],
)
def test_long_periodic_text_emits_at_most_two_anchors(unit, search):
    batch = pa.record_batch(
        {"doc_id": [1], "version": [0], "start": [0], "text": [unit * 100_000]}
    )
    anchors, periodic_runs = repeats._emit_anchors(search, batch)
    assert len(anchors["anchor"]) <= 2
    assert list(periodic_runs["period"]) == [
        len(unit if search.units is ByteUnits else unit.split())
    ]


@pytest.mark.parametrize("remove", [remove_repeated_phrases, remove_repeated_bytes])
def test_handles_empty_input_and_null_or_empty_text(spark, remove):
    assert remove(make_documents(spark, [])).collect() == []
    assert [
        row[:3]
        for row in collect_sorted_rows(
            remove(make_documents(spark, [(1, None), (2, "")]))
        )
    ] == [(1, 0, []), (2, 0, [])]


def test_jobs_report_removal_counts_and_hash_of_retained_text(spark, sample):
    def summarize_row(doc_id, size, removed_spans, retained_bytes):
        return (
            doc_id,
            size,
            sum(end - start for start, end in removed_spans),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )

    rows = collect_sorted_rows(jobs.read_table(spark, sample), "doc_id", "text")
    assert collect_sorted_rows(jobs.repeated_bytes(spark, sample)) == [
        summarize_row(*row) for row in reference_byte_dedup(rows, 100)
    ]
    phrase_summaries = [
        summarize_row(*row[:3], row[3].encode())
        for row in reference_phrase_dedup(rows, 13)
    ]
    assert collect_sorted_rows(jobs.repeated_phrases(spark, sample)) == [
        (*row[:3], row[4]) for row in phrase_summaries
    ]


def test_suffix_sort_is_correct_despite_hash_collisions(monkeypatch):
    check_results = []
    original_confirms = HashedSuffixes.confirms
    monkeypatch.setattr(
        HashedSuffixes,
        "confirms",
        lambda *args: check_results.append(original_confirms(*args))
        or check_results[-1],
    )
    data = bytes(random.Random(1).choices(b"ab", k=60))
    starts = np.arange(60)
    buckets = np.array([0, 1, 23, 60])
    result = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, np.full(60, 60), buckets, prime=251
    )

    assert not check_results[0]
    for first, stop in zip(buckets, buckets[1:], strict=False):
        expected = sorted(data[start:] for start in range(first, stop))
        assert [data[start:] for start in result.order[first:stop]] == expected
        assert list(result.shared[first:stop]) == [
            -1,
            *(len(commonprefix(pair)) for pair in zip(expected, expected[1:])),
        ]


def test_distinguishes_phrases_with_colliding_hashes():
    class CollidingWordUnits(WordUnits):
        def hashes(self, length):
            return np.zeros(self.offsets[-1], np.uint64)

    units = CollidingWordUnits(TextBatch.of(pa.array(["a b c", "d a b", "c d"])))
    segments = SegmentBatch(
        units, 2, np.array([0, 3]), np.array([1, 2, 3]), np.zeros(3), np.zeros(3)
    )
    assert phrases._flag_duplicate_windows(segments).tolist() == [
        False,
        False,
        False,
        True,
        False,
    ]
