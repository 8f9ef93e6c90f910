import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tamiz.llm import jobs
from tamiz.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from tamiz.llm.texts import TextBatch
from tamiz.llm.tokens import CachingTokenizer
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text


def load_tokenizers(filename):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )
    reference = Tokenizer.from_str(tokenizer_json)
    reference.encode_special_tokens = True
    return lambda text: reference.encode(
        text or "", add_special_tokens=False
    ).ids, CachingTokenizer(tokenizer_json, 2000)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    return load_tokenizers(request.param)


FRAGMENTS = [
    *"ab Z9'.,-\n\t\r\x0b\x1c\x85\xa0\u2003\u3000é日🙂\u0301",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_caching_tokenizer_matches_reference_tokenizer(both, texts):
    reference_encode, caching_tokenizer = both
    ids, offsets = caching_tokenizer.encode(TextBatch.of(pa.array(texts)))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_encode(text) for text in texts
    ]


def reference_packing(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bin_sizes = []
    while large_lengths:
        bin_sizes.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if bin_sizes[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            bin_sizes[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if feasible_bins := [size for size in bin_sizes if size + length <= capacity]:
            bin_sizes[bin_sizes.index(max(feasible_bins))] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_slot_plan_matches_reference_bin_packing(counts):
    sequence_lengths = Counter()
    assigned_counts = Counter()
    for slots in plan_slots(counts, 30):
        assert slots.first_rank == assigned_counts[slots.length]
        assigned_counts[slots.length] = slots.stop_rank
        for i in range((slots.stop_rank - slots.first_rank) // slots.per_sequence):
            assert sequence_lengths[slots.first_sequence + i] == slots.first_offset
            sequence_lengths[slots.first_sequence + i] += (
                slots.length * slots.per_sequence
            )
    assert assigned_counts == counts
    assert sorted(sequence_lengths.values()) == reference_packing(
        list(Counter(counts).elements()), 30
    )


def test_slot_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(10**8) + 1 for length in range(1, 2049)}, 2048
            )
        )
        < 10_000
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(0, 20_000),
        *(generate_text(n, n % 17) for n in range(150)),
    ]
    rows = [*enumerate(texts), (3, texts[3])]
    pieces = tokenize_and_split(
        make_documents(spark, [*rows, (None, "nameless")]), capacity=64
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "'old' AS offset", "'extra' AS row", "'extra' AS rank"),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert sorted(map(len, sequences.values())) == reference_packing(
        [row.length for row in pieces.collect()], 64
    )

    reference_encode, _ = load_tokenizers("byte_bpe_50k.json")
    expected = []
    for doc_id, text in rows:
        ids = [*reference_encode(text), 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -64))):
            expected.append(
                (doc_id, piece, max(end - 64, 0), ids[max(end - 64, 0) : end], "extra")
            )
    actual = [
        (*p[:3], sequences[p.sequence_id][p.offset :][: p.length].tolist(), p.rank)
        for p in packed.collect()
    ]
    assert sorted(actual) == sorted(expected)


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert pack_pieces(tokenize_and_split(make_documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(
            spark.sql(
                "SELECT 1L AS doc_id, 0 AS piece, explode(array(9, NULL)) AS length"
            ),
            8,
        )


def test_job_packs_all_tokens_with_minimal_padding(spark, sample):
    reference_encode, _ = load_tokenizers("byte_bpe_50k.json")
    ids = {
        row.doc_id: np.array([*reference_encode(row.text), 0], "<u4")
        for row in jobs.read_table(spark, sample).collect()
    }
    sequence_lengths = defaultdict(int)
    for piece in jobs.packed_sequences(spark, sample).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sum(sequence_lengths.values()) == sum(map(len, ids.values()))
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) // 2048 + 2
