"""Bin packing of documents into as few training sequences as possible, splitting only those over capacity.

Pieces of equal length are interchangeable, so the packing is planned on the length histogram, whose size
depends on the capacity rather than the corpus size. The plan is identical to a single-machine packing of
all pieces. Spark then ranks the pieces within each length and joins them to their slots.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.sql import quote
from tamiz.llm.arrays import parent_indices, concat_ranges
from tamiz.llm.tasks import Columns, max_group_size, prepare_documents, map_text_batches
from tamiz.llm.texts import TextBatch
from tamiz.llm.tokens import CachingTokenizer
from tamiz.operators.shaping import derive, summarize
from tamiz.operators.sizing import MAX_SLICES, task_rows
from tamiz.sources.workspace import ScratchScope

_TOKENIZER_BATCH_BYTES = 4 << 20


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append `eos_token_id`, and split those that exceed the capacity.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian unsigned 32-bit
    integers). Every piece of a document except the first is full. Null or empty text yields only the EOS
    token, and duplicate rows are processed independently. The tokenizer defaults to `byte_bpe_50k.json`
    in `$TOKENIZER_DIR`; the file only needs to exist on the driver.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    texts = derive(prepare_documents(docs), text="make_valid_utf8(text)")
    return map_text_batches(
        texts,
        partial(_tokenize_batch, broadcast_tokenizer, capacity, eos_token_id),
        schema,
        _TOKENIZER_BATCH_BYTES,
    )


def _tokenize_batch(
    shared: Broadcast, capacity: int, eos_token_id: int, docs: pa.RecordBatch
) -> Iterator[Columns]:
    # Python workers reuse broadcast values across tasks, so storing the tokenizer there preserves its cache.
    if "tokenizer" not in shared.value:
        shared.value["tokenizer"] = CachingTokenizer(shared.value["definition"])
    ids, offsets = shared.value["tokenizer"].encode(TextBatch.of(docs["text"]))
    ids = np.insert(ids, offsets[1:], eos_token_id)
    offsets = offsets + np.arange(len(offsets))
    token_counts = np.diff(offsets)
    piece_counts = -(-token_counts // capacity)
    doc_idx = parent_indices(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    ends = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    encoded = TextBatch(
        ids.view(np.uint8), 4 * np.append(offsets[doc_idx] + starts, len(ids))
    ).to_arrow()
    yield {
        "doc_id": docs["doc_id"].take(doc_idx),
        "piece": piece_idx,
        "start": starts,
        "length": ends - starts,
        "ids": encoded,
    }


class SlotAssignment(NamedTuple):
    """Maps pieces of one length with rank in `[first_rank, stop_rank)` to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    stop_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """A run of consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    count: int


def plan_slots(length_counts: Mapping[int, int], capacity: int) -> list[SlotAssignment]:
    """Compute slot assignments for `length_counts[length]` pieces of each length.

    A sequence holds at most two pieces longer than a third of the capacity, so these are paired first: the
    longest with the longest partner that fits. The remaining pieces are packed best-fit decreasing.
    """
    remaining = dict(length_counts)
    slots = []
    runs = []
    num_sequences = 0

    def assign_slots(run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = length_counts[length] - remaining[length]
        num_assigned = run.count * per_sequence
        slots.append(
            SlotAssignment(
                length,
                rank,
                rank + num_assigned,
                per_sequence,
                run.first,
                capacity - run.gap,
            )
        )
        remaining[length] -= num_assigned
        return run._replace(gap=run.gap - length * per_sequence)

    large_lengths = sorted(length for length in length_counts if 3 * length > capacity)
    while large_lengths := [length for length in large_lengths if remaining[length]]:
        longest = large_lengths[-1]
        candidates = large_lengths if remaining[longest] > 1 else large_lengths[:-1]
        best_match = candidates[: bisect_right(candidates, capacity - longest)][-1:]
        count = (
            remaining[longest] // 2
            if best_match == [longest]
            else min(remaining[length] for length in [longest, *best_match])
        )
        run, num_sequences = (
            _SequenceRun(capacity, num_sequences, count),
            num_sequences + count,
        )
        for length in [longest, *best_match]:
            run = assign_slots(run, length, 1)
        insort(runs, run)

    for length in sorted(length_counts, reverse=True):
        while remaining[length]:
            best_fit_idx = bisect_left(runs, (length,))
            gap = runs[best_fit_idx].gap if best_fit_idx < len(runs) else capacity
            per_sequence = min(gap // length, remaining[length])
            count = remaining[length] // per_sequence
            if best_fit_idx == len(runs):
                run, num_sequences = (
                    _SequenceRun(capacity, num_sequences, count),
                    num_sequences + count,
                )
            elif (run := runs.pop(best_fit_idx)).count > count:
                insort(runs, _SequenceRun(gap, run.first + count, run.count - count))
                run = run._replace(count=count)
            insort(runs, assign_slots(run, length, per_sequence))
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, both contiguous from 0.

    `pieces` must have `doc_id`, `piece` and a `length` between 1 and `capacity`; a null or out-of-range
    length raises ValueError. Other columns pass through, and existing `sequence_id` and `offset` columns are
    overwritten. Pieces of equal length are ordered deterministically by id, and duplicate rows each get a slot.
    """
    spark = pieces.sparkSession
    with ScratchScope(spark) as scratch:
        row = F.struct(
            *(
                F.col(quote(name))
                for name in pieces.drop("sequence_id", "offset").columns
            )
        )
        rows = scratch.table(
            pieces.select(
                row.alias("row"), "length", F.xxhash64("doc_id", "piece").alias("lot")
            )
        )
        valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
        length_counts = dict(rows.groupBy(valid_length).count().collect())
        if None in length_counts:
            raise ValueError(f"every piece must hold 1 to {capacity} tokens")

        # Salt frequent lengths into slices to avoid skew when ranking; there are at most capacity + MAX_SLICES slices.
        total = sum(length_counts.values())
        slice_rows = max(
            min(task_rows(spark), max_group_size(spark, total)), total // MAX_SLICES + 1
        )
        slice_counts = [
            (length, -(-count // slice_rows)) for length, count in length_counts.items()
        ]
        slices = spark.createDataFrame(
            _to_arrow_table(slice_counts, ["length", "slices"])
        )
        sliced = derive(
            rows.join(F.broadcast(slices), "length"), slice="pmod(lot, slices)"
        )
        preceding_count = (
            "sum(pieces) OVER (PARTITION BY length ORDER BY slice) - pieces"
        )
        slice_offsets = derive(
            summarize(sliced, ["length", "slice"], pieces="count(1)"),
            base=preceding_count,
        )
        slice_window = "PARTITION BY length, slice ORDER BY row.doc_id, row.piece"
        numbered = derive(sliced, place=f"row_number() OVER ({slice_window}) - 1")
        ranked = derive(
            numbered.join(F.broadcast(slice_offsets), ["length", "slice"]),
            rank="base + place",
        )

        slots = spark.createDataFrame(
            _to_arrow_table(plan_slots(length_counts, capacity), SlotAssignment._fields)
        )
        assigned = ranked.join(F.broadcast(slots), "length").filter(
            "rank >= first_rank AND rank < stop_rank"
        )
        sequence_id = (
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id"
        )
        offset = "first_offset + (rank - first_rank) % per_sequence * length AS offset"
        return scratch.result(assigned.selectExpr("row.*", sequence_id, offset))


def _to_arrow_table(records: list[tuple[int, ...]], names: Sequence[str]) -> pa.Table:
    return pa.table(
        list(np.array(records, np.int64).reshape(-1, len(names)).T), list(names)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with `ids` and the pieces' `doc_ids` and `offsets`."""
    pieces = summarize(
        packed,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    ids = "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids"
    return pieces.selectExpr(
        "sequence_id", ids, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )
