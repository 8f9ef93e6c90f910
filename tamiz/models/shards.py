"""Iterative passes over sharded rows, in which each task reduces its shard to a single vector."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import cache, partial
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, Row

from tamiz.functions.sql import quote
from tamiz.operators.shaping import derive
from tamiz.sources.workspace import checkpointed, release_checkpoint

# Vectors are summed by tree aggregation, so no task or driver collect receives more than this many.
FAN_IN = 64
# The shared state is checkpointed after this many passes, which limits recomputation after an executor is lost.
MAX_CHAINED_PASSES = 24
# Shards are coalesced when they outnumber the cores, as each task sends a report. This caps what one task caches.
MAX_SHARDS_PER_TASK = 3

type Batches = Iterator[pa.RecordBatch]
type Update = Callable[[np.ndarray, Batches], tuple[np.ndarray, np.ndarray]]

_SHARD_VECTOR_SCHEMA = "shard bigint, vector binary"


class Shards:
    """Sharded rows that are cached for the duration of a `with` block.

    The rows stay checkpointed until the block exits, so a lost executor's shards are restored exactly.
    """

    def __init__(self, rows: DataFrame):
        self._held = ExitStack()
        self._rows = self._held.enter_context(checkpointed(rows))
        self._count = self._rows.rdd.getNumPartitions()

    def __enter__(self) -> Self:
        self._held.callback(self._rows.persist().unpersist)
        # A DataFrame caches its query plan, so passes with the same filter reuse the same DataFrame.
        self._chosen = cache(self._rows.where)
        return self

    def __exit__(self, *_: object) -> None:
        self._held.close()

    def sum(
        self, func: Callable[[Batches], np.ndarray], where: str = "true"
    ) -> np.ndarray:
        """Apply `func` to each shard's rows that match `where`, and sum the float64 vectors it returns."""
        return self._run_pass(func, self._chosen(where))

    def _run_pass(
        self, func: Callable[[Batches], np.ndarray], rows: DataFrame
    ) -> np.ndarray:
        def run_shard(batches: Batches) -> Batches:
            yield pa.record_batch(
                {"shard": [current_shard_id()], "vector": [func(batches).tobytes()]}
            )

        partials = rows.mapInArrow(run_shard, _SHARD_VECTOR_SCHEMA)
        span = FAN_IN
        while span < self._count:
            partials = (
                derive(partials, part=f"shard DIV {span}")
                .groupBy("part")
                .applyInArrow(_sum_vectors, _SHARD_VECTOR_SCHEMA)
            )
            span *= FAN_IN
        return np.frombuffer(_sum_vectors(partials.toArrow())["vector"][0].as_buffer())


class AveragingShards(Shards):
    """Shards that update a shared state, which is passed directly between executors.

    The function passed to `sum` is an `Update`: it takes the state and a shard's rows, and returns a statistics
    vector that starts with the row count, and a new state. Only the summed statistics are collected. The
    row-weighted mean of the states becomes the state for the next pass. Rows can only be filtered on the
    integer column `filter_col`, because they are cached in blocks grouped by its value.
    """

    def __init__(self, rows: DataFrame, filter_col: str, state: np.ndarray):
        schema = f"shard bigint, {quote(filter_col)} bigint, block binary"
        super().__init__(rows.mapInArrow(partial(_pack_row_blocks, filter_col), schema))
        sc = rows.sparkSession.sparkContext
        tasks_per_core = math.ceil(
            self._count / (sc.defaultParallelism * MAX_SHARDS_PER_TASK)
        )
        if self._count > sc.defaultParallelism:
            self._rows = self._rows.coalesce(tasks_per_core * sc.defaultParallelism)
        self._shared = sc.parallelize([(None, state)], 1)
        self._chained = 0
        self._last_checkpoint = self._held.enter_context(ExitStack())
        self._held.callback(lambda: self._shared.unpersist())

    def fetch_state(self, length: int | None = None) -> np.ndarray:
        """Collect a copy of the current state, or of its first `length` elements."""
        (state,) = (
            self._shared.values().map(lambda full_state: full_state[:length]).collect()
        )
        return state

    def _run_pass(self, update: Update, rows: DataFrame) -> np.ndarray:
        # The state has one partition, so the Cartesian product keeps the rows' partitioning and cache locality.
        partials = rows.rdd.cartesian(self._shared).mapPartitions(
            partial(_update_shards, update)
        )
        n_shards = self._count
        span = FAN_IN
        while span < n_shards:
            partials = _merge_partials(partials, span, n_shards)
            span *= FAN_IN
        state_rdd = _merge_partials(partials, span, n_shards).map(_mean_state).persist()
        passes_since_checkpoint = (self._chained + 1) % MAX_CHAINED_PASSES
        if not passes_since_checkpoint:
            state_rdd.checkpoint()
        (stats,) = state_rdd.keys().collect()
        self._share(state_rdd, passes_since_checkpoint)
        return stats

    def _share(self, shared: RDD, chained: int) -> None:
        self._shared.unpersist()
        self._shared, self._chained = shared, chained
        if shared.isCheckpointed():
            self._last_checkpoint.close()
            self._last_checkpoint.callback(
                release_checkpoint, self._rows.sparkSession, shared.id()
            )


class _PartialAggregate(NamedTuple):
    """The result of one pass over consecutive shards; `state * weight` is the weighted sum of their states."""

    first_shard: int
    tally: np.ndarray
    state: np.ndarray
    weight: float


def current_shard_id() -> int:
    """Return the id of the shard being processed. Must be called from within a task."""
    return TaskContext.get().partitionId()


def _sum_vectors(parts: pa.Table) -> pa.Table:
    """Sum the vectors in shard order, so that the result does not depend on task completion order."""
    parts = parts.sort_by("shard")
    total = sum(np.frombuffer(vector.as_buffer()) for vector in parts["vector"])
    return pa.table({"shard": parts["shard"][:1], "vector": [total.tobytes()]})


def _pack_row_blocks(column: str, batches: Batches) -> Batches:
    """Serialise each batch into one Arrow IPC block per distinct value of `column`."""
    for batch in batches:
        for value in batch[column].unique():
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write(batch.filter(pc.equal(batch[column], value)))
            key_columns = {"shard": [current_shard_id()], column: [value.as_py()]}
            yield pa.record_batch(
                {**key_columns, "block": [sink.getvalue().to_pybytes()]}
            )


def _update_shards(
    update: Update, pairs: Iterable[tuple[Row, tuple]]
) -> Iterator[_PartialAggregate]:
    for shard, group in groupby(pairs, lambda pair: pair[0].shard):
        shard_pairs = list(group)
        _, (_, state) = shard_pairs[0]
        stats, state = update(
            state,
            (
                batch
                for row, _ in shard_pairs
                for batch in pa.ipc.open_stream(row.block)
            ),
        )
        yield _PartialAggregate(shard, stats, state, stats[0])


def _merge_partials(parts: RDD, span: int, shards: int) -> RDD:
    """Merge partial aggregates into one per `span` shards, summing in shard order."""

    def merge(
        pairs: Iterable[tuple[int, _PartialAggregate]],
    ) -> Iterator[_PartialAggregate]:
        if sorted_parts := sorted(
            (part for _, part in pairs), key=lambda part: part.first_shard
        ):
            weighted_sum = sum(
                part.state.astype(float) * part.weight for part in sorted_parts
            )
            yield _PartialAggregate(
                sorted_parts[0].first_shard,
                sum(part.tally for part in sorted_parts),
                weighted_sum,
                1.0,
            )

    keyed_rdd = parts.keyBy(lambda part: part.first_shard // span)
    return keyed_rdd.partitionBy(math.ceil(shards / span), int).mapPartitions(merge)


def _mean_state(aggregate: _PartialAggregate) -> tuple[np.ndarray, np.ndarray]:
    return aggregate.tally, (aggregate.state / aggregate.tally[0]).astype(np.float32)
