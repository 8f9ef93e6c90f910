"""Helpers for running NumPy functions on size-bounded batches and splitting large groups into tiles."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tamiz.llm.arrays import batch_slices, run_offsets
from tamiz.llm.texts import TextBatch
from tamiz.operators.shaping import derive

# Text functions allocate several 64-bit arrays with one element per byte or word; these should fit in the CPU cache.
TEXT_BATCH_BYTES = 1 << 18
GROUP_BATCH_BYTES = 1 << 20
TILE_COLUMNS = ("tile_row", "tile_column")

type Columns = Mapping[str, np.ndarray | pa.Array | list]
type Step = Callable[[pa.RecordBatch], Iterable[Columns]]
type GroupStep = Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]]


def prepare_documents(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Drop rows with a null id and select `doc_id` as a long, `text` with nulls as "", and any extra columns."""
    columns = F.col("doc_id").cast("long"), F.coalesce(
        F.col("text").cast("string"), F.lit("")
    ).alias("text")
    return docs.where("doc_id IS NOT NULL").select(*columns, *extra_columns)


def max_group_size(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows a group can have without skewing a shuffle of `total_rows`."""
    return total_rows // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))) + 1


def sample_prefilter(hash_col: Column, sample_size: int, total_rows: Column) -> Column:
    """Return a predicate for 64-bit hashes that may be among the lowest `sample_size` of `total_rows`.

    About twice that many rows pass. Without this filter, a top-n would read up to n rows from every partition.
    """
    return (hash_col / 2.0**64 + 0.5) * total_rows <= 2 * sample_size + 100


def sample_by_hash(df: DataFrame, sample_size: int, hash_col: Column) -> DataFrame:
    """Return a deterministic sample: the `sample_size` rows with the lowest `hash_col`."""
    return (
        df.where(sample_prefilter(hash_col, sample_size, F.lit(df.count())))
        .orderBy(hash_col)
        .limit(sample_size)
    )


def values(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Return a column as a NumPy array. The column must not contain nulls."""
    return batch[column].to_numpy(zero_copy_only=False)


def text_batch_slices(
    column: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Return row slices of about `batch_bytes` bytes of text each, without splitting any text."""
    return batch_slices(TextBatch.of(column).offsets, batch_bytes)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's non-empty batches; it must yield the columns of `schema` keyed by name."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_text_batches(
    df: DataFrame, func: Step, schema: str, batch_bytes: int = TEXT_BATCH_BYTES
) -> DataFrame:
    """Apply `func` to batches of rows whose `text` column holds about `batch_bytes` bytes."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], batch_bytes):
                yield from func(batch[row_slice])

    return map_batches(df, process_partition, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to size-bounded batches of texts."""

    def run(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(column[row_slice]) for row_slice in text_batch_slices(column)]
        )

    return F.arrow_udf(run, return_type)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: GroupStep, schema: str
) -> DataFrame:
    """Apply `func` to batches of complete groups, passing it the rows and the group offsets.

    The keys must be non-null integers. Callers must ensure that each group is bounded in size.
    """

    def process_groups(rows: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        byte_offsets = 8 * rows.num_columns * offsets
        for column in rows.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                byte_offsets += TextBatch.of(column).offsets[offsets]
            elif pa.types.is_list(column.type):
                byte_offsets += 8 * column.offsets.to_numpy()[offsets].astype(np.int64)
        for group_slice in batch_slices(byte_offsets, GROUP_BATCH_BYTES):
            boundaries = offsets[group_slice.start : group_slice.stop + 1]
            yield from func(
                rows[boundaries[0] : boundaries[-1]], boundaries - boundaries[0]
            )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch]) if pending else batch
            offsets = run_offsets(*(values(rows, key) for key in keys))
            yield from process_groups(rows, offsets[:-1])
            pending = [rows[offsets[-2] :]]
        for rows in pending:
            yield from process_groups(rows, np.array([0, rows.num_rows]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def assign_tiles(members: DataFrame, id_col: str, block_load: int) -> DataFrame:
    """Replicate group members across tiles so that each pair with an active member is compared in exactly one.

    `members` must have `active` and the group totals `active_load` and `total_load`. Active and inactive
    members are hashed into separate blocks of about `block_load`. A tile compares block `tile_row` with
    block `tile_column`, so a task holds only two blocks of a group at a time, regardless of the group's size.
    """
    active_blocks = f"int(ceil(active_load / {block_load}))"
    inactive_blocks = f"int(ceil((total_load - active_load) / {block_load}))"
    id_hash = f"xxhash64({id_col})"
    tiled_df = derive(
        members,
        block=f"int(IF(active, pmod({id_hash}, {active_blocks}), {active_blocks} + pmod({id_hash}, {inactive_blocks})))",
        _facing=f"explode(sequence(0, {active_blocks} + IF(active, {inactive_blocks}, 0) - 1))",
    )
    tiled_df = derive(
        tiled_df,
        tile_row="least(block, _facing)",
        tile_column="greatest(block, _facing)",
    )
    return tiled_df.drop("_facing", "active", "active_load", "total_load")


def iter_tile_blocks(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each tile, yield the row indices of its two blocks and a mask of the pairs to compare."""
    block, tile_row, tile_column = (
        values(batch, name) for name in ("block", *TILE_COLUMNS)
    )
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        indices = np.arange(start, stop)
        if tile_row[start] == tile_column[start]:
            yield indices, indices, indices[:, None] < indices
        else:
            in_row_block = block[start:stop] == tile_row[start]
            yield indices[in_row_block], indices[~in_row_block], np.True_
