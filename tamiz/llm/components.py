"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tamiz.llm.arrays import local_connected_components
from tamiz.llm.tasks import Columns, map_groups, map_batches, values
from tamiz.operators.shaping import summarize
from tamiz.operators.sizing import task_rows
from tamiz.sources.workspace import ScratchScope

EDGE_SCHEMA = "high long, low long"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Reduce edges to a spanning forest of stars that links each node to the smallest id in its component."""
    nodes, roots = local_connected_components(src, dst)
    return {"high": nodes[nodes != roots], "low": roots[nodes != roots]}


def connected_components(
    edges: DataFrame, id_col: str, scratch: ScratchScope
) -> DataFrame:
    """Return `id_col` and `component_id`, the smallest id in the component, for every node except that root.

    `edges` has the node id columns `high` and `low`. Each iteration contracts the edges within a task
    into stars, then repoints every edge to the parent of its `low` node. These are the two steps of
    Kiveris et al. (2014), which never add edges and converge in about log n iterations. Edges are
    contracted before the shuffle to limit skew: a high-degree node emits one edge per chunk. Once the
    edges fit in one chunk of `spark.tamiz.taskRows` rows, a single contraction completes the result.
    """
    max_task_rows = task_rows(edges.sparkSession)
    contract = partial(_contract_edges_in_chunks, max_task_rows)
    edges = scratch.table(edges.filter("high != low").select("high", "low"))
    while edges.count() > max_task_rows:
        contracted = map_batches(edges, contract, EDGE_SCHEMA)
        stars = scratch.table(
            map_groups(
                contracted,
                ["high"],
                lambda batch, _: [_contract_edges([batch])],
                EDGE_SCHEMA,
            )
        )
        parents = scratch.table(
            summarize(stars, ["high"], parent="min(low)", settled="min(low) = max(low)")
        )
        with_parents = stars.join(
            parents.selectExpr("high AS low", "parent"), "low", "left"
        )
        edges = scratch.table(
            with_parents.selectExpr(
                "high", "coalesce(parent, low) AS low", "parent IS NULL AS settled"
            )
        )
        if (
            parents.select("settled")
            .union(edges.select("settled"))
            .filter("NOT settled")
            .isEmpty()
        ):
            return parents.select("high", "parent").toDF(id_col, "component_id")
    return scratch.table(map_batches(edges.coalesce(1), contract, EDGE_SCHEMA)).toDF(
        id_col, "component_id"
    )


def _contract_edges(batches: list[pa.RecordBatch]) -> Columns:
    edges = pa.concat_batches(batches)
    return to_star_edges(values(edges, "high"), values(edges, "low"))


def _contract_edges_in_chunks(
    chunk_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= chunk_size:
            yield _contract_edges(chunk)
            chunk, num_rows = [], 0
    if chunk:
        yield _contract_edges(chunk)
