"""Near-duplicate embedding detection using a k-NN graph refined by NN-descent (Dong, Charikar and Li 2011).

Random-projection LSH initialises each vector's neighbour list. Each iteration then compares a vector's
neighbours and reverse neighbours with each other, and every vector keeps the nearest candidates seen so far.
A saturated list (one with no entry below the threshold) doubles in length. If it is still saturated at the
maximum length, the search expands to the whole connected component, and those edges are counted in tiles
instead of being stored. Oversized LSH buckets are also compared in tiles, so no edge within a bucket is missed.
A brute-force audit estimates recall, and the search retries with new projections if it is below the target.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.sql import literal
from tamiz.llm.arrays import list_array, mix64, lengths_to_offsets
from tamiz.llm.components import to_star_edges, connected_components
from tamiz.llm.tasks import (
    TILE_COLUMNS,
    Columns,
    sample_by_hash,
    map_groups,
    map_batches,
    iter_tile_blocks,
    assign_tiles,
    values,
)
from tamiz.operators.shaping import derive, union_by_name, summarize
from tamiz.sources.workspace import ScratchScope

_MAX_HYPERPLANES = 40
_VECTORS_PER_TILE = 512
# Projections run in batches of this size, each shuffling about as much data as one NN-descent iteration.
_PROJECTIONS_PER_PASS = 16
_NEIGHBOUR_SCHEMA = "id long, other long, cosine double"


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold and tuning parameters for the neighbour search."""

    threshold: float = 0.93
    neighbours: int = 8
    max_neighbours: int = 32
    # If None, the number of projections is derived from `max_miss` and the size of each vector space.
    projections: int | None = None
    cell_size: int = 128
    # NN-descent converges once an iteration adds at most this fraction of the unsaturated vectors' edge count.
    min_gain: float = 0.001
    # Number of vectors, sampled by hash from each of the saturated and unsaturated sets, to audit by brute force.
    audit_size: int = 2000
    recall: float = 0.95
    # Each retry doubles the total projections. A warning is issued if the last attempt misses the recall target.
    attempts: int = 5
    seed: int = 42
    # Probability that a pair exactly at the threshold shares no LSH bucket and must be found by NN-descent.
    max_miss: float = 1e-4


def find_near_duplicate_vectors(
    vectors: DataFrame,
    group_col: str | None = "label",
    search: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity meets the threshold and find their connected components.

    `vectors` must have an integer `vec_id` and an array `embedding`; other columns are ignored. Only vectors
    with the same dimension and the same non-null `group_col` value are compared. Vectors that are null, empty
    or zero, or contain a null or non-finite element, get no edges. Returns one row per id: `vec_id`, `n_links`,
    `component_id` (the smallest reachable id), `kept` and `audited_recall`. Identical vectors are deduplicated
    before the search and are all linked to each other. For duplicate ids, one valid vector is used; rows with
    a null id are dropped. Empty input gives an empty result. Recall is estimated separately for vectors inside
    and outside dense clusters, and the lower value is reported.
    """
    with ScratchScope(vectors.sparkSession) as scratch:
        rows = scratch.table(_prepare_vectors(vectors, group_col))
        distinct = summarize(
            rows.filter("space IS NOT NULL"),
            ["space", "vector"],
            id="min(vec_id)",
            copies="count(1)",
        )
        points = scratch.table(distinct)
        graph = derive(
            points,
            neighbours="CAST(array() AS array<struct<cosine: double, other: long>>)",
            floor="-2D",
        )
        space_sizes = scratch.table(summarize(points, ["space"], size="count(1)"))
        sized_points = points.join(space_sizes, "space")
        max_space_size = space_sizes.selectExpr("coalesce(max(size), 1)").first()[0]
        spanning_edges = []

        def merge_proposals(graph: DataFrame, proposals: DataFrame) -> DataFrame:
            proposals = scratch.table(proposals)
            spanning_edges.append(
                proposals.filter("cosine IS NULL").selectExpr(
                    "id AS high", "other AS low"
                )
            )
            return scratch.table(
                _update_graph(graph, proposals.filter("cosine IS NOT NULL"), search)
            )

        for attempt in range(search.attempts):
            oversized_buckets = []
            for projection_ids in batched(
                range(_num_projections(search, attempt, np.array([max_space_size]))[0]),
                _PROJECTIONS_PER_PASS,
            ):
                pools, oversized = _build_lsh_buckets(
                    sized_points, search, attempt, projection_ids, scratch
                )
                graph = merge_proposals(
                    graph, _propose_neighbours(pools, graph, search)
                )
                oversized_buckets.append(oversized)
            num_edges, _ = _count_graph_edges(graph)
            while True:
                graph = merge_proposals(
                    graph,
                    _propose_neighbours(
                        _build_neighbour_pools(graph, search), graph, search
                    ),
                )
                prev_num_edges, (num_edges, num_unsaturated_edges) = (
                    num_edges,
                    _count_graph_edges(graph),
                )
                if (
                    num_edges - prev_num_edges
                    <= search.min_gain * num_unsaturated_edges
                ):
                    break
            components = connected_components(
                union_by_name(spanning_edges), "id", scratch
            )
            for oversized in oversized_buckets:
                if not oversized.isEmpty():
                    graph = merge_proposals(
                        graph,
                        _propose_neighbours_in_tiles(
                            oversized, graph, components, search, scratch
                        ),
                    )
                    components = connected_components(
                        union_by_name(spanning_edges), "id", scratch
                    )
            degrees = scratch.table(
                _compute_degrees(graph, components, search, scratch)
            )
            if (recall := _estimate_recall(degrees, search, attempt)) >= search.recall:
                break
        else:
            warnings.warn(
                f"the audited recall is {recall:.3f}, short of {search.recall}",
                stacklevel=2,
            )
        result = rows.join(degrees, ["space", "vector"], "left").selectExpr(
            "vec_id",
            "coalesce(links + copies - 1, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
            "coalesce(component_id, vec_id) = vec_id AS kept",
            f"{literal(recall)} AS audited_recall",
        )
        return scratch.result(result)


def _prepare_vectors(vectors: DataFrame, group_col: str | None) -> DataFrame:
    """Return `vec_id`, `vector` and the blocking key `space`; the last two are null for invalid vectors."""
    group = F.lit(0) if group_col is None else F.col(group_col)
    rows = vectors.filter("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long"), "embedding", group.alias("group")
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    is_valid = f"group IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    point = f"max(IF({is_valid}, struct(xxhash64(group, size(embedding)) AS space, embedding AS vector), NULL))"
    return summarize(rows, ["vec_id"], point=point).select("vec_id", "point.*")


def _count_graph_edges(graph: DataFrame) -> tuple[int, int]:
    """Return the number of edges in all neighbour lists and in the unsaturated lists only."""
    return graph.selectExpr(
        "coalesce(sum(links), 0)", "coalesce(sum(IF(saturated, 0, links)), 0)"
    ).first()


def _num_hyperplanes(search: NNDescentConfig, space_sizes: np.ndarray) -> np.ndarray:
    """Return the hyperplanes per projection for each space size, or 0 if the threshold is not positive (LSH cannot help)."""
    max_hyperplanes = _MAX_HYPERPLANES if search.threshold > 0 else 0
    return np.clip(
        np.ceil(np.log2(space_sizes / search.cell_size)), 0, max_hyperplanes
    ).astype(np.int64)


def _num_projections(
    search: NNDescentConfig, attempt: int, space_sizes: np.ndarray
) -> np.ndarray:
    """Return the projection count for each space size. A hyperplane separates two vectors with probability angle / pi."""
    counts = np.full(len(space_sizes), search.projections or 1)
    if search.projections is None:
        collision_prob = (
            1 - np.arccos(np.clip(search.threshold, 0, 1)) / np.pi
        ) ** _num_hyperplanes(search, space_sizes)
        counts[collision_prob < 1] = np.ceil(
            np.log(search.max_miss) / np.log1p(-collision_prob[collision_prob < 1])
        )
    return counts << max(attempt - 1, 0)


def _build_lsh_buckets(
    sized_points: DataFrame,
    search: NNDescentConfig,
    attempt: int,
    projection_ids: tuple[int, ...],
    scratch: ScratchScope,
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pools from random-hyperplane LSH, and the members of oversized buckets split across pools."""
    project = partial(_project_vectors, search, attempt, projection_ids)
    members = scratch.table(
        map_batches(sized_points, project, "id long, cells array<long>")
    )
    members = members.selectExpr("id", "explode(cells) AS cell")
    split_counts = summarize(
        members, ["cell"], parts=f"bigint(ceil(count(1) / {2 * search.cell_size}))"
    ).filter("parts > 1")
    pool_expr = "xxhash64(cell, pmod(xxhash64(cell, id), coalesce(parts, 1))) AS pool"
    members = members.join(scratch.table(split_counts), "cell", "left")
    return members.selectExpr(pool_expr, "id"), members.filter("parts > 1").select(
        "cell", "id"
    )


def _build_neighbour_pools(graph: DataFrame, search: NNDescentConfig) -> DataFrame:
    """Build candidate pools by salting each vector's reverse neighbours and replicating it and its neighbours to each salt."""
    reverse = graph.selectExpr("explode(neighbours.other) AS centre", "id")
    split_counts = summarize(
        reverse, ["centre"], parts=f"bigint(ceil(count(1) / {search.max_neighbours}))"
    ).filter("parts > 1")
    forward = graph.selectExpr(
        "id AS centre", "explode(array_append(neighbours.other, id)) AS id"
    )
    forward, reverse = (
        side.join(split_counts, "centre", "left").fillna({"parts": 1})
        for side in (forward, reverse)
    )
    forward = derive(forward, part="explode(sequence(0L, parts - 1))")
    reverse = derive(reverse, part="pmod(xxhash64(centre, id), parts)")
    return union_by_name([forward, reverse]).selectExpr(
        "xxhash64(centre, part) AS pool", "id"
    )


def _propose_neighbours(
    pools: DataFrame, graph: DataFrame, search: NNDescentConfig
) -> DataFrame:
    """Return closer neighbour candidates from each pool, plus spanning edges (null cosine) for its components."""
    members = pools.join(graph.select("id", "space", "vector", "floor"), "id")
    return map_groups(
        members, ["pool", "space"], partial(_compare_pools, search), _NEIGHBOUR_SCHEMA
    )


def _propose_neighbours_in_tiles(
    buckets: DataFrame,
    graph: DataFrame,
    components: DataFrame,
    search: NNDescentConfig,
    scratch: ScratchScope,
) -> DataFrame:
    """Like `_propose_neighbours`, but use tiles to find the edges within buckets of any size.

    Pairs of saturated vectors in a bucket's main component are skipped because `_compute_degrees` counts those edges.
    """
    vertices = graph.select("id", "saturated").join(components, "id", "left")
    members = buckets.join(
        vertices.selectExpr(
            "id", "IF(saturated, coalesce(component_id, id), NULL) AS core"
        ),
        "id",
    )
    members = scratch.table(members)
    loads = summarize(
        summarize(members, ["cell", "core"], size="count(1)", settled="count(core)"),
        ["cell"],
        main="max(struct(settled, core)).core",
        total_load="sum(size)",
        active_load="sum(size) - max(settled)",
    )
    members = members.join(scratch.table(loads.filter("active_load > 0")), "cell")
    members = derive(members, active="coalesce(core != main, true)").drop(
        "core", "main"
    )
    members = assign_tiles(
        members.join(graph.select("id", "space", "vector", "saturated"), "id"),
        "id",
        _VECTORS_PER_TILE,
    )
    return map_groups(
        members,
        ["cell", "space", *TILE_COLUMNS],
        partial(_find_edges_in_tiles, search),
        _NEIGHBOUR_SCHEMA,
    )


def _update_graph(
    graph: DataFrame, proposals: DataFrame, search: NNDescentConfig
) -> DataFrame:
    edges = graph.selectExpr("id", "inline(neighbours)").unionByName(proposals)
    edges = summarize(edges, ["id", "other"], cosine="max(cosine)")
    ranked = derive(
        edges, rank="row_number() OVER (PARTITION BY id ORDER BY cosine DESC, other)"
    )
    neighbour_lists = summarize(
        ranked.filter(f"rank <= {search.max_neighbours}"),
        ["id"],
        nearest="sort_array(collect_list(struct(cosine, other)), false)",
        links=f"count_if(cosine >= {literal(search.threshold)})",
    )
    graph = (
        graph.select("id", "space", "vector", "copies")
        .join(neighbour_lists, "id", "left")
        .fillna({"links": 0})
    )
    doublings = f"int(ceil(log2(greatest((links + 1) / {search.neighbours}, 1))))"
    list_length = (
        f"least(shiftleft({search.neighbours}, {doublings}), {search.max_neighbours})"
    )
    return derive(
        graph,
        neighbours=f"slice(coalesce(nearest, array()), 1, {list_length})",
        saturated=f"links >= {search.max_neighbours}",
        floor=f"IF(links >= {search.max_neighbours}, 2D, coalesce(get(nearest, {list_length} - 1).cosine, -2D))",
    ).drop("nearest")


def _compute_degrees(
    graph: DataFrame,
    components: DataFrame,
    search: NNDescentConfig,
    scratch: ScratchScope,
) -> DataFrame:
    """Return each vertex with its `component_id` and `links`, its degree excluding its own exact duplicates."""
    vertices = graph.select("id", "space", "vector", "copies", "saturated").join(
        components, "id", "left"
    )
    vertices = scratch.table(
        derive(vertices, component_id="coalesce(component_id, id)")
    )
    loads = summarize(
        vertices,
        ["component_id"],
        total_load="count(1)",
        active_load="count_if(saturated)",
    )
    dense = vertices.join(
        scratch.table(loads.filter("active_load > 0")), "component_id"
    )
    dense = assign_tiles(
        dense.withColumnRenamed("saturated", "active"), "id", _VECTORS_PER_TILE
    )
    count_edges = partial(_count_edges_in_tiles, search.threshold)
    tile_counts = map_groups(
        dense, ["component_id", *TILE_COLUMNS], count_edges, "id long, links long"
    )

    sparse = graph.filter("NOT saturated")
    edges = sparse.selectExpr("id", "copies", "inline(neighbours)").filter(
        f"cosine >= {literal(search.threshold)}"
    )
    edges = edges.join(sparse.selectExpr("id AS other", "copies AS links"), "other")
    symmetric_edges = edges.selectExpr(
        "stack(2, id, other, links, other, id, copies) AS (id, other, links)"
    ).distinct()
    degrees = summarize(
        union_by_name([tile_counts, symmetric_edges.drop("other")]),
        ["id"],
        links="sum(links)",
    )
    return vertices.join(degrees, "id", "left").fillna({"links": 0})


def _estimate_recall(
    degrees: DataFrame, search: NNDescentConfig, attempt: int
) -> float:
    """Return the mean fraction of true edges found per sampled vector, or 1 if the sample has no true edges.

    Saturated vectors would mask misses among the rest, so the two strata are sampled separately and the lower mean is used.
    """
    sample_hash = F.xxhash64("id", F.lit(search.seed + attempt))
    sample = union_by_name(
        [
            sample_by_hash(degrees.filter(stratum), search.audit_size, sample_hash)
            for stratum in ("saturated", "NOT saturated")
        ]
    )
    sample = sample.select("id", "space", "vector", "links", "saturated").toArrow()
    if not sample.num_rows:
        return 1.0
    broadcast_sample = degrees.sparkSession.sparkContext.broadcast(
        sample.combine_chunks().to_batches()[0]
    )
    partial_counts = map_batches(
        degrees,
        partial(_count_edges_brute_force, broadcast_sample, search.threshold),
        "row long, links long",
    )
    exact_degrees = partial_counts.groupBy("row").sum("links").collect()
    broadcast_sample.destroy()
    recalls_by_stratum = {True: [], False: []}
    for row_idx, exact_degree in sorted(exact_degrees):
        recalls_by_stratum[sample["saturated"][row_idx].as_py()].append(
            sample["links"][row_idx].as_py() / exact_degree
        )
    return min(
        float(np.mean(recalls or [1.0])) for recalls in recalls_by_stratum.values()
    )


def _unit_vectors(rows: pa.RecordBatch, indices: np.ndarray) -> np.ndarray:
    """Return the L2-normalised vectors at `indices`, all from one space, with shape `(*indices.shape, dim)`."""
    vectors = (
        rows["vector"]
        .take(indices.ravel())
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(*indices.shape, -1)
    )
    vectors /= np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _project_vectors(
    search: NNDescentConfig,
    attempt: int,
    projection_ids: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for rows in batches:
        dims = rows["vector"].value_lengths().to_numpy()
        space_sizes = values(rows, "size")
        num_bits = _num_hyperplanes(search, space_sizes)
        projection_mask = (
            _num_projections(search, attempt, space_sizes)[:, None] > projection_ids
        )
        buckets = np.empty(projection_mask.shape, np.uint64)
        for dim in np.unique(dims):
            indices = np.flatnonzero(dims == dim)
            vectors = _unit_vectors(rows, indices)
            spaces = values(rows, "space")[indices]
            for i, projection_id in enumerate(projection_ids):
                planes = np.random.default_rng(
                    [search.seed, attempt, projection_id]
                ).standard_normal((dim, _MAX_HYPERPLANES))
                signatures = (vectors @ planes > 0) @ (1 << np.arange(_MAX_HYPERPLANES))
                buckets[indices, i] = mix64(spaces + projection_id) ^ mix64(
                    signatures % (1 << num_bits[indices])
                )
        yield {
            "id": rows["id"],
            "cells": list_array(
                lengths_to_offsets(projection_mask.sum(axis=1)),
                buckets.view(np.int64)[projection_mask],
            ),
        }


def _compare_pools(
    search: NNDescentConfig, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    ids = values(rows, "id")
    min_cosines = values(rows, "floor")
    shapes = np.column_stack(
        [np.diff(offsets), rows["vector"].value_lengths().to_numpy()[offsets[:-1]]]
    )
    proposals, edges = [], []
    for shape in np.unique(shapes, axis=0):
        members = offsets[:-1][(shapes == shape).all(axis=1), None] + np.arange(
            shape[0]
        )
        members = np.take_along_axis(members, np.argsort(ids[members]), axis=1)
        vectors = _unit_vectors(rows, members)
        member_ids = ids[members]
        cosines = vectors @ vectors.mT
        # A vector that is both a neighbour and a reverse neighbour appears in the pool twice; mask the duplicate.
        is_duplicate = np.diff(member_ids, prepend=member_ids[:, :1] - 1) == 0
        cosines[
            is_duplicate[:, :, None]
            | is_duplicate[:, None, :]
            | np.eye(shape[0], dtype=bool)
        ] = -np.inf
        # Propose each member's top `neighbours` candidates, extended up to `max_neighbours` by those meeting the threshold.
        sorted_cosines = np.sort(cosines)
        max_cutoff, min_cutoff = (
            sorted_cosines[:, :, -min(n, shape[0]), None]
            for n in (search.neighbours, search.max_neighbours)
        )
        cutoff = np.clip(search.threshold, min_cutoff, max_cutoff)
        pool, i, j = np.nonzero(
            (cosines >= cutoff) & (cosines > min_cosines[members, None])
        )
        proposals.append(
            (member_ids[pool, i], member_ids[pool, j], cosines[pool, i, j])
        )
        pool, i, j = np.nonzero(cosines >= search.threshold)
        edges.append((member_ids[pool, i], member_ids[pool, j]))
    yield dict(
        zip(
            ("id", "other", "cosine"),
            map(np.concatenate, zip(*proposals, strict=True)),
            strict=True,
        )
    )
    yield _spanning_edges(*map(np.concatenate, zip(*edges, strict=True)))


def _spanning_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    star_edges = to_star_edges(left, right)
    return {
        "id": star_edges["high"],
        "other": star_edges["low"],
        "cosine": pa.nulls(len(star_edges["low"]), pa.float64()),
    }


def _find_edges_in_tiles(
    search: NNDescentConfig, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    ids = values(rows, "id")
    saturated = values(rows, "saturated")
    for left, right, pair_mask in iter_tile_blocks(rows, offsets):
        if len(left) and len(right):
            cosines = _unit_vectors(rows, left) @ _unit_vectors(rows, right).T
            is_edge = pair_mask & (cosines >= search.threshold)
            if not is_edge.any():
                continue
            i, j = np.nonzero(is_edge)
            yield _spanning_edges(ids[left[i]], ids[right[j]])
            for src, dst, adjacency, similarities in (left, right, is_edge, cosines), (
                right,
                left,
                is_edge.T,
                cosines.T,
            ):
                # Emitting `max_neighbours` edges is enough: that saturates the vector, so all its edges are counted later.
                i, j = np.nonzero(
                    adjacency
                    & ~saturated[src, None]
                    & (adjacency.cumsum(axis=1) <= search.max_neighbours)
                )
                yield {
                    "id": ids[src[i]],
                    "other": ids[dst[j]],
                    "cosine": similarities[i, j],
                }


def _count_edges_in_tiles(
    threshold: float, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    copies = values(rows, "copies")
    degrees = np.zeros(rows.num_rows, np.int64)
    for left, right, pair_mask in iter_tile_blocks(rows, offsets):
        if len(left) and len(right):
            is_edge = pair_mask & (
                _unit_vectors(rows, left) @ _unit_vectors(rows, right).T >= threshold
            )
            degrees[left] += is_edge @ copies[right]
            degrees[right] += copies[left] @ is_edge
    yield {"id": rows["id"], "links": degrees}


def _count_edges_brute_force(
    shared: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    sample = shared.value
    degrees = np.zeros(sample.num_rows, np.int64)
    for rows in batches:
        for space in np.intersect1d(values(sample, "space"), values(rows, "space")):
            query_indices, members = (
                np.flatnonzero(values(side, "space") == space)
                for side in (sample, rows)
            )
            queries = _unit_vectors(sample, query_indices)
            for block in np.split(
                members, range(_VECTORS_PER_TILE, len(members), _VECTORS_PER_TILE)
            ):
                not_self = (
                    values(sample, "id")[query_indices, None]
                    != values(rows, "id")[block]
                )
                is_edge = not_self & (
                    queries @ _unit_vectors(rows, block).T >= threshold
                )
                degrees[query_indices] += is_edge @ values(rows, "copies")[block]
    yield {"row": np.flatnonzero(degrees), "links": degrees[degrees > 0]}
