"""Near-duplicate detection using the chosen-path similarity join (Christiani, Pagh and Sivertsen 2018).

Each document is a set of word shingles with a MinHash sketch. A tree node selects 1 / threshold
sketch positions on average and assigns each of its documents to one child per selected MinHash value,
so two similar documents share a child in expectation. Nodes are split until they are small, then compared
pairwise: first by sketch, then on the full shingle sets. Multiple independent trees provide the target recall.

Nodes holding large clusters of near duplicates would never shrink. Each document is therefore first compared with
the most central document it shares a node with in any tree, and the trees then only consider unconnected pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tamiz.llm.arrays import (
    combine_hashes,
    changes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    local_connected_components,
)
from tamiz.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from tamiz.llm.tasks import (
    TILE_COLUMNS,
    Columns,
    prepare_documents,
    map_groups,
    map_batches,
    map_text_batches,
    text_batch_slices,
    iter_tile_blocks,
    assign_tiles,
    values,
)
from tamiz.llm.texts import TextBatch
from tamiz.operators.shaping import derive, union_by_name, summarize
from tamiz.sources.workspace import ScratchScope

SKETCH_SIZE = 128
# Computing node sizes requires a shuffle, so it is only done once per this many tree levels.
LEVELS_PER_STEP = 3

# A document adds one unit of load to a node, plus one for every this many bytes of text.
_BYTES_PER_LOAD_UNIT = 1 << 14
_SHINGLES_PER_BLOCK = 1 << 12


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for near-duplicate detection."""

    shingle_words: int = 5
    threshold_pct: int = 80
    # Worst-case recall, for a pair exactly at the threshold whose nodes stay large down to `max_depth`.
    # Recall is much higher for other pairs.
    recall: float = 0.99
    max_depth: int = 12
    leaf_size: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold_pct <= 100
            and 0 < self.recall < 1
            and min(self.shingle_words, self.max_depth) > 0
        ):
            raise ValueError(
                "the threshold must lie in (0, 100], the recall in (0, 1), and sizes must be positive"
            )

    @property
    def steps(self) -> int:
        """Number of steps of `LEVELS_PER_STEP` levels needed to reach `max_depth`."""
        return -(-self.max_depth // LEVELS_PER_STEP)

    @property
    def selection(self) -> np.ndarray:
        """Probability that a node selects a first, second, ... sketch position."""
        expected_positions = 100 / self.threshold_pct
        return np.minimum(
            expected_positions - np.arange(np.ceil(expected_positions)), 1
        )

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """Probability that the sketches of a pair at the threshold agree in 0, 1, ... positions."""
        similarity = self.threshold_pct / 100
        pmf = [
            comb(SKETCH_SIZE, n) * similarity**n * (1 - similarity) ** (SKETCH_SIZE - n)
            for n in range(SKETCH_SIZE + 1)
        ]
        return np.array(pmf)

    @cached_property
    def min_agreement(self) -> int:
        """Minimum matching sketch positions for a pair to be verified. Uses up to 0.1% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds), (1 - self.recall) / 1000, "right"
            )
        )

    @cached_property
    def trees(self) -> int:
        """Minimum number of trees for the target recall, based on the survival probability of the branching process."""
        agreement = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        survival = (np.arange(SKETCH_SIZE + 1) >= self.min_agreement).astype(float)
        for _ in range(self.steps * LEVELS_PER_STEP):
            survival = 1 - np.prod(
                1 - np.outer(self.selection, agreement * survival), axis=0
            )
        return next(
            n_trees
            for n_trees in count(1)
            if self._agreement_odds @ (1 - survival) ** n_trees <= 1 - self.recall
        )


def find_near_duplicates(
    docs: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster documents that are connected, directly or transitively, by Jaccard similarity at or above the threshold.

    Texts are split on ASCII whitespace with A-Z lowercased, and shingles are compared by their 64-bit
    hashes. A text shorter than the shingle length forms a single shingle. A null or blank text has no shingles
    and matches nothing. Returns one row per id: `doc_id`, `n_shingles`, `component_id` (the smallest id in
    the cluster) and `kept`. Rows that share an id are treated as one document with the edges of all its texts.
    """
    docs = prepare_documents(docs)
    with ScratchScope(docs.sparkSession) as scratch:
        schema = "doc_id long, n_shingles long, load int, digest binary, sketch binary"
        sketches = scratch.table(
            map_text_batches(docs, partial(_compute_sketches, search), schema)
        )
        non_empty = sketches.filter("n_shingles > 0")
        distinct_sets = scratch.table(
            summarize(
                non_empty, ["digest", "sketch"], doc_id="min(doc_id)", load="max(load)"
            )
        )
        exact_edges = non_empty.join(
            distinct_sets.selectExpr("digest", "doc_id AS low"), "digest"
        ).selectExpr("doc_id AS high", "low")

        shared_nodes = _find_shared_nodes(distinct_sets, search, scratch)
        candidates = scratch.table(
            summarize(
                shared_nodes,
                ["doc_id"],
                centrality="sum(size)",
                nodes="collect_list(node)",
            )
        )
        candidate_texts = scratch.table(docs.join(candidates, "doc_id", "left_semi"))
        center_edges = _verify_candidates(
            _group_by_center(candidates, search, scratch), candidate_texts, search
        )
        initial_components = connected_components(center_edges, "doc_id", scratch)

        labeled_candidates = candidates.join(distinct_sets, "doc_id").join(
            initial_components, "doc_id", "left"
        )
        component_expr = "coalesce(component_id, doc_id) AS family"
        labeled_candidates = scratch.table(
            labeled_candidates.selectExpr(
                "doc_id", "load", "sketch", "nodes", component_expr
            )
        )
        leaves = assign_tiles(
            _build_leaves(labeled_candidates, search, scratch),
            "doc_id",
            search.leaf_size,
        )
        groups = map_groups(
            leaves,
            ["node", *TILE_COLUMNS],
            partial(_screen_candidates, search),
            "group long, doc_id long",
        )
        leaf_edges = _verify_candidates(
            scratch.table(groups.distinct()), candidate_texts, search
        )

        edges = union_by_name(
            [
                scratch.table(exact_edges),
                initial_components.toDF("high", "low"),
                leaf_edges,
            ]
        )
        components = connected_components(edges, "doc_id", scratch)
        result = summarize(sketches, ["doc_id"], n_shingles="max(n_shingles)").join(
            components, "doc_id", "left"
        )
        return scratch.result(
            derive(
                result,
                component_id="nvl(component_id, doc_id)",
                kept="component_id IS NULL",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster, with all its columns."""
    retained_ids = find_near_duplicates(docs, search).filter("kept").select("doc_id")
    return (
        docs.join(retained_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .to(docs.schema)
    )


def _find_shared_nodes(
    distinct_sets: DataFrame, search: ChosenPathConfig, scratch: ScratchScope
) -> DataFrame:
    """Return `doc_id`, `node` and node `size` for documents that share a node after the first step of each tree."""
    roots_expr = f"transform(sequence(1, {search.trees}), tree -> xxhash64({search.seed}, tree)) AS nodes"
    with ScratchScope(scratch.spark) as local_scratch:
        root_members = distinct_sets.selectExpr("doc_id", "load", "sketch", roots_expr)
        members = local_scratch.table(
            _expand_nodes(root_members, search, "doc_id long, load int")
        )
        node_sizes = summarize(
            members, ["node"], size="sum(load)", shared="min(doc_id) < max(doc_id)"
        ).filter("shared")
        return scratch.table(
            members.join(local_scratch.table(node_sizes), "node").select(
                "doc_id", "node", "size"
            )
        )


def _group_by_center(
    candidates: DataFrame, search: ChosenPathConfig, scratch: ScratchScope
) -> DataFrame:
    """Group each document with its most central neighbor, in groups of at most roughly `leaf_size` documents."""
    members = candidates.selectExpr(
        "doc_id", "struct(centrality, doc_id) AS centre", "explode(nodes) AS node"
    )
    with_centers = members.drop("centre").join(
        scratch.table(summarize(members, ["node"], centre="max(centre)")), "node"
    )
    assignments = summarize(with_centers, ["doc_id"], centre="max(centre)").filter(
        "centre.doc_id != doc_id"
    )
    # A center's centrality is an upper bound on the total load of the documents assigned to it.
    salt_expr = (
        f"pmod(xxhash64(doc_id), bigint(ceil(centre.centrality / {search.leaf_size})))"
    )
    group_expr = f"xxhash64(centre.doc_id, {salt_expr}) AS group"
    return scratch.table(
        assignments.selectExpr(
            group_expr, "explode(array(doc_id, centre.doc_id)) AS doc_id"
        ).distinct()
    )


def _build_leaves(
    candidates: DataFrame, search: ChosenPathConfig, scratch: ScratchScope
) -> DataFrame:
    """Return the members of the leaf nodes to compare.

    Members outside a node's largest component are `active`, as are all members of a node that fits in `leaf_size`.
    """
    leaves = []
    member_schema = "doc_id long, load int, family long"
    members = candidates.selectExpr(
        "doc_id", "load", "family", "explode(nodes) AS node"
    )
    for step in range(1, search.steps + 1):
        component_loads = summarize(members, ["node", "family"], load="sum(load)")
        nodes = summarize(
            component_loads,
            ["node"],
            total_load="sum(load)",
            main="max(struct(load, family))",
        )
        is_leaf = (
            f"{step == search.steps} OR total_load - main.load <= {search.leaf_size}"
        )
        nodes = scratch.table(
            derive(nodes.filter("main.load < total_load"), leaf=is_leaf)
        )
        unresolved_members = scratch.table(
            members.join(nodes, "node").join(
                candidates.select("doc_id", "sketch"), "doc_id"
            )
        )
        leaves.append(unresolved_members.filter("leaf"))
        if nodes.filter("NOT leaf").isEmpty():
            break
        non_leaf_members = unresolved_members.filter("NOT leaf").selectExpr(
            "doc_id", "load", "family", "sketch", "array(node) AS nodes"
        )
        members = scratch.table(_expand_nodes(non_leaf_members, search, member_schema))
    fits_in_leaf = f"total_load <= {search.leaf_size}"
    active_exprs = (
        f"{fits_in_leaf} OR family != main.family AS active",
        f"total_load - IF({fits_in_leaf}, 0, main.load) AS active_load",
    )
    return union_by_name(leaves).selectExpr(
        "node", "doc_id", "family", "sketch", "total_load", *active_exprs
    )


def _expand_nodes(
    parents: DataFrame, search: ChosenPathConfig, passthrough_schema: str
) -> DataFrame:
    return map_batches(
        parents,
        partial(_expand_node_batches, search),
        f"{passthrough_schema}, node long",
    )


def _verify_candidates(
    groups: DataFrame, texts: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    return map_groups(
        groups.join(texts, "doc_id"),
        ["group"],
        partial(_verify_candidate_groups, search),
        EDGE_SCHEMA,
    )


def shingle_sets(texts: TextBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets."""
    texts = texts.lowered()
    words = texts.words()
    # Insert zeros between texts to pad the single shingle of a text shorter than `length` words.
    starts = words.offsets[:-1] + (length - 1) * np.arange(len(words.counts))
    padded = np.zeros(len(words.starts) + (length - 1) * len(starts), np.uint64)
    padded[concat_ranges(starts, words.counts)] = texts.hashes(words.starts, words.ends)
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    shingles = mix64(
        combine_hashes(padded, range(length))[concat_ranges(starts, counts)]
    )
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_distinct = changes(shingles, parent_indices(counts))
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def _matrix_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    return TextBatch(
        matrix.ravel().view(np.uint8), np.arange(len(matrix) + 1) * matrix[0].nbytes
    ).to_arrow()


def _sketch_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return TextBatch.of(rows["sketch"]).data.view(np.uint16).reshape(-1, SKETCH_SIZE)


def _compute_sketches(
    search: ChosenPathConfig, docs: pa.RecordBatch
) -> Iterator[Columns]:
    texts = TextBatch.of(docs["text"])
    shingles, offsets = shingle_sets(texts, search.shingle_words)
    non_empty = np.flatnonzero(np.diff(offsets))
    digest = np.zeros((docs.num_rows, 2), np.uint64)
    sketch = np.zeros((docs.num_rows, SKETCH_SIZE), np.uint16)
    digest[non_empty] = np.transpose(
        [
            np.add.reduceat(hashes, offsets[non_empty])
            for hashes in (shingles, mix64(shingles))
        ]
    )
    hashes32 = shingles.astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(SKETCH_SIZE) + SKETCH_SIZE * search.seed).astype(np.uint32) | 1
    )
    sketch[non_empty] = mix64(
        np.transpose(
            [
                np.minimum.reduceat(hashes32 * factor, offsets[non_empty])
                for factor in multipliers
            ]
        )
    )
    yield {
        "doc_id": docs["doc_id"],
        "n_shingles": np.diff(offsets),
        "load": 1
        + np.minimum(
            np.diff(texts.offsets) // _BYTES_PER_LOAD_UNIT, search.leaf_size // 2
        ),
        "digest": _matrix_to_binary(digest),
        "sketch": _matrix_to_binary(sketch),
    }


def _expand_node_batches(
    search: ChosenPathConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for parents in batches:
        sketches = _sketch_matrix(parents)
        row_indices = parents["nodes"].value_parent_indices().to_numpy()
        nodes = parents["nodes"].flatten().to_numpy().view(np.uint64)
        for _ in range(LEVELS_PER_STEP):
            children = []
            for branch, probability in enumerate(search.selection):
                branch_hashes = mix64(nodes + np.uint64(branch))
                selected = np.flatnonzero(branch_hashes >> 32 < probability * 2**32)
                minhashes = sketches[
                    row_indices[selected], branch_hashes[selected] % SKETCH_SIZE
                ]
                children.append(
                    (row_indices[selected], mix64(branch_hashes[selected] + minhashes))
                )
            row_indices, nodes = map(np.concatenate, zip(*children, strict=True))
        passthrough = parents.drop_columns(["sketch", "nodes"]).take(row_indices)
        yield dict(zip(passthrough.schema.names, passthrough.columns, strict=True)) | {
            "node": nodes.view(np.int64)
        }


def _screen_candidates(
    search: ChosenPathConfig, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Split tiles into groups with similar sketches. Groups with the same members get the same id in every tree."""
    sketches = _sketch_matrix(rows)
    component_ids = values(rows, "family")
    pairs = []
    for left, right, pair_mask in iter_tile_blocks(rows, offsets):
        agreement = (sketches[left, None] == sketches[right]).sum(
            axis=2, dtype=np.uint8
        )
        i, j = np.nonzero(
            pair_mask
            & (agreement >= search.min_agreement)
            & (component_ids[left, None] != component_ids[right])
        )
        pairs.append((left[i], right[j]))
    members, roots = local_connected_components(
        *map(np.concatenate, zip(*pairs, strict=True))
    )
    doc_ids = values(rows, "doc_id")[members]
    group_ids = np.zeros(rows.num_rows, np.uint64)
    np.add.at(group_ids, roots, mix64(doc_ids))
    yield {"group": group_ids[roots].view(np.int64), "doc_id": doc_ids}


def _verify_candidate_groups(
    search: ChosenPathConfig, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    doc_shingles, pairs = [], []
    for batch_slice in text_batch_slices(rows["text"]):
        shingles, shingle_offsets = shingle_sets(
            TextBatch.of(rows["text"][batch_slice]), search.shingle_words
        )
        doc_shingles += np.split(shingles, shingle_offsets[1:-1])
    for start, stop in pairwise(offsets):
        sizes = np.array([len(shingles) for shingles in doc_shingles[start:stop]])
        intersections = _intersection_sizes(
            np.concatenate(doc_shingles[start:stop]), sizes
        )
        is_similar = 100 * intersections >= search.threshold_pct * (
            sizes[:, None] + sizes - intersections
        )
        pairs.append(start + np.argwhere(np.triu(is_similar & (intersections > 0), 1)))
    yield to_star_edges(*values(rows, "doc_id")[np.concatenate(pairs).T])


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes by multiplying the incidence matrix by its transpose, block by block."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    rows = parent_indices(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    columns = parent_indices(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((len(sizes), len(sizes)))
    for start, stop in pairwise(run_offsets(columns // _SHINGLES_PER_BLOCK)):
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
        intersections += incidence @ incidence.T
    return intersections
