"""Temperature-based source mixing: flatten the sources' token shares and sample a training stream of a given size."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.sql import literal, quote
from tamiz.llm.texts import WORD_PATTERN
from tamiz.operators.lookup import lookup_join
from tamiz.operators.ordered import preceding_aggregate, sort_within_groups
from tamiz.operators.shaping import derive, summarize
from tamiz.sources.workspace import ScratchScope

_BISECTION_STEPS = 60
# Null-safe join key for the source, stored as `origin`. A null source would match nothing in a join.
_SOURCE_KEY = "coalesce(concat('=', source), '')"


@dataclass(frozen=True)
class MixTarget:
    """Constraints and shuffle settings for the mixture."""

    # Size of the output stream, as a multiple of the corpus token count.
    budget: float = 1.0
    # Minimum entropy of the weights, as a fraction of the entropy of uniform weights.
    entropy: float = 0.99
    # Maximum number of passes over any source. Takes precedence over `entropy` if the two conflict.
    max_epochs: float = 4.0
    block_tokens: int = 1 << 14
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.budget <= self.max_epochs and 0 <= self.entropy <= 1):
            raise ValueError(
                "the budget must lie in (0, max_epochs] and the entropy in [0, 1]"
            )


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Return the exponent closest to 1 that meets the target, where `source_counts[i]` sources have `sizes[i]` tokens each."""
    shares = sizes / (sizes @ source_counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def meets_min_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy >= target.entropy * np.log(source_counts.sum())

    def within_max_epochs(exponent: float) -> bool:
        return (
            target.budget * (compute_weights(exponent) / shares).max()
            <= target.max_epochs
        )

    return _bisect_boundary(
        within_max_epochs,
        start=1.0,
        towards=_bisect_boundary(meets_min_entropy, start=0.0, towards=1.0),
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, towards: float
) -> float:
    """Bisect for the point closest to `towards` that satisfies `predicate`, which must be true at `start`."""
    if predicate(towards):
        return towards
    for _ in range(_BISECTION_STEPS):
        midpoint = (start + towards) / 2
        start, towards = (
            (midpoint, towards) if predicate(midpoint) else (start, midpoint)
        )
    return start


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    source: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """Sample each source's share of the token budget, weighted by its token share raised to an exponent.

    Each source's documents are hashed into blocks of about `block_tokens` tokens. Every epoch reads all blocks
    in a new seeded permutation, and sampling stops before the first document that would exceed the
    source's quota. A document is therefore never repeated until all others in its source have been sampled.

    Returns one row per sample: `doc_id`, `source`, `n_tokens`, `epoch`, `block`, `start` (tokens already
    sampled from the source), `position` (sort by it to interleave the sources evenly), the source's
    `total`, `weight` and `quota`, and the `exponent`. Token counts are word counts unless `tokens` is given.

    Null sources are treated as one source. Null texts and texts without tokens are never sampled. Duplicate rows
    are counted and sampled separately. Ties are broken by id, so the result does not depend on partitioning.
    """
    tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    token_counts = docs.select(
        "doc_id", F.col(source).alias("source"), tokens.cast("long").alias("n_tokens")
    )
    doc_sort_key, block_id, block_sort_key = _shuffle_keys(target)
    with ScratchScope(docs.sparkSession) as scratch:
        token_counts = scratch.table(derive(token_counts, origin=_SOURCE_KEY))
        token_counts = token_counts.filter("doc_id IS NOT NULL AND n_tokens > 0")
        totals = scratch.table(
            summarize(token_counts, ["origin"], total="sum(n_tokens)")
        )
        block_docs = derive(
            token_counts.join(_compute_quotas(totals, target), "origin"), block=block_id
        )
        window_spec = f"PARTITION BY origin, block ORDER BY {doc_sort_key}, doc_id, n_tokens ROWS UNBOUNDED PRECEDING"
        # Repartition so the window cannot reuse the join's partitioning, which puts each source in a single task.
        block_docs = block_docs.repartition("origin", "block")
        block_docs = scratch.table(
            derive(
                block_docs, in_block=f"sum(n_tokens) OVER ({window_spec}) - n_tokens"
            )
        )

        blocks = summarize(
            block_docs,
            ["origin", "block"],
            size="sum(n_tokens)",
            epochs="int(ceil(max(quota / total)))",
        )
        block_epochs = derive(
            blocks.filter("epochs > 0"), epoch="explode(sequence(0, epochs - 1))"
        )
        block_epochs = derive(block_epochs, turn=block_sort_key)
        block_offsets = (
            sort_within_groups(block_epochs, ["origin", "epoch"], ["turn", "block"])
            .totals(before=preceding_aggregate("sum", "size"))
            .rows
        )
        samples = block_docs.join(
            block_offsets.select("origin", "block", "epoch", "before"),
            ["origin", "block"],
        )
        samples = derive(
            samples, start="epoch * total + coalesce(before, 0) + in_block"
        ).filter("start + n_tokens <= quota")
        position_expr = "(start + n_tokens / 2) / quota AS position"
        columns = (
            "doc_id",
            "source",
            "n_tokens",
            "epoch",
            "block",
            "start",
            position_expr,
        )
        return scratch.result(
            samples.selectExpr(*columns, "total", "weight", "quota", "exponent")
        )


def sample_mixed_documents(
    docs: DataFrame, target: MixTarget = MixTarget(), source: str = "source"
) -> DataFrame:
    """Return the rows sampled by `mix_sources` with all their columns, repeated once per sample.

    A row's sort key is derived from its id, so it only needs to be compared with its source's last sample,
    which avoids shuffling the texts. All rows that share the id of that last sample are included.
    """
    doc_sort_key, block_id, block_sort_key = _shuffle_keys(target)
    sort_key = (
        f"struct(epoch, {block_sort_key} AS turn, block, {doc_sort_key} AS lot, doc_id)"
    )
    samples = derive(mix_sources(docs, target, source), origin=_SOURCE_KEY)
    cutoffs = summarize(samples, ["origin", "total"], last=f"max({sort_key})")
    row_struct = F.struct(*map(quote, docs.columns)).alias("row")
    valid_docs = docs.filter(
        F.col("doc_id").isNotNull() & F.col("text").rlike(WORD_PATTERN)
    )
    keyed_docs = derive(
        valid_docs.select(row_struct, "doc_id", F.col(source).alias("source")),
        origin=_SOURCE_KEY,
    )
    doc_epochs = derive(
        lookup_join(keyed_docs, cutoffs, ["origin"], "inner"),
        block=block_id,
        epoch="explode(sequence(0, last.epoch))",
    )
    return doc_epochs.filter(f"{sort_key} <= last").select("row.*")


def _shuffle_keys(target: MixTarget) -> tuple[str, str, str]:
    """Return SQL expressions for a document's sort key in its block, its block id, and the block's sort key in an epoch."""
    doc_sort_key = f"xxhash64({target.seed}, doc_id)"
    block_id = f"pmod({doc_sort_key}, bigint(ceil(total / {target.block_tokens})))"
    return doc_sort_key, block_id, f"xxhash64({target.seed}, origin, epoch, block)"


def _compute_quotas(totals: DataFrame, target: MixTarget) -> DataFrame:
    # Equal-sized sources get equal weights, so a histogram is enough. It is safe to collect:
    # n tokens allow fewer than sqrt(2 n) distinct sizes.
    histogram = totals.groupBy("total").count().toArrow().sort_by("total")
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = choose_exponent(sizes, source_counts, target) if len(sizes) else 1.0
    weight = f"pow(total, {literal(exponent)}) / {literal(float(sizes**exponent @ source_counts) or 1.0)}"
    # The epsilon prevents floating-point error from rounding a whole number of tokens down.
    uncapped_quota = f"{weight} * {literal(target.budget * float(sizes @ source_counts) * (1 + 1e-15))}"
    quota = (
        f"bigint(least({uncapped_quota}, {literal(float(target.max_epochs))} * total))"
    )
    return derive(totals, exponent=literal(exponent), weight=weight, quota=quota)
