"""Reproducible stratified splits with exact class proportions, and the corresponding class weights.

Within each class, rows are ordered by a token (a seeded hash of their key), and each holdout takes
the next contiguous range. Only the cutoff tokens that end those ranges are searched for, using
scans that count rows by token prefix. The table itself is never sorted or shuffled: each row is
assigned to a split by comparing its token with the cutoffs.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from tamiz.functions.sql import literal, quote
from tamiz.functions.stats import class_counts
from tamiz.operators.shaping import derive, summarize

SEED = 42
# Each fraction applies to the rows remaining after the preceding holdouts.
STUDY_HOLDOUTS = {"test": Fraction(1, 5), "val": Fraction(1, 5)}

_HASH_DIGITS = 32
# Each scan narrows the search by this many hex digits, so it returns at most 4,096 counts per range.
_DIGITS_PER_SCAN = 3
_LISTED_ROWS = 16**_DIGITS_PER_SCAN


class _PrefixRange(NamedTuple):
    """The number of rows in a class whose token starts with `prefix`."""

    label: int
    prefix: str
    rows: int


def stratified_split(
    frame: DataFrame,
    key: str,
    label: str,
    holdouts: Mapping[str, Fraction] = STUDY_HOLDOUTS,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column with the holdout name or 'train'. Requires unique keys; scans `frame` a few times."""
    token_expr = f"concat(md5(concat('{seed}:', {quote(key)})), {quote(key)})"
    tokens_df = frame.selectExpr(f"{quote(label)} AS label", f"{token_expr} AS token")
    ranges = _count_prefix_ranges(tokens_df, f"left(token, {_DIGITS_PER_SCAN})")
    class_sizes = Counter()
    for prefix_range in ranges:
        class_sizes[prefix_range.label] += prefix_range.rows

    holdout_by_cutoff, assigned_counts = {}, Counter()
    for name, quota in zip(
        holdouts,
        holdout_quotas(class_sizes[0], class_sizes[1], list(holdouts.values())),
        strict=True,
    ):
        for label_value, row_count in enumerate(quota):
            assigned_counts[label_value] += row_count
            if row_count:
                holdout_by_cutoff[label_value, assigned_counts[label_value]] = name
    when_clauses = " ".join(
        f"WHEN {quote(label)} = {label_value} AND _token <= {literal(cutoff_token)} THEN {literal(holdout_by_cutoff[label_value, rank])}"
        for (label_value, rank), cutoff_token in zip(
            holdout_by_cutoff,
            _find_tokens_at_ranks(tokens_df, ranges, list(holdout_by_cutoff)),
            strict=True,
        )
    )
    split_expr = (
        f"CASE {when_clauses} ELSE 'train' END" if holdout_by_cutoff else "'train'"
    )
    return derive(derive(frame, _token=token_expr), split=split_expr).drop("_token")


def holdout_quotas(
    negatives: int, positives: int, fractions: Sequence[Fraction]
) -> list[tuple[int, int]]:
    """Return (negatives, positives) for each holdout, rounding its size up and its positive count half up."""
    quotas = []
    for fraction in fractions:
        total = negatives + positives
        holdout_size = math.ceil(fraction * total)
        holdout_positives = (
            (2 * holdout_size * positives + total) // (2 * total) if total else 0
        )
        quotas.append((holdout_size - holdout_positives, holdout_positives))
        negatives = negatives - (holdout_size - holdout_positives)
        positives = positives - holdout_positives
    return quotas


def split_summary(split_df: DataFrame, label: str) -> DataFrame:
    """Return each split's row count, class counts, percentage of all rows and prevalence in percent."""
    counts_df = summarize(
        split_df, ["split"], n="count(1)", **class_counts(quote(label))
    )
    return derive(
        counts_df,
        pct="100D * n / sum(n) OVER ()",
        prevalence_pct="100D * positives / n",
    )


def class_weights(train_df: DataFrame, label: str) -> DataFrame:
    """Return each class's balanced `weight`, along with the ratio of negatives to positives."""
    counts_df = summarize(
        train_df.selectExpr(f"{quote(label)} AS label"), ["label"], n="count(1)"
    )
    return derive(
        counts_df,
        weight="sum(n) OVER () / (2 * n)",
        positive_weight="try_divide(sum(n * (1 - label)) OVER (), sum(n * label) OVER ())",
    )


def _count_prefix_ranges(tokens_df: DataFrame, prefix: str) -> list[_PrefixRange]:
    counts = (
        tokens_df.selectExpr("label", f"{prefix} AS prefix")
        .groupBy("label", "prefix")
        .count()
        .toArrow()
    )
    return sorted(map(_PrefixRange, *counts.to_pydict().values()))


def _find_tokens_at_ranks(
    tokens_df: DataFrame, ranges: list[_PrefixRange], label_ranks: list[tuple[int, int]]
) -> list[str]:
    """Find the token at each (label, 1-based rank) by repeatedly narrowing the prefix range that contains it."""
    targets = [_narrow_range(ranges, label, "", rank) for label, rank in label_ranks]
    prefix_length = _DIGITS_PER_SCAN
    is_final_scan = not targets
    while not is_final_scan:
        prefix_length += _DIGITS_PER_SCAN
        is_final_scan = prefix_length > _HASH_DIGITS or all(
            prefix_range.rows <= _LISTED_ROWS for prefix_range, _ in targets
        )
        range_filter = " OR ".join(
            f"(label = {r.label} AND startswith(token, {literal(r.prefix)}))"
            for r, _ in targets
        )
        ranges = _count_prefix_ranges(
            tokens_df.filter(range_filter),
            "token" if is_final_scan else f"left(token, {prefix_length})",
        )
        targets = [
            _narrow_range(ranges, prefix_range.label, prefix_range.prefix, rank)
            for prefix_range, rank in targets
        ]
    return [prefix_range.prefix for prefix_range, _ in targets]


def _narrow_range(
    ranges: list[_PrefixRange], label: int, prefix: str, rank: int
) -> tuple[_PrefixRange, int]:
    """Return the subrange of `prefix` that contains the row at `rank`, and that row's rank within the subrange."""
    for subrange in ranges:
        if subrange.label == label and subrange.prefix.startswith(prefix):
            if rank <= subrange.rows:
                return subrange, rank
            rank -= subrange.rows
    raise RuntimeError("the table changed while it was being split")
