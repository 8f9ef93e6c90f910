"""Exact ROC and precision-recall curves, computed from cumulative counts over the distinct scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tamiz.functions import sql
from tamiz.functions.sql import quote
from tamiz.functions.stats import safe_divide
from tamiz.operators.ordered import (
    OrderedGroups,
    sort_within_groups,
    group_aggregate,
    running_aggregate,
)
from tamiz.operators.scores import score_counts
from tamiz.operators.shaping import derive, melt_levels, summarize

CUMULATIVE_COUNTS = {
    "fp": running_aggregate("sum", "negatives"),
    "tp": running_aggregate("sum", "positives"),
}
_CLASS_SIZES = {
    "all_negatives": group_aggregate("sum", "negatives"),
    "all_positives": group_aggregate("sum", "positives"),
}
_IS_HIGHEST_SCORE = "fp + tp = negatives + positives"


def class_counts_by_score(
    scores_df: DataFrame, group_cols: Sequence[str], subgroup_cols: Sequence[str] = ()
) -> OrderedGroups:
    """Count positives and negatives for each distinct score in each group, in descending score order.

    If `subgroup_cols` is given, each group is further split by each of these string columns
    separately, with the column name in `variable` and its value in `level`.
    """

    def aggregate_by_level(counts_df: DataFrame, keep_cols: list[str]) -> DataFrame:
        levels_df = melt_levels(
            counts_df, subgroup_cols, *keep_cols, "score", "negatives", "positives"
        )
        grouping_keys = [*keep_cols, "variable", "level", "score"]
        return summarize(
            levels_df,
            grouping_keys,
            negatives="sum(negatives)",
            positives="sum(positives)",
        )

    groups = sort_within_groups(
        score_counts(scores_df, [*group_cols, *subgroup_cols]),
        group_cols,
        ["score"],
        descending=True,
    )
    return (
        groups.subdivided(aggregate_by_level, ["variable", "level"])
        if subgroup_cols
        else groups
    )


def roc_points(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ROC curve from the origin, dropping intermediate points between two equal steps."""
    step = "struct(negatives, positives)"
    points = (
        class_counts_by_score(scores_df, group_cols)
        .shifted(next_step=(step, 1))
        .totals(**CUMULATIVE_COUNTS, **_CLASS_SIZES)
    )
    vertices_df = points.rows.filter(f"{_IS_HIGHEST_SCORE} OR NOT next_step <=> {step}")
    return _with_origin(vertices_df, group_cols).selectExpr(
        *map(quote, group_cols),
        "fp",
        "tp",
        "threshold",
        "try_divide(fp, all_negatives) AS fpr",
        "try_divide(tp, all_positives) AS tpr",
    )


def precision_recall_points(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's precision and recall at every distinct score, plus the point with no predicted positives."""
    points = class_counts_by_score(scores_df, group_cols).totals(
        **CUMULATIVE_COUNTS, **_CLASS_SIZES
    )
    return _with_origin(points.rows, group_cols).selectExpr(
        *map(quote, group_cols),
        "fp + tp AS flagged",
        "threshold",
        "coalesce(try_divide(tp, fp + tp), 1D) AS precision",
        f"{safe_divide('tp', 'all_positives')} AS recall",
        "all_positives / (all_negatives + all_positives) AS baseline",
    )


def roc_grid(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the maximum `tpr` at or below each whole-percent false positive rate, for groups with both classes."""
    points_df = (
        class_counts_by_score(scores_df, group_cols)
        .totals(**CUMULATIVE_COUNTS, **_CLASS_SIZES)
        .rows
    )
    curve_df = _with_origin(
        points_df.filter("all_negatives > 0 AND all_positives > 0"), group_cols
    )
    binned_df = derive(
        curve_df, pct="int((100 * fp + all_negatives - 1) DIV all_negatives)"
    )
    steps_df = summarize(binned_df, [*group_cols, *_CLASS_SIZES, "pct"], tp="max(tp)")
    # At most 101 rows per group remain. Forward-fill each step up to the next one.
    intervals_df = derive(
        steps_df,
        next_pct=f"lead(pct, 1, 101) OVER (PARTITION BY {sql.names(group_cols)} ORDER BY pct)",
    )
    return intervals_df.selectExpr(
        *map(quote, group_cols),
        "explode(sequence(pct, next_pct - 1)) AS fpr_pct",
        "all_positives AS positives",
        "all_negatives AS negatives",
        "tp / all_positives AS tpr",
    )


def _with_origin(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's origin (no predicted positives) by emitting an extra row for its highest score."""
    point = sql.struct({"fp": "fp", "tp": "tp", "threshold": "score"})
    origin = sql.struct({"fp": "0L", "tp": "0L", "threshold": "double(NULL)"})
    points_expr = (
        f"inline(IF({_IS_HIGHEST_SCORE}, array({origin}, {point}), array({point})))"
    )
    return points_df.selectExpr(*map(quote, group_cols), *_CLASS_SIZES, points_expr)
