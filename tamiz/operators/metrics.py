"""Exact classification metrics per group of a score table, without binning or rounding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tamiz.functions import sql
from tamiz.functions.sql import literal, quote
from tamiz.functions.stats import safe_divide
from tamiz.operators.curves import CUMULATIVE_COUNTS, class_counts_by_score
from tamiz.operators.lookup import lookup_join
from tamiz.operators.scores import DEFAULT_THRESHOLD
from tamiz.operators.shaping import derive, summarize

# Confusion matrix cells as (label, prediction).
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
# Rates derived from the confusion matrix; each is 0 when its denominator is 0.
RATES = {
    "accuracy": safe_divide("tp + tn", "tn + fp + fn + tp"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
}
BRIER = "avg(pow(score - label, 2))"

_CLASS_COUNT_AGGREGATES = {"positives": "sum(positives)", "negatives": "sum(negatives)"}
# Aggregates over cumulative counts. For each negative, AUC counts the higher-scored positives plus half of the tied ones.
_RANKING_AGGREGATES = {
    "auc_roc": "try_divide(sum(negatives * (tp - positives / 2)), double(sum(positives)) * sum(negatives))",
    "avg_prec": "try_divide(sum(positives * (tp / (tp + fp))), sum(positives))",
}
METRIC_COLUMNS = (*OUTCOMES, *RATES, *_RANKING_AGGREGATES)


def confusion_count_aggregates(threshold: float = DEFAULT_THRESHOLD) -> dict[str, str]:
    """Return SQL aggregates that count the score rows in each confusion matrix cell."""
    return {
        name: f"count_if(label = {label} AND int(score >= {literal(threshold)}) = {prediction})"
        for name, (label, prediction) in OUTCOMES.items()
    }


def confusion_matrix(
    scores: DataFrame, group: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row per group and confusion matrix cell, including empty cells, with its count and share of the group."""
    counts_df = summarize(
        scores, group, total="count(1)", **confusion_count_aggregates(threshold)
    )
    cells = (
        {"label": str(label), "prediction": str(prediction), "n": name}
        for name, (label, prediction) in OUTCOMES.items()
    )
    return derive(
        counts_df.selectExpr(*map(quote, group), "total", sql.rows(cells)),
        share="n / total",
    ).drop("total")


def brier_score(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the mean squared error between score and label per group."""
    return summarize(scores, group, n="count(1)", brier=BRIER)


def ranking_metrics(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute class counts, ROC AUC and non-interpolated average precision per group."""
    return summarize(
        _cumulative_counts(scores, group),
        group,
        **_CLASS_COUNT_AGGREGATES,
        **_RANKING_AGGREGATES,
    )


def classification_metrics(
    scores: DataFrame,
    group: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    subgroups: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts and rates at a threshold, along with ROC AUC and average precision.

    If `subgroups` lists string columns, each group gets one row per column (`variable`) and value (`level`).
    """
    group_columns = [*group, "variable", "level"] if subgroups else group
    totals_df = summarize(
        _cumulative_counts(scores, group, subgroups),
        group_columns,
        **_curve_confusion_aggregates(literal(threshold)),
        **_RANKING_AGGREGATES,
    )
    return _with_rates(totals_df, group_columns)


def operating_points(
    scores: DataFrame, thresholds: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Compute `classification_metrics` at the default threshold and at each group's tuned threshold, if present."""
    curve_df = lookup_join(
        _cumulative_counts(scores, group), thresholds.select(*group, "threshold"), group
    )
    default_point = {
        "tuned": "false",
        "threshold": literal(DEFAULT_THRESHOLD),
        **_curve_confusion_aggregates(literal(DEFAULT_THRESHOLD)),
    }
    tuned_point = {
        "tuned": "true",
        "threshold": "max(threshold)",
        **_curve_confusion_aggregates("threshold"),
    }
    totals_df = summarize(
        curve_df,
        group,
        points=sql.array(map(sql.struct, [default_point, tuned_point])),
        **_RANKING_AGGREGATES,
    )
    points_df = totals_df.selectExpr("*", "inline(points)").filter(
        "threshold IS NOT NULL"
    )
    return _with_rates(points_df, [*group, "tuned", "threshold"])


def _cumulative_counts(
    scores: DataFrame, group: Sequence[str], subgroups: Sequence[str] = ()
) -> DataFrame:
    return (
        class_counts_by_score(scores, group, subgroups).totals(**CUMULATIVE_COUNTS).rows
    )


def _curve_confusion_aggregates(threshold_expr: str) -> dict[str, str]:
    return {
        name: f"sum(IF(int(score >= {threshold_expr}) = {prediction}, {'positives' if label else 'negatives'}, 0))"
        for name, (label, prediction) in OUTCOMES.items()
    }


def _with_rates(counts_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    rate_exprs = (f"{rate} AS {name}" for name, rate in RATES.items())
    return counts_df.selectExpr(
        *map(quote, key_columns), *OUTCOMES, *rate_exprs, *_RANKING_AGGREGATES
    )
