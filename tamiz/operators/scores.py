"""Score tables: one row per model, split and patient, with a 0/1 `label` and a probability `score`.

The evaluation operators take a score table and the `group` columns that identify each model, and
process all groups in a single query plan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tamiz.functions.cells import level_index
from tamiz.functions.sql import literal
from tamiz.functions.stats import class_counts
from tamiz.operators.shaping import derive, union_by_name, summarize

DEFAULT_THRESHOLD = 0.5

_VALID_LABEL_CONDITION = "label IN (0, 1)"
_VALID_SCORE_CONDITION = f"{_VALID_LABEL_CONDITION} AND score >= 0 AND score <= 1"


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with a label of 0 or 1 and a score in [0, 1]."""
    return scores.filter(_VALID_SCORE_CONDITION)


def filter_invalid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with a null or invalid label or score, adding a rejection `reason`."""
    return derive(
        scores.filter(f"({_VALID_SCORE_CONDITION}) IS NOT TRUE"),
        reason=f"IF({_VALID_LABEL_CONDITION}, 'bad score', 'bad label')",
    )


def union_scores(scores_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union the score tables of several models, adding the model name as `modelo`."""
    return union_by_name(
        scores.selectExpr(f"{literal(model)} AS modelo", "*")
        for model, scores in scores_by_model.items()
    )


def apply_threshold(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add `prediction`: 1 for a score at or above the threshold, 0 for a score below it."""
    return derive(scores, prediction=f"int(score >= {literal(threshold)})")


def score_counts(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Count `negatives` and `positives` per group and distinct score."""
    return summarize(scores, [*group, "score"], **class_counts())


def score_matrix(
    scores: DataFrame, key_columns: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key with a score column per model; `label` is null if the labels conflict."""
    pivot_exprs = {
        model: f"max(IF(modelo = {literal(model)}, score, NULL))" for model in models
    }
    return summarize(
        scores,
        key_columns,
        label="IF(min(label) = max(label), min(label), NULL)",
        **pivot_exprs,
    )


def label_alignment(
    scores: DataFrame, group: Sequence[str], key: str, models: Sequence[str]
) -> DataFrame:
    """Check whether all models in each group scored the same patients with the same labels.

    Every model must be listed in `models`. The models that scored a patient are encoded as a bitmask,
    which avoids both a separate deduplication shuffle and joins between models.
    """
    bit_index_expr = f"coalesce({level_index('modelo', models)}, raise_error(concat('unknown model ', modelo)))"
    patients_df = summarize(
        scores,
        [*group, key],
        scored_by=f"bit_or(shiftleft(1L, {bit_index_expr}))",
        conflict="min(label) < max(label) OR count(label) NOT IN (0, count(1))",
    )
    bitmask_counts_df = summarize(
        patients_df, [*group, "scored_by"], n="count(1)", conflicts="count_if(conflict)"
    )
    report_df = summarize(
        bitmask_counts_df,
        group,
        models="bigint(bit_count(bit_or(scored_by)))",
        patients="sum(n)",
        incomplete="sum(n) - IF(max(scored_by) = bit_or(scored_by), max_by(n, scored_by), 0)",
        conflicting="sum(conflicts)",
    )
    return derive(report_df, aligned="incomplete = 0 AND conflicting = 0")
