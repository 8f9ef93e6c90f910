"""Paired comparisons of scores on the same patients: model against model, and model against a formula."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tamiz.functions.sql import quote
from tamiz.functions.stats import class_counts
from tamiz.operators.correlation import rank_correlation, with_centred_rank
from tamiz.operators.ordered import with_midrank_sums
from tamiz.operators.shaping import derive, summarize
from tamiz.sources.workspace import materialize

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def compare_with_formula(
    scores_df: DataFrame, group_cols: Sequence[str], formula_col: str
) -> DataFrame:
    """Compute `n`, `model_auc`, `formula_auc` and Spearman's `rho` between score and formula for each group."""
    counts_df = materialize(
        summarize(
            scores_df,
            [*group_cols, "score", formula_col],
            n="count(1)",
            positives="count_if(label = 1)",
        )
    )
    ranked_df = with_centred_rank(
        counts_df,
        group_cols,
        {"model_rank": "score", "formula_rank": formula_col},
        weight="n",
    )

    def build_auc(rank_col: str) -> str:
        return f"0.5D + try_divide(sum(positives * {rank_col}), double(sum(positives)) * sum(n - positives))"

    rho = rank_correlation("model_rank", "formula_rank", "n")
    return summarize(
        ranked_df,
        group_cols,
        n="sum(n)",
        model_auc=build_auc("model_rank"),
        formula_auc=build_auc("formula_rank"),
        rho=rho,
    )


def compute_auc_differences(
    scores_df: DataFrame, group_cols: Sequence[str], key: str
) -> DataFrame:
    """Compute both ROC AUCs and a 95% confidence interval of their difference for each group and model pair.

    Uses the method of DeLong et al. (1988). Each pair is compared on the patients that both models
    scored with the same label. `scores_df` must have one row per group, `modelo` and patient, so the
    number of models bounds the number of pairs per patient.
    """
    patients_df = summarize(
        scores_df,
        [*group_cols, key, "label"],
        models="sort_array(collect_list(struct(modelo, score)))",
    )
    pair = "struct(a.modelo AS modelo_a, b.modelo AS modelo_b, a.score AS score_a, b.score AS score_b)"
    pairs = f"flatten(transform(models, a -> transform(filter(models, b -> a.modelo < b.modelo), b -> {pair})))"
    pairs_df = patients_df.selectExpr(
        *map(quote, group_cols), "label", f"inline({pairs})"
    )
    group_cols = [*group_cols, "modelo_a", "modelo_b"]
    for side in "ab":
        midranks_df = with_midrank_sums(
            pairs_df,
            group_cols,
            f"score_{side}",
            _negatives="1 - label",
            _positives="label",
        )
        # Count the opposite-class patients with a lower score, with ties counting as half.
        # This is DeLong's placement value up to scale and sign.
        placement = {f"beaten_{side}": "IF(label = 1, _negatives, _positives)"}
        pairs_df = derive(midranks_df, **placement).drop(
            f"score_{side}", "_negatives", "_positives"
        )
    stats_df = summarize(
        pairs_df,
        group_cols,
        **class_counts(),
        **{f"wins_{side}": f"sum(label * beaten_{side})" for side in "ab"},
        **{
            f"spread_{label}": f"var_samp(IF(label = {label}, beaten_a - beaten_b, NULL))"
            for label in (0, 1)
        },
    )
    variance = "spread_1 / pow(negatives, 2) / positives + spread_0 / pow(positives, 2) / negatives"
    auc_df = stats_df.selectExpr(
        *map(quote, group_cols),
        "positives",
        "negatives",
        *(
            f"try_divide(wins_{side}, double(positives) * negatives) AS auc_{side}"
            for side in "ab"
        ),
        f"IF(least(positives, negatives) > 1, sqrt({variance}), NULL) AS std_error",
    )
    return derive(
        auc_df,
        ci_low=f"auc_a - auc_b - {Z_95} * std_error",
        ci_high=f"auc_a - auc_b + {Z_95} * std_error",
    )
