"""Evaluate and rank the models of previous study runs using only their stored scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamiz.dictionary import KEY, MODELS, RISK_POINTS
from tamiz.functions import sql
from tamiz.operators import (
    calibration,
    comparison,
    curves,
    metrics,
    platt,
    ranking,
    scores,
    thresholds,
)
from tamiz.operators.cohort import drop_conflicting_keys
from tamiz.operators.lookup import lookup_join
from tamiz.operators.shaping import derive, melt_levels, summarize
from tamiz.plans.cohort import load_cohort, load_collection
from tamiz.session import run_concurrently
from tamiz.sources.inputs import read_scores
from tamiz.sources.score_store import ScoreStore
from tamiz.sources.tables import round_doubles, write_csv, write_parquet, write_reports
from tamiz.sources.workspace import materialize, resolve_output_folder

RUN_KEY = ["run_id"]
MODEL_KEY = ["run_id", "modelo"]
TUNED_MODELS = ["network"]
SUBGROUPS = ("zona", "nivel_educativo", "nivel_ingresos", "estado_civil")
UNKNOWN_LEVEL = "(unknown)"


def load_scores(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Load the deduplicated rows with a valid label and score, optionally filtered to one split."""
    valid_scores = scores.filter_valid_scores(read_scores(spark, data_dir)).drop(
        "scored_at"
    )
    return (
        valid_scores.filter(f"split = '{split}'").drop("split")
        if split
        else valid_scores
    ).distinct()


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored probabilities to class predictions at the default threshold."""
    return scores.apply_threshold(load_scores(spark, data_dir))


def label_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all models of a run were tested on the same patients with the same labels."""
    return scores.label_alignment(
        read_scores(spark, data_dir).filter("split = 'test'"), RUN_KEY, KEY, MODELS
    )


def store_score_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the scores by model and split, and read them back pivoted to one column per model.

    Writes valid rows to `scores` and invalid rows to `quarantine`.
    """
    folder = resolve_output_folder(spark, output_dir, "scores")
    store = ScoreStore(spark, f"{folder}/scores")
    quarantine = ScoreStore(spark, f"{folder}/quarantine")
    invalid_scores = scores.filter_invalid_scores(read_scores(spark, data_dir))
    run_concurrently(
        spark,
        [
            partial(store.write, load_scores(spark, data_dir)),
            partial(quarantine.write, invalid_scores),
        ],
    )
    return scores.score_matrix(store.read(), ["run_id", "split", KEY], MODELS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test confusion matrix, with the proportion in each cell."""
    return metrics.confusion_matrix(load_scores(spark, data_dir, "test"), MODEL_KEY)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's test metrics at the default threshold."""
    return metrics.classification_metrics(
        load_scores(spark, data_dir, "test"), MODEL_KEY
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision on the validation and test splits."""
    return metrics.ranking_metrics(load_scores(spark, data_dir), [*MODEL_KEY, "split"])


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score (mean squared error) of each model's test probabilities."""
    return metrics.brier_score(load_scores(spark, data_dir, "test"), MODEL_KEY)


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test metrics by zone, education, income and marital status."""
    patients = drop_conflicting_keys(
        load_collection(spark, data_dir, "sociodemograficos"), KEY
    ).select(KEY, *SUBGROUPS)
    enriched_scores = lookup_join(
        load_scores(spark, data_dir, "test"), patients, [KEY]
    ).fillna(UNKNOWN_LEVEL, SUBGROUPS)
    group_columns = [*MODEL_KEY, "variable", "level"]
    return metrics.classification_metrics(
        enriched_scores, MODEL_KEY, subgroups=SUBGROUPS
    ).selectExpr(
        *group_columns,
        "tn + fp + fn + tp AS n",
        "fn + tp AS positives",
        "precision",
        "recall",
        "auc_roc",
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact test ROC curve, dropping redundant points."""
    return curves.roc_points(load_scores(spark, data_dir, "test"), MODEL_KEY)


def approx_roc_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's test ROC curve to 101 points for plotting."""
    return curves.roc_grid(load_scores(spark, data_dir, "test"), MODEL_KEY)


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact test precision-recall curve and its chance baseline."""
    return curves.precision_recall_points(
        load_scores(spark, data_dir, "test"), MODEL_KEY
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with the observed diagnosis rate in each exact score decile."""
    return calibration.calibration_bins(load_scores(spark, data_dir, "test"), MODEL_KEY)


def approx_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration curves from approximate deciles, for test sets too large to sort."""
    test_scores = materialize(load_scores(spark, data_dir, "test").drop(KEY))
    return calibration.approx_calibration_bins(test_scores, MODEL_KEY)


def platt_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit Platt scaling per model on validation and compare test Brier scores. Writes `calibrated_scores`."""
    platt_params = platt.fit_platt(load_scores(spark, data_dir, "val"), MODEL_KEY)
    path = (
        f"{resolve_output_folder(spark, output_dir, 'calibration')}/calibrated_scores"
    )
    calibrated = write_parquet(
        platt.apply_platt(
            load_scores(spark, data_dir, "test"), platt_params, MODEL_KEY
        ),
        path,
    )
    brier_scores = summarize(
        calibrated,
        MODEL_KEY,
        n_test="count(1)",
        brier_before=metrics.BRIER,
        brier_after="avg(pow(calibrated - label, 2))",
    )
    return derive(
        platt_params.join(brier_scores, MODEL_KEY, "left"), n_test="coalesce(n_test, 0)"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's validation precision, recall and F1 over the threshold grid."""
    return thresholds.threshold_sweep(
        _validation_step_counts(spark, data_dir), MODEL_KEY
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the decision threshold that maximizes each model's validation F1."""
    return thresholds.best_threshold(
        _validation_step_counts(spark, data_dir), MODEL_KEY
    ).drop("n")


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every model on the test split at both the default threshold and its own tuned threshold."""
    return metrics.operating_points(
        load_scores(spark, data_dir, "test"), best_threshold(spark, data_dir), MODEL_KEY
    )


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the models of each run with aligned test labels, also ranking the network at its tuned threshold.

    Writes `ranking`, `executive_summary` and `runs_left_out`.
    """
    alignment, leaderboard = run_concurrently(
        spark,
        [
            lambda: materialize(label_alignment(spark, data_dir)),
            lambda: materialize(_build_leaderboard(spark, data_dir)),
        ],
    )
    ranked = _filter_aligned_runs(leaderboard, alignment)
    reports = {
        "ranking": round_doubles(ranked.orderBy("run_id", "rank")),
        "executive_summary": round_doubles(ranking.executive_summary(ranked, RUN_KEY)),
        "runs_left_out": alignment.filter("NOT aligned"),
    }
    write_reports(
        spark, reports, resolve_output_folder(spark, output_dir, "comparison")
    )
    return ranked


def executive_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each run's ranking as one row per model. Writes `executive_summary`."""
    ranked = _filter_aligned_runs(
        _build_leaderboard(spark, data_dir), label_alignment(spark, data_dir)
    )
    folder = resolve_output_folder(spark, output_dir, "summary")
    return write_csv(
        ranking.executive_summary(ranked, RUN_KEY), f"{folder}/executive_summary"
    )


def recommended_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model and threshold recommended for deployment for each run."""
    ranked = _filter_aligned_runs(
        _build_leaderboard(spark, data_dir), label_alignment(spark, data_dir)
    )
    return ranking.recommended_model(ranked, RUN_KEY)


def model_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess the significance of pairwise differences in test ROC AUC, using paired 95% confidence intervals."""
    return comparison.compute_auc_differences(
        load_scores(spark, data_dir, "test"), RUN_KEY, KEY
    )


def known_risk_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each model against the known risk formula on its test patients, by ROC AUC and rank agreement."""
    risk_expr = sql.total(
        f"IF({condition}, {points}, 0)" for condition, points in RISK_POINTS.items()
    )
    patient_risks = load_cohort(spark, data_dir).selectExpr(KEY, f"{risk_expr} AS risk")
    scores_with_risk = lookup_join(
        load_scores(spark, data_dir, "test"), patient_risks, [KEY], "inner"
    )
    return comparison.compare_with_formula(scores_with_risk, MODEL_KEY, "risk")


def _validation_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.step_counts(load_scores(spark, data_dir, "val"), MODEL_KEY)


def _build_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.leaderboard(load_scores(spark, data_dir), RUN_KEY, TUNED_MODELS)


def _filter_aligned_runs(leaderboard: DataFrame, alignment: DataFrame) -> DataFrame:
    return leaderboard.join(alignment.filter("aligned"), RUN_KEY, "left_semi")
