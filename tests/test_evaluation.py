import math

import numpy as np
import pandas as pd
import pytest

from tamiz.operators import metrics, platt
from tamiz.plans import evaluation
from tamiz.sources.score_store import ScoreStore
from tamiz.sources.tables import read_csv
from tests.support import physical_plan, collect_sorted_rows, run_reference_sql

MODEL_KEY = ["modelo"]


def make_scores(spark, labels, scores, model="m", split="test"):
    rows = [
        (model, split, label, score)
        for label, score in zip(labels, scores, strict=True)
    ]
    return spark.createDataFrame(
        rows, "modelo string, split string, label int, score double"
    )


def newton_step(pdf: pd.DataFrame, slope: float, intercept: float) -> np.ndarray:
    """Return the exact Newton step for a Platt fit over all rows, on the log-odds scale."""
    num_positives = pdf.label.sum()
    num_negatives = (1 - pdf.label).sum()
    target = np.where(
        pdf.label == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (num_negatives + 2),
    )
    prob = np.exp(-np.logaddexp(0, -(slope * pdf.score + intercept))).to_numpy()
    design = np.column_stack(
        [(pdf.score - pdf.score.median()) * max(abs(slope), 1), np.ones(len(pdf))]
    )
    return np.linalg.solve(
        (design.T * prob * (1 - prob)) @ design, design.T @ (prob - target)
    )


@pytest.mark.parametrize(
    ("labels", "scores", "auc_roc", "avg_prec"),
    [
        ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], 3 / 4, 5 / 6),
        ([0, 1, 0, 1, 1, 0], [0.2, 0.5, 0.5, 0.5, 0.9, 0.9], 11 / 18, 17 / 30),
        ([1, 1], [0.2, 0.3], None, 1.0),
        ([0, 0], [0.2, 0.3], None, None),
    ],
)
def test_ranking_metrics_match_known_values(spark, labels, scores, auc_roc, avg_prec):
    actual = metrics.ranking_metrics(
        make_scores(spark, labels, scores), MODEL_KEY
    ).first()
    assert (actual.auc_roc, actual.avg_prec) == pytest.approx((auc_roc, avg_prec))


def test_precision_recall_and_f1_are_zero_without_positive_predictions(spark):
    metrics_df = metrics.classification_metrics(
        make_scores(spark, [0, 1], [0.1, 0.49]), MODEL_KEY
    )
    assert collect_sorted_rows(metrics_df, "accuracy", "precision", "recall", "f1") == [
        (0.5, 0, 0, 0)
    ]


def test_compare_models_writes_rounded_tables_and_reports_excluded_runs(
    spark, odd, tmp_path
):
    leaderboard_df = evaluation.compare_models(spark, odd, str(tmp_path))
    written_df = read_csv(spark, f"{tmp_path}/ranking", leaderboard_df.schema)
    expected = [
        (run_id, rank, round(f1, 4))
        for run_id, rank, f1 in collect_sorted_rows(
            leaderboard_df, "run_id", "rank", "f1"
        )
    ]
    assert collect_sorted_rows(written_df, "run_id", "rank", "f1") == expected
    assert (
        read_csv(spark, f"{tmp_path}/executive_summary").count()
        == leaderboard_df.where("NOT tuned").count()
    )
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/runs_left_out"), "run_id"
    ) == [("2",)]


def test_invalid_scores_are_quarantined(spark, odd, tmp_path):
    evaluation.store_score_matrix(spark, odd, str(tmp_path))
    valid_df, quarantine_df = (
        ScoreStore(spark, f"{tmp_path}/{name}").read().distinct()
        for name in ("scores", "quarantine")
    )
    assert (
        valid_df.count() + quarantine_df.count()
        == spark.read.parquet(f"{odd}/predicciones.parquet").distinct().count()
    )
    assert collect_sorted_rows(quarantine_df.select("reason").distinct()) == [
        ("bad label",),
        ("bad score",),
    ]


def test_approx_calibration_bins_are_exact_given_their_edges(spark, odd, either_size):
    score_groups = (
        run_reference_sql("test_scores", odd).to_pandas().groupby(["run_id", "modelo"])
    )
    bin_groups = (
        evaluation.approx_calibration_bins(spark, odd)
        .toPandas()
        .sort_values("bin")
        .groupby(["run_id", "modelo"])
    )
    assert bin_groups.groups.keys() == score_groups.groups.keys()
    for group_key, bins in bin_groups:
        rows = score_groups.get_group(group_key)
        sorted_scores = sorted(rows.score)
        assert list(bins.upper_edge) == [
            sorted_scores[math.ceil(k * len(rows) / 10) - 1] for k in range(1, 11)
        ]
        expected = rows.groupby(np.searchsorted(bins.upper_edge, rows.score))
        assert list(bins.patients) == list(
            expected.size().reindex(range(10), fill_value=0)
        )
        means = expected[["score", "label"]].mean().reindex(range(10))
        np.testing.assert_allclose(bins[["mean_score", "positive_rate"]], means)


def test_platt_scaling_converges_across_score_distributions(spark, either_size):
    rng = np.random.default_rng(5)
    label = (rng.random(3_000) < 0.2).astype(int)
    signal = 1 / (1 + np.exp(-rng.normal(2 * label - 1, 1.5)))
    distributions = {
        "plain": signal,
        "reversed": 1 - signal,
        "narrow": 0.5 + 1e-6 * signal,
        "narrow with outliers": np.where(
            np.arange(3_000) < 20, label, 0.3 + 1e-5 * signal
        ),
        "separable": 0.499 + 0.002 * label + 0.001 * signal,
        "two scores": np.round(signal),
        "constant": np.full(3_000, 0.5),
    }
    scores_pdf = pd.concat(
        pd.DataFrame({"modelo": name, "label": label, "score": score})
        for name, score in distributions.items()
    )
    fits = platt.fit_platt(spark.createDataFrame(scores_pdf), MODEL_KEY).collect()
    assert sorted(fit.modelo for fit in fits) == sorted(
        distributions.keys() - {"constant"}
    )
    for name, slope, intercept in fits:
        step = newton_step(scores_pdf[scores_pdf.modelo == name], slope, intercept)
        np.testing.assert_allclose(step, 0, atol=1e-6, err_msg=name)


def test_platt_calibration_fits_on_val_and_evaluates_on_test(spark, odd, tmp_path):
    score_groups = (
        run_reference_sql("apply_threshold", odd)
        .to_pandas()
        .groupby(["run_id", "modelo", "split"])
    )
    non_constant_keys = [
        key
        for key, rows in score_groups
        if min(rows.label.nunique(), rows.score.nunique()) > 1
    ]
    fittable_keys = {
        (run_id, model) for run_id, model, split in non_constant_keys if split == "val"
    }
    report = evaluation.platt_calibration(spark, odd, str(tmp_path)).collect()
    assert {row[:2] for row in report} == fittable_keys
    for row in report:
        val_pdf, test_pdf = (
            score_groups.get_group((*row[:2], split)) for split in ("val", "test")
        )
        np.testing.assert_allclose(
            newton_step(val_pdf, row.slope, row.intercept), 0, atol=1e-7
        )
        calibrated = 1 / (1 + np.exp(-(row.slope * test_pdf.score + row.intercept)))
        expected = (
            len(test_pdf),
            ((test_pdf.score - test_pdf.label) ** 2).mean(),
            ((calibrated - test_pdf.label) ** 2).mean(),
        )
        assert (row.n_test, row.brier_before, row.brier_after) == pytest.approx(
            expected
        )
    assert spark.read.parquet(f"{tmp_path}/calibrated_scores").count() == sum(
        row.n_test for row in report
    )


def test_evaluation_uses_predicate_pushdown_and_no_python_udfs(spark, sample):
    plan = physical_plan(evaluation.operating_points(spark, sample), "formatted")
    assert "EqualTo(split,test)" in plan and "EqualTo(split,val)" in plan
    assert "scored_at" not in plan
    assert not any(
        operator in plan
        for operator in (
            "Python",
            "Arrow",
            "Cartesian",
            "NestedLoop",
            "SinglePartition",
        )
    )
