"""Tests on small inputs with hand-computed expected results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tamiz.dictionary import SCHEMA
from tamiz.operators import comparison, correlation, curves, features
from tamiz.operators.encoding import Preprocessor
from tamiz.operators.metrics import classification_metrics
from tamiz.plans import evaluation
from tamiz.schema import Exclusion, FeatureSpec
from tests.support import collect_sorted_rows


def table(spark, column_names, rows):
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), column_names.split())
    )


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


@pytest.fixture
def scores(spark):
    rows = [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.5), (1, 0.5), (0, 0.2)]
    return table(spark, "model label score", [("m", *row) for row in rows])


def test_roc_curve_drops_intermediate_point_between_equal_steps(scores):
    points = collect_sorted_rows(
        curves.roc_points(scores, ["model"]), "fpr", "tpr", "threshold"
    )
    assert points == [
        (0, 0, None),
        (0, 0.25, 0.9),
        (0, 0.75, 0.7),
        (0.5, 1, 0.5),
        (1, 1, 0.2),
    ]


def test_roc_grid_forward_fills_tpr(scores):
    grid = collect_sorted_rows(curves.roc_grid(scores, ["model"]), "fpr_pct", "tpr")
    assert grid == [(pct, 0.75 if pct < 50 else 1) for pct in range(101)]


def test_precision_and_recall_at_every_distinct_score(scores):
    points = collect_sorted_rows(
        curves.precision_recall_points(scores, ["model"]),
        "flagged",
        "precision",
        "recall",
        "baseline",
    )
    expected = [
        (0, 1, 0),
        (1, 1, 0.25),
        (2, 1, 0.5),
        (3, 1, 0.75),
        (5, 0.8, 1),
        (6, 2 / 3, 1),
    ]
    assert points == approx_rows((*point, 2 / 3) for point in expected)


def test_missing_or_duplicate_demographics_map_to_unknown_subgroup(spark, tmp_path):
    predictions = [
        ("a", 1, 0.9),
        ("b", 0, 0.6),
        ("c", 1, 0.4),
        ("twice", 1, 0.7),
        ("absent", 0, 0.1),
    ]
    rows = [(1, "forest", "test", *row) for row in predictions]
    scores = table(spark, "run_id modelo split paciente_id label score", rows)
    scores.withColumn("label", scores.label.cast("int")).write.parquet(
        f"{tmp_path}/predicciones.parquet"
    )
    zones = [
        ("a", "Rural"),
        ("b", "Rural"),
        ("c", "Rural"),
        ("twice", "Rural"),
        ("twice", "Urbana"),
    ]
    table(spark, f"{SCHEMA.key} zona", zones).write.parquet(
        f"{tmp_path}/sociodemograficos.parquet"
    )
    zone_metrics = evaluation.subgroup_metrics(spark, str(tmp_path)).filter(
        "variable = 'zona'"
    )
    actual = collect_sorted_rows(
        zone_metrics, "level", "n", "positives", "precision", "recall", "auc_roc"
    )
    assert actual == [("(unknown)", 2, 1, 1, 1, 1), ("Rural", 3, 2, 0.5, 0.5, 0.5)]


def test_leakage_screen_distinguishes_leaky_noise_and_constant_features(spark):
    cohort = table(
        spark,
        "y bill noise one",
        [(0, 5, 0, 1), (0, 5, 1, 1), (1, 9, 0, 1), (1, 9, 1, 1)],
    )
    spec = FeatureSpec("id", "y", exclusions=(Exclusion("bill", "leak"),))
    assert collect_sorted_rows(
        features.leakage_screen(cohort, ["bill", "noise", "one"], spec)
    ) == approx_rows(
        [
            ("bill", 2, 1, math.log(2), "suspect", True),
            ("noise", 2, 0, 0, "clear", False),
            ("one", 1, None, 0, "constant", False),
        ]
    )


def test_spearman_with_ties_in_both_columns(spark, either_size):
    # The centred ranks are -1.5, -1.5, 0, 1, 2 and -2, 0.5, -1, 0.5, 2; each has a sum of squares of 9.5.
    df = table(
        spark,
        "id x y",
        [(0, 1, 10.0), (1, 1, 30.0), (2, 2, 20.0), (3, 5, 30.0), (4, 9, 70.0)],
    )
    assert collect_sorted_rows(
        correlation.rank_correlations(df, ["x"], "y")
    ) == approx_rows([("x", 6.75 / 9.5)])
    assert collect_sorted_rows(
        correlation.rank_correlation_matrix(df, ["y", "x"], "id")
    ) == approx_rows([("x", "y", 6.75 / 9.5)])


def test_auc_difference_and_standard_error(spark):
    # Model b's DeLong placement values are 1 and 1/2 in each class, so the differences have variance 1/8 in both.
    rows_a = [
        ("p", 1, 0.9),
        ("q", 1, 0.8),
        ("r", 0, 0.3),
        ("s", 0, 0.1),
        ("disputed", 1, 0.0),
        ("alone", 0, 1.0),
    ]
    rows_b = [
        ("p", 1, 0.9),
        ("q", 1, 0.2),
        ("r", 0, 0.3),
        ("s", 0, 0.1),
        ("disputed", 0, 1.0),
    ]
    scores = table(
        spark,
        "run modelo id label score",
        [(1, "a", *row) for row in rows_a] + [(1, "b", *row) for row in rows_b],
    )
    std_error = math.sqrt(1 / 8)
    expected = (
        1,
        "a",
        "b",
        2,
        2,
        1,
        0.75,
        std_error,
        0.25 - 1.96 * std_error,
        0.25 + 1.96 * std_error,
    )
    assert collect_sorted_rows(
        comparison.compute_auc_differences(scores, ["run"], "id")
    ) == approx_rows([expected])


def test_compare_with_formula_handles_ties(spark):
    scores = table(
        spark,
        "run label score risk",
        [(1, 0, 0.1, 0), (1, 0, 0.4, 5), (1, 1, 0.35, 5), (1, 1, 0.8, 9)],
    )
    assert collect_sorted_rows(
        comparison.compare_with_formula(scores, ["run"], "risk")
    ) == approx_rows([(1, 4, 0.75, 0.875, 0.9**0.5)])


def test_one_hot_encodes_high_cardinality_column(spark):
    train = spark.range(25_000).selectExpr(
        "id", "format_string('level %05d', id) AS remark"
    )
    preprocessor = Preprocessor.fit(train, FeatureSpec("id", "y", nominal=("remark",)))
    encoded = preprocessor.transform(
        table(spark, "remark", [("level 00000",), ("level 24999",), ("unseen",)]),
        "remark",
    )
    sizes_and_indices = [
        (len(indicators), list(np.flatnonzero(indicators)))
        for _, indicators in collect_sorted_rows(encoded)
    ]
    assert sizes_and_indices == [(24_999, []), (24_999, [24_998]), (24_999, [])]
