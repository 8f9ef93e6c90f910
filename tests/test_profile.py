import math

import numpy as np
import pandas as pd
import pytest
from tamiz.operators import correlation
from tamiz.operators.features import factorize
from tamiz.session import override_settings
from tests.support import collect_sorted_rows

EULER_GAMMA = 0.5772156649015329


def jittered_estimate(
    values: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> float:
    """Estimate mutual information by brute-force k-NN (k=3), breaking ties with random jitter."""
    digamma = (
        np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(values)))])
        - EULER_GAMMA
    )
    noise = rng.normal(0, 1e-9, len(values))
    distances = np.abs((values[:, None] - values) + (noise[:, None] - noise))
    radius = np.sort(np.where(labels[:, None] == labels, distances, np.inf), axis=1)[
        :, 3
    ]
    neighbour_counts = (distances < radius[:, None]).sum(axis=1)
    return (
        digamma[len(values)]
        + digamma[3]
        - digamma[np.bincount(labels)[labels]].mean()
        - digamma[neighbour_counts].mean()
    )


def average_estimate(values: np.ndarray, labels: np.ndarray, draws: int) -> float:
    rng = np.random.default_rng(0)
    return max(
        0.0, np.mean([jittered_estimate(values, labels, rng) for _ in range(draws)])
    )


def test_correlation_matrix_handles_missing_values_large_offsets_and_small_batches(
    spark,
):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(500, 3)) @ rng.normal(size=(3, 3)), columns=["a", "b", "far"]
    )
    pdf.loc[rng.random(500) < 0.3, "a"] = np.nan
    pdf["constant_beside_a"] = np.where(pdf.a.isna(), pdf.b, 0.1)
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        shifted_df = spark.createDataFrame(pdf.assign(far=pdf.far + 1e7))
        actual = correlation.correlation_matrix(shifted_df, list(pdf)).toPandas()
    matrix = actual.pivot(index="variable_a", columns="variable_b", values="r").loc[
        list(pdf), list(pdf)
    ]
    np.testing.assert_allclose(matrix, pdf.corr(), atol=1e-8)
    assert np.isnan(matrix.loc["a", "constant_beside_a"])


def test_rank_correlations_use_average_rank_for_ties(spark):
    df = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, 1)], "x int, y int")
    assert correlation.rank_correlations(df, ["x"], "y").first().rho == pytest.approx(
        math.sqrt(1 / 18)
    )


def test_factorize_orders_codes_by_first_appearance_and_maps_null_to_minus_one(spark):
    df = spark.createDataFrame(
        [(3, "b"), (2, "a"), (1, "b"), (4, None)], "id int, text string"
    )
    assert collect_sorted_rows(factorize(df, ["text"], "id")) == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, -1),
    ]
