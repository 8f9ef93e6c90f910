from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pytest
from tamiz.errors import DataCheckError
from tamiz.operators.shaping import derive
from tamiz.plans import classical
from tests.support import held_out_auc, collect_sorted_rows


def newton_step_size(dataset, model) -> float:
    """Return the max norm of an exact Newton step on the full training set."""
    train_pdf = dataset.train.toPandas()
    x = np.column_stack([np.stack(train_pdf.features), np.ones(len(train_pdf))])
    params = np.array([*model.coefficients, model.intercept])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    prob = 1 / (1 + np.exp(-x @ params))
    weight = train_pdf.weight.to_numpy()
    gradient = x.T @ (weight * (prob - train_pdf.label.to_numpy())) + penalty @ params
    return np.abs(
        np.linalg.solve((x.T * weight * prob * (1 - prob)) @ x + penalty, gradient)
    ).max()


def test_training_set_missing_a_class_raises(dataset):
    with pytest.raises(DataCheckError, match="train lacks a class"):
        replace(dataset, positives=0)


def test_logistic_jobs_are_consistent_on_edge_case_tables(spark, odd):
    coefficients = classical.logistic_coefficients(spark, odd).toPandas()
    np.testing.assert_allclose(
        coefficients.odds_ratio, np.exp(coefficients.coefficient)
    )
    variants = {
        name: rest
        for name, *rest in classical.feature_group_ablation(spark, odd).collect()
    }
    num_features = len(coefficients) - 1
    assert variants["full"] == [
        num_features,
        pytest.approx(held_out_auc(classical.logistic_scores(spark, odd))),
    ]
    assert (variants["no_comorbidities"][0], variants["with_leaks"][0]) == (
        num_features - 7,
        num_features + 5,
    )
    assert (
        variants["no_insurance"][0]
        == num_features - coefficients.feature.str.startswith("tipo_seguro").sum()
    )
    assert (
        variants["no_social"][0]
        == num_features - 4 - coefficients.feature.str.match("zona|estado_civil").sum()
    )


def test_target_leakage_inflates_auc(spark, sample):
    auc_by_variant = dict(
        collect_sorted_rows(
            classical.feature_group_ablation(spark, sample), "variant", "auc_roc"
        )
    )
    assert auc_by_variant["with_leaks"] > 0.97 > 0.9 > auc_by_variant["full"]
