import numpy as np
import pytest

from tamiz.operators.comparison import compute_auc_differences
from tamiz.sources import workspace
from tests.support import force_large_input_mode


def test_paired_aucs_are_exact_and_pairs_are_materialized_once_per_model(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 400)
    scores_by_model = {"a": rng.random(400), "b": rng.random(400).round(1).clip(0, 0.5)}
    rows = [
        (1, name, i, int(labels[i]), float(s[i]))
        for name, s in scores_by_model.items()
        for i in range(400)
    ]
    scores_df = spark.createDataFrame(
        rows, "run int, modelo string, id int, label int, score double"
    )
    written_row_counts = []
    original_write = workspace.write_parquet

    def write_and_count(df, path):
        written_df = original_write(df, path)
        written_row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(workspace, "write_parquet", write_and_count)
    with force_large_input_mode(spark, task_rows=50):
        (actual,) = compute_auc_differences(scores_df, ["run"], "id").collect()
    a, b = (
        (np.sign(s[labels == 1, None] - s[labels == 0]) + 1) / 2
        for s in scores_by_model.values()
    )
    variance = sum(
        means.var(ddof=1) / len(means)
        for means in ((a - b).mean(axis=0), (a - b).mean(axis=1))
    )
    assert (actual.auc_a, actual.auc_b, actual.std_error) == pytest.approx(
        (a.mean(), b.mean(), variance**0.5)
    )
    assert sum(written_row_counts) < 2.5 * len(labels)
