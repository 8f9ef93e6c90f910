"""Platt scaling (Platt, 1999) for any number of groups of any size.

Running Newton's method on the raw rows would take one pass per iteration. Instead, a single pass
aggregates each group into a few thousand narrow score bins with their mean and standard deviation,
and the solver runs on those. A sigmoid is nearly quadratic within a narrow bin, so the result matches
a row-level fit to many digits. Groups whose bins are too wide for the fitted slope are rebinned using
that fit.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.errors import DataCheckError
from tamiz.functions.stats import sigmoid
from tamiz.models.newton import cross_entropy_terms, minimise_penalised_loss
from tamiz.operators.lookup import lookup_join
from tamiz.operators.shaping import derive, union_by_name, summarize
from tamiz.sources.workspace import materialize

# Bin width in log-odds. Log-odds are clipped where the sigmoid saturates, so a group has at most 16,002 bins.
BIN_WIDTH = 0.01
SATURATION = 40.0
MAX_PASSES = 12

_LOG_ODDS = "slope * score + intercept"


def fit_platt(validation_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Fit a `slope` and `intercept` for each group that has both labels and at least two distinct scores."""
    pending_df = derive(
        validation_df, slope=f"{SATURATION}D", intercept=f"{-SATURATION / 2}D"
    )
    converged_dfs = []
    for _ in range(MAX_PASSES):
        fits_df = materialize(_fit_to_bins(pending_df, group))
        converged_dfs.append(fits_df.filter("settled"))
        if fits_df.filter("NOT settled").isEmpty():
            return union_by_name(converged_dfs).drop("settled")
        pending_df = lookup_join(
            validation_df, fits_df.filter("NOT settled"), group, "inner"
        )
    raise DataCheckError(
        f"Platt scaling did not settle in {MAX_PASSES} passes: {fits_df.filter('NOT settled').first()}"
    )


def apply_platt(
    scores: DataFrame, fits_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Add the `calibrated` probability, dropping rows whose group has no fit."""
    return derive(
        lookup_join(scores, fits_df, group, "inner"), calibrated=sigmoid(_LOG_ODDS)
    ).drop("slope", "intercept")


def _fit_to_bins(df: DataFrame, group: Sequence[str]) -> DataFrame:
    binned_df = derive(
        df,
        bin=f"floor(greatest(least({_LOG_ODDS}, {SATURATION}D), {-SATURATION}D) / {BIN_WIDTH}D)",
    )
    bin_aggregates = {
        "n": "count(1)",
        "mean": "avg(score)",
        "std": "stddev_pop(score)",
        "low": "min(score)",
        "high": "max(score)",
    }
    group_bins_df = summarize(
        summarize(binned_df, [*group, "label", "bin"], **bin_aggregates),
        group,
        bins=f"collect_list(struct(label, {', '.join(bin_aggregates)}))",
        can_fit="min(label) < max(label) AND min(low) < max(high)",
    )
    fit_udf = F.arrow_udf(
        _fit_groups, "slope double, intercept double, settled boolean"
    )
    return (
        group_bins_df.filter("can_fit")
        .select(*group, fit_udf("bins").alias("fit"))
        .select(*group, "fit.*")
    )


def _fit_groups(groups: pa.Array) -> pa.Array:
    fits = [
        _fit_group(*(column.to_numpy() for column in bins.values.flatten()))
        for bins in groups
    ]
    return pa.array(
        fits,
        pa.struct(
            {"slope": pa.float64(), "intercept": pa.float64(), "settled": pa.bool_()}
        ),
    )


def _fit_group(
    label: np.ndarray,
    n: np.ndarray,
    mean: np.ndarray,
    std: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[float, float, bool]:
    positives = n[label == 1].sum()
    negatives = n[label == 0].sum()
    target = np.where(
        label == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    # Represent each bin by two points that match the mean and standard deviation of its rows.
    centre = np.average(mean, weights=n)
    score_range = high.max() - low.min()
    points = np.concatenate([mean - centre - std, mean - centre + std]) / score_range
    loss_terms_fn = partial(
        cross_entropy_terms, points, np.tile(target, 2), np.tile(n / 2, 2)
    )
    scaled_slope, offset = minimise_penalised_loss(loss_terms_fn, penalty=np.zeros(2))

    slope = scaled_slope / score_range
    logit_at_low = slope * (low - centre) + offset
    logit_at_high = slope * (high - centre) + offset
    is_narrow = np.abs(logit_at_high - logit_at_low) <= 2 * BIN_WIDTH
    is_saturated = (np.minimum(logit_at_low, logit_at_high) > SATURATION / 2) | (
        np.maximum(logit_at_low, logit_at_high) < -SATURATION / 2
    )
    return slope, offset - slope * centre, bool(np.all(is_narrow | is_saturated))
