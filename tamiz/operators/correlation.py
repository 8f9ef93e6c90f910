"""Pearson and Spearman correlations. An undefined correlation is null, never NaN or an error."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions import stats
from tamiz.functions.sql import literal, literals, quote
from tamiz.operators.lookup import MAX_BROADCAST_ROWS, lookup_join
from tamiz.operators.ordered import (
    sort_within_groups,
    group_aggregate,
    running_aggregate,
    with_midrank_sums,
)
from tamiz.operators.shaping import (
    derive,
    melt_values,
    aggregate_by_variable,
    union_by_name,
    summarize,
)
from tamiz.operators.sizing import task_rows
from tamiz.sources.workspace import materialize

# Per-partition statistics for each ordered pair of columns (a, b), over the rows where both are finite.
_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "low_a",
    "high_a",
    "low_b",
    "high_b",
)


def label_correlations(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each column's Pearson correlation with the label, as `pearson_r`."""
    values_df = melt_values(df, columns, label_col)
    return aggregate_by_variable(
        values_df, columns, pearson_r=stats.correlation("value", quote(label_col))
    )


def with_centred_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    rank_cols: Mapping[str, str],
    weight: str = "1",
) -> DataFrame:
    """Add columns holding the rank within each group minus the group's mean rank.

    `rank_cols` maps each output name to the column to rank. Each row counts as `weight` rows, and
    ties get their average rank. Only distinct values are sorted. `df` is scanned one extra time per
    ranked column, and those columns must not contain nulls.
    """
    ranked_df = df
    for name, column in rank_cols.items():
        counts_df = summarize(df, [*group_cols, column], _ties=f"sum({weight})")
        totals = sort_within_groups(counts_df, group_cols, [column]).totals(
            _upto=running_aggregate("sum", "_ties"),
            _all=group_aggregate("sum", "_ties"),
        )
        lookup_df = totals.rows.selectExpr(
            *map(quote, [*group_cols, column]),
            f"_upto - (_ties + _all) / 2 AS {quote(name)}",
        )
        ranked_df = lookup_join(ranked_df, lookup_df, [*group_cols, column], "inner")
    return ranked_df


def rank_correlation(rank_a: str, rank_b: str, weight: str) -> str:
    """Build a SQL aggregate that computes Spearman's rho from two centred rank columns."""
    squares = " * ".join(
        f"sum({weight} * {rank} * {rank})" for rank in (rank_a, rank_b)
    )
    return f"try_divide(sum({weight} * {rank_a} * {rank_b}), sqrt({squares}))"


def rank_correlations(
    df: DataFrame, columns: Sequence[str], other_col: str
) -> DataFrame:
    """Compute Spearman's `rho` between each column and the numeric `other_col`, over rows where both are present."""
    values_df = melt_values(
        derive(df, _other=quote(other_col)), columns, "_other"
    ).dropna()
    counts_df = materialize(
        summarize(values_df, ["variable", "value", "_other"], n="count(1)")
    )
    ranked_df = with_centred_rank(
        counts_df, ["variable"], {"rank": "value", "other_rank": "_other"}, weight="n"
    )
    return aggregate_by_variable(
        ranked_df, columns, rho=rank_correlation("rank", "other_rank", "n")
    )


def rank_correlation_matrix(
    df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Compute Spearman's `rho` for each pair of columns, with `variable_a` < `variable_b`.

    `df` must have no nulls and one row per `key`, and is scanned up to three times. Low-cardinality
    columns are ranked with a broadcast lookup table; only high-cardinality columns need a distributed sort.
    """
    spark = df.sparkSession
    counts_df = materialize(
        summarize(melt_values(df, columns), ["variable", "value"], n="count(1)")
    )
    max_distinct = min(task_rows(spark), MAX_BROADCAST_ROWS // len(columns))
    high_cardinality_cols = [
        name
        for name, n_distinct in counts_df.groupBy("variable").count().collect()
        if n_distinct > max_distinct
    ]
    if high_cardinality_cols:
        ranked_df = with_midrank_sums(
            melt_values(df, high_cardinality_cols, key), ["variable"], "value", rank="1"
        )
        pivot_exprs = {
            name: f"max(IF(variable = {literal(name)}, rank, NULL))"
            for name in high_cardinality_cols
        }
        df = df.drop(*high_cardinality_cols).join(
            summarize(ranked_df, [key], **pivot_exprs), key
        )

    low_cardinality_counts = (
        counts_df.where(~F.col("variable").isin(high_cardinality_cols))
        .toArrow()
        .to_pandas()
        .sort_values("value")
        .groupby("variable")
    )
    rank_tables = {
        name: (pdf.value.to_numpy(), (pdf.n.cumsum() - pdf.n / 2).to_numpy())
        for name, pdf in low_cardinality_counts
    }
    values_df = df.selectExpr(
        *(f"double({quote(name)}) AS {quote(name)}" for name in columns)
    )
    wide_ranks_df = values_df.mapInArrow(
        partial(_look_up_ranks, spark.sparkContext.broadcast(rank_tables)),
        values_df.schema,
    )
    pairs_df = correlation_matrix(wide_ranks_df, columns).where(
        "variable_a < variable_b"
    )
    return pairs_df.selectExpr("variable_a", "variable_b", "r AS rho")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` for each ordered pair of columns, over the `n` rows where both are finite.

    Each partition is reduced to centred moments using matrix products, so the input is scanned once
    and the shuffle size depends only on the number of columns and partitions.
    """
    n_cols = len(columns)
    values_df = df.selectExpr(
        *(f"double({quote(name)}) AS {quote(name)}" for name in columns)
    )
    moments_schema = ", ".join(
        ["pair bigint", *(f"{name} double" for name in _MOMENTS)]
    )
    moments_df = values_df.mapInArrow(
        partial(_partition_moments, n_cols), moments_schema
    ).where("n > 0")

    # The total variance is the within-partition variance plus the variance between partition means.
    pair_window = "OVER (PARTITION BY pair)"
    mean_deltas = {
        f"shift_{side}": f"mean_{side} - sum(n * mean_{side}) {pair_window} / sum(n) {pair_window}"
        for side in "ab"
    }
    all_pairs_df = df.sparkSession.range(0, n_cols * n_cols, numPartitions=1).toDF(
        "pair"
    )
    r = """try_divide(
        sum(products + n * shift_a * shift_b),
        sqrt(sum(squares_a + n * shift_a * shift_a)) * sqrt(sum(squares_b + n * shift_b * shift_b)))"""
    merged_df = summarize(
        derive(union_by_name([moments_df, all_pairs_df]), **mean_deltas),
        ["pair"],
        n="bigint(coalesce(sum(n), 0))",
        r=r,
        defined="min(low_a) < max(high_a) AND min(low_b) < max(high_b)",
    )
    index_a = f"int(pair DIV {n_cols})"
    index_b = f"int(pair % {n_cols})"
    return merged_df.selectExpr(
        f"array({literals(columns)})[{index_a}] AS variable_a",
        f"array({literals(columns)})[{index_b}] AS variable_b",
        "n",
        f"IF(defined, IF({index_a} = {index_b} OR abs(r) > 1, signum(r), r), NULL) AS r",
    )


def _look_up_ranks(
    rank_tables: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace values with their ranks in each column that has a lookup table of sorted values and ranks."""
    for batch in batches:
        columns = dict(zip(batch.column_names, batch.columns, strict=True))
        for name, (values, ranks) in rank_tables.value.items():
            columns[name] = ranks[np.searchsorted(values, batch[name].to_numpy())]
        yield pa.record_batch(columns)


def _partition_moments(
    n_cols: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments by merging those of its batches (Chan, Golub and LeVeque, 1979)."""
    n, mean, squares, products = np.zeros((4, n_cols, n_cols))
    low, high = np.full((2, n_cols, n_cols), np.nan)
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        batch_n, batch_mean, batch_squares, batch_products, batch_low, batch_high = (
            _batch_moments(values)
        )
        batch_weight = batch_n / np.maximum(n + batch_n, 1)
        delta = batch_mean - mean
        squares += batch_squares + n * batch_weight * delta * delta
        products += batch_products + n * batch_weight * delta * delta.T
        mean += batch_weight * delta
        n += batch_n
        low = np.fmin(low, batch_low)
        high = np.fmax(high, batch_high)
    moments = (n, mean, mean.T, squares, squares.T, products, low, high, low.T, high.T)
    yield pa.record_batch(
        [np.arange(n_cols * n_cols), *(m.ravel() for m in moments)],
        names=["pair", *_MOMENTS],
    )


def _batch_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute pairwise moments for an array of shape (columns, rows).

    Entry [a, b] describes column a over the rows where both a and b are finite.
    """
    n_cols = len(values)
    is_finite = np.isfinite(values)
    values = np.where(is_finite, values, np.nan)
    col_means = np.nansum(values, axis=1, keepdims=True) / np.maximum(
        is_finite.sum(axis=1, keepdims=True), 1
    )
    centred = np.where(is_finite, values - col_means, 0.0)
    weights = is_finite.astype(float)

    n = weights @ weights.T
    offset = (centred @ weights.T) / np.maximum(n, 1)
    squares = (centred * centred) @ weights.T - n * offset * offset
    products = centred @ centred.T - n * offset * offset.T

    extrema = []
    for ufunc in (np.fmin, np.fmax):
        bounds = np.repeat(
            ufunc.reduce(values, axis=1, initial=np.nan, keepdims=True), n_cols, axis=1
        )
        for incomplete_col in np.flatnonzero(~is_finite.all(axis=1)):
            bounds[:, incomplete_col] = ufunc.reduce(
                values[:, is_finite[incomplete_col]], axis=1, initial=np.nan
            )
        extrema.append(bounds)
    return n, col_means + offset, squares, products, *extrema
