"""Scaling and encoding of predictors. All parameters are fitted on the training split only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tamiz.errors import DataCheckError
from tamiz.functions import sql
from tamiz.functions.cells import level_index
from tamiz.functions.sql import literal, quote
from tamiz.operators.lookup import lookup_join
from tamiz.operators.ordered import (
    preceding_aggregate,
    sort_within_groups,
    running_aggregate,
)
from tamiz.operators.shaping import (
    derive,
    melt_levels,
    melt_values,
    aggregate_by_variable,
    union_by_name,
    summarize,
)
from tamiz.schema import FeatureSpec
from tamiz.session import run_concurrently
from tamiz.sources import files

CENTRING_TOLERANCE = 1e-3


def scaler_parameters(splits_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's training `center` and `spread`, and its scaled means on the val and test splits."""
    means = {
        f"{split}_mean": f"avg(IF(split = '{split}', value, NULL))"
        for split in ("val", "test")
    }
    values_df = melt_values(splits_df, columns, "split")
    moments_df = aggregate_by_variable(
        values_df,
        columns,
        **_scaling_aggregates("IF(split = 'train', value, NULL)"),
        **means,
    )
    return derive(
        moments_df, **{name: f"try_divide({name} - center, spread)" for name in means}
    )


def scale(df: DataFrame, scales: Mapping[str, Sequence[float]]) -> DataFrame:
    """Standardise columns, given the mean and standard deviation of each."""
    scaled_exprs = {
        c: f"({quote(c)} - {literal(mean)}) / {literal(std)}"
        for c, (mean, std) in scales.items()
    }
    return derive(df, **scaled_exprs)


def pooled_moments(scaled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the value count (`cells`), `mean`, `std` and `centred` flag of the pooled columns."""
    pooled_df = summarize(
        melt_values(scaled_df, columns),
        [],
        cells="count(1)",
        mean="avg(value)",
        std="stddev_pop(value)",
    )
    return derive(pooled_df, centred=f"cells = 0 OR abs(mean) < {CENTRING_TOLERANCE}")


def check_centred(scaled_train_df: DataFrame, columns: Sequence[str]) -> Row:
    """Return the pooled moments of the scaled training data, raising if the mean is not close to zero."""
    moments = pooled_moments(scaled_train_df, columns).first()
    if not moments.centred:
        raise DataCheckError(
            f"scaled train cells have mean {moments.mean}, not within {CENTRING_TOLERANCE} of zero"
        )
    return moments


def scaling_histograms(
    train: DataFrame, columns: Sequence[str], bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram per column, with raw and scaled bin midpoints. Scans `train` twice."""
    values_df = melt_values(train, columns)
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    aggregates = {
        "lo": f"min(value) - {padding}",
        "hi": f"max(value) + {padding}",
        **_scaling_aggregates("value"),
    }
    ranges_df = aggregate_by_variable(values_df, columns, **aggregates)

    # The ranges have one row per column, so they are small enough to broadcast.
    bin_index = f"int(least(floor((value - lo) * {bins} / (hi - lo)), {bins - 1}))"
    binned_df = derive(
        values_df.join(F.broadcast(ranges_df), "variable"), bin=bin_index
    )
    all_bins_df = derive(ranges_df, bin=f"explode(sequence(0, {bins - 1}))")
    passthrough = {name: f"max({name})" for name in aggregates}
    counts_df = summarize(
        union_by_name([binned_df, all_bins_df]),
        ["variable", "bin"],
        n="count(value)",
        **passthrough,
    )
    return derive(counts_df, mid=f"lo + (bin + 0.5D) * (hi - lo) / {bins}").selectExpr(
        "variable AS feature",
        "bin",
        "n",
        "mid",
        "(mid - center) / spread AS scaled_mid",
    )


def ordinal_codes(
    df: DataFrame, levels: Mapping[str, Sequence[str]], key: str, strict: bool = False
) -> DataFrame:
    """Return one row per input row and ordinal column, with the level's index as `code`.

    An unknown level gets a null code, or raises `DataCheckError` in strict mode.
    """
    code_rows = (
        {
            "variable": literal(c),
            "level": quote(c),
            "code": level_index(quote(c), levels[c]),
        }
        for c in levels
    )
    codes_df = df.selectExpr(quote(key), sql.rows(code_rows))
    if strict and (unknown := codes_df.filter("code IS NULL").first()):
        raise DataCheckError(f"unknown level of {unknown.variable}: {unknown.level!r}")
    return codes_df


def one_hot_slots(splits_df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """One-hot encode in sparse form, returning the active `indicator` and its index (`slot`) per row and column.

    Every training level except each column's first gets an indicator. The vocabulary is never
    collected to the driver, so it can be any size. Scans `splits_df` twice.
    """
    levels_df = melt_levels(splits_df, columns, key, "split")
    train_levels_df = (
        levels_df.filter("split = 'train'").select("variable", "level").distinct()
    )
    # Index the levels of all columns in one sequence. A column's first level is the one
    # whose preceding row, if any, belongs to a different column.
    vocabulary_df = derive(
        train_levels_df, vocabulary="true", column=level_index("variable", columns)
    )
    slots_df = (
        sort_within_groups(vocabulary_df, ["vocabulary"], ["column", "level"])
        .totals(previous_column=preceding_aggregate("max", "column"))
        .totals(indicators=running_aggregate("sum", "int(column <=> previous_column)"))
        .rows.filter("column = previous_column")
        .selectExpr(
            "variable",
            "level",
            "concat(variable, '_', level) AS indicator",
            "int(indicators - 1) AS slot",
        )
    )
    return lookup_join(levels_df, slots_df, ["variable", "level"]).select(
        key, "variable", "split", "indicator", "slot"
    )


@dataclass(frozen=True)
class Preprocessor:
    """A fitted transformer that encodes all predictors as model features.

    `scales` holds each continuous predictor's mean and standard deviation. `indicators` holds each
    nominal predictor's one-hot levels: those seen in training, sorted, with the first dropped.
    """

    scales: dict[str, list[float]]
    binary: list[str]
    ordinal: dict[str, list[str]]
    indicators: dict[str, list[str]]

    @classmethod
    def fit(cls, train: DataFrame, spec: FeatureSpec) -> Preprocessor:
        """Fit the scaling parameters and one-hot levels on the training data."""
        scales, indicators = run_concurrently(
            train.sparkSession,
            [
                partial(fit_scales, train, spec.continuous),
                partial(_fit_one_hot_levels, train, spec.nominal),
            ],
        )
        return cls(
            scales,
            list(spec.binary),
            {name: list(levels) for name, levels in spec.ordinal.items()},
            indicators,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Read a saved preprocessor."""
        return cls(**files.read_json_document(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the preprocessor as a JSON document."""
        files.write_json_document(spark, path, asdict(self))

    @property
    def columns(self) -> list[str]:
        """The names of the predictors that are not one-hot encoded."""
        return [*self.scales, *self.binary, *self.ordinal]

    @property
    def feature_names(self) -> list[str]:
        """The model features in order: `columns`, then the indicators."""
        return list(self.feature_sources)

    @property
    def feature_sources(self) -> dict[str, str]:
        """A mapping from each model feature to its source predictor."""
        indicators = {
            f"{name}_{level}": name
            for name, levels in self.indicators.items()
            for level in levels
        }
        return {name: name for name in self.columns} | indicators

    def transform(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return `keep_cols`, the encoded `columns` and the `indicators` array. An unknown ordinal level raises."""
        ordinal_exprs = {}
        for name, levels in self.ordinal.items():
            error_message = f"concat({literal(f'unknown level of {name}: ')}, coalesce({quote(name)}, 'null'))"
            ordinal_exprs[name] = (
                f"coalesce({level_index(quote(name), levels)}, raise_error({error_message}))"
            )
        slot_exprs, one_hot_arrays = {}, []
        for i, (name, levels) in enumerate(self.indicators.items()):
            slot_col = f"_slot_{i}"
            vocabulary = f"CAST(array({sql.literals(levels)}) AS array<string>)"
            slot_exprs[slot_col] = (
                f"int(coalesce(array_position({vocabulary}, {quote(name)}), 0))"
            )
            # The reference level and unseen levels map to slot 0, which is sliced off so they encode as all zeros.
            one_hot_arrays.append(
                f"slice(array_insert(array_repeat(0, {len(levels)}), {slot_col} + 1, 1), 2, {len(levels)})"
            )
        indicators = (
            f"concat({', '.join(one_hot_arrays)})"
            if one_hot_arrays
            else "array_repeat(0, 0)"
        )
        encoded_df = derive(
            derive(scale(df, self.scales), **ordinal_exprs, **slot_exprs),
            indicators=indicators,
        )
        return encoded_df.selectExpr(
            *map(quote, [*keep_cols, *self.columns, "indicators"])
        )

    def feature_array(self) -> str:
        """Build a SQL expression that assembles a transformed row's features into one array of doubles."""
        scalar_features = sql.array(f"double({quote(name)})" for name in self.columns)
        return f"concat({scalar_features}, CAST(indicators AS array<double>))"


def fit_scales(train: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Compute each column's mean and population standard deviation, using a deviation of 1 for constant columns."""
    if not columns:
        return {}
    moments_df = aggregate_by_variable(
        melt_values(train, columns), columns, **_scaling_aggregates("value")
    )
    scales = {row.variable: [row.center, row.spread] for row in moments_df.collect()}
    return {name: scales[name] for name in columns}


def _fit_one_hot_levels(
    train: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    if not columns:
        return {}
    distinct_levels = (
        melt_levels(train, columns).filter("level IS NOT NULL").distinct().collect()
    )
    return {
        name: sorted(row.level for row in distinct_levels if row.variable == name)[1:]
        for name in columns
    }


def _scaling_aggregates(value_expr: str) -> dict[str, str]:
    """Build the SQL aggregates for `center` and `spread`.

    Constant columns are detected by comparing min and max, because floating-point error can make
    their standard deviation non-zero.
    """
    varies = f"min({value_expr}) < max({value_expr})"
    return {
        "center": f"IF({varies}, avg({value_expr}), min({value_expr}))",
        "spread": f"IF({varies}, stddev_pop({value_expr}), 1D)",
    }
