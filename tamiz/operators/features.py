"""Feature selection, feature engineering and feature metadata reports."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions import sql
from tamiz.functions.sql import literal, quote
from tamiz.operators.correlation import correlation_matrix, label_correlations
from tamiz.operators.information import binned_information, value_counts
from tamiz.operators.lookup import lookup_join
from tamiz.operators.ordered import sort_within_groups, running_aggregate
from tamiz.operators.shaping import (
    create_literal_table,
    derive,
    melt_levels,
    union_by_name,
    summarize,
    with_rank,
)
from tamiz.operators.sizing import repeat_rows
from tamiz.schema import FeatureSpec
from tamiz.sources.workspace import materialize


def add_flag_counts(
    df: DataFrame, flags_by_count: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add one column per mapping entry that counts its flags equal to 1, ignoring any other value."""
    sum_exprs = {
        name: " + ".join(f"int({quote(flag)} <=> 1)" for flag in flags)
        for name, flags in flags_by_count.items()
    }
    return derive(df, **sum_exprs)


def count_flags_across_tables(
    tables: Mapping[str, DataFrame],
    flags_by_count: Mapping[str, Sequence[str]],
    key: str,
) -> DataFrame:
    """Return the key and flag counts for each row in the inner join of `tables`, one table per count.

    Each table is pre-aggregated to one row per key, holding a histogram of its flag counts. This keeps
    the join one-to-one even with duplicate keys; rows are only expanded after the join.
    """
    histogram_dfs = []
    for name, table in tables.items():
        histogram_expr = sql.array(
            f"count_if({quote(name)} = {n})"
            for n in range(len(flags_by_count[name]) + 1)
        )
        histogram_dfs.append(
            summarize(
                add_flag_counts(table, {name: flags_by_count[name]}),
                [key],
                **{name: histogram_expr},
            )
        )
    joined_df = derive(
        reduce(lambda left, right: left.join(right, key), histogram_dfs), _times="1L"
    )
    for name in tables:
        exploded_df = joined_df.selectExpr(
            "*", f"posexplode({quote(name)}) AS (_count, _rows)"
        ).filter("_rows > 0")
        joined_df = derive(
            exploded_df, **{name: "_count"}, _times="_times * _rows"
        ).drop("_count", "_rows")
    return repeat_rows(joined_df, "_times")


def select_features(cohort: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Drop the excluded columns, except the key, and add the derived flag counts."""
    columns_to_drop = [
        exclusion.variable
        for exclusion in spec.exclusions
        if exclusion.variable != spec.key
    ]
    return add_flag_counts(cohort.drop(*columns_to_drop), spec.derived)


def build_level_codes(levels: DataFrame, order_by: str, **aggregates: str) -> DataFrame:
    """Assign a zero-based `code` to each variable's levels in `melt_levels` output, in order of first appearance."""
    non_null_df = levels.filter("level IS NOT NULL")
    first_seen_df = summarize(
        non_null_df,
        ["variable", "level"],
        first_seen=f"min({quote(order_by)})",
        **aggregates,
    )
    numbered_df = (
        sort_within_groups(first_seen_df, ["variable"], ["first_seen", "level"])
        .totals(code=running_aggregate("sum", "1"))
        .rows
    )
    return derive(numbered_df, code="int(code - 1)").drop("first_seen")


def factorize(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """Label-encode string columns using `build_level_codes`, mapping null to -1. Scans `df` twice."""
    codes_df = materialize(
        build_level_codes(melt_levels(df, columns, order_by), order_by)
    )
    encoded_df = df
    for name in columns:
        lookup_df = codes_df.filter(f"variable = {literal(name)}").selectExpr(
            f"level AS {quote(name)}", "code AS _code"
        )
        encoded_df = derive(
            lookup_join(encoded_df, lookup_df, [name]), **{name: "coalesce(_code, -1)"}
        ).drop("_code")
    return encoded_df.selectExpr(*map(quote, df.columns))


def predictor_redundancy(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute the absolute correlation of every ordered pair of predictors, label-encoding categorical ones."""
    correlations_df = correlation_matrix(
        factorize(features, spec.categories, spec.key), spec.predictors
    )
    return correlations_df.selectExpr(
        "variable_a AS feature_a", "variable_b AS feature_b", "abs(r) AS abs_r"
    )


def exclusion_decisions(spark: SparkSession, spec: FeatureSpec) -> DataFrame:
    """Return the excluded columns and the reason for each exclusion."""
    exclusions_df = create_literal_table(spark, map(asdict, spec.exclusions))
    return exclusions_df.selectExpr(
        "variable", "'excluded' AS decision", "reason", "note"
    )


def exclusion_evidence(cohort: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rank the excluded columns by absolute label correlation, computed for leakage columns and set to 0 for the rest."""
    leakage_columns = [e.variable for e in spec.exclusions if e.reason == "leak"]
    non_leakage_rows = [
        {"variable": e.variable, "pearson_r": 0.0}
        for e in spec.exclusions
        if e.reason != "leak"
    ]
    correlation_dfs = (
        [label_correlations(cohort, leakage_columns, spec.label)]
        if leakage_columns
        else []
    )
    correlation_dfs += (
        [create_literal_table(cohort.sparkSession, non_leakage_rows)]
        if non_leakage_rows
        else []
    )
    reason_expr = sql.map_lookup(
        "variable", {e.variable: e.reason for e in spec.exclusions}
    )
    evidence_df = union_by_name(correlation_dfs).selectExpr(
        "variable",
        f"{reason_expr} AS reason",
        "pearson_r AS r",
        "abs(pearson_r) AS abs_r",
    )
    return with_rank(evidence_df, "abs_r DESC NULLS LAST, variable")


def leakage_screen(
    cohort: DataFrame, numeric_columns: Sequence[str], spec: FeatureSpec
) -> DataFrame:
    """Classify each column as constant, suspect or clear, and flag whether it is excluded. Scans `cohort` twice."""
    counts_df = value_counts(cohort, numeric_columns, spec.categories, spec.label)
    mutual_info_df = binned_information(counts_df, [*numeric_columns, *spec.categories])
    return mutual_info_df.join(
        label_correlations(cohort, numeric_columns, spec.label), "variable", "left"
    ).selectExpr(
        "variable",
        "n_distinct",
        "pearson_r",
        "mutual_info",
        "CASE WHEN n_distinct <= 1 THEN 'constant' WHEN flagged THEN 'suspect' ELSE 'clear' END AS verdict",
        f"{sql.is_in('variable', (e.variable for e in spec.exclusions))} AS excluded",
    )


def feature_catalog(
    spark: SparkSession,
    columns: Sequence[str],
    spec: FeatureSpec,
    themes: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Classify each column as target, included or excluded, with its exclusion reason or its role and theme."""
    reason_by_column = {
        exclusion.variable: exclusion.reason for exclusion in spec.exclusions
    }
    theme_by_column = {
        name: theme
        for theme, theme_columns in themes.items()
        for name in theme_columns
        if name in spec.roles
    }
    entries = (
        {
            "variable": name,
            "decision": (
                "target"
                if name == spec.label
                else "excluded" if name in reason_by_column else "included"
            ),
            "reason": reason_by_column.get(name),
            "role": spec.roles.get(name),
            "theme": theme_by_column.get(name),
        }
        for name in columns
    )
    level_map_args = ", ".join(
        f"{literal(name)}, array({sql.literals(levels)})"
        for name, levels in spec.ordinal.items()
    )
    catalog_df = derive(
        create_literal_table(spark, entries),
        theme_size="int(nullif(count(theme) OVER (PARTITION BY theme), 0))",
        levels=f"try_element_at(CAST(map({level_map_args}) AS map<string, array<string>>), variable)",
    )
    return with_rank(catalog_df, "decision != 'included', variable")
