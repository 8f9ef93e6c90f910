"""Build the feature table from the cohort, with diagnostics that justify the dropped and derived columns."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.dictionary import (
    KEY,
    LABEL,
    NUMERIC_VARIABLES,
    SCHEMA,
    FEATURE_SPEC,
    FEATURE_GROUPS,
)
from tamiz.operators import correlation, features, profile
from tamiz.plans.cohort import load_cohort, load_collection
from tamiz.session import run_concurrently
from tamiz.sources import files
from tamiz.sources.inputs import read_collections_inferred
from tamiz.sources.tables import write_csv, write_json, write_parquet
from tamiz.sources.workspace import materialize, resolve_output_folder


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table as a lazy DataFrame."""
    return features.select_features(load_cohort(spark, data_dir), FEATURE_SPEC)


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop the leakage and constant columns, add the two derived counts, and write the table with its spec."""
    return write_features(
        load_cohort(spark, data_dir),
        resolve_output_folder(spark, output_dir, "features"),
    )


def write_features(cohort: DataFrame, folder: str) -> DataFrame:
    """Write `features`, the exclusion `decisions` and `feature_spec.json`; return the stored table."""
    spark = cohort.sparkSession
    feature_table, _ = run_concurrently(
        spark,
        [
            lambda: write_parquet(
                features.select_features(cohort, FEATURE_SPEC), f"{folder}/features"
            ),
            lambda: write_csv(
                features.exclusion_decisions(spark, FEATURE_SPEC), f"{folder}/decisions"
            ),
        ],
    )
    spearman_rho = dict(
        correlation.rank_correlations(
            feature_table, list(FEATURE_SPEC.derived), LABEL
        ).collect()
    )
    document = {
        **FEATURE_SPEC.to_document(),
        "n_features": len(FEATURE_SPEC.predictors),
        "derived_spearman_rho": spearman_rho,
    }
    files.write_json_document(spark, f"{folder}/feature_spec.json", document)
    return feature_table


def feature_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every raw column with its usage, role and feature group. Writes `feature_catalog` as JSON."""
    collections = read_collections_inferred(spark, data_dir, SCHEMA.collections)
    columns = {name for table in collections.values() for name in table.columns}
    catalog = features.feature_catalog(
        spark, sorted(columns), FEATURE_SPEC, FEATURE_GROUPS
    )
    return write_json(
        catalog,
        f"{resolve_output_folder(spark, output_dir, 'catalog')}/feature_catalog",
    )


def exclusion_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each excluded column's exclusion reason and its correlation with the diagnosis."""
    return features.exclusion_evidence(load_cohort(spark, data_dir), FEATURE_SPEC)


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag constant columns and possible target leakage, to cross-check the manual exclusions."""
    return features.leakage_screen(
        materialize(load_cohort(spark, data_dir)), NUMERIC_VARIABLES, FEATURE_SPEC
    )


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mutations and comorbidities directly from the deduplicated raw rows, tolerating missing data."""
    source_collections = {"n_mutaciones": "geneticos", "n_comorbilidades": "clinicos"}
    tables = {
        count_column: load_collection(spark, data_dir, name).distinct()
        for count_column, name in source_collections.items()
    }
    return features.count_flags_across_tables(tables, FEATURE_SPEC.derived, KEY)


def prevalence_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diagnosis rate by mutation count and by comorbidity count."""
    return profile.rate_by_count(
        load_features(spark, data_dir), list(FEATURE_SPEC.derived), LABEL
    )


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation between each continuous predictor and the diagnosis."""
    correlations = correlation.rank_correlations(
        load_features(spark, data_dir), FEATURE_SPEC.continuous, LABEL
    )
    return correlations.withColumnRenamed("variable", "feature")


def rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation matrix of the numeric columns, including the derived counts."""
    columns = [*NUMERIC_VARIABLES, LABEL, *FEATURE_SPEC.derived]
    numeric_df = materialize(
        features.add_flag_counts(
            load_cohort(spark, data_dir), FEATURE_SPEC.derived
        ).select(KEY, *columns)
    )
    return correlation.rank_correlation_matrix(numeric_df, columns, KEY)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical columns as integers, numbered by first appearance in patient key order."""
    categorical_df = materialize(
        load_cohort(spark, data_dir).select(KEY, *FEATURE_SPEC.categories)
    )
    return features.factorize(categorical_df, FEATURE_SPEC.categories, KEY)


def predictor_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant predictors by their absolute pairwise correlation."""
    return features.predictor_redundancy(
        materialize(load_features(spark, data_dir)), FEATURE_SPEC
    )
