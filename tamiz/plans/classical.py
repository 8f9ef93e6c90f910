"""Train, save and compare the four classical models."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tamiz.dictionary import (
    UTILIZATION_COLUMNS,
    CLASSICAL_MODELS,
    COMORBIDITY_COLUMNS,
    KEY,
    LABEL,
    FEATURE_SPEC,
)
from tamiz.functions import sql
from tamiz.models.dataset import Dataset
from tamiz.models.logistic import LogisticModel, fit_logistic, fit_logistic_subsets
from tamiz.models.profiles import FAST, Profile
from tamiz.models.tree_training import (
    fit_forest,
    fit_sampled_boosting,
    fit_stopped_boosting,
)
from tamiz.models.trees import TreeEnsemble
from tamiz.operators.features import add_flag_counts
from tamiz.operators.metrics import (
    METRIC_COLUMNS,
    classification_metrics,
    ranking_metrics,
)
from tamiz.operators.ranking import BEST_FIRST
from tamiz.operators.scores import union_scores
from tamiz.operators.shaping import derive, melt, with_rank
from tamiz.operators.split import stratified_split
from tamiz.plans.cohort import load_cohort
from tamiz.plans.preprocessing import EncodedSplits, load_encoded
from tamiz.session import map_concurrently
from tamiz.sources.tables import (
    sort_into_single_partition,
    round_doubles,
    write_csv,
    write_parquet,
)
from tamiz.sources.workspace import materialize, resolve_output_folder

SCORE_COLUMNS = (KEY, "split", "label", "score")
TEST_SIZES = ("tn + fp + fn + tp AS test_patients", "fn + tp AS test_positives")

_TREE_TRAINERS = {
    "forest": fit_forest,
    "boost_stopped": fit_stopped_boosting,
    "boost_sampled": fit_sampled_boosting,
}
_LEAKAGE_COLUMNS = (*UTILIZATION_COLUMNS, "vive")
_SOCIAL_COLUMNS = (
    "nivel_educativo",
    "nivel_ingresos",
    "num_hijos",
    "distancia_hospital_km",
    "zona",
    "estado_civil",
)
# Columns excluded from each ablation variant.
_ABLATIONS = {
    "full": _LEAKAGE_COLUMNS,
    "no_comorbidities": (*_LEAKAGE_COLUMNS, *COMORBIDITY_COLUMNS, "n_comorbilidades"),
    "no_social": (*_LEAKAGE_COLUMNS, *_SOCIAL_COLUMNS),
    "no_insurance": (*_LEAKAGE_COLUMNS, "tipo_seguro"),
    "with_leaks": (),
}


def fit_model(
    name: str, dataset: Dataset, profile: Profile
) -> LogisticModel | TreeEnsemble:
    """Fit the classical model with the given name."""
    return (
        fit_logistic(dataset)
        if name == "logistic"
        else _TREE_TRAINERS[name](dataset, profile)
    )


def train_model(
    name: str, dataset: Dataset, profile: Profile, folder: str
) -> LogisticModel | TreeEnsemble:
    """Fit one classical model, save it to `models/<name>` and return the reloaded model."""
    spark = dataset.rows.sparkSession
    model = fit_model(name, dataset, profile)
    model.save(spark, f"{folder}/models/{name}")
    return type(model).load(spark, f"{folder}/models/{name}")


def logistic_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train class-balanced logistic regression and score the held-out patients."""
    return _train_and_score("logistic", spark, data_dir, output_dir, FAST)[1]


def forest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profile: Profile = FAST,
) -> DataFrame:
    """Train a class-balanced random forest and score the held-out patients."""
    return _train_and_score("forest", spark, data_dir, output_dir, profile)[1]


def boost_sampled_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profile: Profile = FAST,
) -> DataFrame:
    """Train boosted trees with row and feature subsampling, and score the held-out patients."""
    return _train_and_score("boost_sampled", spark, data_dir, output_dir, profile)[1]


def boost_stopped_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profile: Profile = FAST,
) -> DataFrame:
    """Train boosted trees with early stopping and score the held-out patients; `rounds` is the final tree count."""
    model, scores = _train_and_score(
        "boost_stopped", spark, data_dir, output_dir, profile
    )
    return derive(scores, rounds=str(model.trees.count()))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-odds and odds ratio of each feature in the logistic model."""
    return fit_logistic(load_encoded(spark, data_dir).dataset()).coefficient_table(
        spark
    )


def train_classical_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profile: Profile = FAST,
) -> DataFrame:
    """Train, time, save and rank the four classical models on the same splits."""
    dataset = load_encoded(spark, data_dir).dataset()
    return write_classical_suite(
        dataset, profile, resolve_output_folder(spark, output_dir, "classical")
    )


def write_classical_suite(dataset: Dataset, profile: Profile, folder: str) -> DataFrame:
    """Train the models concurrently and return their metrics. Writes `models`, `scores` and `metrics`."""
    seconds_by_model = {}

    def train_and_score_timed(name: str) -> DataFrame:
        start = time.perf_counter()
        model = train_model(name, dataset, profile, folder)
        seconds_by_model[name] = time.perf_counter() - start
        return model.score(dataset.held_out).select(*SCORE_COLUMNS)

    scores = write_scores(
        map_concurrently(
            dataset.rows.sparkSession, train_and_score_timed, CLASSICAL_MODELS
        ),
        folder,
    )
    ranked = with_rank(
        classification_metrics(scores.filter("split = 'test'"), ["modelo"]), BEST_FIRST
    )
    fit_seconds_expr = f"{sql.map_lookup('modelo', seconds_by_model)} AS fit_seconds"
    metrics = materialize(
        ranked.selectExpr(
            "modelo", "rank", *TEST_SIZES, *METRIC_COLUMNS, fit_seconds_expr
        )
    )
    write_csv(
        round_doubles(sort_into_single_partition(metrics, "rank")), f"{folder}/metrics"
    )
    return metrics


def write_scores(scores_by_model: dict[str, DataFrame], folder: str) -> DataFrame:
    """Union the models' scores and write them to `scores`, partitioned by model and split."""
    return write_parquet(
        union_scores(scores_by_model),
        f"{folder}/scores",
        partition_by=["modelo", "split"],
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model's test ROC AUC when dropping questionable feature groups or adding leakage columns."""
    spec = replace(
        FEATURE_SPEC,
        continuous=(*FEATURE_SPEC.continuous, *UTILIZATION_COLUMNS),
        binary=(*FEATURE_SPEC.binary, "vive"),
    )
    patients = materialize(
        add_flag_counts(load_cohort(spark, data_dir), FEATURE_SPEC.derived)
    )
    encoded = EncodedSplits.fit(stratified_split(patients, KEY, LABEL), spec)
    dataset = encoded.dataset()
    sources = encoded.preprocessor.feature_sources
    subsets = {
        name: [f for f in sources if sources[f] not in excluded]
        for name, excluded in _ABLATIONS.items()
    }
    models = dict(
        zip(subsets, fit_logistic_subsets(dataset, list(subsets.values())), strict=True)
    )

    scored = dataset.rows.filter("split = 'test'")
    for name, model in models.items():
        scored = model.score(scored).withColumnRenamed("score", name)
    auc_by_variant = ranking_metrics(
        melt(scored, list(models), ["label"], "score", "double"), ["variable"]
    )
    feature_count_expr = sql.map_lookup(
        "variable", {name: len(subset) for name, subset in subsets.items()}
    )
    return auc_by_variant.selectExpr(
        "variable AS variant", f"{feature_count_expr} AS n_features", "auc_roc"
    )


def _train_and_score(
    name: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    profile: Profile,
) -> tuple[LogisticModel | TreeEnsemble, DataFrame]:
    dataset = load_encoded(spark, data_dir).dataset()
    model = train_model(
        name, dataset, profile, resolve_output_folder(spark, output_dir, name)
    )
    return model, model.score(dataset.held_out).select(*SCORE_COLUMNS)
