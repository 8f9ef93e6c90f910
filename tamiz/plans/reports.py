"""Write the study's result tables and chart data to its report folder."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamiz.dictionary import (
    KEY,
    KNOWN_EFFECTS,
    LABEL,
    LAB_COLUMNS,
    NUMERIC_VARIABLES,
    FEATURE_SPEC,
)
from tamiz.models.logistic import LogisticModel
from tamiz.models.profiles import FAST, Profile
from tamiz.models.trees import TreeEnsemble
from tamiz.operators import (
    calibration,
    correlation,
    curves,
    encoding,
    features,
    metrics,
    profile,
    ranking,
)
from tamiz.operators.importance import known_effect_report
from tamiz.operators.shaping import create_literal_table, derive
from tamiz.operators.split import stratified_split
from tamiz.plans.cohort import collection_summary
from tamiz.plans.explanation import (
    BOOSTED,
    FOREST,
    write_explanations,
    write_importance,
)
from tamiz.plans.exploration import neighbour_information
from tamiz.plans.features import feature_catalog
from tamiz.plans.preprocessing import TRAIN_CONDITION
from tamiz.plans.study import Study, run_study
from tamiz.session import map_concurrently, run_concurrently
from tamiz.sources import files
from tamiz.sources.tables import read_csv, write_csv, write_json
from tamiz.sources.versions import Versions
from tamiz.sources.workspace import resolve_output_folder

# Reports already written by a study phase: report name -> (phase, source table name).
_PHASE_TABLES = {
    "target_correlations": ("cohort", "target_correlations"),
    "class_means": ("cohort", "class_means"),
    "prevalence_by_category": ("cohort", "prevalence_by_category"),
    "mutual_information_binned": ("cohort", "mutual_information"),
    "exclusion_decisions": ("features", "decisions"),
    "split_summary": ("encoding", "split_summary"),
    "classical_metrics": ("classical", "metrics"),
    "network_metrics": ("network", "metrics"),
    "network_history": ("network", "history"),
    "threshold_search": ("network", "threshold_search"),
    "ranking": ("comparison", "ranking_csv"),
    "executive_summary": ("comparison", "executive_summary"),
}
_PHASE_DOCUMENTS = {
    "feature_spec.json": "features",
    "feature_names.json": "encoding",
    "threshold.json": "network",
}


def publish_study_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profile: Profile = FAST,
) -> DataFrame:
    """Run or resume the study and write its report folder; return each report's format and row count."""
    folder = resolve_output_folder(spark, output_dir, "study")
    return list_reports(
        spark, write_study_reports(run_study(spark, data_dir, folder, profile), folder)
    )


def write_study_reports(study: Study, output_dir: str) -> str:
    """Write all reports of a completed study to a new version of `reports` and return its path."""
    spark = study.spark
    versions = Versions(study.spark, f"{output_dir}/reports")
    folder = versions.next_path()
    forest = TreeEnsemble.load(spark, study.path("classical", f"models/{FOREST}"))
    boosted = TreeEnsemble.load(spark, study.path("classical", f"models/{BOOSTED}"))

    def write_table(name: str, build: Callable[[], DataFrame]) -> None:
        write_csv(build(), f"{folder}/{name}")

    table_builders = {
        "known_effects": lambda: known_effect_report(
            write_importance(forest, boosted, folder), KNOWN_EFFECTS
        ),
        **_data_charts(study),
        **_model_charts(study),
        **{
            name: partial(read_csv, spark, study.path(phase, source_name))
            for name, (phase, source_name) in _PHASE_TABLES.items()
        },
    }
    run_concurrently(
        spark,
        [
            lambda: write_explanations(forest, study.dataset(), folder),
            lambda: collection_summary(spark, study.data_dir, folder),
            lambda: feature_catalog(spark, study.data_dir, folder),
            lambda: write_json(
                spark.read.json(study.path("encoding", "class_weights")),
                f"{folder}/class_weights",
            ),
            *(
                partial(write_table, name, build)
                for name, build in table_builders.items()
            ),
        ],
    )
    for name, phase in _PHASE_DOCUMENTS.items():
        files.write_json_document(
            spark,
            f"{folder}/{name}",
            files.read_json_document(spark, study.path(phase, name)),
        )
    return versions.commit(folder, phases=study.folders).path


def list_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per report in the folder, with its file format and stored row count."""

    def describe_report(name: str) -> dict[str, str | int]:
        path = f"{folder}/{name}"
        if name.endswith(".json"):
            return {"report": name.removesuffix(".json"), "format": "json", "n_rows": 1}
        file_format = files.children(spark, path)[-1].rpartition(".")[2]
        table = (
            read_csv(spark, path)
            if file_format == "csv"
            else spark.read.load(path, file_format)
        )
        return {"report": name, "format": file_format, "n_rows": table.count()}

    report_names = [
        name for name in files.children(spark, folder) if not name.startswith("_")
    ]
    listing = create_literal_table(
        spark, map_concurrently(spark, describe_report, report_names).values()
    )
    return derive(listing, n_rows="bigint(n_rows)")


def _data_charts(study: Study) -> dict[str, Callable[[], DataFrame]]:
    cohort = study.table("cohort", "cohort")
    feature_table = study.table("features", "features")
    return {
        "mutual_information_knn": lambda: neighbour_information(cohort),
        "class_balance": lambda: profile.class_balance(cohort, LABEL),
        "lab_box_stats": lambda: profile.box_stats(cohort, LAB_COLUMNS, LABEL),
        "correlation_matrix": lambda: correlation.correlation_matrix(
            cohort, [*NUMERIC_VARIABLES, LABEL]
        ),
        "exclusion_evidence": lambda: features.exclusion_evidence(cohort, FEATURE_SPEC),
        "prevalence_by_count": lambda: profile.rate_by_count(
            feature_table, list(FEATURE_SPEC.derived), LABEL
        ),
        "predictor_redundancy": lambda: features.predictor_redundancy(
            feature_table, FEATURE_SPEC
        ),
        "scaling_histograms": lambda: encoding.scaling_histograms(
            stratified_split(feature_table, KEY, LABEL).filter(TRAIN_CONDITION),
            FEATURE_SPEC.continuous,
        ),
    }


def _model_charts(study: Study) -> dict[str, Callable[[], DataFrame]]:
    spark, model_key = study.spark, ["modelo"]
    test_scores = study.scores().filter("split = 'test'")
    tuned_threshold = files.read_json_document(
        spark, study.path("network", "threshold.json")
    )["threshold"]
    logistic = LogisticModel.load(spark, study.path("classical", "models/logistic"))
    return {
        "logistic_coefficients": lambda: logistic.coefficient_table(spark),
        "confusion_matrices": lambda: metrics.confusion_matrix(test_scores, model_key),
        "tuned_confusion_matrix": lambda: metrics.confusion_matrix(
            test_scores.filter("modelo = 'network'"), model_key, tuned_threshold
        ),
        "roc_points": lambda: curves.roc_points(test_scores, model_key),
        "precision_recall_points": lambda: curves.precision_recall_points(
            test_scores, model_key
        ),
        "calibration_bins": lambda: calibration.calibration_bins(
            test_scores, model_key
        ),
        "brier_scores": lambda: metrics.brier_score(test_scores, model_key),
        "recommended_model": lambda: ranking.recommended_model(
            study.table("comparison", "ranking"), []
        ),
    }
