"""Streaming jobs, each backfilled from its stored table. On a live source, they resume from the backfilled state."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.dictionary import KEY, LABEL, SCHEMA, FEATURE_SPEC
from tamiz.operators.cohort import drop_conflicting_keys
from tamiz.plans.cohort import load_collection
from tamiz.plans.explanation import FOREST, load_saved_ensembles
from tamiz.sources.inputs import read_deliveries, read_scores
from tamiz.sources.workspace import materialize_bucketed, resolve_output_folder
from tamiz.streaming.deliveries import CohortAssembly, FileIngest, PatientScreening
from tamiz.streaming.prevalence import PrevalenceJob
from tamiz.streaming.replay import replay
from tamiz.streaming.scores import DailyMetrics, ThresholdTuning


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest deliveries continuously into typed tables, with daily counts of good and bad records."""
    job = FileIngest(
        spark, resolve_output_folder(spark, output_dir, "file-ingest"), SCHEMA
    )
    return replay(job, read_deliveries(spark, data_dir))


def stream_cohort_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track which patients have all six collections and which are still incomplete as files arrive."""
    job = CohortAssembly(
        spark, resolve_output_folder(spark, output_dir, "cohort-assembly"), SCHEMA
    )
    return replay(job, read_deliveries(spark, data_dir))


def stream_patient_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score patients with the saved forest once their files are complete, and rescore after corrections."""
    forest = load_saved_ensembles(spark, data_dir)[FOREST]
    job = PatientScreening(
        spark,
        resolve_output_folder(spark, output_dir, "patient-screening"),
        SCHEMA,
        FEATURE_SPEC,
        forest,
    )
    return replay(job, read_deliveries(spark, data_dir))


def stream_prevalence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the diagnosis rate per zone as clinical records arrive."""
    demographics = drop_conflicting_keys(
        load_collection(spark, data_dir, "sociodemograficos"), KEY
    )
    zones = materialize_bucketed(
        demographics.select(KEY, "zona").filter("zona IS NOT NULL"), KEY
    )
    job = PrevalenceJob(
        spark, resolve_output_folder(spark, output_dir, "prevalence"), zones, LABEL
    )
    return replay(job, load_collection(spark, data_dir, "clinicos"))


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each model's daily test errors as scores arrive, handling late and duplicate scores."""
    job = DailyMetrics(
        spark, resolve_output_folder(spark, output_dir, "daily-metrics"), KEY
    )
    return replay(job, read_scores(spark, data_dir))


def stream_threshold_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model's best decision threshold as validation scores arrive."""
    job = ThresholdTuning(
        spark, resolve_output_folder(spark, output_dir, "threshold-tuning"), KEY
    )
    return replay(job, read_scores(spark, data_dir))
