"""Validate and profile the six raw collections, and merge them into the cohort."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.dictionary import COST_COLUMNS, KEY, SCHEMA
from tamiz.errors import DataCheckError
from tamiz.operators import cohort, raw_profile
from tamiz.operators.shaping import derive, union_by_name
from tamiz.session import run_concurrently
from tamiz.sources import files
from tamiz.sources.inputs import (
    read_collections_inferred,
    parse_collections,
    read_collections,
    read_export_pieces,
)
from tamiz.sources.landing import land_exports
from tamiz.sources.tables import sort_into_single_partition, write_csv, write_parquet
from tamiz.sources.workspace import materialize, resolve_output_folder


def load_collection(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one raw collection by name."""
    return read_collections(spark, data_dir, SCHEMA.only(name))[name]


def load_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort as a lazy DataFrame: patients with one distinct, valid row in every collection."""
    return cohort.merge_collections(read_collections(spark, data_dir, SCHEMA), SCHEMA)


def build_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate and merge the collections into one complete row per patient.

    Writes rejected rows and their reasons to `quarantine`, then `cohort_csv` once the checks
    pass. Strict mode fails if any CSV record is malformed or any patient is dropped.
    """
    folder = resolve_output_folder(spark, output_dir, "cohort")
    collections, malformed = parse_collections(spark, data_dir, SCHEMA)
    if strict and malformed and (example := union_by_name(malformed).first()):
        raise DataCheckError(
            f"a record of {example.coleccion} is malformed: {example.record!r}"
        )
    grouped = materialize(cohort.group_collections_by_key(collections, SCHEMA))
    malformed_with_reason = [derive(df, reason="'malformed'") for df in malformed]
    patients = cohort.flatten_complete_patients(grouped, SCHEMA)

    def validate_cohort() -> None:
        cohort.check_complete(
            patients, KEY, expected_rows=grouped.count() if strict else None
        )

    def write_quarantine() -> None:
        write_parquet(
            union_by_name(
                [
                    cohort.find_rejected_rows(collections, grouped, SCHEMA),
                    *malformed_with_reason,
                ]
            ),
            f"{folder}/quarantine",
        )

    run_concurrently(spark, [validate_cohort, write_quarantine])
    write_csv(patients, f"{folder}/cohort_csv")
    return patients


def collections_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build a validated cohort from another hospital's large CSV exports.

    Lands the files in `exports`, which the study and every other job accept as an input folder,
    then reads them to write `collection_summary` and the outputs of `build_cohort`.
    """
    folder = resolve_output_folder(spark, output_dir, "exports")
    exports_dir = f"{folder}/exports"
    land_exports(read_export_pieces(spark, data_dir), exports_dir)
    for name in SCHEMA.collections:
        files.make_folder(spark, f"{exports_dir}/{name}.csv")
    jobs = [
        lambda: build_cohort(spark, exports_dir, folder, strict),
        lambda: collection_summary(spark, exports_dir, folder),
    ]
    return run_concurrently(spark, jobs)[0]


def rejected_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the patients excluded from the cohort, with the collection and reason. Writes `rejected_patients`."""
    rejections = cohort.find_patient_faults(
        read_collections(spark, data_dir, SCHEMA), SCHEMA
    )
    return write_parquet(
        rejections,
        f"{resolve_output_folder(spark, output_dir, 'quarantine')}/rejected_patients",
    )


def join_integrity(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report whether directly joining the raw collections would drop or duplicate patients, or contain nulls."""
    return cohort.report_join_integrity(
        read_collections(spark, data_dir, SCHEMA), KEY, strict
    )


def collection_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the size and columns of each raw collection. Writes `collection_summary`."""
    summary = raw_profile.collection_summary(
        read_collections_inferred(spark, data_dir, SCHEMA.collections)
    )
    folder = resolve_output_folder(spark, output_dir, "collections")
    return write_csv(
        sort_into_single_partition(summary, "coleccion"), f"{folder}/collection_summary"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for the data dictionary: missing and invalid values, range and mean."""
    return raw_profile.column_profile(read_collections(spark, data_dir, SCHEMA), SCHEMA)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw column's approximate distinct count, to cheaply detect identifiers and constants."""
    return raw_profile.approx_distinct_values(read_collections(spark, data_dir, SCHEMA))


def parse_costs(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse the decimal-comma costs as numbers, flagging unparseable values."""
    costs = load_collection(spark, data_dir, "economicos").select(KEY, *COST_COLUMNS)
    return raw_profile.parse_decimal_comma(costs, COST_COLUMNS, strict)
