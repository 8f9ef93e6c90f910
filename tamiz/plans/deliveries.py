"""Batch jobs that ingest and merge incremental CSV files delivered after the initial collections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamiz.dictionary import KEY, LAB_COLUMNS, SCHEMA
from tamiz.operators import cohort, deliveries, updates
from tamiz.session import run_concurrently
from tamiz.sources.inputs import read_collections, read_deliveries
from tamiz.sources.keyed_table import KeyedTable
from tamiz.sources.landing import land_deliveries, read_landed
from tamiz.sources.tables import write_parquet
from tamiz.sources.workspace import materialize, resolve_output_folder


def load_delivered_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lazy DataFrame of the patients with delivered records in all six collections."""
    records = deliveries.parse_records(read_deliveries(spark, data_dir), SCHEMA)
    return cohort.flatten_complete_patients(
        deliveries.get_latest_records(records, SCHEMA), SCHEMA
    )


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered files into typed tables, and count the valid and invalid records per file.

    Writes the files to `landing`, valid records to `tables/<collection>` and invalid records to `quarantine`.
    """
    folder = resolve_output_folder(spark, output_dir, "ingest")
    land_deliveries(read_deliveries(spark, data_dir), f"{folder}/landing")
    records = materialize(
        deliveries.parse_records(read_landed(spark, f"{folder}/landing"), SCHEMA)
    )
    tables = deliveries.record_tables(records, SCHEMA)
    run_concurrently(
        spark,
        [
            partial(write_parquet, table, f"{folder}/{name}")
            for name, table in tables.items()
        ],
    )
    return deliveries.summarise_files(records, KEY)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column names and types, to detect schema drift."""
    return deliveries.infer_types(read_deliveries(spark, data_dir))


def cohort_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a cohort from the delivered files only, using each patient's latest valid records.

    Writes `cohort`, `quarantine` (invalid records) and `incomplete_patients` (with their missing collections).
    """
    folder = resolve_output_folder(spark, output_dir, "delivered-cohort")
    records = materialize(
        deliveries.parse_records(read_deliveries(spark, data_dir), SCHEMA)
    )
    latest = materialize(deliveries.get_latest_records(records, SCHEMA))
    patients = cohort.flatten_complete_patients(latest, SCHEMA)
    incomplete = latest.selectExpr(
        KEY, f"{deliveries.missing_collections(SCHEMA)} AS missing"
    ).filter("missing != ''")
    run_concurrently(
        spark,
        [
            lambda: write_parquet(
                deliveries.bad_records(records), f"{folder}/quarantine"
            ),
            lambda: write_parquet(incomplete, f"{folder}/incomplete_patients"),
            lambda: cohort.check_complete(patients, KEY),
        ],
    )
    return write_parquet(patients, f"{folder}/cohort")


def upsert_lab_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert late-arriving and corrected lab records into the stored lab table, in batches of files.

    Stores the table in `labs` and invalid records in `quarantine`. Rerunning on the same folder
    upserts only records newer than the stored rows.
    """
    folder = resolve_output_folder(spark, output_dir, "labs")
    schema = SCHEMA.only("bioquimicos")
    initial_labs = updates.build_initial_table(
        cohort.merge_collections(read_collections(spark, data_dir, schema), schema)
    )
    lab_table = KeyedTable(spark, f"{folder}/labs", [KEY], initial_labs.schema)
    lab_files = read_deliveries(spark, data_dir).filter("coleccion = 'bioquimicos'")
    records, _ = run_concurrently(
        spark,
        [
            lambda: materialize(deliveries.parse_records(lab_files, schema)),
            lambda: lab_table.initialize(initial_labs),
        ],
    )

    invalid_records = deliveries.bad_records(records)
    KeyedTable(
        spark, f"{folder}/quarantine", ["file_id", "line"], invalid_records.schema
    ).upsert(invalid_records)
    valid_records = deliveries.good_records(records, schema, "bioquimicos")
    for batch in updates.split_into_file_batches(valid_records, batches):
        lab_table.upsert(updates.get_records_to_upsert(lab_table.read(), batch, KEY))
    return lab_table.read().select(KEY, *LAB_COLUMNS, "file_id", "action")


def refresh_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered records into the stored cohort and return the inserted or updated rows.

    The `cohort` table is initialized from the raw collections. A refresh with no changes writes nothing.
    """
    folder = resolve_output_folder(spark, output_dir, "refresh")
    base_records = cohort.group_collections_by_key(
        read_collections(spark, data_dir, SCHEMA), SCHEMA
    )
    delivered = deliveries.get_latest_records(
        deliveries.parse_records(read_deliveries(spark, data_dir), SCHEMA), SCHEMA
    )
    base_records, delivered = run_concurrently(
        spark, [partial(materialize, base_records), partial(materialize, delivered)]
    )

    initial_cohort = cohort.flatten_complete_patients(base_records, SCHEMA)
    cohort_table = KeyedTable(spark, f"{folder}/cohort", [KEY], initial_cohort.schema)
    cohort_table.initialize(initial_cohort)
    changes = materialize(
        updates.get_cohort_changes(cohort_table.read(), base_records, delivered, SCHEMA)
    )
    if not changes.isEmpty():
        cohort_table.upsert(changes.drop("change"))
    cohort.check_complete(cohort_table.read(), KEY)
    return changes
