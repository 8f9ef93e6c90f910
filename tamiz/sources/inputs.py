"""Readers for the input tables. Schemas are explicit, so opening a table does not trigger a Spark job."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import literal
from tamiz.schema import CohortSchema
from tamiz.session import map_concurrently
from tamiz.sources import files
from tamiz.sources.exports import (
    MALFORMED_COLUMN,
    read_csv_export,
    read_records,
    filter_well_formed,
)
from tamiz.sources.workspace import materialize

DELIVERY_SCHEMA = "file_id bigint, coleccion string, file_name string, exported_at timestamp, content string"
EXPORT_SCHEMA = "export_id bigint, coleccion string, piece int, content string"
SCORE_SCHEMA = """run_id bigint, modelo string, split string, paciente_id string, label int, score double,
    scored_at timestamp"""
TRAINING_LOG_SCHEMA = """run_id bigint, epoch int, loss double, val_loss double, accuracy double,
    val_accuracy double, auc double, val_auc double"""
TREE_SCHEMA = """tree_id bigint, modelo string, nodes array<struct<feature: string, threshold: double,
    left_child: int, right_child: int, gain: double, cover: double, value: double>>"""


def read_collections(
    spark: SparkSession, data_dir: str, schema: CohortSchema
) -> dict[str, DataFrame]:
    """Read the raw collections, keyed by name.

    Each is read from `<name>.parquet`, falling back to the single CSV file or folder whose name ends
    in `<name>.csv` (case-insensitive). Malformed CSV records are dropped.
    """
    collections = {}
    for name in schema.collections:
        path = _find_collection_path(spark, data_dir, name)
        if _is_csv_export(path):
            collections[name] = filter_well_formed(
                _read_export_records(spark, path, schema, name)
            )
        else:
            collections[name] = spark.read.schema(schema.ddl(name)).parquet(path)
    return collections


def parse_collections(
    spark: SparkSession, data_dir: str, schema: CohortSchema
) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """Like `read_collections`, but materialize CSV exports and also return malformed lines (`coleccion`, `record`)."""
    export_paths = {
        name: path
        for name in schema.collections
        if _is_csv_export(path := _find_collection_path(spark, data_dir, name))
    }
    parsed = map_concurrently(
        spark,
        lambda name: materialize(
            _read_export_records(spark, export_paths[name], schema, name)
        ),
        export_paths,
    )
    tables = read_collections(
        spark, data_dir, schema.only(*(schema.collections.keys() - export_paths.keys()))
    )
    malformed = [
        records.selectExpr(
            f"{literal(name)} AS coleccion", f"{MALFORMED_COLUMN} AS record"
        ).filter("record IS NOT NULL")
        for name, records in parsed.items()
    ]
    tables |= {name: filter_well_formed(records) for name, records in parsed.items()}
    return {name: tables[name] for name in schema.collections}, malformed


def get_collection_summaries(
    spark: SparkSession, data_dir: str, names: Collection[str]
) -> dict[str, dict[str, int]]:
    """Return each collection's file count and total bytes, used for change detection."""
    return {
        name: files.get_content_summary(
            spark, _find_collection_path(spark, data_dir, name)
        )
        for name in names
    }


def read_collections_inferred(
    spark: SparkSession, data_dir: str, names: Collection[str]
) -> dict[str, DataFrame]:
    """Like `read_collections`, but infer the columns from the files."""

    def read_collection(name: str) -> DataFrame:
        path = _find_collection_path(spark, data_dir, name)
        return (
            read_csv_export(spark, path, infer_types=False)
            if _is_csv_export(path)
            else spark.read.parquet(path)
        )

    return map_concurrently(spark, read_collection, names)


def read_export_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the large CSV exports from another hospital, one file chunk per row."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{data_dir}/exportaciones.parquet")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files delivered after the initial collections, one whole file per row."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{data_dir}/ficheros.parquet")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores stored by previous study runs."""
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{data_dir}/predicciones.parquet")


def read_training_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-epoch logs of previous neural network training runs."""
    return spark.read.schema(TRAINING_LOG_SCHEMA).parquet(
        f"{data_dir}/historial.parquet"
    )


def read_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved tree ensembles, one tree per row."""
    return spark.read.schema(TREE_SCHEMA).parquet(f"{data_dir}/arboles.parquet")


def _find_collection_path(spark: SparkSession, data_dir: str, name: str) -> str:
    if files.exists(spark, f"{data_dir}/{name}.parquet"):
        return f"{data_dir}/{name}.parquet"
    matches = [
        entry
        for entry in files.children(spark, data_dir)
        if entry.lower().endswith(f"{name}.csv")
    ]
    if len(matches) != 1:
        raise FileNotFoundError(
            f"{data_dir} must hold {name}.parquet or one *{name}.csv, not {matches}"
        )
    return f"{data_dir}/{matches[0]}"


def _is_csv_export(path: str) -> bool:
    return not path.endswith(".parquet")


def _read_export_records(
    spark: SparkSession, path: str, schema: CohortSchema, name: str
) -> DataFrame:
    return read_records(
        spark, path, {field.name: field.raw_type for field in schema.keyed_fields(name)}
    )
