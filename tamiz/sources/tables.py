"""Parquet, CSV and JSON table I/O. Writers fail if the path exists and return the table read back from storage."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tamiz.functions.sql import quote
from tamiz.functions.stats import REPORT_DECIMALS
from tamiz.session import run_concurrently

# Escape quotes by doubling them and disable trimming, so that any string survives a round trip.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default `nullValue`, the reader would also parse a quoted empty string as null.
_NULL_SENTINEL = "\uffff\ufffe"


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, optionally partitioned by the given columns."""
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .selectExpr(*map(quote, frame.columns))
    )


def write_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write a CSV table with a header."""
    frame.write.csv(path, lineSep="\n", **CSV_DIALECT)
    return read_csv(frame.sparkSession, path, frame.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table written by `write_csv`. Without a schema, all columns are strings."""
    options = {
        "lineSep": "\n",
        "multiLine": True,
        "nullValue": _NULL_SENTINEL,
        "mode": "FAILFAST",
    }
    return spark.read.csv(path, schema, **options, **CSV_DIALECT)


def write_json(frame: DataFrame, path: str) -> DataFrame:
    """Write a table as JSON Lines."""
    frame.write.json(path, ignoreNullFields=False)
    return frame.sparkSession.read.json(path, frame.schema, mode="FAILFAST")


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each report as a CSV table to `<folder>/<name>`."""
    run_concurrently(
        spark,
        [
            partial(write_csv, report, f"{folder}/{name}")
            for name, report in reports.items()
        ],
    )


def sort_into_single_partition(
    report: DataFrame, sort_column: str, ascending: bool = True
) -> DataFrame:
    """Sort a report into a single partition. Use only for reports of bounded size, such as one row per column."""
    return report.repartition(1).sortWithinPartitions(sort_column, ascending=ascending)


def round_doubles(frame: DataFrame, decimals: int = REPORT_DECIMALS) -> DataFrame:
    """Round every double column for display."""
    return frame.selectExpr(
        *(
            (
                f"bround({quote(name)}, {decimals}) AS {quote(name)}"
                if dtype == "double"
                else quote(name)
            )
            for name, dtype in frame.dtypes
        )
    )
