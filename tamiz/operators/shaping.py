"""DataFrame transformation and reshaping helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions import sql
from tamiz.functions.sql import literal, quote


def derive(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return frame.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def summarize(
    frame: DataFrame, group: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by the `group` columns and compute aggregates given as SQL expressions."""
    return frame.groupBy(*group).agg(
        *(
            F.expr(f"{expression} AS {quote(name)}")
            for name, expression in aggregates.items()
        )
    )


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def melt(
    frame: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str],
    value_name: str,
    value_type: str,
) -> DataFrame:
    """Unpivot `columns` to long format: `id_columns`, `variable`, and a `value_name` column cast to `value_type`."""
    row_exprs = (
        {
            "variable": literal(column),
            value_name: f"CAST({quote(column)} AS {value_type})",
        }
        for column in columns
    )
    return frame.selectExpr(*map(quote, id_columns), sql.rows(row_exprs))


def melt_values(
    frame: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot numeric columns to `id_columns`, `variable` and a double `value`."""
    return melt(frame, columns, id_columns, "value", "double")


def melt_levels(
    frame: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot categorical columns to `id_columns`, `variable` and a string `level`."""
    return melt(frame, columns, id_columns, "level", "string")


def create_literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, sql.Scalar]]
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata records, using SQL literals to avoid a Python worker."""
    row_exprs = (
        {name: literal(value) for name, value in record.items()} for record in records
    )
    return spark.range(1, numPartitions=1).selectExpr(sql.rows(row_exprs))


def aggregate_by_variable(
    long_df: DataFrame, variables: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Aggregate a long-format table by `variable`, including variables that have no input rows."""
    placeholders_df = create_literal_table(
        long_df.sparkSession, ({"variable": name} for name in variables)
    )
    return summarize(
        union_by_name([long_df, placeholders_df]), ["variable"], **aggregates
    )


def with_rank(
    report_df: DataFrame, order_by: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add `rank`, the 1-based row number within each group. Only for small groups, such as one row per model."""
    partition_clause = f"PARTITION BY {sql.names(group)}" if group else ""
    return derive(
        report_df, rank=f"row_number() OVER ({partition_clause} ORDER BY {order_by})"
    )
