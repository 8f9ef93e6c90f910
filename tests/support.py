"""Shared test helpers."""

import io
import os
from contextlib import AbstractContextManager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tamiz.operators.metrics import ranking_metrics
from tamiz.operators.sizing import SMALL_BYTES_SETTING, TASK_ROWS_SETTING
from tamiz.plans.statements import build_sql_query
from tamiz.session import override_settings


def sample_folder(scale: str) -> str:
    """Return the directory of sample tables for the given scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for a job or shared table in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return conn.sql(build_sql_query(name)).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within a tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i
                for i in range(len(actual_col))
                if actual_col[i].as_py() != expected_col[i].as_py()
            )
            raise AssertionError(
                f"{name}: {actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as plain tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def held_out_auc(scores_df: DataFrame) -> float:
    """Compute the ROC AUC on the test split."""
    return (
        ranking_metrics(scores_df.filter("split = 'test'"), ["split"]).first().auc_roc
    )


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_modification_times(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def force_large_input_mode(
    spark: SparkSession, task_rows: int = 20
) -> AbstractContextManager:
    """Force operators to use their large-input partitioning and salting, even on tiny tables."""
    return override_settings(
        spark, {SMALL_BYTES_SETTING: "0", TASK_ROWS_SETTING: str(task_rows)}
    )


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    table = pa.table(
        [column.cast(_normalize_type(column.type)) for column in table.columns],
        table.schema.names,
    )
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us", "UTC")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
