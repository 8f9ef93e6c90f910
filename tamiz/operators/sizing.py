"""Table size estimation and repartitioning helpers that balance work across tasks."""

import math

from pyspark.sql import DataFrame, SparkSession

SMALL_BYTES_SETTING = "spark.tamiz.smallInputBytes"
TASK_ROWS_SETTING = "spark.tamiz.taskRows"
DEFAULT_SMALL_BYTES = 16 * 1024 * 1024
DEFAULT_TASK_ROWS = 250_000

# Maximum number of slices per table, which also bounds the size of any per-slice metadata table.
MAX_SLICES = 50_000
MAX_SMALL_TASKS = 32


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size is below the small-table threshold. Triggers no job; unknown sizes count as large."""
    threshold_bytes = int(
        df.sparkSession.conf.get(SMALL_BYTES_SETTING, str(DEFAULT_SMALL_BYTES))
    )
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_sizes = (
        plan_leaves.apply(i).computeStats().sizeInBytes()
        for i in range(plan_leaves.size())
    )
    return sum(int(str(size)) for size in leaf_sizes) < threshold_bytes


def task_rows(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the maximum number of rows from one group that a task should process, for a table of `total_rows` rows."""
    return max(
        int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))),
        total_rows // MAX_SLICES,
    )


def get_small_table_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a small table."""
    return min(spark.sparkContext.defaultParallelism, MAX_SMALL_TASKS)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small table to parallelize expensive work; based on size alone it would run in a single task."""
    return (
        df.repartition(get_small_table_task_count(df.sparkSession), *keys)
        if is_small(df)
        else df
    )


def repartition_for_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table of any size by `key` into a multiple of the core count to balance expensive work. Triggers a count."""
    spark, row_count = df.sparkSession, df.count()
    num_cores = spark.sparkContext.defaultParallelism
    return df.repartition(
        num_cores
        * max(1, math.ceil(row_count / (num_cores * task_rows(spark, row_count)))),
        key,
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin so that all partitions have roughly the same number of rows."""
    spark = df.sparkSession
    if not df.isStreaming and is_small(df):
        return df.repartition(get_small_table_task_count(spark))
    return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its value in `count_column`, which must be positive. Large counts are split across tasks."""
    max_task_rows = task_rows(df.sparkSession)
    chunks_df = df.selectExpr(
        "*", f"explode(sequence({count_column}, 1, -{max_task_rows})) AS _left"
    )
    repeated_df = repartition_evenly(chunks_df).selectExpr(
        "*", f"explode(sequence(1, least(_left, {max_task_rows}))) AS _copy"
    )
    return repeated_df.drop(count_column, "_left", "_copy")
