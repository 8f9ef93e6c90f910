"""Intermediate tables and default output folders, on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tamiz.session import override_settings
from tamiz.sources import files
from tamiz.sources.tables import write_parquet

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# The folder of the innermost active `ScratchScope`.
_ACTIVE_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar(
    "open_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured in `spark.checkpoint.dir`. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tamiz-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path for the job under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the innermost `ScratchScope` exits or, if none is active, at shutdown."""
    return _new_unique_path(spark, _ACTIVE_SCRATCH_FOLDER.get())


def _new_unique_path(spark: SparkSession, folder: str | None) -> str:
    return f"{folder or files.ScratchFolder(spark, get_shared_folder(spark)).path}/{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that it can be reused without recomputation.

    The rows are written to a Parquet table in the shared folder, so they survive executor loss and
    readers benefit from column pruning. The table has the same lifetime as a `new_scratch_path`.
    """
    return write_parquet(frame, new_scratch_path(frame.sparkSession))


def materialize_bucketed(frame: DataFrame, key: str) -> DataFrame:
    """Like `materialize`, but bucketed by `key`, so that joins on that key do not shuffle it again."""
    spark = frame.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_scratch_path(spark)
    frame.repartition(num_buckets, key).write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=path
    )
    bucketed_df = spark.table(table_name)
    # The DataFrame has already resolved the bucket spec, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


class ScratchScope:
    """A context manager that deletes all intermediate tables created within it on exit.

    A table's shuffle files are cleaned up as soon as it is written, so peak disk usage is that of
    the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def __enter__(self) -> Self:
        self._folder = files.ScratchFolder(self.spark, get_shared_folder(self.spark))
        self._enclosing = _ACTIVE_SCRATCH_FOLDER.get()
        _ACTIVE_SCRATCH_FOLDER.set(self._folder.path)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _ACTIVE_SCRATCH_FOLDER.set(self._enclosing)
        self._folder.release()

    def table(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame for reuse within this scope."""
        return self._write(frame, self._folder.path)

    def result(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame that must outlive this scope."""
        return self._write(frame, self._enclosing)

    def _write(self, frame: DataFrame, folder: str | None) -> DataFrame:
        with override_settings(self.spark, _SHUFFLE_CLEANUP_SETTINGS):
            return write_parquet(frame, _new_unique_path(self.spark, folder))


@contextmanager
def checkpointed(frame: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a DataFrame for a `with` block, preserving partitioning and row order as seeded training requires."""
    get_shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    try:
        yield checkpointed_df
    finally:
        release_checkpoint(
            frame.sparkSession, checkpointed_df._jdf.logicalPlan().rdd().id()
        )


def release_checkpoint(spark: SparkSession, rdd_id: int) -> None:
    """Delete the checkpoint files that this session wrote for an RDD."""
    # Spark's ContextCleaner would otherwise wait for garbage collection, and by default never deletes checkpoints.
    cleaner = spark._jsc.sc().cleaner()
    if cleaner.isDefined():
        cleaner.get().doCleanCheckpoint(rdd_id)
