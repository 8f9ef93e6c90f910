"""Backfill a streaming job from a stored table."""

from pyspark.sql import DataFrame

from tamiz.operators.shaping import derive
from tamiz.sources import files
from tamiz.streaming.job import StreamJob


def replay(job: StreamJob, df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay all rows of `df` through the job's `inbox` directory in batches and return the job's result.

    No job depends on arrival order, so rows are assigned to batches at random, which keeps batch sizes
    balanced regardless of key skew. The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = job.spark
    inbox_dir = f"{job.folder}/inbox"
    scratch = files.ScratchFolder(spark, job.folder)
    staging_dir = f"{scratch.path}/rows"
    derive(df, batch=f"int(rand(0) * {num_batches})").write.partitionBy(
        "batch"
    ).parquet(staging_dir)
    files.make_folder(spark, inbox_dir)
    stream = spark.readStream.schema(df.schema).parquet(
        inbox_dir, recursiveFileLookup=True
    )
    pending_batches = [
        name for name in files.children(spark, staging_dir) if name.startswith("batch=")
    ]
    for batch_index, name in enumerate(
        pending_batches, len(files.children(spark, inbox_dir))
    ):
        files.move(spark, f"{staging_dir}/{name}", f"{inbox_dir}/{batch_index:06d}")
        job.start(stream).awaitTermination()
    scratch.release()
    return job.result()
