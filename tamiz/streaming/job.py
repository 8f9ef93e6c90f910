"""Base class for streaming jobs: a directory for the checkpoint and output tables, and shared startup logic."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tamiz.session import override_settings

# Defaults for every streaming query; values set on the session take precedence.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark rejects chained aggregations because a watermark may drop rows between them; these jobs use no watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


class StreamJob(ABC):
    """A streaming query that incrementally updates tables in one directory and resumes from its checkpoint there.

    No watermark is set, because late or duplicate rows must be counted exactly once regardless of delay.
    State therefore grows with the number of distinct keys and is stored off-heap in RocksDB. The number of
    state partitions is fixed by `spark.sql.shuffle.partitions` when the job first starts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Return a streaming DataFrame of new or updated rows."""

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes. Must be idempotent, as the batch is retried after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. The default trigger processes all available data and then stops."""
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.publish)
        )
        writer = writer.trigger(**trigger or {"availableNow": True})
        with override_settings(
            self.spark,
            {
                name: self.spark.conf.get(name, value)
                for name, value in STREAM_SETTINGS.items()
            },
        ):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")
