"""A Parquet table with one row per key that supports upserts without rewriting unchanged rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tamiz.functions.sql import names
from tamiz.sources import files
from tamiz.sources.versions import Versions

MAX_PENDING_UPSERTS = 16


class KeyedTable:
    """A merge-on-read table: a snapshot plus subsequent upserts, resolved to the latest row per key.

    Upserts write only their own rows and are idempotent, which makes the table a safe sink for
    replayed micro-batches. Keys must not be null. Accumulated upserts are compacted into one, and
    the snapshot is rewritten only once their total size reaches the size of the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        schema: StructType | str,
    ):
        self._spark = spark
        self._versions = Versions(spark, root)
        self._key = list(key)
        self._schema = schema

    def initialize(self, rows: DataFrame) -> None:
        """Write the initial snapshot, unless the table already has a committed version."""
        if self._versions.newest() is None:
            self._write(rows, is_snapshot=True)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert or replace rows, which must be unique by key, and return them as read back from storage."""
        written_df = self._write(rows, is_snapshot=self._versions.newest() is None)
        snapshot_path, upsert_paths = self._state()
        if len(upsert_paths) >= MAX_PENDING_UPSERTS:
            snapshot_size, *upsert_sizes = (
                files.get_content_summary(self._spark, path)["bytes"]
                for path in [snapshot_path, *upsert_paths]
            )
            if sum(upsert_sizes) >= snapshot_size:
                self._write(self.read(), is_snapshot=True)
            else:
                self._write(
                    self._newest_rows(upsert_paths),
                    is_snapshot=False,
                    merges_since=snapshot_path.rpartition("/")[2],
                )
        return written_df

    def read(self) -> DataFrame:
        """Read the current state of the table. Later upserts do not affect the returned DataFrame."""
        snapshot_path, upsert_paths = self._state()
        if snapshot_path is None:
            return self._spark.createDataFrame([], self._schema)
        snapshot_df = self._scan(snapshot_path)
        if not upsert_paths:
            return snapshot_df
        return self._newest_rows(upsert_paths).unionByName(
            snapshot_df.join(self._scan(*upsert_paths), self._key, "left_anti")
        )

    def _newest_rows(self, upsert_paths: list[str]) -> DataFrame:
        changes = self._scan(*upsert_paths)
        # Version folders sort chronologically, so the maximum file path identifies a key's latest row.
        latest_row = F.expr(
            f"max_by(struct({names(changes.columns)}), _metadata.file_path) AS newest"
        )
        return changes.groupBy(*self._key).agg(latest_row).select("newest.*")

    def _state(self) -> tuple[str | None, list[str]]:
        upsert_paths = []
        for version in self._versions.newest_first():
            if version.note["snapshot"]:
                return version.path, upsert_paths
            upsert_paths.append(version.path)
            if snapshot_name := version.note.get("merges_since"):
                return f"{self._versions.root}/{snapshot_name}", upsert_paths
        return None, upsert_paths

    def _scan(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, rows: DataFrame, is_snapshot: bool, **metadata: str) -> DataFrame:
        path = self._versions.next_path()
        rows.write.parquet(path)
        return self._scan(
            self._versions.commit(path, snapshot=is_snapshot, **metadata).path
        )
