"""Streaming jobs that process delivered CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions import sql
from tamiz.functions.sql import literal, quote
from tamiz.functions.time import utc_day
from tamiz.models.trees import TreeEnsemble, with_unscaled_features
from tamiz.operators import deliveries
from tamiz.operators.cohort import flatten_complete_patients
from tamiz.operators.deliveries import STATUSES
from tamiz.operators.features import add_flag_counts
from tamiz.operators.scores import DEFAULT_THRESHOLD
from tamiz.operators.shaping import derive, union_by_name, summarize
from tamiz.operators.sizing import task_rows
from tamiz.schema import CohortSchema, FeatureSpec
from tamiz.session import run_concurrently
from tamiz.sources.keyed_table import KeyedTable
from tamiz.sources.tables import write_parquet
from tamiz.sources.versions import Versions
from tamiz.streaming.copies import deduplicate_by_key
from tamiz.streaming.job import StreamJob


class FileIngest(StreamJob):
    """Appends each file's records exactly once to typed tables or the quarantine, and maintains daily counts.

    All tables of a micro-batch are committed atomically, so a replayed batch is skipped if it was
    already committed and rewritten otherwise.
    """

    _COUNTS = "coleccion string, export_day date, files bigint, good bigint, malformed bigint, invalid bigint"

    def __init__(self, spark: SparkSession, folder: str, schema: CohortSchema):
        super().__init__(spark, folder)
        self._schema = schema
        self._batches = Versions(spark, f"{folder}/batches")

    def changes(self, stream: DataFrame) -> DataFrame:
        return deliveries.parse_records(
            deduplicate_by_key(stream, ["file_id"]), self._schema
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        records = batch_df.persist()
        try:
            # Even a skipped batch must be fully consumed for Spark to commit its state.
            num_partitions = records.count() // task_rows(self.spark) + 1
            last_batch = self._batches.newest()
            if last_batch is None or last_batch.note["batch_id"] < batch_id:
                self._append(records.coalesce(num_partitions), batch_id)
        finally:
            records.unpersist()

    def result(self) -> DataFrame:
        last_batch = self._batches.newest()
        return self.spark.read.schema(self._COUNTS).parquet(
            *([f"{last_batch.path}/daily_counts"] if last_batch else [])
        )

    def table(self, name: str) -> DataFrame:
        """Read all rows appended so far to `tables/<collection>` or `quarantine`."""
        return self.spark.read.parquet(*self._parts(name))

    def _append(self, records: DataFrame, batch_id: int) -> None:
        group_keys = ["coleccion", "export_day"]
        batch_counts = summarize(
            derive(records, export_day=utc_day("exported_at")),
            group_keys,
            files="count_if(status IS NULL)",
            **{status: f"count_if(status = '{status}')" for status in STATUSES},
        )
        # Each batch stores the running totals, so readers only need the latest batch.
        sum_exprs = {name: f"sum({name})" for name in ("files", *STATUSES)}
        total_counts = summarize(
            union_by_name([self.result(), batch_counts]), group_keys, **sum_exprs
        )
        tables = {
            **deliveries.record_tables(records, self._schema),
            "daily_counts": total_counts,
        }
        path = self._batches.next_path()
        run_concurrently(
            self.spark,
            [
                partial(write_parquet, table, f"{path}/{name}")
                for name, table in tables.items()
            ],
        )
        self._batches.commit(path, batch_id=batch_id)

    def _parts(self, name: str) -> list[str]:
        return [f"{batch.path}/{name}" for batch in self._batches.newest_first()]


class CohortAssembly(StreamJob):
    """Maintains one row per patient, tracking which collections have arrived and which are still missing."""

    _STATUS = (
        "collections int, missing string, first_at timestamp, complete_at timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str, schema: CohortSchema):
        super().__init__(spark, folder)
        self._schema = schema
        table_ddl = f"{quote(schema.key)} string, {self._STATUS}"
        self._status = KeyedTable(spark, f"{folder}/status", [schema.key], table_ddl)

    def changes(self, stream: DataFrame) -> DataFrame:
        schema = self._schema
        valid_records = deliveries.parse_records(stream, schema).filter(
            "status = 'good'"
        )
        first_arrivals = {
            name: f"min(IF(coleccion = {literal(name)}, exported_at, NULL))"
            for name in schema.collections
        }
        presence_checks = [f"{quote(name)} IS NOT NULL" for name in first_arrivals]
        return summarize(valid_records, [schema.key], **first_arrivals).selectExpr(
            quote(schema.key),
            f"{' + '.join(f'int({condition})' for condition in presence_checks)} AS collections",
            f"{deliveries.missing_collections(schema)} AS missing",
            f"least({sql.names(first_arrivals)}) AS first_at",
            f"IF({sql.all_of(presence_checks)}, greatest({sql.names(first_arrivals)}), NULL) AS complete_at",
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._status.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._status.read()


class PatientScreening(StreamJob):
    """Scores a patient once all collections have arrived, and rescores them on each new record."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: CohortSchema,
        spec: FeatureSpec,
        model: TreeEnsemble,
    ):
        super().__init__(spark, folder)
        self._schema = schema
        self._spec = spec
        self._model = model
        table_ddl = f"{quote(schema.key)} string, score double, flagged boolean, as_of timestamp"
        self._screening = KeyedTable(
            spark, f"{folder}/screening", [schema.key], table_ddl
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        latest_records = deliveries.get_latest_records(
            deliveries.parse_records(stream, self._schema), self._schema
        )
        patients = add_flag_counts(
            flatten_complete_patients(latest_records, self._schema, "as_of"),
            self._spec.derived,
        )
        scored = self._model.score(
            with_unscaled_features(patients, self._model.feature_names, self._spec)
        )
        return scored.selectExpr(
            quote(self._schema.key),
            "score",
            f"score >= {DEFAULT_THRESHOLD} AS flagged",
            "as_of",
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._screening.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._screening.read()
