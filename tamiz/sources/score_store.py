"""Storage for model scores, so that evaluations can be rerun without the model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.sources.tables import write_parquet
from tamiz.sources.versions import Versions


class ScoreStore:
    """Versioned scores, partitioned by `modelo` and `split` to allow partition pruning."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = Versions(spark, root)

    def write(self, scores: DataFrame) -> None:
        """Write scores, superseding all previous scores for the same models. Other models are unaffected."""
        path = self._versions.next_path()
        written_df = write_parquet(scores, path, partition_by=["modelo", "split"])
        models = [
            row.modelo for row in written_df.select("modelo").distinct().collect()
        ]
        self._versions.commit(
            path,
            models=sorted(models),
            schema=written_df.schema.toDDL(),
            columns=written_df.columns,
        )

    def read(self) -> DataFrame:
        """Read the latest scores for each model."""
        score_dfs, seen_models = [], set()
        for version in self._versions.newest_first():
            models = set(version.note["models"]) - seen_models
            seen_models |= models
            if models or not score_dfs:
                version_df = self._spark.read.schema(version.note["schema"]).parquet(
                    version.path
                )
                score_dfs.append(
                    version_df.filter(F.col("modelo").isin(*models)).select(
                        *version.note["columns"]
                    )
                )
        if not score_dfs:
            raise FileNotFoundError(f"no scores are stored in {self._versions.root}")
        return reduce(DataFrame.unionByName, score_dfs)
