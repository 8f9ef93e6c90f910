"""Model input data: the key column, `split`, `label`, the training `weight` and the `features` array."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tamiz.errors import DataCheckError
from tamiz.operators.shaping import derive
from tamiz.sources.workspace import checkpointed

TRAINING_TASKS_SETTING = "spark.tamiz.trainingTasks"
# A shard of this many feature values takes 200 MB.
MAX_SHARD_CELLS = 50_000_000


@dataclass(frozen=True)
class Dataset:
    """The rows of all splits, with the feature names and the class counts of the training split."""

    rows: DataFrame
    key: str
    feature_names: list[str]
    negatives: int
    positives: int

    def __post_init__(self) -> None:
        if not (self.negatives and self.positives):
            raise DataCheckError(
                f"train lacks a class: {self.negatives} negatives, {self.positives} positives"
            )

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter("split = 'train'")

    @property
    def held_out(self) -> DataFrame:
        """The validation and test rows."""
        return self.rows.filter("split != 'train'")

    @property
    def train_size(self) -> int:
        """The number of training rows, which is also the sum of their balanced weights."""
        return self.negatives + self.positives

    @property
    def positive_weight(self) -> float:
        """The positive class weight that balances the two classes."""
        return self.negatives / self.positives

    def shards(self, min_rows: int) -> int:
        """Return the number of shards for a training pass, where a task needs `min_rows` rows to justify its overhead.

        The count scales with the cluster's cores. Random sampling is done per shard, so set
        `spark.tamiz.trainingTasks` to get the same model on clusters of different sizes.
        """
        spark = self.rows.sparkSession
        n_tasks = int(
            spark.conf.get(
                TRAINING_TASKS_SETTING, str(spark.sparkContext.defaultParallelism)
            )
        )
        min_shards_for_memory = (
            self.train_size * len(self.feature_names) / MAX_SHARD_CELLS
        )
        return math.ceil(
            max(2, min(n_tasks, self.train_size / min_rows), min_shards_for_memory)
        )

    def sharded(self, df: DataFrame, n_shards: int) -> DataFrame:
        """Repartition and sort rows by key, so that training does not depend on the input's physical layout.

        Features are cast to single precision. This also discards their low-order bits, which vary with
        the scaler's summation order and could be enough to change a tree split.
        """
        float_df = derive(df, features="CAST(features AS array<float>)")
        return float_df.repartition(n_shards, self.key).sortWithinPartitions(self.key)

    def vectors(
        self, df: DataFrame, n_shards: int
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager for sharded rows in MLlib format, checkpointed to keep task serialisation cheap.

        The assembler uses a sparse vector when that is smaller, as it is with many indicator features.
        """
        dense_df = self.sharded(df, n_shards).select(
            "label", "weight", array_to_vector("features").alias("dense")
        )
        annotated_df = dense_df.withMetadata(
            "dense", {"ml_attr": {"num_attrs": len(self.feature_names)}}
        )
        assembled_df = VectorAssembler(
            inputCols=["dense"], outputCol="features"
        ).transform(annotated_df)
        return checkpointed(assembled_df.drop("dense").withMetadata("features", {}))


def feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert a batch of feature arrays to a matrix of shape (rows, features)."""
    return features.flatten().to_numpy().reshape(len(features), -1)
