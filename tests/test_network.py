import math
import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD, cloudpickle
from tamiz.models import shards
from tamiz.operators.metrics import ranking_metrics
from tamiz.sources import files


def test_shared_state_is_weighted_mean_after_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(shards, "FAN_IN", 2)
    monkeypatch.setattr(shards, "MAX_CHAINED_PASSES", 2)
    df = spark.range(30, numPartitions=5).selectExpr("id", "id DIV 10 AS turn")

    def add_mean(state, batches):
        ids = np.concatenate([batch["id"] for batch in batches])
        return np.array([len(ids), ids.sum()], float), state + ids.mean()

    with shards.AveragingShards(
        df, "turn", np.zeros(1, np.float32)
    ) as averaging_shards:
        for round_index in range(3):
            assert averaging_shards.sum(add_mean, f"turn = {round_index}").tolist() == [
                10,
                45 + 100 * round_index,
            ]
            averaging_shards._shared.unpersist(blocking=True)
        assert averaging_shards.fetch_state().tolist() == [4.5 + 14.5 + 24.5]


def test_repeated_passes_do_not_collect_state_and_keep_one_checkpoint(
    spark, monkeypatch
):
    collected, original_collect = [], RDD.collect

    def spy_collect(rdd):
        collected.append(original_collect(rdd))
        return collected[-1]

    def add_one(state, batches):
        return np.array([sum(map(len, batches))], float), state + 1

    monkeypatch.setattr(shards, "MAX_CHAINED_PASSES", 2)
    monkeypatch.setattr(RDD, "collect", spy_collect)
    df = spark.range(4, numPartitions=2).selectExpr("0L AS turn")
    initial_state = np.zeros(10_000, np.float32)
    with shards.AveragingShards(df, "turn", initial_state) as averaging_shards:
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
        initial_checkpoints = set(files.children(spark, checkpoint_dir))
        for _ in range(7):
            averaging_shards.sum(add_one)
            averaging_shards._shared.unpersist(blocking=True)
        assert len(cloudpickle.dumps(collected)) < initial_state.nbytes
        assert (
            len(set(files.children(spark, checkpoint_dir)) - initial_checkpoints) == 1
        )
        np.testing.assert_array_equal(averaging_shards.fetch_state(), initial_state + 7)
    assert set(files.children(spark, checkpoint_dir)) < initial_checkpoints


def test_each_round_reuses_its_rdd_across_epochs(spark, monkeypatch):
    rdd_ids, original_cartesian = [], RDD.cartesian

    def spy_cartesian(rdd, state):
        rdd_ids.append(rdd.id())
        return original_cartesian(rdd, state)

    def count_rows(state, batches):
        return np.array([sum(map(len, batches))], float), state

    monkeypatch.setattr(RDD, "cartesian", spy_cartesian)
    df = spark.range(5, numPartitions=2).selectExpr("id % 2 AS turn")
    with shards.AveragingShards(
        df, "turn", np.zeros(1, np.float32)
    ) as averaging_shards:
        assert [
            averaging_shards.sum(count_rows, f"turn = {round_index}")[0]
            for round_index in (0, 1, 0, 1)
        ] == [3, 2, 3, 2]
    assert rdd_ids[:2] == rdd_ids[2:]
