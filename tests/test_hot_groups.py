"""Tests for the operators that spread skewed keys across multiple tasks."""

import pytest
from pyspark.sql import functions as F

from tamiz.operators.correlation import rank_correlation_matrix
from tamiz.operators.features import count_flags_across_tables
from tamiz.operators.lookup import lookup_join
from tamiz.operators.metrics import classification_metrics
from tamiz.operators.ordered import (
    preceding_aggregate,
    sort_within_groups,
    group_aggregate,
    running_aggregate,
    with_midrank_sums,
)
from tamiz.operators.shaping import melt_levels
from tamiz.operators.sizing import is_small
from tamiz.session import override_settings
from tamiz.sources.inputs import read_scores
from tests.support import (
    assert_same_table,
    physical_plan,
    collect_sorted_rows,
    force_large_input_mode,
)


@pytest.fixture
def skewed(spark):
    """Return skewed data: a third of the rows in group 0, a single-row group, null keys and many small groups."""
    group_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id = 1 THEN -1 WHEN id % 100 = 2 THEN NULL ELSE id % 400 END"
    return spark.range(6_000).selectExpr(
        f"{group_expr} AS g", "md5(string(id)) AS position", "nullif(id % 7, 3) AS x"
    )


@pytest.mark.parametrize("direction", ["ASC", "DESC"])
def test_sliced_groups_match_native_window_functions(spark, skewed, direction):
    window = f"PARTITION BY g ORDER BY position {direction}"
    expected = skewed.selectExpr(
        "*",
        f"lead(x, 3) OVER ({window}) AS ahead",
        f"lag(x, 2) OVER ({window}) AS behind",
        f"sum(x) OVER ({window}) AS upto",
        f"min(x) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS low",
        "sum(x) OVER (PARTITION BY g) AS total",
    ).selectExpr("*", f"max(upto % 97) OVER ({window}) AS chained")
    with force_large_input_mode(spark, task_rows=50):
        groups = sort_within_groups(
            skewed, ["g"], ["position"], descending=direction == "DESC"
        )
        actual = (
            groups.shifted(ahead=("x", 3), behind=("x", -2))
            .totals(
                upto=running_aggregate("sum", "x"),
                low=preceding_aggregate("min", "x"),
                total=group_aggregate("sum", "x"),
            )
            .totals(chained=running_aggregate("max", "upto % 97"))
        )
        assert_same_table(actual.rows, expected)


def test_slice_size_stays_near_task_row_limit(spark, skewed):
    with force_large_input_mode(spark, task_rows=100):
        slice_counts = (
            sort_within_groups(skewed, ["g"], ["position"])
            .frame.groupBy("g", "_slice")
            .count()
        )
        assert slice_counts.agg(F.max("count")).first()[0] < 300


def test_midrank_sums_are_exact_and_spread_skewed_value_across_tasks(spark):
    df = spark.range(3_000).selectExpr(
        "id", "nullif(id % 2, 1) AS g", "double(IF(id % 3 = 0, id % 101, 50)) AS x"
    )
    expected = df.toPandas().sort_values("id").groupby("g", dropna=False).x.rank() - 0.5
    with force_large_input_mode(spark, task_rows=50), override_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        ranked = (
            with_midrank_sums(df, ["g"], "x", rank="1")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert list(ranked.sort_values("id")["rank"]) == list(expected)
    assert ranked.query("g == 0 and x == 50").task.value_counts().max() < 500


@pytest.mark.parametrize("task_rows", [50, 1_000])
def test_ranking_sorts_only_high_cardinality_columns(spark, task_rows):
    df = spark.range(600).selectExpr(
        "id", "id % 2 AS a", "id DIV 100 AS b", "sqrt(id * id % 401) AS c"
    )
    rho = df.toPandas().rank().corr()
    with force_large_input_mode(spark, task_rows):
        actual = rank_correlation_matrix(df, ["a", "b", "c"], "id")
        assert ("Join" in physical_plan(actual)) == (task_rows == 50)
        assert collect_sorted_rows(actual) == [
            (a, b, pytest.approx(rho[a][b], abs=1e-12)) for a, b in ("ab", "ac", "bc")
        ]


def test_scores_are_exploded_by_subgroup_after_shuffle(spark):
    columns = (
        "int(id % 7 < 2) AS label",
        "id % 97 / 97 AS score",
        "string(id % 3) AS a",
        "string(id % 5) AS b",
    )
    scores = spark.range(1_000).selectExpr("int(id < 20) AS g", *columns)
    melted = melt_levels(scores, ["a", "b"], "g", "label", "score")
    expected = classification_metrics(melted, ["g", "variable", "level"])
    with force_large_input_mode(spark, task_rows=100):
        actual = classification_metrics(scores, ["g"], subgroups=["a", "b"])
        plan = physical_plan(actual)
        assert "Exchange" not in plan[plan.index("Window") : plan.index("Generate")]
        assert_same_table(actual, expected)


def test_lookup_join_broadcasts_small_dimension(spark, skewed):
    dimension = spark.range(300).selectExpr("id AS g", "-id AS y")
    joined = lookup_join(skewed, dimension, ["g"])
    assert_same_table(joined, skewed.join(dimension, "g", "left"))
    assert "BroadcastHashJoin" in physical_plan(joined)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_spreads_hot_key_for_large_dimension(spark, how):
    facts = spark.range(6_000, numPartitions=60).selectExpr(
        "IF(id % 2 = 0, 0, id) AS g"
    )
    dimension = spark.range(3_000).selectExpr("id AS g", "-id AS y")
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with force_large_input_mode(spark, task_rows=50), override_settings(
        spark, shuffle_join_settings
    ):
        joined = lookup_join(facts, dimension, ["g"], how)
        assert_same_table(joined, facts.join(dimension, "g", how))
        hot_rows_per_task = joined.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("y") == 0).alias("n")
        )
        assert hot_rows_per_task.agg(F.max("n")).first()[0] < 1_000


def test_many_to_many_join_spreads_hot_key_across_tasks(spark):
    left, right = (
        spark.range(n).selectExpr("'hot' AS key", "int(id % 2) AS flag")
        for n in (300, 200)
    )
    with force_large_input_mode(spark, task_rows=700):
        joined = count_flags_across_tables(
            {"a": left, "b": right}, {"a": ["flag"], "b": ["flag"]}, "key"
        )
        assert collect_sorted_rows(joined.groupBy("a", "b").count()) == [
            (a, b, 15_000) for a in (0, 1) for b in (0, 1)
        ]
        assert (
            joined.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 10_000
        )


def test_is_small_requires_known_size(spark, sample):
    assert is_small(read_scores(spark, sample).distinct())
    assert not is_small(spark.sparkContext.parallelize([(1,)]).toDF("x int"))
