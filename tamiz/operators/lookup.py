"""A many-to-one lookup join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.sql import names
from tamiz.operators.shaping import derive, summarize
from tamiz.operators.sizing import is_small, task_rows
from tamiz.sources.workspace import materialize

MAX_BROADCAST_ROWS = 2_000_000


def lookup_join(
    fact_df: DataFrame, dimension_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a dimension table with unique join keys; `how` is left or inner.

    A small fact table uses a plain join. Otherwise the dimension is materialized to measure its size
    and broadcast if it fits. If it does not, a salted shuffle join spreads each hot key over a number
    of tasks proportional to its row count.
    """
    on = list(on)
    if is_small(fact_df):
        return fact_df.join(dimension_df, on, how)
    dimension_df = materialize(dimension_df)
    if is_small(dimension_df) and dimension_df.count() <= MAX_BROADCAST_ROWS:
        return fact_df.join(F.broadcast(dimension_df), on, how)
    return _salted_join(fact_df, dimension_df, on, how)


def _salted_join(
    fact_df: DataFrame, dimension_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    key_counts_df = materialize(summarize(fact_df, on, _rows="count(1)"))
    max_task_rows = task_rows(
        fact_df.sparkSession,
        key_counts_df.selectExpr("coalesce(sum(_rows), 0)").first()[0],
    )
    salt_counts_df = derive(
        key_counts_df, _salts=f"int(ceil(_rows / {max_task_rows}))"
    ).drop("_rows")
    # Each hot key accounts for more than 1 / MAX_SLICES of the fact rows, which bounds the broadcast size.
    hot_keys_df = F.broadcast(materialize(salt_counts_df.filter("_salts > 1")))
    # Hash the partition ID to spread exact duplicates; unlike a random salt, it is stable across task retries.
    salt_expr = (
        f"int(pmod(xxhash64(spark_partition_id(), {names(fact_df.columns)}), _salts))"
    )
    salted_df = derive(
        fact_df.join(hot_keys_df, on, "left"),
        _salt=f"IF(_salts IS NULL, 0, {salt_expr})",
    )
    replicated_df = derive(
        dimension_df.join(hot_keys_df, on, "left"),
        _salt="explode(sequence(0, coalesce(_salts, 1) - 1))",
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )
