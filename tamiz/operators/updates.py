"""Change detection for upserting delivered records into a stored table."""

from itertools import pairwise

from pyspark.sql import DataFrame

from tamiz.functions import sql
from tamiz.functions.sql import quote
from tamiz.operators.cohort import flatten_complete_patients
from tamiz.operators.deliveries import RECORD_ORDER
from tamiz.operators.shaping import derive, summarize
from tamiz.schema import CohortSchema


def build_initial_table(df: DataFrame) -> DataFrame:
    """Add the metadata columns that `get_records_to_upsert` maintains to rows that predate all deliveries."""
    return derive(
        df,
        exported_at="timestamp(NULL)",
        file_id="bigint(NULL)",
        line="int(NULL)",
        action="'kept'",
    )


def split_into_file_batches(records_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split records into disjoint batches by equal ranges of `hash(file_id)`, keeping each file in one batch."""
    hash_boundaries = [
        -(2**31) + 2**32 * i // num_batches for i in range(num_batches + 1)
    ]
    return [
        records_df.filter(f"hash(file_id) >= {low} AND hash(file_id) < {high}")
        for low, high in pairwise(hash_boundaries)
    ]


def get_records_to_upsert(
    stored_df: DataFrame, delivered_df: DataFrame, key: str
) -> DataFrame:
    """Return the latest delivered record for each key, if the key is new or the record is newer than the stored one.

    `action` is 'updated' if the key was in the initial table and 'inserted' otherwise. Stored rows
    retain their source metadata, so merging files is idempotent and order-independent.
    """
    order_expr = f"struct({sql.names(RECORD_ORDER)})"
    latest_df = summarize(
        delivered_df,
        [key],
        last=f"max_by(struct({sql.names(delivered_df.columns)}), {order_expr})",
    )
    stored_versions_df = stored_df.selectExpr(
        quote(key), f"{order_expr} AS stored_order", "action AS stored_action"
    )
    newer_df = (
        latest_df.select("last.*")
        .join(stored_versions_df, key, "left")
        .filter(f"stored_order IS NULL OR {order_expr} > stored_order")
    )
    action_expr = "IF(stored_action IN ('kept', 'updated'), 'updated', 'inserted')"
    return derive(newer_df, action=action_expr).drop("stored_order", "stored_action")


def get_cohort_changes(
    stored_df: DataFrame,
    accepted_df: DataFrame,
    delivered_df: DataFrame,
    schema: CohortSchema,
) -> DataFrame:
    """Return the cohort rows that deliveries add or modify, with `change` set to 'added' or 'changed'.

    `accepted_df` and `delivered_df` have one struct column per collection. A delivered struct overrides
    the accepted one, so a delivery can also add a patient previously excluded as incomplete.
    """
    coalesce_exprs = (
        f"coalesce(new.{quote(name)}, old.{quote(name)}) AS {quote(name)}"
        for name in schema.collections
    )
    joined_df = delivered_df.alias("new").join(
        accepted_df.alias("old"), schema.key, "left"
    )
    candidates_df = flatten_complete_patients(
        joined_df.selectExpr(quote(schema.key), *coalesce_exprs), schema
    )
    values_expr = f"struct({sql.names(field.name for field in schema.fields)})"
    comparison_df = candidates_df.join(
        stored_df.selectExpr(quote(schema.key), f"{values_expr} AS stored"),
        schema.key,
        "left",
    )
    changed_df = comparison_df.filter(f"NOT stored <=> {values_expr}")
    return derive(changed_df, change="IF(stored IS NULL, 'added', 'changed')").drop(
        "stored"
    )
