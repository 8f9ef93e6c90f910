"""Skew-resistant stream deduplication.

A plain `dropDuplicates` would shuffle every duplicate of a row to the same task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tamiz.operators.shaping import derive, summarize


def deduplicate_rows(stream: DataFrame) -> DataFrame:
    """Emit each distinct row in the micro-batch where it first arrives. State holds whole rows, so keep them narrow.

    Using an aggregation lets each task combine its duplicates before the shuffle. All rows in a batch get
    the same timestamp, even on replay, so a row is new if its minimum and maximum timestamps are equal.
    """
    timestamped = derive(stream, _batch_time="current_timestamp()")
    return (
        summarize(
            timestamped, stream.columns, _new="min(_batch_time) = max(_batch_time)"
        )
        .filter("_new")
        .drop("_new")
    )


def deduplicate_by_key(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row seen for each key, storing only keys in state. Intended for few but large rows.

    Rows are first deduplicated per input partition, so a key's task receives at most one row from each.
    """
    partially_deduplicated = derive(
        stream, _partition="spark_partition_id()"
    ).dropDuplicates([*key, "_partition"])
    return partially_deduplicated.drop("_partition").dropDuplicates(list(key))
