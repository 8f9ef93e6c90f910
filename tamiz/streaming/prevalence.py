"""Streaming prevalence aggregation over clinical records."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import quote
from tamiz.operators.shaping import derive, summarize
from tamiz.sources.keyed_table import KeyedTable
from tamiz.streaming.copies import deduplicate_rows
from tamiz.streaming.job import StreamJob


class PrevalenceJob(StreamJob):
    """Maintains the positive rate per category value; a patient is positive if any of their records is.

    `patients` is a static table with two columns: a unique join key, then the category. Every micro-batch
    is joined to it, so a large table should be bucketed by the join key.
    """

    def __init__(
        self, spark: SparkSession, folder: str, patients: DataFrame, label: str
    ):
        super().__init__(spark, folder)
        self._patients, self._label = patients, label
        self._key, self._category = patients.columns
        schema = f"{quote(self._category)} string, n bigint, positives bigint, prevalence double"
        self._rates = KeyedTable(
            spark, f"{folder}/prevalence", [self._category], schema
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        # Each patient emits at most one 'seen' and one 'positive' fact, so counts never need to be retracted.
        facts_expr = f"CASE {quote(self._label)} WHEN 0 THEN array('seen') WHEN 1 THEN array('seen', 'positive') END"
        distinct_facts = deduplicate_rows(
            stream.selectExpr(quote(self._key), f"explode({facts_expr}) AS fact")
        )
        counts = summarize(
            distinct_facts.join(self._patients, self._key),
            [self._category],
            n="count_if(fact = 'seen')",
            positives="count_if(fact = 'positive')",
        )
        return derive(counts, prevalence="positives / n")

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rates.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._rates.read()
