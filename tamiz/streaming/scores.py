"""Streaming jobs over model scores, with one input row per `run_id`, `modelo`, `split` and patient."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.time import utc_day
from tamiz.operators.metrics import BRIER, OUTCOMES, RATES, confusion_count_aggregates
from tamiz.operators.scores import filter_valid_scores
from tamiz.operators.shaping import derive, summarize
from tamiz.operators.thresholds import best_threshold, step_counts
from tamiz.sources.keyed_table import KeyedTable
from tamiz.streaming.copies import deduplicate_rows
from tamiz.streaming.job import StreamJob

_MODEL_KEY = ["run_id", "modelo"]
_MODEL_KEY_SCHEMA = "run_id bigint, modelo string"


class DailyMetrics(StreamJob):
    """Maintains test-split confusion counts, F1 and Brier score per model and UTC scoring day."""

    def __init__(self, spark: SparkSession, folder: str, key: str):
        super().__init__(spark, folder)
        self._key = key
        metric_fields = (
            "tn bigint, fp bigint, fn bigint, tp bigint, f1 double, brier double"
        )
        schema = f"{_MODEL_KEY_SCHEMA}, score_day date, {metric_fields}"
        self._metrics = KeyedTable(
            spark, f"{folder}/metrics", [*_MODEL_KEY, "score_day"], schema
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        scores = derive(
            _deduplicate_scores(stream, "test", self._key),
            score_day=utc_day("scored_at"),
        )
        daily_metrics = summarize(
            scores,
            [*_MODEL_KEY, "score_day"],
            **confusion_count_aggregates(),
            brier=BRIER,
        )
        return daily_metrics.selectExpr(
            *_MODEL_KEY, "score_day", *OUTCOMES, f"{RATES['f1']} AS f1", "brier"
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._metrics.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._metrics.read()


class ThresholdTuning(StreamJob):
    """Maintains each model's best validation threshold, computed from running counts per threshold grid step."""

    def __init__(self, spark: SparkSession, folder: str, key: str):
        super().__init__(spark, folder)
        self._key = key
        steps_schema = (
            f"{_MODEL_KEY_SCHEMA}, step int, negatives bigint, positives bigint"
        )
        thresholds_schema = (
            f"{_MODEL_KEY_SCHEMA}, n bigint, threshold double, val_f1 double"
        )
        self._steps = KeyedTable(
            spark, f"{folder}/steps", [*_MODEL_KEY, "step"], steps_schema
        )
        self._thresholds = KeyedTable(
            spark, f"{folder}/thresholds", _MODEL_KEY, thresholds_schema
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return step_counts(_deduplicate_scores(stream, "val", self._key), _MODEL_KEY)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_models = self._steps.upsert(batch_df).select(*_MODEL_KEY)
        self._thresholds.upsert(
            best_threshold(
                self._steps.read().join(updated_models, _MODEL_KEY, "left_semi"),
                _MODEL_KEY,
            )
        )

    def result(self) -> DataFrame:
        return self._thresholds.read()


def _deduplicate_scores(stream: DataFrame, split: str, key: str) -> DataFrame:
    valid_scores = filter_valid_scores(stream.filter(f"split = '{split}'"))
    return deduplicate_rows(
        valid_scores.select(*_MODEL_KEY, key, "label", "score", "scored_at")
    )
