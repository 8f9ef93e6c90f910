"""Tests for micro-batch replay when a streaming job fails after writing a batch but before committing it."""

import pytest
from pyspark.errors import StreamingQueryException

from tamiz.dictionary import SCHEMA
from tamiz.plans import streams
from tamiz.streaming.deliveries import FileIngest
from tamiz.streaming.job import StreamJob
from tests.odd_tables import write_deliveries
from tests.support import assert_same_table, run_reference_sql


@pytest.fixture
def published_batches(monkeypatch) -> list[int]:
    """Make each job fail once after publishing its second batch, then restart it. Return the published batch IDs."""
    batch_ids, original_start = [], StreamJob.start

    def start_with_one_failure(job, stream):
        def publish(changed, batch_id):
            type(job).publish(job, changed, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise RuntimeError("lost before the commit")

        job.publish = publish
        if batch_ids == [0]:
            with pytest.raises(StreamingQueryException, match="lost before the commit"):
                original_start(job, stream).awaitTermination()
        return original_start(job, stream)

    monkeypatch.setattr(StreamJob, "start", start_with_one_failure)
    return batch_ids


def test_replayed_batch_is_appended_exactly_once(
    spark, odd, tmp_path, published_batches
):
    expected = run_reference_sql("stream_file_ingest", odd)
    assert_same_table(streams.stream_file_ingest(spark, odd, str(tmp_path)), expected)
    assert published_batches == [0, 1, 1, 2]
    job = FileIngest(spark, str(tmp_path), SCHEMA)
    totals = expected.to_pandas().groupby("coleccion").sum(numeric_only=True)
    assert {
        name: job.table(f"tables/{name}").count() for name in SCHEMA.collections
    } == totals.good.to_dict()
    assert (
        job.table("quarantine").count() == totals.malformed.sum() + totals.invalid.sum()
    )


@pytest.mark.parametrize(
    "job", [streams.stream_file_ingest, streams.stream_cohort_assembly]
)
def test_empty_stream_returns_empty_result(spark, tmp_path, job):
    write_deliveries(tmp_path, [])
    assert job(spark, str(tmp_path)).isEmpty()
