import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    words,
)


def run_pipeline_on_rows(spark, folder, rows, sources, toxicity_labels):
    docs = make_documents(spark, rows, sources).selectExpr(
        "*", "length(text) AS n_chars"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    label_columns = {
        "doc_id": pa.array(list(toxicity_labels), pa.int64()),
        "toxic": pa.array(list(toxicity_labels.values()), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), folder / "labels.parquet")
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    return [
        pq.read_table(path)
        for path in (folder / "documents.parquet", *sorted((folder / "out").iterdir()))
    ]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # The toxic terms and the password are synthetic test data.
    texts = [
        generate_text(n, 100) + (" grubwit snarkle" if n < 40 else "")
        for n in range(300)
    ]
    texts[50] += " password=hunter22"
    texts += [texts[60], replace_random_words(texts[61], 0, 1), *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (70, texts[70]), (None, "nameless")]
    sources = [
        "rare" if 40 <= n < 80 else None if n >= 260 else "common"
        for n in range(len(rows))
    ]
    labels = {n: int(n < 40) for n in range(0, 300, 2)} | {1: None}
    *tables, packed = run_pipeline_on_rows(spark, tmp_path, rows, sources, labels)

    assert all(table.schema.names == tables[0].schema.names for table in tables)
    _, non_toxic, deduplicated, redacted, mixed = (
        {row["doc_id"]: row for row in table.to_pylist()} for table in tables
    )
    assert set(non_toxic) == {*range(40, len(texts)), None}
    assert set(deduplicated) == set(non_toxic) - {300, 301, None} and tables[
        2
    ].num_rows == len(deduplicated)
    assert {n for n in deduplicated if redacted[n] != deduplicated[n]} == {50}
    assert redacted[50]["text"].endswith("password=[REDACTED]") and redacted[50][
        "n_chars"
    ] == len(redacted[50]["text"])
    word_counts = [
        sum(len(words(row["text"])) for row in stage.values())
        for stage in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(0.8 * word_counts[0], abs=300)
    assert sum(row["source"] == "rare" for row in mixed.values()) >= 38
    assert sorted(
        row["doc_id"] for row in packed.to_pylist() if row["piece"] == 0
    ) == sorted(mixed)


def test_empty_corpus_produces_empty_outputs(spark, tmp_path):
    assert [
        table.num_rows for table in run_pipeline_on_rows(spark, tmp_path, [], [], {})
    ] == [0] * 6
