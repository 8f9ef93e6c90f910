import random
import zlib

import pytest

from tamiz.llm import jobs
from tamiz.llm.toxicity import (
    TrainingLimits,
    estimate_prior_lower_bound,
    drop_toxic,
    train_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import collect_sorted_rows, sample_folder


def make_toxic_text(seed, length=60):
    # The insults are synthetic test data.
    rng = random.Random(seed)
    insults = (
        rng.choice(["Grubwit", "snarkle!", f"blorg{rng.randrange(999)}"])
        for _ in range(2 + length // 50)
    )
    return " ".join([generate_text(seed, length), *insults])


@pytest.fixture(
    scope="module",
    params=[TrainingLimits(), TrainingLimits(positives=30, unlabelled=400, lexicon=20)],
)
def model(request, spark):
    rows = [
        (n, make_toxic_text(n) if n < 150 else generate_text(n, 60))
        for n in range(1000)
    ] + list(enumerate(EDGE_CASE_TEXTS, 2000))
    positives_df = spark.createDataFrame(
        [(n,) for n in (*range(50), 0, None, 5000, 2000)], "doc_id long"
    )
    return train_toxicity(
        make_documents(spark, [*rows, rows[0], (None, "nameless")]),
        positives_df,
        0.14,
        request.param,
    )


def test_drops_unseen_toxic_texts_when_most_positives_are_unlabelled(spark, model):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(-n, 5 * n) for n in range(1001, 1100)),
        generate_text(0, 100_000),
    ]
    toxic_texts = [
        *(make_toxic_text(n, n % 300) for n in range(3000, 3100)),
        make_toxic_text(1, 100_000),
    ]
    docs = make_documents(spark, [*enumerate(clean_texts + toxic_texts), (0, None)])
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in (0, *range(len(clean_texts)))
    ]


def test_null_and_empty_texts_get_lowest_score(spark, model):
    docs = make_documents(spark, list(enumerate([None, "", generate_text(1, 500)])))
    scores = dict(docs.select("doc_id", model.score()).collect())
    assert 0 < scores[0] == scores[1] <= scores[2] < 0.5


@pytest.mark.parametrize("rows", [[], [(1, "alone"), (2, None)]])
def test_score_equals_prior_without_training_examples(spark, rows):
    docs = make_documents(spark, rows)
    scores = docs.select(train_toxicity(docs, docs, 0.2).score()).collect()
    assert [score for (score,) in scores] == pytest.approx([0.2] * len(rows))


def test_prior_lower_bound_converges_from_below():
    assert (
        0
        < estimate_prior_lower_bound(0, 0)
        < estimate_prior_lower_bound(100, 1000)
        < estimate_prior_lower_bound(10**7, 10**8)
        < 0.1
    )
    assert estimate_prior_lower_bound(10**7, 10**8) == pytest.approx(0.1, abs=2e-4)


def test_predicts_held_out_labels_accurately(spark):
    data_dir = sample_folder("sf0.1")
    scored_pdf = (
        jobs.toxicity_scores(spark, data_dir)
        .join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    flag_rate_by_label = (
        scored_pdf[scored_pdf.held_out].groupby("toxic").predicted.mean()
    )
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, sample):
    docs = jobs.read_table(spark, sample)
    labels = jobs.read_table(spark, sample, "labels")
    flipped_labels = labels.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    baseline_model = jobs.fit_toxicity_model(docs, labels)
    flipped_model = jobs.fit_toxicity_model(docs, flipped_labels)
    assert len(baseline_model.weights) and (
        list(baseline_model.weights),
        baseline_model.bias,
    ) == (list(flipped_model.weights), flipped_model.bias)
