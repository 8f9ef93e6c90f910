from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest

from tamiz.llm.mixing import (
    MixTarget,
    choose_exponent,
    mix_sources,
    sample_mixed_documents,
)
from tests.llm.support import make_documents, generate_text, words
from tests.support import collect_sorted_rows, force_large_input_mode


def test_exponent_meets_target_entropy_subject_to_max_epochs():
    sizes, ones = np.array([900.0, 100.0]), np.ones(2)
    # With exponent 1/2 the weights are 3/4 and 1/4, so the small source is sampled for 2.5 epochs.
    entropy = -(0.75 * np.log2(0.75) + 0.25 * np.log2(0.25))
    assert choose_exponent(sizes, ones, MixTarget(entropy=entropy)) == pytest.approx(
        0.5
    )
    assert choose_exponent(
        sizes, ones, MixTarget(entropy=1.0, max_epochs=2.5)
    ) == pytest.approx(0.5)
    assert choose_exponent(
        sizes, ones, MixTarget(entropy=1.0, max_epochs=5.0)
    ) == pytest.approx(0, abs=1e-6)
    assert choose_exponent(sizes, ones, MixTarget(entropy=0.1)) == 1
    assert choose_exponent(sizes[:1], ones[:1], MixTarget()) == 1


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixTarget(budget=5, max_epochs=4)


def test_each_source_fills_its_quota_in_permuted_blocks(spark):
    rows = [(n, generate_text(n, 5 + n % 20)) for n in range(600)] + [
        (600, None),
        (601, " "),
        (None, "nameless"),
    ]
    sources = ["big"] * 480 + ["small"] * 60 + [None] * 40 + [""] * 20 + ["silent"] * 3
    docs = make_documents(spark, rows, sources)
    target = MixTarget(entropy=0.9, max_epochs=10.0, block_tokens=100)
    result = mix_sources(docs, target)
    sampled_rows = result.orderBy("source", "start").collect()

    token_counts = Counter()
    for (_, text), source in zip(rows[:600], sources, strict=False):
        token_counts[source] += len(words(text))
    weights = np.array(list(token_counts.values())) ** sampled_rows[0].exponent
    weights /= weights.sum()
    assert -(weights @ np.log(weights)) == pytest.approx(0.9 * np.log(4))
    for source, weight in zip(token_counts, weights, strict=True):
        source_rows = [row for row in sampled_rows if row.source == source]
        *starts, sampled_tokens = accumulate(
            (row.n_tokens for row in source_rows), initial=0
        )
        assert [row.start for row in source_rows] == starts
        assert 0 <= weight * token_counts.total() - sampled_tokens < 25
        assert all(
            row.epoch == row.start // token_counts[source] and 0 < row.position < 1
            for row in source_rows
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        block_order = [
            key for key, _ in groupby((row.epoch, row.block) for row in source_rows)
        ]
        assert len(block_order) == len(set(block_order))
    first_epoch, second_epoch = (
        [row.doc_id for row in sampled_rows if row.source is None and row.epoch == n]
        for n in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)

    with force_large_input_mode(spark):
        assert collect_sorted_rows(
            mix_sources(docs.repartition(5), target)
        ) == collect_sorted_rows(result)
        mixed = sample_mixed_documents(docs, target)
        assert (mixed.columns, collect_sorted_rows(mixed, "doc_id")) == (
            docs.columns,
            collect_sorted_rows(result, "doc_id"),
        )


def test_samples_every_row_once_when_target_entropy_is_already_met(spark):
    docs = make_documents(
        spark,
        [(1, "a b"), (1, "a b"), (2, generate_text(0, 100_000)), (3, "c")],
        ["x", "x", "y", "y"],
    )
    assert collect_sorted_rows(
        mix_sources(docs, MixTarget(entropy=0.0)), "doc_id", "epoch"
    ) == [(1, 0), (1, 0), (2, 0), (3, 0)]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents(spark, [])).collect() == []
