import random
import re
from itertools import combinations, pairwise

import pytest

from tamiz.llm.components import EDGE_SCHEMA, connected_components
from tamiz.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tamiz.sources.workspace import ScratchScope
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    reference_components,
    generate_text,
    words,
)
from tests.support import collect_sorted_rows, force_large_input_mode


def shingles(text, length):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length + 1, bool(tokens)))
    }


def reference_near_duplicates(rows, length):
    shingle_sets = {
        doc_id: shingles(text, length) for doc_id, text in rows if doc_id is not None
    }
    pairs = combinations([doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min_id, min_id == doc_id)
        for doc_id, min_id in reference_components(shingle_sets, edges).items()
    )


def make_corpus():
    edit_chain = [generate_text(1, 100)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    long_text = generate_text(5, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "Two WORDS",
            "two\twords",
            "words two",
            "ÉTÉ chaud",
            "été chaud",
            "a a a a a a a",
            "a a a a a a",
        ),
        *edit_chain,
        *(
            replace_random_words(generate_text(2, 120), seed, seed % 5)
            for seed in range(60)
        ),
        *(
            generate_text(3, 60) + " " + generate_text(100 + seed, 25)
            for seed in range(40)
        ),
        *(generate_text(200 + seed, 50) for seed in range(20)),
        *(
            long_text,
            replace_random_words(long_text, 1, 300),
            long_text[: len(long_text) // 2],
        ),
    ]
    rows = list(
        zip(random.Random(0).sample(range(10**12), len(texts)), texts, strict=True)
    )
    return [*rows, rows[30], (None, edit_chain[0])]


@pytest.mark.parametrize(
    "search",
    [
        ChosenPathConfig(4),
        ChosenPathConfig(5, leaf_size=4),
        ChosenPathConfig(4, leaf_size=4, max_depth=3),
    ],
)
def test_clusters_match_brute_force_across_tree_configs(spark, search):
    result = find_near_duplicates(make_documents(spark, make_corpus()), search)
    assert collect_sorted_rows(result) == reference_near_duplicates(
        make_corpus(), search.shingle_words
    )


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    rows = []
    for pair in range(400):
        tokens = generate_text(pair, 103, vocabulary=10**9).split()
        rows += [
            (2 * pair, " ".join(tokens)),
            (2 * pair + 1, " ".join(tokens[: 83 - pair % 2])),
        ]
    dropped = find_near_duplicates(
        make_documents(spark, rows), ChosenPathConfig(4)
    ).filter("NOT kept")
    assert collect_sorted_rows(dropped, "doc_id", "component_id") == [
        (2 * pair + 1, 2 * pair) for pair in range(0, 400, 2)
    ]


def test_tree_count_increases_with_recall_and_depth():
    assert (
        ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
        < ChosenPathConfig(max_depth=30).trees
    )
    assert ChosenPathConfig(threshold_pct=100).trees == 1


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 80)
    docs = make_documents(
        spark,
        [
            (4, text),
            (2, replace_random_words(text, 0, 1)),
            (2, replace_random_words(text, 0, 1)),
            (7, None),
            (8, None),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "kept") == [
        (2, "extra"),
        (7, "extra"),
        (8, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_connected_components_handles_long_paths_and_hubs_in_large_input_mode(spark):
    ids = random.Random(3).sample(range(10_000), 500)
    edges = [
        *pairwise(ids[:150]),
        *((20_000, node) for node in ids[150:400]),
        *zip(ids[400:450], ids[450:]),
        (7, 7),
    ]
    expected = reference_components([*ids, 7, 20_000], edges)
    with force_large_input_mode(spark), ScratchScope(spark) as scratch:
        result = connected_components(
            spark.createDataFrame(edges * 2, EDGE_SCHEMA), "id", scratch
        )
        assert collect_sorted_rows(result) == sorted(
            (node, min_id) for node, min_id in expected.items() if node != min_id
        )
