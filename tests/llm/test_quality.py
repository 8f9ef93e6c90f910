from collections import Counter

from tamiz.llm import jobs
from tamiz.llm.quality import QualityThresholds, apply_quality_rules
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text, words
from tests.support import physical_plan, collect_sorted_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_implementation(spark):
    repeated_phrase = "one two three four five"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "same\nsame\n\n \n \nsame \nSame\r\nsame\n#*$%&|<>!",
        f"{repeated_phrase} {generate_text(1, 40)} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(1, 39)} {repeated_phrase}",
        generate_text(2, 400, vocabulary=3),
        generate_text(3, 200_000),
    ]
    rows = [*enumerate(texts), (9, texts[9])]
    result = apply_quality_rules(make_documents(spark, [*rows, (None, "nameless")]))
    assert collect_sorted_rows(result, *COUNT_COLUMNS) == sorted(
        reference_counts(*row) for row in rows
    )


def test_removes_boilerplate_lines_only_when_repeated_within_host(spark):
    banners = [
        f"Page {n}: accept our cookies to go on reading this fine site!"
        for n in range(3)
    ]
    banners.append("  PAGE 7 -- Accept our cookies, to go on reading this fine site")
    shop_rows = [
        (n, f"{banner}\n\n{generate_text(n, 30)}")
        for n, banner in enumerate(banners[:3])
    ] + [(3, banners[3] + "\nhi")]
    null_host_rows = [
        (10 + n, f"{generate_text(10 + n, 30)}\n{banner}")
        for n, banner in enumerate(banners)
    ]
    blog_rows = [
        (20 + n, f"{banner}\n{generate_text(20 + n, 30)}")
        for n, banner in enumerate(banners[:3])
    ]
    docs = make_documents(
        spark,
        shop_rows + null_host_rows + blog_rows * 2,
        ["shop"] * 4 + [None] * 4 + ["blog"] * 6,
    )

    result = apply_quality_rules(docs, limits=QualityThresholds(max_line_documents=3))
    assert collect_sorted_rows(
        result, "doc_id", "removed_lines", "clean_text", "depleted", "kept"
    ) == [
        *((n, [0], f"\n{generate_text(n, 30)}", False, True) for n in range(3)),
        (3, [0], "hi", True, False),
        *((n, [1], generate_text(n, 30), False, True) for n in range(10, 14)),
        *((n, [], text, False, True) for n, text in sorted(blog_rows * 2)),
    ]
    lenient_result = apply_quality_rules(
        docs, limits=QualityThresholds(max_line_documents=3, max_line_share=1.0)
    )
    assert lenient_result.where("size(removed_lines) > 0").isEmpty()


def test_removes_boilerplate_present_in_small_fraction_of_large_host(spark):
    text_expr = f"CASE WHEN id < 101 THEN '{generate_text(1, 30)}' WHEN id < 201 THEN '{generate_text(2, 30)}' END AS text"
    docs = spark.range(25_000).selectExpr("id AS doc_id", text_expr, "'shop' AS source")
    result = apply_quality_rules(docs).where("n_words > 0")
    assert collect_sorted_rows(result, "doc_id", "removed_lines", "depleted") == [
        *((n, [0], True) for n in range(101)),
        *((n, [], False) for n in range(101, 201)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents(spark, [])).collect() == []


def test_job_uses_no_python_udfs_and_matches_reference_counts(spark, sample):
    result = jobs.quality_rules(spark, sample)
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = collect_sorted_rows(jobs.read_table(spark, sample), "doc_id", "text")
    assert collect_sorted_rows(result, *COUNT_COLUMNS) == [
        reference_counts(*row) for row in rows
    ]
