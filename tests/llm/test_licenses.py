from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from tamiz.llm import jobs
from tamiz.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES, LicenseTemplate
from tamiz.llm.licenses import patience_align, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import collect_sorted_rows


@given(st.permutations(range(8)))
def test_distinct_words_align_as_longest_increasing_subsequence(text):
    lis_length = max(
        n
        for n in range(9)
        if any(list(subseq) == sorted(subseq) for subseq in combinations(text, n))
    )
    assert len(patience_align(text, list(range(8)))) == lis_length


@given(st.text("abc", max_size=30), st.text("abcd", max_size=30))
def test_alignment_is_common_subsequence(text, template):
    pairs = patience_align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )


def test_aligns_locally_unique_words_within_gaps():
    text = "A ? the ? B ? the ? C".split()
    template = "A the B the C".split()
    assert patience_align(text, template) == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]


def test_detects_every_template_embedded_in_text(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 50)}\n# {template.text.upper()}\n{generate_text(-n, 50)}",
        )
        for n, template in enumerate(TEMPLATES)
    ]
    result = scan_licenses(make_documents(spark, rows)).selectExpr(
        "doc_id", "matches.license", "matches.coverage"
    )
    assert collect_sorted_rows(result) == [
        (n, [template.license], [1.0]) for n, template in enumerate(TEMPLATES)
    ]


def test_coverage_is_fraction_of_template_words_matched(spark):
    template = LicenseTemplate(
        "Counting", "one two three four five six seven eight nine ten", required="five"
    )
    texts = [
        "né one two three, and so on, four five six 7 eight nine ten!",
        "one two three four five six seven",
        "one two three four 5 six seven eight nine ten",
        "nine ten seven eight five six three four one two",
        f"one two three four five {generate_text(0, 40)} six seven eight nine ten",
    ]
    result = scan_licenses(make_documents(spark, list(enumerate(texts))), [template])
    edited_match = ("Counting", 0.9, 3, len(texts[0]) - 1)
    gapped_match = ("Counting", 1.0, 0, len(texts[4]))
    assert collect_sorted_rows(result) == [
        (0, [edited_match]),
        (1, []),
        (2, []),
        (3, []),
        (4, [gapped_match]),
    ]


def test_license_grants_match_across_long_gaps_but_license_names_do_not(spark):
    # The license texts with inserted gaps are synthetic test data.
    texts = [f"Apache License {generate_text(0, 40)} Version 2.0"]
    expected = [([], [])]
    for grant in (
        template for template in TEMPLATES if template.required != template.text
    ):
        words = grant.text.split()
        head = " ".join(words[: len(words) // 2])
        tail = " ".join(words[len(words) // 2 :])
        for gap in (
            generate_text(1, 30),
            generate_text(2, 5000),
            "friends of the family, " * 300 + "thanks",
        ):
            texts.append(f"{head} {gap} {tail}")
            expected.append(([grant.license], [1.0]))
        texts.append(
            f"{head} {generate_text(3, 40)} All rights reserved. {tail} {generate_text(4, 40)} {grant.text}"
        )
        expected.append(
            ([grant.license, grant.license, ALL_RIGHTS_RESERVED], [1.0] * 3)
        )
    result = scan_licenses(make_documents(spark, list(enumerate(texts))))
    result = result.selectExpr("doc_id", "matches.license", "matches.coverage")
    assert collect_sorted_rows(result) == [(n, *row) for n, row in enumerate(expected)]


def test_handles_edge_case_long_and_repetitive_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "all rights",
        "reserved",
        "Released under the BSD License.",
        "the license of the software",
    ]
    rows = [
        *enumerate(texts),
        (20, "All rights reserved. " * 3000),
        *[(21, generate_text(0, 100_000) + " MIT license")] * 2,
    ]
    result = scan_licenses(
        make_documents(spark, [*rows, (None, "MIT license")])
    ).selectExpr("doc_id", "matches.license")
    assert collect_sorted_rows(result) == [
        *((n, []) for n in range(len(texts))),
        (20, [ALL_RIGHTS_RESERVED] * 3000),
        *[(21, ["MIT"])] * 2,
    ]
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_job_matches_exactly_the_documents_with_license_notices(spark, sample):
    expected = jobs.read_table(spark, sample).filter(
        "text RLIKE '(?i)licen[sc]|rights'"
    )
    matched = jobs.license_scan(spark, sample).filter("n_matches > 0")
    assert (
        collect_sorted_rows(matched, "doc_id")
        == collect_sorted_rows(expected, "doc_id")
        != []
    )
