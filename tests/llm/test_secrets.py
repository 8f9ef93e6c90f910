"""All credentials in this module are synthetic test data."""

import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from tamiz.llm import jobs
from tamiz.llm.automata import infer_automaton
from tamiz.llm.secrets import find_secrets, learn_formats, redact_secrets
from tamiz.llm.texts import TextBatch
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def reference_secret_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_string(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_rules_match_reference_regexes(spark):
    fragments = [
        *"\"' :=\né🙂.",
        "Token",
        "PASSWD",
        "api_key",
        "apikey",
        "to\u212aen",
        "AKIA",
        "Z" * 8,
        "0a" * 6,
        "abc",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "é token = '" + "a1" * 20 + "' secret=short password: token=abcdef",
        "AKIA" + "1" * 15 + " AKIA" + "1" * 16 + " AKIA" + "1" * 24 + " " + "f" * 23,
        generate_text(0, 100_000) + " passwd:letmein",
        *(random_string(seed, 60, fragments) for seed in range(300)),
    ]
    rows = [*enumerate(texts), (7, texts[7])]
    docs = make_documents(spark, [*rows, (None, texts[7])])
    actual_df = find_secrets(docs, learn_formats(docs)).selectExpr(
        "doc_id", "filter(secrets, s -> s.kind != 'learned')"
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (doc_id, reference_secret_spans(text)) for doc_id, text in rows
    )


def test_automaton_merges_states_into_fixed_prefix_and_loop():
    automaton = infer_automaton("xq_" + random_string(seed, 30) for seed in range(300))
    assert len(automaton.successor) == 4
    assert np.exp2(automaton.log_probability).sum(axis=1) == pytest.approx(1)
    match_score, mismatch_score = automaton.log_likelihood(
        TextBatch.of(
            pa.array(["xq_" + random_string(-1000, 30), random_string(-1001, 33)])
        )
    )
    assert match_score == pytest.approx(-30 * np.log2(62), abs=10)
    assert mismatch_score < match_score - 20


def test_learned_formats_detect_credentials_without_context(spark):
    assignment_rows = [
        (n, f"{generate_text(n, 30, 10**9)} token = 'xq_{random_string(n, 30)}'")
        for n in range(100)
    ]
    labelled_rows = [
        ("serial", f"ZZ-{random_string(n, 18, string.digits)}") for n in range(100)
    ]
    labelled_rows += [(None, "x" * 20), ("serial", None)]
    standalone_rows = [
        (100 + n, f"é xq_{random_string(500 + n, 30)}.") for n in range(50)
    ]
    standalone_rows += [
        (150 + n, f"é ZZ-{random_string(500 + n, 18, string.digits)}.")
        for n in range(50)
    ]
    non_secrets = [
        "a_long_but_quite_ordinary_name_33",
        "-" * 33,
        "1234567" * 3,
        random_string(999, 33),
        "kalomi" * 5 + "pur",
    ]
    docs = make_documents(
        spark, [*assignment_rows, *standalone_rows, *enumerate(non_secrets, 200)]
    )

    model = learn_formats(
        docs, spark.createDataFrame(labelled_rows, "kind string, credential string")
    )
    spans_by_doc = dict(collect_sorted_rows(find_secrets(docs, model)))
    assert all(
        spans_by_doc[n] == reference_secret_spans(text) for n, text in assignment_rows
    )
    assert all(
        spans_by_doc[n] == [("learned", 2, len(text) - 1)]
        for n, text in standalone_rows
    )
    assert not any(spans_by_doc[n] for n in range(200, 205))
    assert set(
        collect_sorted_rows(
            redact_secrets(docs, model).filter("doc_id BETWEEN 100 AND 199"), "text"
        )
    ) == {("é [REDACTED].",)}


def test_learned_formats_match_other_lengths_and_substrings(spark):
    # The keys and the URL are synthetic test data.
    assignments = [
        f"token = xq_{random_string(n, 30)} secret: ZZ-{random_string(n, 8, string.digits)}"
        for n in range(100)
    ]
    train_rows = [
        (n, f"{generate_text(n, 30, 10**9)} {text}")
        for n, text in enumerate(assignments)
    ]
    cases = [
        ("é https://example.org/hooks/", f"xq_{random_string(500, 30)}", "/status"),
        ("key_", f"xq_{random_string(501, 30)}", ""),
        ("path/" * 200, f"xq_{random_string(502, 30)}", "/path" * 200),
        *(
            ("see ", f"xq_{random_string(503, length)}", ".")
            for length in (24, 45, 2000)
        ),
        ("see ", f"ZZ-{random_string(504, 8, string.digits)}", "."),
    ]
    model = learn_formats(make_documents(spark, train_rows))
    docs = make_documents(
        spark, [*enumerate(map("".join, cases)), (99, generate_text(999, 2000, 10**9))]
    )
    expected_spans = [
        [("learned", len(prefix), len(prefix + key))] for prefix, key, _ in cases
    ]
    assert collect_sorted_rows(find_secrets(docs, model)) == [
        *enumerate(expected_spans),
        (99, []),
    ]
    redacted_rows = collect_sorted_rows(
        redact_secrets(docs, model).filter("doc_id < 99"), "doc_id", "text"
    )
    assert redacted_rows == [
        (n, f"{prefix}[REDACTED]{suffix}")
        for n, (prefix, _, suffix) in enumerate(cases)
    ]


def test_redaction_preserves_rows_and_columns_and_removes_all_secrets(spark):
    text_with_secrets = f'né token="{"a1" * 20}" or x{"b2" * 12}!'
    docs = make_documents(
        spark, [(1, text_with_secrets), (2, None), (3, ""), (None, "all is well")]
    )
    model = learn_formats(docs)
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    assert collect_sorted_rows(redacted_df, "text") == [
        (None,),
        ("",),
        ("all is well",),
        ('né token="[REDACTED]" or x[REDACTED]!',),
    ]
    assert find_secrets(redacted_df, model).filter("size(secrets) > 0").collect() == []


def test_learns_no_formats_from_empty_table(spark):
    docs = make_documents(spark, [])
    model = learn_formats(docs)
    assert (model.formats, find_secrets(docs, model).collect()) == ({}, [])


def test_secret_scan_counts_and_hashes_spans(spark, sample):
    expected = []
    for doc_id, text in collect_sorted_rows(
        jobs.read_table(spark, sample), "doc_id", "text"
    ):
        spans = reference_secret_spans(text, group=0)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_rows(jobs.secret_scan(spark, sample)) == expected


def test_secret_scan_starts_assignment_span_at_keyword(spark, tmp_path):
    # The credentials are synthetic test data.
    texts = [f"🙂 Token = '{'a1' * 12}'", f"api_key:AKIA{'Z' * 16} secret=short", None]
    make_documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (0, 1, 0, 1, "assign:2:35,hex:11:35"),
        (1, 1, 1, 0, "assign:0:28,access:8:28"),
        (2, 0, 0, 0, ""),
    ]
    assert collect_sorted_rows(jobs.secret_scan(spark, str(tmp_path))) == [
        (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for *counts, serialized_spans in expected
    ]
