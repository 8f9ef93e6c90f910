"""Document quality filters: per-document text statistics and per-host boilerplate line removal.

Implemented entirely with built-in DataFrame and SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.sql import evaluate_once, literal
from tamiz.llm.tasks import prepare_documents
from tamiz.llm.texts import WORD_PATTERN
from tamiz.operators.shaping import derive, summarize
from tamiz.sources.workspace import ScratchScope

REPEAT_WINDOW = 5

_WORD = literal(WORD_PATTERN)
_SYMBOL = literal("[#*$%&|<>]")
_SEPARATORS = literal(r"[\s\p{Punct}]+")
_LINES = r"split(text, '\n')"
_WINDOW_WORDS = ", ".join(f"words[place + {step}]" for step in range(REPEAT_WINDOW))
# `version` is a hash of host and text that distinguishes rows with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents."""

    min_words: int = 10
    max_repeat_pct: int = 20
    # A line is removed if its document frequency within its host exceeds both of these limits.
    max_line_documents: int = 10
    max_line_share: float = 0.005
    # A document is flagged `depleted` if less than this fraction of its line characters remains after removal.
    min_kept_share: float = 0.3
    # A line whose document frequency within its host exceeds this limit is removed regardless of host size.
    max_line_documents_any_host: int = 100


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate each document on its text statistics and on how much remains after removing its host's boilerplate.

    Returns `doc_id`; the counts `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and
    `n_repeat_words`; `base_failed` (too short or too repetitive); `removed_lines` (zero-based indices),
    `clean_text` and `depleted`; and `kept` (neither failed nor depleted). Texts are shuffled
    only if `clean_text` is selected.

    Lines are compared by a 64-bit hash after lowercasing, normalising digits and stripping ASCII
    punctuation and whitespace. Blank lines are kept. Null hosts are treated as one host. Null or empty
    text has no words and fails. Each input row produces one output row, but rows with the same id count
    once towards a line's document frequency. Limits are inclusive: a count exactly at a limit passes.
    """
    docs = derive(
        prepare_documents(docs, F.col(host).alias("host")),
        version="xxhash64(host, text)",
        host="xxhash64(host)",
    )
    removals = _boilerplate_stats(docs, limits)
    evaluated = _with_text_stats(docs).join(removals, _DOCUMENT_KEY, "left")
    evaluated = derive(evaluated, removed_lines="coalesce(removed_lines, array())")
    kept_lines = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    evaluated = derive(
        evaluated,
        base_failed=f"n_words < {limits.min_words} OR 100 * n_repeat_words > {limits.max_repeat_pct} * n_words",
        depleted=f"line_chars - coalesce(removed_chars, 0) < {limits.min_kept_share} * line_chars",
        clean_text=_let(
            "lines",
            _LINES,
            rf"array_join(transform({kept_lines}, i -> lines[i]), '\n')",
        ),
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    flag_cols = "base_failed", "NOT (base_failed OR depleted) AS kept", "depleted"
    return evaluated.selectExpr(
        "doc_id", *count_cols, *flag_cols, "removed_lines", "clean_text"
    )


def _with_text_stats(docs: DataFrame) -> DataFrame:
    docs = derive(docs, words=evaluate_once(f"regexp_extract_all(text, {_WORD}, 0)"))
    docs = derive(
        docs, filled=evaluate_once(f"filter({_LINES}, line -> line RLIKE {_WORD})")
    )
    # Only windows with a duplicate hash are built as strings and compared; most texts have none.
    hashes = f"transform(sequence(0, size(words) - {REPEAT_WINDOW}), place -> hash({_WINDOW_WORDS}))"
    hashes = f"IF(size(words) < {REPEAT_WINDOW}, array(), {hashes})"
    packed_keys = (
        "transform(hashes, (hashed, place) -> shiftleft(bigint(hashed), 32) | place)"
    )
    candidate_positions = f"transform({_filter_duplicates_by_key(packed_keys, 'shiftright({}, 32)')}, key -> int(key & {2**31 - 1}))"
    phrases = f"transform({candidate_positions}, place -> struct(concat_ws(' ', {_WINDOW_WORDS}) AS phrase, place))"
    covered_ranges = f"transform({_filter_duplicates_by_key(phrases, '{}.phrase')}, own -> sequence(own.place, own.place + {REPEAT_WINDOW - 1}))"
    repeat_words = f"IF(size(array_distinct(hashes)) = size(hashes), 0, size(array_distinct(flatten({covered_ranges}))))"
    return docs.selectExpr(
        *_DOCUMENT_KEY,
        "text",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        f"bigint(regexp_count(text, {_SYMBOL})) AS n_symbols",
        "bigint(size(filled) - size(array_distinct(filled))) AS n_dup_lines",
        f"bigint({_let('hashes', hashes, repeat_words)}) AS n_repeat_words",
        "length(array_join(filled, '')) AS line_chars",
    )


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates `value` once and binds it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _filter_duplicates_by_key(items: str, key_template: str) -> str:
    """Build a SQL expression that keeps array elements with a duplicate key. The key must be their leading sort key."""
    current_key, prev_key, next_key = (
        key_template.format(item)
        for item in ("own", "get(items, i - 1)", "get(items, i + 1)")
    )
    return _let(
        "items",
        f"sort_array({items})",
        f"filter(items, (own, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})",
    )


def _boilerplate_stats(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return `removed_lines` and `removed_chars` for each document that contains boilerplate."""
    lines = docs.selectExpr(
        *_DOCUMENT_KEY, "host", f"posexplode({_LINES}) AS (number, line)"
    ).filter(f"line RLIKE {_WORD}")
    normalised = f"regexp_replace(regexp_replace(lower(replace(line, ' ', '')), {_SEPARATORS}, ''), '[1-9]', '0')"
    with ScratchScope(docs.sparkSession) as scratch:
        lines = scratch.table(
            derive(lines, chars="length(line)", line=f"xxhash64({normalised})")
        )
        doc_frequencies = summarize(
            lines, ["host", "line"], documents="count(DISTINCT doc_id)"
        )
        exceeds_hard_limit = f"documents > {limits.max_line_documents_any_host}"
        candidates = scratch.table(
            doc_frequencies.filter(
                f"documents > {limits.max_line_documents} OR {exceeds_hard_limit}"
            )
        )
        host_sizes = scratch.table(
            summarize(docs, ["host"], host_documents="count(DISTINCT doc_id)")
        )
        exceeds_share = f"documents > {limits.max_line_share} * host_documents"
        boilerplate = candidates.join(host_sizes, "host").filter(
            f"{exceeds_share} OR {exceeds_hard_limit}"
        )
        removed = lines.join(
            scratch.table(boilerplate.select("host", "line")),
            ["host", "line"],
            "left_semi",
        )
        per_document = summarize(
            removed,
            _DOCUMENT_KEY,
            lines="sort_array(collect_set(struct(number, chars)))",
        )
        total_chars = "aggregate(lines.chars, 0L, (total, chars) -> total + chars)"
        return scratch.result(
            derive(
                per_document, removed_lines="lines.number", removed_chars=total_chars
            ).drop("lines")
        )
