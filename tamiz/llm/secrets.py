"""Detect and redact secrets using regex rules and credential formats learned from examples.

The rules detect credentials that are identifiable from their context. A probabilistic automaton (see
`automata`) is then fitted to each kind of credential to detect the same format without that context.
Every token in the corpus, and every segment of a token between separators, is scored by its likelihood
ratio under a format versus a background model of the corpus's other tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions import sql
from tamiz.llm.automata import (
    ALPHABET,
    END_SYMBOL,
    Automaton,
    infer_automaton,
    encode_symbols,
)
from tamiz.llm.tasks import (
    Columns,
    prepare_documents,
    map_batches,
    make_text_udf,
    text_batch_slices,
    sample_prefilter,
)
from tamiz.llm.texts import TextBatch
from tamiz.sources.workspace import ScratchScope


class SecretRule(NamedTuple):
    """A regex rule using leftmost matches. Capture `group` is the secret and needs at least `min_length` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24),
)
LEARNED_KIND = "learned"
REDACTION = "[REDACTED]"

# A token is a maximal run of `ALPHABET` characters at least as long as the shortest secret any rule accepts.
MIN_TOKEN_LENGTH = min(rule.min_length for rule in RULES)
# Maximum length of an example or of a segment that spans separators. Whole tokens and single parts have no limit.
MAX_SEGMENT_LENGTH = 512
# Shorter examples are mostly passwords. They get a separate format so that they do not dilute the key format.
_KEY_LENGTH = 16

# A matching token may score this many bits per character below the format's least likely example.
_TOLERANCE_BITS = 0.25
_KINDS = [*(rule.kind for rule in RULES), LEARNED_KIND]
_IS_TOKEN_BYTE = np.isin(np.arange(256), list(ALPHABET.encode()))
_IS_ALNUM_BYTE = _IS_TOKEN_BYTE & ~np.isin(np.arange(256), list(b"+/_-"))
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class _Finding(NamedTuple):
    """The byte range of a secret within a text. Findings sort by start, then by kind."""

    start: int
    kind: int
    end: int
    # Number of bytes the rule matched before the secret, such as the keyword of an assignment.
    lead: int = 0


@dataclass(frozen=True)
class CredentialFormat:
    """An automaton with the length range and per-character log likelihood of its training examples."""

    automaton: Automaton
    shortest: int
    longest: int
    min_rate: float
    # Log likelihood per character beyond the longest example, where no fixed prefix raises the average.
    tail_rate: float

    def floor(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum log likelihood a token of each length needs to match this format."""
        return self.min_rate * lengths + (self.tail_rate - self.min_rate) * np.maximum(
            lengths - self.longest, 0
        )


@dataclass(frozen=True)
class SecretModel:
    """Credential formats and a background model: log2 character bigram probabilities of non-secret tokens."""

    formats: dict[str, CredentialFormat]
    ordinary: np.ndarray
    min_bits: float

    def finds(self, tokens: TextBatch) -> list[list[int]]:
        """Return the byte ranges where a format outscores the background model by at least `min_bits`.

        Ranges may overlap and are ranked best first: those within the length range of their format's examples,
        longest first, then the rest by log likelihood ratio.
        """
        symbols = encode_symbols(tokens)
        if not (candidates := list(self._fitting(tokens, symbols))):
            return []
        starts, ends, log_likelihood, in_length_range = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        cumulative_log_probs = np.append(
            0, np.cumsum(self.ordinary[symbols[:-1], symbols[1:]])
        )
        boundary_log_probs = (
            self.ordinary[END_SYMBOL, symbols[starts]]
            + self.ordinary[symbols[ends - 1], END_SYMBOL]
        )
        log_ratio = log_likelihood - (
            boundary_log_probs
            + cumulative_log_probs[ends - 1]
            - cumulative_log_probs[starts]
        )
        order = np.lexsort(
            (starts, -log_ratio.round(4), (starts - ends) * in_length_range)
        )
        return np.column_stack([starts, ends])[
            order[log_ratio[order] >= self.min_bits]
        ].tolist()

    def _fitting(
        self, tokens: TextBatch, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the start, end and log likelihood of segments that match a format, and whether their length is in its range."""
        parts = tokens.runs(_IS_ALNUM_BYTE.take(tokens.data))
        is_start, is_end = np.zeros((2, len(symbols) + 1), bool)
        is_start[parts.starts] = is_start[tokens.offsets[:-1]] = is_end[parts.ends] = (
            is_end[tokens.offsets[1:]]
        ) = True
        segment_starts = np.flatnonzero(is_start)
        max_ends = np.minimum(
            tokens.offsets[np.searchsorted(tokens.offsets, segment_starts, "right")],
            segment_starts + MAX_SEGMENT_LENGTH,
        )
        full_spans = np.hstack(
            [[parts.starts, parts.ends], [tokens.offsets[:-1], tokens.offsets[1:]]]
        )
        long_spans = np.unique(
            full_spans[:, full_spans[1] - full_spans[0] > MAX_SEGMENT_LENGTH], axis=1
        )

        def score_segments(automaton: Automaton) -> Iterator[tuple[np.ndarray, ...]]:
            yield *long_spans, automaton.log_likelihood(tokens.excerpts(*long_spans))
            for length, starts, log_likelihood in automaton.prefixes(
                symbols, segment_starts, max_ends
            ):
                if length >= MIN_TOKEN_LENGTH:
                    at_boundary = is_end[starts + length]
                    yield starts[at_boundary], starts[
                        at_boundary
                    ] + length, log_likelihood[at_boundary]

        for fmt in self.formats.values():
            for starts, ends, log_likelihood in score_segments(fmt.automaton):
                if (is_match := log_likelihood >= fmt.floor(ends - starts)).any():
                    in_length_range = (ends - starts >= fmt.shortest) & (
                        ends - starts <= fmt.longest
                    )
                    yield starts[is_match], ends[is_match], log_likelihood[
                        is_match
                    ], in_length_range[is_match]


def learn_formats(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    max_examples: int = 500,
    max_formats: int = 100,
    min_bits: float = 12.0,
) -> SecretModel:
    """Fit a format for each kind of credential and a background bigram model on all other tokens.

    Training examples are the rule matches in the documents, labelled with the rule's kind, plus any
    `credentials` (`kind`, `credential`). Each format is fitted on at most `max_examples` distinct examples,
    sampled by hash. Null examples are ignored; with no examples, the model detects nothing beyond the rules.
    Raises `ValueError` if there are more than `max_formats` kinds.
    """
    with ScratchScope(docs.sparkSession) as scratch:
        schema = "kind string, credential string, pair int, seen long"
        training_df = scratch.table(
            map_batches(
                prepare_documents(docs).select("text"), _extract_training_data, schema
            )
        )
        bigram_counts = np.ones((END_SYMBOL + 1) ** 2)
        for bigram_id, count in (
            training_df.filter("pair IS NOT NULL").groupBy("pair").sum("seen").collect()
        ):
            bigram_counts[bigram_id] += count

        labelled_df = training_df.select("kind", "credential")
        if credentials is not None:
            labelled_df = labelled_df.union(credentials.select("kind", "credential"))
        token_col = F.explode(
            F.split("credential", f"[^{re.escape(ALPHABET)}]+")
        ).alias("token")
        tokens_df = (
            labelled_df.dropna()
            .select("kind", token_col)
            .filter(F.length("token").between(MIN_TOKEN_LENGTH, MAX_SEGMENT_LENGTH))
        )
        examples = _collect_examples(
            scratch.table(tokens_df.distinct()), max_examples, max_formats
        )
    bigram_counts = bigram_counts.reshape(END_SYMBOL + 1, END_SYMBOL + 1)
    formats = {kind: _fit_format(tokens) for kind, tokens in examples.items()}
    # Leave-one-out: a scored token is itself included in the counts, so subtract one occurrence of each bigram.
    return SecretModel(
        formats,
        np.log2(
            np.maximum(bigram_counts - 1, 1) / bigram_counts.sum(axis=1, keepdims=True)
        ),
        min_bits,
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, whole_matches: bool = False
) -> DataFrame:
    """Return `doc_id` and `secrets` for every input row, as (`kind`, `start`, `end`) in code points, end-exclusive.

    Spans are sorted by start, then in `RULES` order, with learned spans last. An assignment's span covers
    its value, or starts at the keyword if `whole_matches` is set. Spans of different kinds may overlap,
    but a learned span is never contained in another secret. Null and empty texts have no spans.
    """
    spans_udf = make_text_udf(
        partial(_find_secret_spans, model, whole_matches),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return prepare_documents(docs).select("doc_id", spans_udf("text").alias("secrets"))


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Replace each run of overlapping secrets with `REDACTION`, keeping all rows and columns. Null texts stay null."""
    return docs.withColumn(
        "text", make_text_udf(partial(_redact_column, model), "string")("text")
    )


def _collect_examples(
    tokens_df: DataFrame, max_examples: int, max_formats: int
) -> dict[str, list[str]]:
    format_name = F.when(
        F.length("token") < _KEY_LENGTH, F.concat("kind", F.lit(" (short)"))
    ).otherwise(F.col("kind"))
    format_counts = (
        tokens_df.groupBy("kind", format_name.alias("name"))
        .count()
        .take(2 * max_formats + 1)
    )
    if len({kind for kind, _, _ in format_counts}) > max_formats:
        raise ValueError(f"the credentials are of more than {max_formats} kinds")
    tokens_df = tokens_df.withColumn("kind", format_name)
    totals = {name: total for _, name, total in format_counts}
    token_hash = F.xxhash64("token")
    examples = {kind: [] for kind in sorted(totals)}
    sampled_df = tokens_df.filter(
        sample_prefilter(
            token_hash, max_examples, F.expr(sql.map_lookup("kind", totals, 0))
        )
    )
    for _, token, kind in sorted(
        sampled_df.select(token_hash, "token", "kind").collect()
    ):
        examples[kind].append(token)
    return {kind: tokens[:max_examples] for kind, tokens in examples.items()}


def _fit_format(examples: list[str]) -> CredentialFormat:
    automaton = infer_automaton(examples)
    lengths = np.array([len(example) for example in examples])
    rates = automaton.log_likelihood(TextBatch.of(pa.array(examples))) / lengths
    final_log_probs = automaton.log_probability[
        automaton.log_probability[:, END_SYMBOL].argmax()
    ]
    min_rate = float(rates.min())
    tail_rate = float(min(rates.min(), np.exp2(final_log_probs) @ final_log_probs))
    return CredentialFormat(
        automaton,
        int(lengths.min()),
        int(lengths.max()),
        min_rate - _TOLERANCE_BITS,
        tail_rate - _TOLERANCE_BITS,
    )


def _bigram_ids(tokens: TextBatch) -> np.ndarray:
    """Return the id of every symbol bigram, with `END_SYMBOL` before and after each token."""
    symbols = np.insert(encode_symbols(tokens), tokens.offsets, END_SYMBOL)
    return symbols[:-1] * (END_SYMBOL + 1) + symbols[1:]


class _RuleScan:
    """The rule findings for a batch of texts, and the tokens not contained in any finding."""

    def __init__(self, column: pa.Array) -> None:
        self.texts = texts = TextBatch.of(column)
        self.finds: dict[int, list[_Finding]] = {}
        runs = texts.runs(_IS_TOKEN_BYTE.take(texts.data))
        is_token = runs.ends - runs.starts >= MIN_TOKEN_LENGTH
        starts = runs.starts[is_token]
        ends = runs.ends[is_token]
        is_unmatched = np.ones(len(starts), bool)
        for kind, rule in enumerate(RULES):
            # Prefilter with Arrow's regex engine, which skips non-matching texts much faster than `re`.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts.to_arrow(), rule.pattern)
            ).to_pylist():
                for match in re.finditer(rule.pattern.encode(), self.text(row)):
                    start, end = match.span(rule.group)
                    if end - start >= rule.min_length:
                        self.finds.setdefault(row, []).append(
                            _Finding(start, kind, end, start - match.start())
                        )
                        base = texts.offsets[row]
                        is_unmatched[
                            np.searchsorted(starts, base + start) : np.searchsorted(
                                ends, base + end, "right"
                            )
                        ] = False
        self.starts = starts[is_unmatched]
        self.ends = ends[is_unmatched]
        self.tokens = texts.excerpts(self.starts, self.ends)

    def text(self, row: int) -> bytes:
        return self.texts.data[
            self.texts.offsets[row] : self.texts.offsets[row + 1]
        ].tobytes()

    def all_finds(
        self, model: SecretModel
    ) -> Iterator[tuple[int, bytes, list[_Finding]]]:
        """Yield the row index, content and sorted findings (rule-based and learned) of each text with secrets."""
        is_claimed = np.zeros(len(self.tokens.data), bool)
        # For each byte, the maximum end offset of the rule findings that cover it.
        max_rule_ends = np.zeros(len(self.texts.data), np.int64)
        for row, findings in self.finds.items():
            for finding in sorted(findings, key=lambda finding: finding.end):
                max_rule_ends[self.texts.offsets[row] :][
                    finding.start : finding.end
                ] = finding.end
        for match_start, match_end in model.finds(self.tokens):
            if is_claimed[match_start:match_end].any():
                continue
            is_claimed[match_start:match_end] = True
            token_index = np.searchsorted(self.tokens.offsets, match_start, "right") - 1
            batch_offset = (
                self.starts[token_index]
                + match_start
                - self.tokens.offsets[token_index]
            )
            row = int(np.searchsorted(self.texts.offsets, batch_offset, "right")) - 1
            start = batch_offset - self.texts.offsets[row]
            if (end := start + match_end - match_start) > max_rule_ends[batch_offset]:
                self.finds.setdefault(row, []).append(_Finding(start, len(RULES), end))
        for row, findings in self.finds.items():
            yield row, self.text(row), sorted(findings)


def _extract_training_data(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    bigram_counts = np.zeros((END_SYMBOL + 1) ** 2, np.int64)
    for batch in batches:
        kinds, credentials = [], []
        for chunk in text_batch_slices(batch["text"]):
            scan = _RuleScan(batch["text"][chunk])
            bigram_counts += np.bincount(
                _bigram_ids(scan.tokens), minlength=len(bigram_counts)
            )
            for row, findings in scan.finds.items():
                text = scan.text(row)
                kinds += [_KINDS[finding.kind] for finding in findings]
                credentials += [
                    text[finding.start : finding.end].decode() for finding in findings
                ]
        yield {
            "kind": kinds,
            "credential": credentials,
            "pair": [None] * len(kinds),
            "seen": [None] * len(kinds),
        }
    bigram_ids = np.flatnonzero(bigram_counts)
    yield {
        "kind": [None] * len(bigram_ids),
        "credential": [None] * len(bigram_ids),
        "pair": bigram_ids,
        "seen": bigram_counts[bigram_ids],
    }


def _find_secret_spans(
    model: SecretModel, whole_matches: bool, column: pa.Array
) -> pa.Array:
    spans = [[]] * len(column)
    for row, text, secrets in _RuleScan(column).all_finds(model):
        findings = (
            sorted(_Finding(s.start - s.lead, s.kind, s.end) for s in secrets)
            if whole_matches
            else secrets
        )
        char_starts = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 != 0b10)
        char_spans = np.searchsorted(
            char_starts, [(finding.start, finding.end) for finding in findings]
        ).tolist()
        spans[row] = [
            (_KINDS[finding.kind], *char_span)
            for finding, char_span in zip(findings, char_spans, strict=True)
        ]
    return pa.array(spans, _SPANS_TYPE)


def _redact_column(model: SecretModel, column: pa.Array) -> pa.Array:
    redacted = [None] * len(column)
    for row, text, findings in _RuleScan(column).all_finds(model):
        clean_parts, cursor = [], 0
        for finding in findings:
            if finding.start >= cursor:
                clean_parts.append(text[cursor : finding.start])
            cursor = max(cursor, finding.end)
        redacted[row] = REDACTION.encode().join([*clean_parts, text[cursor:]])
    return pc.coalesce(pa.array(redacted, pa.binary()).view(pa.string()), column)
