"""Probabilistic automata for credential formats, inferred by state merging (ALERGIA; Carrasco and Oncina 1994).

Transitions are labeled with character classes, so that random characters do not fragment the prefix
tree. Each state still counts the exact characters it emits, which allows the automaton to learn
fixed prefixes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from math import log, sqrt

import numpy as np

from tamiz.llm.texts import TextBatch

CHAR_CLASSES = (
    "0123456789",
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
    "+/",
    "_",
    "-",
)
ALPHABET = "".join(CHAR_CLASSES)
END_SYMBOL = len(ALPHABET)

_SYMBOL_TO_CLASS = np.array(
    [class_id for class_id, chars in enumerate([*CHAR_CLASSES, "$"]) for _ in chars]
)
_BYTE_TO_SYMBOL = np.array([ALPHABET.find(chr(byte)) for byte in range(256)])
# Pseudocount that gives a nonzero probability to character classes a state has never emitted.
_UNSEEN_SMOOTHING = 0.01
# Scoring is vectorized across tokens for this many characters; the few longer tokens are finished individually.
_JOINT_STEPS = 512


def encode_symbols(tokens: TextBatch) -> np.ndarray:
    """Encode the characters of each token as indices into `ALPHABET`."""
    return _BYTE_TO_SYMBOL[tokens.data]


@dataclass(frozen=True)
class Automaton:
    """Probabilistic automaton with base-2 log emission probabilities and next states, indexed by (state, symbol)."""

    log_probability: np.ndarray
    successor: np.ndarray

    def log_likelihood(self, tokens: TextBatch) -> np.ndarray:
        """Return the base-2 log likelihood of each complete token."""
        symbols = encode_symbols(tokens)
        lengths = np.diff(tokens.offsets)
        states = np.zeros(len(lengths), np.int64)
        log_probs = np.zeros(len(lengths))
        for position in range(min(lengths.max(initial=0), _JOINT_STEPS)):
            active = np.flatnonzero(lengths > position)
            transitions = states[active], symbols[tokens.offsets[active] + position]
            log_probs[active] += self.log_probability[transitions]
            states[active] = self.successor[transitions]
        successor = self.successor.tolist()
        for token_idx in np.flatnonzero(lengths > _JOINT_STEPS):
            suffix = symbols[
                tokens.offsets[token_idx] + _JOINT_STEPS : tokens.offsets[token_idx + 1]
            ]
            path = accumulate(
                suffix.tolist(),
                lambda state, symbol: successor[state][symbol],
                initial=states[token_idx],
            )
            *visited, states[token_idx] = path
            log_probs[token_idx] += self.log_probability[visited, suffix].sum()
        return log_probs + self.log_probability[states, END_SYMBOL]

    def prefixes(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each prefix length, the starts of the ranges at least that long, and their prefix log likelihoods."""
        length = 0
        states = np.zeros(len(starts), np.int64)
        log_probs = np.zeros(len(starts))
        while len(starts):
            transitions = (states, symbols[starts + length])
            length = length + 1
            states = self.successor[transitions]
            log_probs = log_probs + self.log_probability[transitions]
            yield length, starts, log_probs + self.log_probability[states, END_SYMBOL]
            active = starts + length < stops
            starts = starts[active]
            stops = stops[active]
            states = states[active]
            log_probs = log_probs[active]


@dataclass(eq=False)
class _State:
    emitted: Counter[int] = field(default_factory=Counter)
    children: dict[int, _State] = field(default_factory=dict)

    def counts(self) -> np.ndarray:
        return np.bincount(
            list(self.emitted), list(self.emitted.values()), END_SYMBOL + 1
        )


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Build a prefix tree from example tokens and red-blue merge the states that pass a Hoeffding compatibility test."""
    root = _State()
    for example in examples:
        state = root
        for symbol in map(ALPHABET.index, example):
            state.emitted[symbol] += 1
            state = state.children.setdefault(_SYMBOL_TO_CLASS[symbol], _State())
        state.emitted[END_SYMBOL] += 1

    red_states = [root]
    while frontier := [
        (s, label)
        for s in red_states
        for label, child in s.children.items()
        if child not in red_states
    ]:
        parent, label = max(
            frontier, key=lambda edge: edge[0].children[edge[1]].emitted.total()
        )
        child = parent.children[label]
        # A low-count state passes the test against any other state, so try the nearest candidates first.
        candidates = [
            parent,
            *(state for state in parent.children.values() if state in red_states),
            *reversed(red_states),
        ]
        if merge_target := next(
            (
                state
                for state in candidates
                if _are_compatible(state, child, significance)
            ),
            None,
        ):
            parent.children[label] = merge_target
            _merge_states(merge_target, child)
        else:
            red_states.append(child)
    successor = [
        [
            red_states.index(state.children.get(label, state))
            for label in _SYMBOL_TO_CLASS
        ]
        for state in red_states
    ]
    return Automaton(
        np.log2([_smooth_counts(state.counts()) for state in red_states]),
        np.array(successor),
    )


def _are_compatible(red_state: _State, blue_state: _State, significance: float) -> bool:
    stack = [(red_state, blue_state)]
    while stack:
        left, right = stack.pop()
        visits = left.emitted.total(), right.emitted.total()
        bound = sqrt(log(2 / significance) / 2) * (
            visits[0] ** -0.5 + visits[1] ** -0.5
        )
        difference = left.counts() / visits[0] - right.counts() / visits[1]
        if (
            max(
                np.abs(difference).max(),
                np.abs(np.bincount(_SYMBOL_TO_CLASS, difference)).max(),
            )
            > bound
        ):
            return False
        if bound < 1:
            stack += [
                (left.children[label], child)
                for label, child in right.children.items()
                if label in left.children
            ]
    return True


def _merge_states(red_state: _State, blue_state: _State) -> None:
    stack = [(red_state, blue_state)]
    while stack:
        target, source = stack.pop()
        target.emitted.update(source.emitted)
        for label, child in source.children.items():
            if target.children.setdefault(label, child) is not child:
                stack.append((target.children[label], child))


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing to a state's character counts, backing off to character classes."""
    class_totals = np.bincount(_SYMBOL_TO_CLASS, counts) + _UNSEEN_SMOOTHING
    backoff_probs = (class_totals / class_totals.sum() / np.bincount(_SYMBOL_TO_CLASS))[
        _SYMBOL_TO_CLASS
    ]
    num_distinct = np.count_nonzero(counts)
    return (counts + num_distinct * backoff_probs) / (counts.sum() + num_distinct)
