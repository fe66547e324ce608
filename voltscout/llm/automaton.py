"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns may contain ASCII literals, character classes, groups, ``(?i:...)``, ``|`` and greedy quantifiers.
Anchors, lookarounds, backreferences and lazy quantifiers are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np

from voltscout.llm.texts import byte_class

MAX_STATES = 200_000
MAX_PATTERNS = 63

_LANE_BYTES = 256
_TOKEN_PATTERN = re.compile(
    r"\(\?(?:i?:|P<\w+>)|\[\^?\]?(?:\\.|[^\]\\])*\]|\{\d+,?\d*\}|\{,\d+\}|\\x\w\w|\\.|.",
    re.DOTALL,
)
_UNSUPPORTED_PATTERN = re.compile(
    r"[\^$?*+]|\{.+|\\[bBAZ0-9]|[^\x00-\x7F]|\[.*[^\x00-\x7F].*", re.DOTALL
)
_QUANTIFIERS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


@dataclass(frozen=True)
class Automaton:
    """DFA transition tables. State 0 is the start state, and bytes that no pattern distinguishes share a class."""

    classes: bytes
    moves: np.ndarray
    # For each state, a bitmask of the patterns it accepts.
    accepts: np.ndarray

    def run(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively in lockstep, each from the start state. The actual
        state is then propagated into each lane until it converges with the speculative one, usually within a few bytes.
        """
        symbols = data.translate(self.classes)
        lanes = (
            np.frombuffer(symbols + bytes(-len(data) % _LANE_BYTES), np.uint8)
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        states = np.empty(lanes.shape, self.moves.dtype)
        state = np.zeros(lanes.shape[1], self.moves.dtype)
        for step, column in enumerate(lanes):
            state = states[step] = self.moves.take(state * self.moves.shape[1] + column)

        states = states.T.ravel()[: len(data)]
        speculative = memoryview(states)
        transitions = memoryview(self.moves)
        for pos in range(_LANE_BYTES, len(data), _LANE_BYTES):
            while pos < len(data) and speculative[pos] != (
                actual := transitions[speculative[pos - 1], symbols[pos]]
            ):
                speculative[pos] = actual
                pos += 1
        return states

    def accepted(
        self, data: bytes, offsets: range, until: int
    ) -> Iterator[tuple[int, bool]]:
        """Scan ``offsets``, yielding each offset and whether a match ends there. Stop at state ``until``."""
        transitions = memoryview(self.moves)
        accepts = memoryview(self.accepts)
        state = 0
        for offset in offsets:
            state = transitions[state, self.classes[data[offset]]]
            if state == until:
                return
            yield offset, accepts[state] != 0

    def dead_state(self) -> int:
        """Return the state of an anchored DFA from which no match is possible."""
        is_sink = (self.moves == np.arange(len(self.moves))[:, None]).all(axis=1)
        return int(np.flatnonzero(is_sink)[0])


def compile_patterns(
    patterns: Sequence[str], *, anchored: bool = False, backward: bool = False
) -> Automaton:
    """Compile all patterns into one DFA. Unless ``anchored`` is set, a match may start at any byte."""
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"One automaton takes at most {MAX_PATTERNS} patterns")
    nfa = _GlushkovNFA(anchored, backward)
    final_masks = [nfa.add(pattern) for pattern in patterns]
    membership = np.frombuffer(b"".join(nfa.members), np.uint8).reshape(-1, 256)
    columns, classes = np.unique(membership.T, axis=0, return_inverse=True)
    class_masks = [
        sum(1 << position for position in np.flatnonzero(column).tolist())
        for column in columns
    ]
    subsets, transitions = _subset_construction(nfa.follow, class_masks)
    accepts = [
        sum(1 << bit for bit, mask in enumerate(final_masks) if subset & mask)
        for subset in subsets
    ]
    return Automaton(
        bytes(classes.tolist()),
        *_minimise_dfa(transitions, np.array(accepts, np.int64)),
    )


def _subset_construction(
    follow: list[int], class_masks: list[int]
) -> tuple[list[int], np.ndarray]:
    """Determinise the NFA, returning the reachable position sets and their transitions for each byte class."""
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(or_, (follow[position] for position in _bits(subset)), 0)
        for class_mask in class_masks:
            if (target := reachable & class_mask) not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions.append(state_ids[target])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; use + in place of long counted repeats"
            )
    return subsets, np.array(transitions, np.int32).reshape(len(subsets), -1)


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the DFA with Moore's algorithm, splitting state groups until each agrees on accepts and transitions."""
    groups = np.unique(accepts, return_inverse=True)[1].astype(np.int32)
    n_groups = 0
    while True:
        group_ids: dict[bytes, int] = {}
        signatures = np.column_stack([groups, groups[transitions]])
        rows = signatures.view(f"V{signatures.strides[0]}").ravel().tolist()
        groups = np.array(
            [group_ids.setdefault(row, len(group_ids)) for row in rows], np.int32
        )
        if len(group_ids) == n_groups:
            representatives = np.unique(groups, return_index=True)[1]
            return groups[transitions[representatives]], accepts[representatives]
        n_groups = len(group_ids)


def _bits(mask: int) -> Iterator[int]:
    while mask:
        yield (position := mask.bit_length() - 1)
        mask ^= 1 << position


class _Fragment(NamedTuple):
    """A subexpression: whether it can match the empty string, and bitmasks of its first and last positions."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _GlushkovNFA:
    """A Glushkov NFA, with start state 0 and one state for each pattern position that consumes a byte."""

    def __init__(self, anchored: bool, backward: bool) -> None:
        self.members = [b"\x01" * 256]
        self.follow = [0 if anchored else 1]
        self._backward = backward
        self._tokens: list[str] = []

    def add(self, pattern: str) -> int:
        """Add a pattern and return the bitmask of its accepting positions."""
        if re.fullmatch(pattern, ""):
            raise ValueError(f"{pattern} matches the empty text")
        self._tokens = [")", *reversed(_TOKEN_PATTERN.findall(pattern))]
        root = self._group(any_case=False)
        self.follow[0] |= root.first
        return root.last

    def _group(self, any_case: bool) -> _Fragment:
        alternatives = [_Fragment()]
        while self._tokens[-1] != ")":
            if self._tokens[-1] == "|":
                self._tokens.pop()
                alternatives.append(_Fragment())
            else:
                alternatives[-1] = self._then(
                    alternatives[-1], self._repeated(any_case)
                )
        self._tokens.pop()
        return _Fragment(*(reduce(or_, values) for values in zip(*alternatives)))

    def _repeated(self, any_case: bool) -> _Fragment:
        saved_tokens = list(self._tokens)
        copies = [self._atom(any_case)]
        quantifier = re.fullmatch(
            r"\{(\d*)(,?)(\d*)\}", _QUANTIFIERS.get(self._tokens[-1], self._tokens[-1])
        )
        if not quantifier:
            return copies[0]
        min_count = int(quantifier[1] or 0)
        unbounded = quantifier[2] and not quantifier[3]
        n_copies = max(min_count, 1) if unbounded else int(quantifier[3] or min_count)
        while len(copies) < n_copies:
            self._tokens = list(saved_tokens)
            copies.append(self._atom(any_case))
        self._tokens.pop()
        if unbounded:
            self._then(copies[-1], copies[-1])
        optional_copies = [
            copy._replace(optional=True) for copy in copies[min_count:n_copies]
        ]
        return reduce(self._then, copies[:min_count] + optional_copies, _Fragment())

    def _atom(self, any_case: bool) -> _Fragment:
        token = self._tokens.pop()
        if token.startswith("("):
            return self._group(any_case or token == "(?i:")
        if _UNSUPPORTED_PATTERN.fullmatch(token):
            raise ValueError(
                f"An automaton over bytes cannot express this use of {token}"
            )
        self.members.append(byte_class((b"(?i)" if any_case else b"") + token.encode()))
        self.follow.append(0)
        bit = 1 << (len(self.follow) - 1)
        return _Fragment(False, bit, bit)

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        if self._backward:
            left, right = right, left
        for position in _bits(left.last):
            self.follow[position] |= right.first
        first = left.first | right.first * left.optional
        last = right.last | left.last * right.optional
        return _Fragment(left.optional and right.optional, first, last)
