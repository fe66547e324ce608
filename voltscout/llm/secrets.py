"""Detect and redact credentials with one combined automaton, in a single pass over the corpus bytes.

The scan records the end position of every match, at a cost independent of the number of rules. Only the
bytes around those positions are rescanned to find where the matches start. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from voltscout.llm import spans
from voltscout.llm.automaton import compile_patterns
from voltscout.llm.spans import Span
from voltscout.llm.texts import TextBlock


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. The match, or its ``value`` group if defined, must have at least ``min_length`` bytes."""

    kind: str
    pattern: str
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    # The length is enforced in the pattern, because shorter runs would match at almost every third byte of prose.
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Formats documented by their vendors or by public standards.
FORMAT_RULES = (
    SecretRule(
        "vendor_token", r"(gh[pousr]_|xox[abprs]-|[sr]k_live_)[A-Za-z0-9_-]+", 24
    ),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_.-]+", 40),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` for every row, with spans ordered by start and then by rule.

    Each rule finds its non-overlapping leftmost-longest matches, then drops those that are too short.
    Spans from different rules may overlap. Null or empty text has no spans, long texts are not truncated,
    and rows with a null or duplicate ``doc_id`` are scanned normally.
    """
    return spans.find_spans(docs, _get_scanner(tuple(rules)))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = spans.PLACEHOLDER,
) -> DataFrame:
    """Replace the secrets detected by ``find_secrets`` with a placeholder. Null text stays null."""
    return spans.redact_spans(docs, _get_scanner(tuple(rules)), placeholder)


class SecretScanner:
    """Compiled rules, serialized to tasks as arrays of at most ``automaton.MAX_STATES`` rows."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.combined = compile_patterns([rule.pattern for rule in rules])
        self._delimiters = [_MatchResolver(rule) for rule in rules]

    def __call__(self, texts: TextBlock) -> list[list[Span]]:
        accept_masks = self.combined.accepts.take(self.combined.run(texts.raw))
        match_ends = np.flatnonzero(accept_masks)
        matches = [
            span
            for bit, resolver in enumerate(self._delimiters)
            for span in resolver.spans(
                texts.raw, match_ends[accept_masks[match_ends] >> bit & 1 == 1].tolist()
            )
        ]
        return spans.group_spans_by_text(
            texts, sorted(matches, key=lambda span: span[1])
        )


@cache
def _get_scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)


class _MatchResolver:
    """Resolves the inclusive end positions of a rule's candidate matches into valid, non-overlapping spans."""

    def __init__(self, rule: SecretRule) -> None:
        self._rule = rule
        self._groups = re.compile(rule.pattern.encode())
        self._backward = compile_patterns([rule.pattern], backward=True)
        self._forward = compile_patterns([rule.pattern], anchored=True)
        self._dead = self._forward.dead_state()

    def spans(self, raw: bytes, match_ends: list[int]) -> Iterator[Span]:
        end = 0
        for start in sorted(self._starts(raw, match_ends)):
            if start >= end:
                steps = self._forward.accepted(
                    raw, range(start, len(raw)), until=self._dead
                )
                end = 1 + max(pos for pos, accepted in steps if accepted)
                if len(self._value(raw[start:end])) >= self._rule.min_length:
                    yield self._rule.kind, start, end

    def _starts(self, raw: bytes, match_ends: list[int]) -> Iterator[int]:
        """Yield match starts by scanning backward from each end while a match is in progress. No byte is read twice."""
        pos = len(raw)
        for match_end in reversed(match_ends):
            if match_end < pos:
                for pos, accepted in self._backward.accepted(
                    raw, range(match_end, -1, -1), until=0
                ):
                    if accepted:
                        yield pos

    def _value(self, match: bytes) -> bytes:
        return (
            self._groups.fullmatch(match)["value"] or b""
            if "value" in self._groups.groupindex
            else match
        )
