"""Detect and redact PII, using regexes and checksums for fixed formats and a skip-chain CRF for the rest.

The tagger detects context-dependent entities such as names and addresses, and propagates a label from
a mention with a clear context cue to the other mentions in the same document. Detection needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.functions.sql import literal
from voltscout.llm import spans
from voltscout.llm.pii_examples import generate_synthetic_examples
from voltscout.llm.spans import Span
from voltscout.llm.tagger import Tagger
from voltscout.llm.texts import TEXT_EXPR, TextBlock

# Small enough for a block's CRF inference messages to fit in the CPU cache.
_BLOCK_BYTES = 2**17


@dataclass(frozen=True)
class PiiFormat:
    """A fixed-format PII type. Matches that fail ``valid`` are dropped, and their substrings are not rescanned."""

    kind: str
    pattern: str
    valid: Callable[[str], bool] = bool
    # A match that fails at the start of a run of these characters fails throughout it, so retrying is skipped (O(n^2)).
    leading_run: str = r"[^\s\S]"

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches that pass validation."""
        match_regex = re.compile(self.pattern)
        search_regex = re.compile(f"(?<!{self.leading_run}){self.pattern}")
        end = 0
        while match := match_regex.match(text, end) or search_regex.search(text, end):
            end = match.end()
            if self.valid(match[0]):
                yield self.kind, match.start(), end


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in text if digit.isdigit()]


def _is_ip_address(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        leading_run="[A-Za-z0-9._%+-]",
    ),
    PiiFormat("ip", r"[0-9]+(?:\.[0-9]+){3}", _is_ip_address, leading_run="[0-9]"),
    PiiFormat("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiFormat(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
)
# Every PII_FORMATS match contains at least one of these bytes.
_PREFILTER_BYTES = b"@0123456789"


def train_tagger(
    annotated: DataFrame, max_examples: int = 2_000, max_chars: int = 2_000
) -> Tagger:
    """Train a tagger on ``text`` and ``spans`` rows, collecting a bounded sample of truncated texts to the driver.

    Null text and null spans are treated as empty. The entity kinds are inferred from the spans.
    """
    truncated = annotated.selectExpr(
        f"left({TEXT_EXPR}, {max_chars:d}) AS text",
        f"filter(spans, s -> s.start < {max_chars:d})",
    )
    return Tagger.train(
        [
            (text, annotations or [])
            for text, annotations in _sample_by_hash(truncated, max_examples)
        ]
    )


def bootstrap_tagger(
    docs: DataFrame, max_examples: int = 3_000, max_chars: int = 600, seed: int = 0
) -> Tagger:
    """Train a tagger without annotations by injecting synthetic PII into a bounded sample of truncated texts.

    The entity kinds are ``pii_examples.PII_KINDS``. Empty input still produces a tagger.
    """
    sampled_rows = _sample_by_hash(
        docs.selectExpr(f"left({TEXT_EXPR}, {max_chars:d}) AS text"), max_examples
    )
    return Tagger.train(
        generate_synthetic_examples(
            [text for [text] in sampled_rows], max_examples, seed
        )
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, ordered by kind (``PII_FORMATS``, then tagger kinds) and start.

    Spans of different formats may overlap. Tagger spans fully covered by format matches are dropped. Null or
    empty texts have no spans, long texts are scanned in full, and null or duplicate ids get no special handling.
    """
    return spans.find_spans(docs, partial(_find_pii_spans, tagger), _BLOCK_BYTES)


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, placeholder: str = spans.PLACEHOLDER
) -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with a placeholder. Null text stays null."""
    return spans.redact_spans(
        docs, partial(_find_pii_spans, tagger), placeholder, _BLOCK_BYTES
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> list:
    """Collect up to ``max_rows`` distinct rows, sampled by text hash. Rows are filtered first to limit the shuffle."""
    fraction = min(2 * max_rows / max(df.count(), 1), 1.0)
    sampled = df.filter(
        f"shiftrightunsigned(xxhash64(text), 11) / pow(2, 53) < {literal(fraction)}"
    ).distinct()
    return sampled.orderBy(F.xxhash64("text"), "text").limit(max_rows).collect()


def _find_pii_spans(tagger: Tagger, texts: TextBlock) -> list[list[Span]]:
    doc_spans = tagger(texts)
    for i, text_bytes in enumerate(texts.each):
        if any(byte in text_bytes for byte in _PREFILTER_BYTES):
            text, covered = text_bytes.decode(), bytearray(len(text_bytes))
            format_spans = [span for fmt in PII_FORMATS for span in fmt.spans(text)]
            for _, start, end in format_spans:
                covered[start:end] = b"\x01" * (end - start)
            doc_spans[i] = format_spans + [
                span for span in doc_spans[i] if 0 in covered[span[1] : span[2]]
            ]
    return doc_spans
