"""Find and redact text spans. A span is a kind and a half-open code point range ``[start, end)``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.llm.texts import BLOCK_BYTES, TextBlock, map_texts

Span = tuple[str, int, int]
SpanFinder = Callable[[TextBlock], list[list[Span]]]

PLACEHOLDER = "[REDACTED]"


def group_spans_by_text(
    texts: TextBlock, byte_spans: Sequence[Span]
) -> list[list[Span]]:
    """Group a block's spans by text, preserving their order and converting byte offsets to code point offsets."""
    spans_by_text: list[list[Span]] = [[] for _ in texts.each]
    if byte_spans:
        offsets = np.array([span[1:] for span in byte_spans])
        for (kind, *_), text_idx, (start, end) in zip(
            byte_spans, texts.owner(offsets[:, 0]), texts.code_points(offsets).tolist()
        ):
            spans_by_text[text_idx].append((kind, start, end))
    return spans_by_text


def find_spans(
    docs: DataFrame, finder: SpanFinder, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` detected by ``finder`` for every row."""
    spans_col = map_texts(
        finder, "array<struct<kind: string, start: int, end: int>>", block_bytes
    )
    return docs.select("doc_id", spans_col.alias("spans"))


def redact_spans(
    docs: DataFrame,
    finder: SpanFinder,
    placeholder: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace each group of overlapping spans with a single placeholder. Null text stays null."""

    def redact_block(texts: TextBlock) -> list[str]:
        return [
            _replace(text.decode(), spans, placeholder)
            for text, spans in zip(texts.each, finder(texts))
        ]

    return docs.withColumn(
        "text",
        F.when(F.isnotnull("text"), map_texts(redact_block, "string", block_bytes)),
    )


def _replace(text: str, spans: list[Span], placeholder: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted(span[1:] for span in spans):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]])
