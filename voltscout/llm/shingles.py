"""Word shingles as 64-bit tokens, with several global token orders for prefix filtering.

Sufficiently similar sets must share a token in their prefixes under any order common to all sets. The
order therefore never affects recall, but putting rare tokens first yields few false candidates. Token
frequencies are estimated from a fixed-size table of hashed counters built over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltscout.llm import arrays
from voltscout.llm.texts import TextBlock, Words, split_into_blocks

# A token's top 6 bits hold its shingle's frequency level, and the next 8 the frequency level of the shingle's words.
_LEVEL_SHIFT, _WORD_LEVEL_SHIFT = 58, 50
# Tokens below this value have counts close to the noise floor, so each can occur in only a few documents.
FIRST_COMMON_TOKEN = 1 << _LEVEL_SHIFT

_NUM_SLICES = 256
_SLICE_SCHEMA = "slice bigint, counts binary"


@dataclass(frozen=True)
class TokenOrders:
    """Frequency levels, one byte per counter, used to order shingles of ``width`` words."""

    width: int
    shingle_levels: np.ndarray
    word_levels: np.ndarray

    def token_sets(self, texts: TextBlock) -> list[np.ndarray]:
        """Return each text's distinct tokens in order 0: by shingle frequency level, then by word frequency level."""
        words = _split_lowercase_words(texts)
        starts, shingle_counts = _locate_shingles(words, self.width)
        hashes = _shingle_hashes(words, self.width)[starts]
        levels = self.shingle_levels[
            _counter_index(hashes, len(self.shingle_levels))
        ].astype(np.uint64)
        per_word_levels = words.spaced(
            self.word_levels[_counter_index(words.hashes, len(self.word_levels))],
            self.width,
        )
        word_levels = (
            4 * arrays.window_sums(per_word_levels, self.width)[starts] // self.width
        ).astype(np.uint64)
        tokens = (
            levels << _LEVEL_SHIFT
            | word_levels << _WORD_LEVEL_SHIFT
            | hashes >> (64 - _WORD_LEVEL_SHIFT)
        )
        return [
            _sorted_unique(text_tokens)
            for text_tokens in np.split(tokens, np.cumsum(shingle_counts)[:-1])
        ]


def prefix(tokens: np.ndarray, length: int, order: int) -> np.ndarray:
    """Return a set's first ``length`` tokens under the given order. Nonzero orders rehash tokens within each level."""
    if order == 0:
        return tokens[:length]
    keys = tokens >> _LEVEL_SHIFT << _LEVEL_SHIFT | arrays.mix64(tokens + order) >> (
        64 - _LEVEL_SHIFT
    )
    return np.partition(keys, length - 1)[:length]


def compute_token_orders(
    texts_df: DataFrame, width: int, counter_bits: int = 22
) -> TokenOrders:
    """Count the shingles and words in the ``text`` column. Only the fixed-size counters are collected to the driver."""
    shingle_counters = 2**counter_bits
    word_counters = 2 ** (counter_bits - 2)
    partial_counts_df = texts_df.select("text").mapInArrow(
        partial(_count_frequencies, width, shingle_counters, word_counters),
        _SLICE_SCHEMA,
    )
    slice_totals = (
        partial_counts_df.repartition("slice")
        .mapInArrow(_sum_slices, _SLICE_SCHEMA)
        .toArrow()
    )
    counts = np.zeros(
        (_NUM_SLICES, (shingle_counters + word_counters) // _NUM_SLICES), np.float32
    )
    for slice_id, slice_counts in zip(*slice_totals.columns):
        counts[slice_id.as_py()] = np.frombuffer(slice_counts.as_buffer(), np.float32)
    shingle_counts, word_counts = np.split(counts.ravel(), [shingle_counters])

    # Counters are mostly collision noise from unrelated shingles, so levels are the log2 of the excess above that noise.
    lower_quantile, noise_floor = np.quantile(shingle_counts, [0.16, 0.5])
    excess = np.maximum(shingle_counts - noise_floor, 0) / (
        6 * max(noise_floor - lower_quantile, 0.5)
    )
    return TokenOrders(
        width,
        np.log2(1 + excess).astype(np.uint8),
        np.log2(1 + word_counts).astype(np.uint8),
    )


def _split_lowercase_words(texts: TextBlock) -> Words:
    return TextBlock([text.lower() for text in texts.each]).words()


def _shingle_hashes(words: Words, width: int) -> np.ndarray:
    return arrays.window_hashes(words.spaced(words.hashes, width), width)


def _locate_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle offsets in the padded word array and shingle counts per text. A short, non-empty text has one."""
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return arrays.concat_ranges(words.firsts(width), shingle_counts), shingle_counts


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return (hashes & (num_counters - 1)).view(np.int64)


def _sorted_unique(tokens: np.ndarray) -> np.ndarray:
    tokens = np.sort(tokens)
    return np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])


def _count_frequencies(
    width: int,
    shingle_counters: int,
    word_counters: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(shingle_counters + word_counters, np.float32)
    increment = np.float32(1)
    for batch in batches:
        for _, texts in split_into_blocks(batch["text"]):
            words = _split_lowercase_words(texts)
            np.add.at(
                counts,
                _counter_index(
                    _shingle_hashes(words, width)[_locate_shingles(words, width)[0]],
                    shingle_counters,
                ),
                increment,
            )
            np.add.at(
                counts,
                shingle_counters + _counter_index(words.hashes, word_counters),
                increment,
            )
    if counts.any():
        yield _build_slice_batch(dict(enumerate(counts.reshape(_NUM_SLICES, -1))))


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
            sums[slice_id] = sums.get(slice_id, np.float64(0)) + np.frombuffer(
                counts.as_buffer(), np.float32
            )
    if sums:
        yield _build_slice_batch(sums)


def _build_slice_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = [
        slice_counts.astype(np.float32).tobytes() for slice_counts in slices.values()
    ]
    return pa.record_batch({"slice": list(slices), "counts": counts})
