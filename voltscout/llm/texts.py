"""Utilities for passing documents to Python tasks and processing them as byte blocks of bounded size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from voltscout.llm import arrays
from voltscout.operators.groups import spread
from voltscout.workspace import BATCH_BYTES, BATCH_SETTING, set_default_conf

BLOCK_BYTES = 2**20
# This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"
# Normalised document text for the operators: null becomes empty, and invalid UTF-8 becomes U+FFFD.
TEXT_EXPR = "make_valid_utf8(coalesce(string(text), ''))"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_HASH_BYTES = 32


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for bytes matching a single-byte regex, else 0. The separator never matches."""
    values = (bytes([value]) for value in range(256))
    return bytes(
        value != SEPARATOR and re.fullmatch(pattern, value) is not None
        for value in values
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFE]")


class TextBlock:
    """A batch of UTF-8 texts concatenated into one buffer, each followed by ``SEPARATOR``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.each = texts
        self.raw = SEPARATOR.join([*texts, b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = arrays.bounds(
            np.array([len(text) + 1 for text in texts], np.int64)
        )

    def flags(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(bytearray(self.raw).translate(lookup_table), bool)

    def owner(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte offset."""
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def loads(self, size: int) -> np.ndarray:
        """Return the ``size`` bytes starting at each offset as a little-endian unsigned integer."""
        return np.ndarray(
            len(self.raw), f"<u{size}", self.raw + bytes(size), strides=(1,)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range."""
        windows, lengths = self.loads(8), ends - starts
        first_chunks = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = arrays.mix64(arrays.chain(lengths.astype(np.uint64), first_chunks))
        for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
            pending = np.flatnonzero(lengths > offset)
            next_chunks = (
                windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = arrays.mix64(hashes[pending] ^ next_chunks)
        for index in np.flatnonzero(lengths > _MAX_VECTORIZED_HASH_BYTES):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.raw[starts[index] : ends[index]]
            )
        return hashes

    def words(self) -> Words:
        """Split the texts into words on ASCII whitespace."""
        return self._runs(self.flags(NOT_SPACE))

    def bare_words(self) -> Words:
        """Extract alphanumeric words. The only non-ASCII delimiters are Latin-1 symbols and U+2000 to U+203F."""
        is_word_byte = self.flags(ALPHANUMERIC)
        data = self.data
        symbols = np.flatnonzero(data == 0xC2)
        punctuation = np.flatnonzero(data == 0xE2)
        symbols = symbols[~np.isin(data[symbols + 1], list("ªµº".encode("latin-1")))]
        is_word_byte[symbols[:, None] + np.arange(2)] = False
        is_word_byte[
            punctuation[data[punctuation + 1] == 0x80, None] + np.arange(3)
        ] = False
        return self._runs(is_word_byte)

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the block to code point offsets within their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.bounds[self.owner(offsets)]
        return (
            offsets
            - text_starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )

    def _runs(self, is_word_byte: np.ndarray) -> Words:
        starts, ends = arrays.runs(is_word_byte)
        return Words(
            starts,
            ends,
            self.hashes(starts, ends),
            np.diff(np.searchsorted(starts, self.bounds)),
        )


@dataclass(frozen=True)
class Words:
    """The words of a text block: their byte offsets, their hashes and the word count of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    def spaced(self, values: np.ndarray, padding: int) -> np.ndarray:
        """Pad per-word values with ``padding`` zeros around each text, so short windows never span two texts."""
        padded = np.zeros(len(values) + padding * (len(self.counts) + 1), values.dtype)
        padded[arrays.concat_ranges(self.firsts(padding), self.counts)] = values
        return padded

    def firsts(self, padding: int) -> np.ndarray:
        """Return the start index of each text in the array returned by ``spaced``."""
        return arrays.bounds(self.counts + padding)[:-1] + padding


def split_into_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Split a non-null column into even blocks of whole texts, each about ``block_bytes`` plus its last text."""
    column = column.cast(pa.large_binary())
    bounds = arrays.bounds(pc.binary_length(column).to_numpy() + 1)
    # Round the block count: batches slightly exceed their target size, which would leave a tiny trailing block.
    block_ids = bounds[:-1] * round(bounds[-1] / block_bytes) // max(bounds[-1], 1)
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(column)]
    ):
        yield slice(start, end), TextBlock(column[start:end].to_pylist())


def rebalance_documents(docs: DataFrame) -> DataFrame:
    """Distribute documents across all cores and limit Arrow batches to about ``BATCH_BYTES`` of whole rows.

    Spark's default batches are 16 times as large, and a task holds several copies of each. Spark reads the
    setting only when an action runs, so it stays set on the session. An existing value is not overridden.
    """
    set_default_conf(docs.sparkSession, BATCH_SETTING, BATCH_BYTES)
    return spread(docs)


def map_texts(
    func: Callable[[TextBlock], Sequence],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of document text in an Arrow UDF. Only the text column leaves the JVM."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_blocks(column: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts), arrow_type)
            for _, texts in split_into_blocks(column, block_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(map_blocks, spark_type)(F.expr(TEXT_EXPR))


def nest_with_keys(docs: DataFrame, **key_exprs: str) -> DataFrame:
    """Add key columns, nesting the original columns in a ``doc`` struct to avoid name collisions."""
    return docs.selectExpr(
        "struct(*) AS doc", *(f"{expr} AS {name}" for name, expr in key_exprs.items())
    )
