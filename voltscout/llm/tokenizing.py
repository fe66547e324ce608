"""Encode text as token ids using the JSON definition of a ``tokenizers`` tokenizer."""

from __future__ import annotations

import ctypes
import json
import os
import re
import sys
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from voltscout.llm import arrays
from voltscout.llm.texts import SEPARATOR, TextBlock, byte_class

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Per-worker word cache limits: slots, bytes per word and ids per word. The cache takes 45 MB with 16-bit ids.
_SLOTS, _SLOT_BYTES, _SLOT_IDS = 2**20, 22, 10

_BREAK = byte_class(rb"[ \n]")
_PRINTING = byte_class(rb"[\x21-\xFE]")
_STOP = byte_class(rb"[.,;:!?]")
_ASCII_LETTER = byte_class(rb"[A-Za-z]")
_LATIN_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])++"
)
# Code points that represent non-printable bytes in a byte-level vocabulary; other bytes map to themselves.
_NON_PRINTABLE_BYTE_MAP = {
    byte: 256 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_BYTE_TO_CODE_POINT = [_NON_PRINTABLE_BYTE_MAP.get(byte, byte) for byte in range(256)]


class Encoder:
    """A tokenizer that is read on the driver and serialised with the tasks, so executors do not need the file.

    A byte-level tokenizer never merges across word boundaries, so each distinct word, with its leading
    whitespace, is encoded once and cached. Other tokenizers encode each text in full.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        self._definition = file.read_text(encoding="utf-8")
        self._by_word = _splits_on_word_boundaries(json.loads(self._definition))
        # Each worker process gets its own copy of this dict, which persists across tasks.
        self._worker_state = spark.sparkContext.broadcast({})
        self.version = (
            f"{file.stem}@{xxhash.xxh32_hexdigest(self._definition.encode())}"
        )

    def encode(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count of each text. No special tokens are added."""
        if not self._by_word:
            return _flatten_token_ids([self._encode_text(text) for text in texts.each])

        boundaries = _find_word_boundaries(texts)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.raw)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids, starts, sizes = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False)
        )
        word_indices = words.indices.to_numpy()
        token_bounds = arrays.bounds(sizes[word_indices])[
            np.searchsorted(boundaries, texts.bounds)
        ]
        return ids[
            arrays.concat_ranges(starts[word_indices], sizes[word_indices])
        ], np.diff(token_bounds)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        state = self._worker_state.value
        if "tokenizer" not in state:
            state["tokenizer"] = tokenizer = Tokenizer.from_str(self._definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            _release_freed_memory()
        return state["tokenizer"]

    @cached_property
    def _memory(self) -> np.ndarray:
        """A direct-mapped cache: each word hashes to one slot and evicts the previous entry."""
        id_dtype = np.min_scalar_type(self._tokenizer.get_vocab_size())
        slot_dtype = [
            ("word", f"S{_SLOT_BYTES + 1}"),
            ("size", np.uint8),
            ("ids", id_dtype, _SLOT_IDS),
        ]
        return self._worker_state.value.setdefault(
            "memory", np.zeros(_SLOTS, slot_dtype)
        )

    def _encode_words(
        self, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct words through the cache, returning an id array and each word's start and size in it."""
        # The terminator distinguishes a complete word from the truncated prefix of one too long to cache.
        cache_keys = (words + np.array(SEPARATOR, object)).astype(
            self._memory.dtype["word"]
        )
        slots = np.fromiter(map(hash, words), np.int64, len(words)) % _SLOTS
        cached = self._memory.take(slots)
        misses = np.flatnonzero(cached["word"] != cache_keys)
        ids, miss_sizes = _flatten_token_ids(
            [self._encode_word(word) for word in words[misses]]
        )

        new_entries = np.zeros(len(misses), cached.dtype)
        new_entries["word"], new_entries["size"] = cache_keys[misses], miss_sizes
        new_entries["ids"] = np.pad(ids, (0, _SLOT_IDS))[
            arrays.bounds(miss_sizes)[:-1, None] + np.arange(_SLOT_IDS)
        ]
        is_cacheable = np.strings.endswith(cache_keys[misses], SEPARATOR) & (
            miss_sizes <= _SLOT_IDS
        )
        self._memory.put(slots[misses[is_cacheable]], new_entries[is_cacheable])

        starts = len(ids) + _SLOT_IDS * np.arange(len(words))
        sizes = cached["size"].astype(np.int64)
        starts[misses], sizes[misses] = arrays.bounds(miss_sizes)[:-1], miss_sizes
        return np.concatenate([ids, cached["ids"].ravel()]), starts, sizes

    def _encode_word(self, word: bytes) -> list[int]:
        """Encode one word. Runs of Latin letters bypass the pre-tokenizer, which would not split them further."""
        if _LATIN_WORD_PATTERN.fullmatch(word):
            byte_level_word = word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            return [
                token.id for token in self._tokenizer.model.tokenize(byte_level_word)
            ]
        return self._encode_text(word.removesuffix(SEPARATOR))

    def _encode_text(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids


def _release_freed_memory() -> None:
    """Return memory freed by earlier tasks and vocabulary loading to the OS; allocators otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _flatten_token_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE), np.fromiter(
        map(len, encoded), np.int64
    )


def _splits_on_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    may_span_words = any(
        token["lstrip"]
        or token["rstrip"]
        or not re.fullmatch(r"<[\w|/]+>", token["content"])
        for token in definition.get("added_tokens", [])
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or definition.get("normalizer")
        or may_span_words
    )


def _find_word_boundaries(texts: TextBlock) -> np.ndarray:
    """Find safe split offsets: text bounds, spaces or newlines after non-whitespace, and punctuation after letters."""
    is_boundary = np.append(texts.flags(_BREAK), True)
    is_boundary[1:] &= texts.flags(_PRINTING)
    # Rule out any preceding character that could be non-ASCII whitespace, which always has one of these lead bytes.
    is_boundary[2:] &= texts.data[:-1] != 0xC2
    is_boundary[3:] &= (texts.data[:-2] < 0xE1) | (texts.data[:-2] > 0xE3)
    is_boundary[1:-1] |= texts.flags(_STOP)[1:] & texts.flags(_ASCII_LETTER)[:-1]
    is_boundary[texts.bounds] = is_boundary[texts.bounds[1:] - 1] = True
    return np.flatnonzero(is_boundary)
