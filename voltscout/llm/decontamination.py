"""Detect benchmark items in a corpus, including copies with edits or different casing or punctuation.

Texts are tokenised into case-folded words. Items are bucketed by length and indexed by their ``cgk`` LSH keys,
and the corpus is scanned with a sliding window of each bucket's width, starting at every word. An n-gram
prefilter skips windows that share too few n-grams with the benchmark to match any item, without introducing
false negatives. Windows that share a key with an item are verified by exact edit distance.

The index is shipped to the executors, so the corpus is never shuffled. A benchmark suite too large for one
index is split into shards, each requiring one scan of the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltscout.llm import arrays, cgk
from voltscout.llm.texts import TEXT_EXPR, TextBlock, Words, map_texts
from voltscout.operators.groups import with_running_window, union_by_name
from voltscout.workspace import checkpoint

# Bytes of item text per index shard. The resulting index takes about 50 MB.
INDEX_BYTES = 2 * 2**20

# Longer items are indexed in sections. By the pigeonhole principle, some section has at most its share of the edits.
_SECTION_WORDS = 64
_WINDOW_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 19, 24, 30, 37, 45, 55)
_RUN_WORDS = (1, 2, 3)
_WINDOW_BATCH_SIZE = 512
_MATCHES_TYPE = (
    "array<struct<item_id: bigint, item_words: int, edits: int, start: int, end: int>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds. A passage matches if its word edit distance is at most ``edit_percent`` of the item's length.

    Exact matches are always found, and matches at the maximum edit distance are found with probability ``recall``.
    Items shorter than ``min_words`` words are skipped because they occur in clean text by chance.
    """

    edit_percent: int = 20
    recall: float = 0.99
    min_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_percent < 50 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(
                "edit_percent must be from 0 to 49, recall between 0 and 1 and min_words positive"
            )

    def edits(self, n_words: int) -> int:
        """Return the maximum number of edits allowed in ``n_words`` words."""
        return n_words * self.edit_percent // 100


DEFAULT_MATCH_CONFIG = MatchConfig()


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row for each document row and each item (``item_id``, ``text``) found anywhere in its text.

    The output has ``doc_id``, ``item_id``, ``item_words``, and the ``edits``, ``start`` and ``end`` of the closest
    passage found. Offsets are in code points, and ties go to the earliest passage. Null texts, empty texts and
    empty tables produce no matches. Items are deduplicated, duplicate documents are reported separately, and
    null ids are preserved.
    """
    match_dfs = (
        docs.select("doc_id", F.inline(matches))
        for matches in _build_match_columns(items, config, index_bytes)
    )
    return union_by_name(match_dfs)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the documents for which ``find_contamination`` reports no matches, keeping all columns."""
    for shard, matches in enumerate(_build_match_columns(items, config, index_bytes)):
        # Checkpoint so that each index shard runs in a separate stage.
        docs = (checkpoint(docs) if shard else docs).filter(F.size(matches) == 0)
    return docs


def _build_match_columns(
    items: DataFrame, config: MatchConfig, index_bytes: int
) -> Iterator[Column]:
    """Yield a column of document matches for each index shard. Shards are built on the driver one at a time."""
    items = items.selectExpr(
        "bigint(item_id) AS item_id", f"binary({TEXT_EXPR}) AS text"
    ).distinct()
    items = checkpoint(items.withColumn("bytes", F.length("text")))
    items = with_running_window(
        items, ["item_id", "text"], running={"reached": "bytes"}
    )
    items = checkpoint(
        items.selectExpr(
            "item_id", "text", f"(reached - bytes) div {index_bytes:d} AS number"
        )
    )
    [last_shard] = items.selectExpr("coalesce(max(number), 0)").first()
    for shard in range(last_shard + 1):
        yield map_texts(
            BenchmarkIndex(items.filter(f"number = {shard}").toArrow(), config).search,
            _MATCHES_TYPE,
        )


def _split_casefolded_words(texts: list[bytes]) -> Words:
    return TextBlock([text.decode().casefold().encode() for text in texts]).bare_words()


def _hashes_to_symbols(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32) | (hashes != 0)


class BenchmarkIndex:
    """An LSH index over a set of benchmark items, with their word hashes for verifying candidates."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        words = _split_casefolded_words(items["text"].to_pylist())
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        self._hashes = words.hashes
        self._bounds = arrays.bounds(words.counts)

        self._known_runs = np.zeros(
            1 << (64 * len(words.hashes)).bit_length(), np.uint8
        )
        for ngram_size in _RUN_WORDS:
            self._known_runs[self._slots(words.hashes, ngram_size)] |= 1 << ngram_size

        sections_by_width = defaultdict(list)
        for item_idx in np.flatnonzero(words.counts >= config.min_words):
            positions = np.arange(self._bounds[item_idx], self._bounds[item_idx + 1])
            for section in np.array_split(
                positions, math.ceil(len(positions) / _SECTION_WORDS)
            ):
                width = max(width for width in _WINDOW_WIDTHS if width <= len(section))
                sections_by_width[width].append((item_idx, section[0], len(section)))
        self._classes = [
            _WidthIndex(width, np.array(sections), words.hashes, config)
            for width, sections in sections_by_width.items()
        ]

    def search(self, texts: TextBlock) -> list[list[tuple]]:
        """Return the list of matches for each text."""
        words = _split_casefolded_words(texts.each)
        hashes = words.spaced(words.hashes, _SECTION_WORDS)
        text_starts = words.firsts(_SECTION_WORDS)
        candidates = defaultdict(set)
        for text_idx, item_idx, offset in self._candidates(hashes, text_starts):
            candidates[text_idx, item_idx].add(offset)

        matches: list[list[tuple]] = [[] for _ in texts.each]
        for (text_idx, item_idx), offsets in sorted(candidates.items()):
            pattern = self._hashes[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            edits, start, end = self._closest(
                pattern,
                hashes[text_starts[text_idx] :][: words.counts[text_idx]],
                sorted(offsets),
            )
            if edits <= self._matching.edits(len(pattern)):
                matches[text_idx].append(
                    (self._ids[item_idx], len(pattern), edits, start, end)
                )
        return [
            _to_code_point_offsets(text, text_matches)
            for text, text_matches in zip(texts.each, matches)
        ]

    def _slots(self, hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        return (
            arrays.window_hashes(hashes, ngram_size) & (len(self._known_runs) - 1)
        ).view(np.int64)

    def _candidates(
        self, hashes: np.ndarray, text_starts: np.ndarray
    ) -> Iterator[list[int]]:
        """For each LSH collision, yield the text index, item index and word offset at which the item would start."""
        symbols = _hashes_to_symbols(hashes)
        ngram_prefix_sums = {
            ngram_size: arrays.bounds(
                self._known_runs[self._slots(hashes, ngram_size)] >> ngram_size & 1
            )
            for ngram_size in {index.run for index in self._classes}
        }
        for index in self._classes:
            prefix_sums = ngram_prefix_sums[index.run]
            n_ngrams = index.width - index.run + 1
            positions = np.flatnonzero(
                prefix_sums[n_ngrams:] - prefix_sums[:-n_ngrams] >= index.intact_runs
            )
            positions, sections = index.collisions(
                symbols, positions[symbols[positions] != 0]
            )
            text_indices = np.searchsorted(text_starts, positions, "right") - 1
            item_indices = index.items[sections]
            offsets = (
                positions
                - text_starts[text_indices]
                - (index.starts[sections] - self._bounds[item_indices])
            )
            yield from np.column_stack([text_indices, item_indices, offsets]).tolist()

    def _closest(
        self, pattern: list[int], text: np.ndarray, offsets: list[int]
    ) -> tuple[int, int, int]:
        """Return the edit distance, start word and end word of the closest passage near the candidate offsets.

        Overlapping candidates are verified in a single pass.
        """
        margin = 2 * self._matching.edits(len(pattern)) + 1
        matches = []
        for cluster in np.split(
            offsets, 1 + np.flatnonzero(np.diff(offsets) > len(pattern))
        ):
            search_start = max(int(cluster[0]) - margin, 0)
            edits, start, end = cgk.find_best_match(
                pattern,
                text[search_start : cluster[-1] + len(pattern) + margin].tolist(),
            )
            matches.append((edits, search_start + start, search_start + end))
        return min(matches)


class _WidthIndex:
    """LSH tables for the item sections that are compared against windows of a single width."""

    def __init__(
        self, width: int, sections: np.ndarray, hashes: np.ndarray, config: MatchConfig
    ) -> None:
        self.width, (self.items, self.starts, _) = width, sections.T
        max_words = (
            min(
                [wider for wider in _WINDOW_WIDTHS if wider > width],
                default=_SECTION_WORDS + 1,
            )
            - 1
        )
        max_edits = config.edits(max_words)
        # One edit changes at most n n-grams. The largest n that leaves some intact is the most selective filter.
        intact_ngrams = {n: width - n + 1 - max_edits * n for n in _RUN_WORDS}
        self.run = max((n for n in _RUN_WORDS if intact_ngrams[n] >= 2), default=1)
        self.intact_runs = intact_ngrams[self.run]

        rng = np.random.default_rng([config.seed, width])
        self._embedding = cgk.CGKEmbedding.for_recall(
            width, max_edits, config.recall, rng
        )
        keys = np.hstack(
            list(
                self._keys(
                    sliding_window_view(_hashes_to_symbols(hashes), width)[self.starts]
                )
            )
        ).ravel()
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._sections = (order % len(sections)).astype(np.int32)
        self._occupied = np.zeros(1 << (8 * len(keys)).bit_length(), bool)
        self._occupied[self._slots(keys)] = True

    def collisions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions and section indices that share an LSH key, as parallel arrays."""
        pairs = [np.empty(0, np.int64)]
        for start in range(0, len(positions), _WINDOW_BATCH_SIZE):
            batch = positions[start : start + _WINDOW_BATCH_SIZE]
            keys = self._embedding.keys(
                sliding_window_view(symbols, self.width)[batch]
            ).ravel()
            hits = np.flatnonzero(self._occupied[self._slots(keys)])
            left, right = (
                np.searchsorted(self._sorted_keys, keys[hits], side)
                for side in ("left", "right")
            )
            sections = self._sections[arrays.concat_ranges(left, right - left)]
            pairs.append(
                np.unique(
                    np.repeat(batch[hits % len(batch)], right - left) * len(self.items)
                    + sections
                )
            )
        return np.divmod(np.concatenate(pairs), len(self.items))

    def _keys(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            yield self._embedding.keys(windows[start : start + _WINDOW_BATCH_SIZE])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 4 & (len(self._occupied) - 1)).view(np.int64)


def _to_code_point_offsets(text: bytes, matches: list[tuple]) -> list[tuple]:
    """Convert the last two fields of each match from word offsets to code point offsets in the original text."""
    if not matches:
        return matches
    block = TextBlock([text])
    words = block.bare_words()
    starts = block.code_points(words.starts)
    ends = block.code_points(words.ends)
    return [(*fields, starts[start], ends[end - 1]) for *fields, start, end in matches]
