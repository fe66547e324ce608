"""Prefix-free parsing (PFP), and suffix sorting of a corpus from its dictionary and its parse.

A trigger is a byte window whose minimum rolling hash is at either end. This depends only on the window,
so identical text is parsed the same way everywhere, while the gap between triggers stays bounded.
A phrase spans from just after the start of one trigger to the end of the next. Phrase suffixes that
contain the whole closing trigger contain no other trigger, so none is a prefix of another. Corpus
suffixes can therefore be ordered by their phrase suffixes, with ties broken by the following parse suffixes.

Suffixes are compared up to a fixed depth. Equal suffixes share their first trigger, so the work can be
partitioned by trigger. See Boucher et al., "Prefix-free parsing for building big BWTs" (2019), and,
for trigger selection, Edgar, "Syncmers are more sensitive than minimizers" (2021).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from voltscout.llm import arrays
from voltscout.llm.texts import TextBlock

_HASHED_BYTES = 4


class Phrases(NamedTuple):
    """Phrases in a text block, identified by the position of their closing trigger.

    A suffix's lead is its distance in bytes to that trigger. Each phrase represents the suffixes with leads
    from ``least`` to ``most``: all of its suffixes that reach the full depth within their document.
    """

    triggers: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def take(self, selector: np.ndarray | slice) -> Phrases:
        """Select phrases by index array, boolean mask or slice."""
        return Phrases(*(values[selector] for values in self))

    def one_per_suffix(self) -> Phrases:
        """Explode the phrases into one phrase per suffix."""
        suffix_counts = self.most - self.least + 1
        leads = arrays.concat_ranges(self.least, suffix_counts)
        return Phrases(np.repeat(self.triggers, suffix_counts), leads, leads)


class SuffixOrder(NamedTuple):
    """Sorted suffixes as context indices and leads; ``fresh`` flags those that differ from their predecessor."""

    contexts: np.ndarray
    leads: np.ndarray
    fresh: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser for suffixes compared on their first ``depth`` bytes."""

    depth: int

    def __post_init__(self) -> None:
        if self.depth <= _HASHED_BYTES:
            raise ValueError(f"Repeats must be longer than {_HASHED_BYTES} bytes")

    @property
    def reach(self) -> int:
        """The maximum lead, which is one less than the maximum gap between triggers."""
        return min((self.depth - _HASHED_BYTES - 1) // 2, 63)

    @property
    def window(self) -> int:
        """The trigger length in bytes."""
        return self.depth - self.reach

    @property
    def context_type(self) -> np.dtype:
        """The dtype of a phrase context: a trigger with ``reach`` bytes on each side, with unused bytes zeroed."""
        return np.dtype(
            [
                ("text", np.uint8, (self.depth + self.reach,)),
                ("least", np.uint8),
                ("most", np.uint8),
            ]
        )

    def parse(self, texts: TextBlock) -> Phrases:
        """Parse a block into phrases. Each suffix of at least ``depth`` bytes belongs to exactly one phrase."""
        max_gap = self.reach + 1
        rolling_hashes = texts.loads(_HASHED_BYTES) * np.uint32(0x9E3779B1)
        window_min, span = rolling_hashes, 1
        while span <= max_gap:
            step = min(span, max_gap + 1 - span)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            span = span + step
        triggers = np.flatnonzero(
            (window_min == rolling_hashes[:-max_gap])
            | (window_min == rolling_hashes[max_gap:])
        )

        trigger_counts = np.diff(np.searchsorted(triggers, texts.bounds))
        bytes_before = triggers - np.repeat(texts.bounds[:-1], trigger_counts)
        bytes_after = np.repeat(texts.bounds[1:] - 1, trigger_counts) - triggers
        phrases = Phrases(
            triggers,
            np.maximum(self.depth - bytes_after, 0),
            np.minimum(np.diff(triggers, prepend=-1) - 1, bytes_before),
        )
        return phrases.take(phrases.least <= phrases.most)

    def contexts(self, texts: TextBlock, phrases: Phrases) -> np.ndarray:
        """Build the context records needed to sort the suffixes of these phrases without the source text."""
        columns = np.arange(self.depth + self.reach)
        leads = np.arange(self.reach + 1)[:, None]
        contexts = np.empty(len(phrases.triggers), self.context_type)
        windows = sliding_window_view(
            np.pad(texts.data, (self.reach, self.depth)), len(columns)
        )[phrases.triggers]
        windows *= (columns >= self.reach - leads)[phrases.most]
        windows *= (columns < len(columns) - leads)[phrases.least]
        contexts["text"], contexts["least"], contexts["most"] = (
            windows,
            phrases.least,
            phrases.most,
        )
        return contexts

    def suffix_order(self, contexts: np.ndarray) -> SuffixOrder:
        """Sort all suffixes of the contexts. Bytes are compared once per distinct phrase, however often it occurs."""
        min_leads = contexts["least"].astype(np.int64)
        suffix_counts = contexts["most"] - min_leads + 1
        context_ids = arrays.owners(suffix_counts)
        leads = arrays.concat_ranges(min_leads, suffix_counts)
        dictionary_ranks = self._dictionary_ranks(contexts, min_leads, suffix_counts)
        parse_ranks, lcp = self._parse_ranks(contexts)

        order = np.argsort(dictionary_ranks * len(contexts) + parse_ranks[context_ids])
        context_ids = context_ids[order]
        leads = leads[order]
        # Two parse suffixes share their first depth - lead bytes if no LCP value between them is smaller than that.
        mismatch_counts = np.cumsum(
            lcp < self.depth - np.arange(self.reach + 1)[:, None],
            axis=1,
            dtype=np.int32,
        )
        phrase_changed = np.diff(dictionary_ranks[order], prepend=-1) != 0
        return SuffixOrder(
            context_ids,
            leads,
            phrase_changed
            | (
                np.diff(mismatch_counts[leads, parse_ranks[context_ids]], prepend=0)
                != 0
            ),
        )

    def _dictionary_ranks(
        self, contexts: np.ndarray, min_leads: np.ndarray, suffix_counts: np.ndarray
    ) -> np.ndarray:
        """Return the rank of every phrase suffix of every context in the dictionary's suffix array."""
        phrases = contexts["text"][:, : self.depth]
        unique_idx, inverse = arrays.distinct(
            _rows_to_byte_strings(
                np.column_stack([phrases, contexts["least"], contexts["most"]])
            )
        )
        dictionary = np.pad(phrases[unique_idx], ((0, 0), (0, self.reach)))
        leads = arrays.concat_ranges(min_leads[unique_idx], suffix_counts[unique_idx])
        suffixes = sliding_window_view(dictionary, self.depth, 1)[
            arrays.owners(suffix_counts[unique_idx]), self.reach - leads
        ]
        ranks = np.unique(_rows_to_byte_strings(suffixes), return_inverse=True)[1]
        return ranks[
            arrays.concat_ranges(
                arrays.bounds(suffix_counts[unique_idx])[inverse], suffix_counts
            )
        ]

    def _parse_ranks(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank of the parse suffix after each phrase, and the longest common prefix (LCP) array."""
        parse_suffixes, ranks = np.unique(
            _rows_to_byte_strings(contexts["text"][:, self.reach :]),
            return_inverse=True,
        )
        rows = parse_suffixes.view(np.uint8).reshape(-1, self.depth)
        return ranks, np.concatenate([[0], (rows[1:] != rows[:-1]).argmax(axis=1)])


def _rows_to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
