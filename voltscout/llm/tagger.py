"""Entity tagging with a skip-chain conditional random field (CRF): features, skip edges and training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd

from voltscout.llm import arrays, crf, spans
from voltscout.llm.spans import Span
from voltscout.llm.texts import TextBlock

Example = tuple[str, Sequence[Span]]

# Each feature combines token attributes at these relative offsets. "gap" is the text between a token
# and the previous one, and "pause" flags any gap other than a single space.
FEATURE_TEMPLATES = (
    (("word", 0), ("case", 0)),
    (("word", -1), ("pause", 0), ("case", 0)),
    (("word", -2), ("pause", -1), ("case", -1), ("pause", 0), ("case", 0)),
    (("case", 0), ("pause", 1), ("word", 1)),
    (("gap", 0), ("shape", 0), ("gap", 1)),
    (("shape", -1), ("gap", 0), ("shape", 0)),
    (("shape", 0), ("gap", 1), ("shape", 1)),
    (("case", -2), ("case", -1), ("case", 0), ("case", 1), ("case", 2)),
)

_MARGIN = 3
_SMALL, _CAPITALISED, _CAPITALS, _DIGITS, _MIXED = range(1, 6)
_LENGTH_BUCKETS = (2, 3, 4, 5, 6, 9, 12, 20)
_ATTRIBUTE_CARDINALITIES = {
    "word": 3072,
    "gap": 48,
    "pause": 2,
    "case": _MIXED + 1,
    "shape": _MIXED + 1 + 2 * len(_LENGTH_BUCKETS),
}
_TEMPLATE_OFFSETS = arrays.bounds(
    [
        np.prod([_ATTRIBUTE_CARDINALITIES[name] for name, _ in template])
        for template in FEATURE_TEMPLATES
    ]
)
# Words and gaps found in fewer examples are out of vocabulary, so the model cannot memorise names.
_MIN_EXAMPLES = 5
_BATCH_SIZE = 128


@dataclass(frozen=True)
class Tagger:
    """A trained entity tagger. The model takes about 10 MB regardless of the training set size."""

    kinds: tuple[str, ...]
    known_words: np.ndarray
    known_gaps: np.ndarray
    weights: crf.Weights
    # A span is reported if any of its tokens has at least this probability of being part of an entity.
    confidence: float = 0.9

    @classmethod
    def train(cls, examples: Sequence[Example]) -> Tagger:
        """Train a tagger on texts and their annotated spans. All examples are held in memory."""
        kinds = tuple(
            sorted({kind for _, text_spans in examples for kind, *_ in text_spans})
        )
        all_tokens = _Tokens(TextBlock([text.encode() for text, _ in examples]))
        vocabularies = all_tokens.commonest(
            all_tokens.folded, "word"
        ), all_tokens.commonest(all_tokens.gaps, "gap")
        batches = []
        for batch in batched(examples, _BATCH_SIZE):
            tokens = _Tokens(TextBlock([text.encode() for text, _ in batch]))
            batches.append(
                (
                    tokens.graph(*vocabularies),
                    tokens.labels([text_spans for _, text_spans in batch], kinds),
                )
            )
        return cls(
            kinds,
            *vocabularies,
            crf.fit(batches, _TEMPLATE_OFFSETS[-1], len(kinds) + 1),
        )

    def __call__(self, texts: TextBlock) -> list[list[Span]]:
        """Predict each text's spans, sorted by kind and start. A span is a run of one label within a line."""
        tokens = _Tokens(texts)
        words = tokens.words
        marginals = crf.compute_marginals(
            tokens.graph(self.known_words, self.known_gaps), self.weights
        )
        positions = arrays.concat_ranges(words.firsts(_MARGIN), words.counts)
        tagged = np.flatnonzero(marginals[0, positions] < 0.5)
        is_confident = marginals[0, positions] <= 1 - self.confidence
        labels = marginals[1:, positions[tagged]].argmax(axis=0)
        predicted_spans = []
        for label, kind in enumerate(self.kinds):
            token_indices = tagged[labels == label]
            runs = np.split(
                token_indices,
                np.flatnonzero(
                    (np.diff(token_indices, prepend=-2) > 1)
                    | tokens.opens_line[token_indices]
                ),
            )
            predicted_spans += [
                (kind, words.starts[run[0]], words.ends[run[-1]])
                for run in runs
                if is_confident[run].any()
            ]
        return spans.group_spans_by_text(texts, predicted_spans)


class _Tokens:
    """The alphanumeric tokens of a text block and their attributes."""

    def __init__(self, texts: TextBlock) -> None:
        lowercased = TextBlock(
            [_lowercase_preserving_offsets(text) for text in texts.each]
        )
        self.texts, self.words = texts, texts.bare_words()
        starts, ends = self.words.starts, self.words.ends
        self.owners = arrays.owners(self.words.counts)
        self.folded = lowercased.hashes(starts, ends)
        gap_starts = np.maximum(np.append(0, ends)[:-1], texts.bounds[self.owners])
        self.gaps = texts.hashes(gap_starts, starts)
        self.pauses = (starts - gap_starts != 1) | (texts.data[gap_starts] != ord(" "))
        line_boundaries = np.append(
            np.flatnonzero(texts.data == ord("\n")), texts.bounds
        )
        self.opens_line = np.bincount(np.searchsorted(starts, line_boundaries))[:-1] > 0

        is_upper = texts.data != lowercased.data
        is_digit = texts.data - ord("0") < 10
        starts_upper = is_upper[starts] | is_upper[starts + 1] & (
            texts.data[starts] >= 0xC0
        )
        conditions = {
            _DIGITS: is_digit[starts] & is_digit[ends - 1],
            _MIXED: is_digit[starts] | is_digit[ends - 1],
            _CAPITALS: starts_upper & is_upper[ends - 1] & (ends - starts > 2),
            _CAPITALISED: starts_upper,
        }
        self.cases = np.select(list(conditions.values()), list(conditions), _SMALL)
        self.shapes, numeric = self.cases.copy(), np.flatnonzero(self.cases >= _DIGITS)
        self.shapes[numeric] += 2 * np.digitize(
            (ends - starts)[numeric], _LENGTH_BUCKETS
        )

        # Mentions match ignoring case and a trailing "s". The linear chain already links adjacent repeats.
        is_adjacent_repeat = (self.folded == np.roll(self.folded, 1)) & ~self.opens_line
        self._mentions = np.flatnonzero(
            (self.cases != _SMALL) & (ends - starts > 2) & ~is_adjacent_repeat
        )
        stem_ends = ends[self._mentions] - (
            lowercased.data[ends[self._mentions] - 1] == ord("s")
        )
        self._stems = lowercased.hashes(starts[self._mentions], stem_ends)

    def commonest(self, hashes: np.ndarray, attribute: str) -> np.ndarray:
        """Build an attribute's vocabulary from the values with the highest document frequency."""
        doc_frequency = (
            pd.DataFrame({"value": hashes, "text": self.owners})
            .drop_duplicates()["value"]
            .value_counts()
        )
        return doc_frequency[doc_frequency >= _MIN_EXAMPLES].index.to_numpy()[
            : _ATTRIBUTE_CARDINALITIES[attribute] - 2
        ]

    def graph(self, known_words: np.ndarray, known_gaps: np.ndarray) -> crf.Graph:
        """Build the CRF graph of all texts as one padded sequence. 0 encodes padding and 1 an unknown word or gap."""
        attributes = {
            "word": pd.Index(known_words).get_indexer(self.folded) + 2,
            "gap": pd.Index(known_gaps).get_indexer(self.gaps) + 2,
            "pause": self.pauses,
            "case": self.cases,
            "shape": self.shapes,
        }
        padded = {
            name: self.words.spaced(values.astype(np.int32), _MARGIN)
            for name, values in attributes.items()
        }
        features = np.zeros((len(FEATURE_TEMPLATES), len(padded["case"])), np.int32)
        for row, template, template_offset in zip(
            features, FEATURE_TEMPLATES, _TEMPLATE_OFFSETS.tolist()
        ):
            for name, token_offset in template:
                row *= _ATTRIBUTE_CARDINALITIES[name]
                row += np.roll(padded[name], -token_offset)
            row += template_offset
        skip_edges = self._skips()
        return crf.Graph(
            features,
            padded["case"] == 0,
            skip_edges + _MARGIN * (self.owners[skip_edges] + 1),
        )

    def labels(
        self, spans_by_text: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Label each graph token with the 1-based kind index of the span it starts in, or 0 if there is none."""
        labels = np.zeros(len(self.cases), np.int64)
        offsets = self.texts.code_points(self.words.starts)
        token_bounds = arrays.bounds(self.words.counts)
        for text_spans, first, last in zip(
            spans_by_text, token_bounds, token_bounds[1:]
        ):
            for kind, start, end in text_spans:
                labels[
                    slice(*first + np.searchsorted(offsets[first:last], [start, end]))
                ] = (kinds.index(kind) + 1)
        return self.words.spaced(labels, _MARGIN)

    def _skips(self) -> np.ndarray:
        """Build skip edges to each mention from its previous and first match, and within capitalised phrases."""
        keys = arrays.chain(self._stems, self.owners[self._mentions].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        keys, mentions = keys[order], self._mentions[order]
        group_starts = np.searchsorted(keys, keys)
        second_or_later, third_or_later = (
            np.flatnonzero(np.arange(len(keys)) - group_starts >= min_rank)
            for min_rank in (1, 2)
        )
        repeat_edges = mentions[
            np.hstack(
                [
                    [second_or_later - 1, second_or_later],
                    [group_starts[third_or_later], third_or_later],
                ]
            )
        ]
        mid_phrase = self._mentions[
            ~self.pauses[self._mentions] & ~self.opens_line[self._mentions]
        ]
        mid_phrase = mid_phrase[
            (self.cases[mid_phrase] == self.cases[mid_phrase - 1])
            & (self.cases[mid_phrase] < _DIGITS)
        ]
        return np.hstack([repeat_edges, [mid_phrase - 1, mid_phrase]])


def _lowercase_preserving_offsets(text: bytes) -> bytes:
    """Lowercase UTF-8 text, falling back to ASCII-only lowercasing if the byte length would change."""
    lowercased = text.decode().lower().encode()
    return lowercased if len(lowercased) == len(text) else text.lower()
