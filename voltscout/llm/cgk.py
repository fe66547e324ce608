"""Locality-sensitive hashing (LSH) for edit distance, by sampling positions of a CGK random-walk embedding.

At each step a walk emits its current symbol, and a random bit derived from the step and that symbol decides
whether it advances. When an edit misaligns two sequences, their walks diverge until they resynchronise and
agree from then on. A small edit distance therefore maps to a small Hamming distance between the embeddings.
See Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding and computing edit distance
in the low distance regime" (2016), and Zhang and Zhang, "EmbedJoin" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from voltscout.llm import arrays

SAMPLES_PER_KEY = 4
KEYS_PER_WALK = 4

_TRIALS, _TRIAL_WALKS = 200, 128


@dataclass(frozen=True)
class CGKEmbedding:
    """Independent random walks over windows of ``width`` non-zero 32-bit symbols, and the steps each key samples."""

    width: int
    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, width: int, n_walks: int, rng: np.random.Generator) -> CGKEmbedding:
        """Generate walks long enough to cover most of a window. Each key samples one step per segment of a walk."""
        segment_len = -(-3 * width // (2 * SAMPLES_PER_KEY))
        coins = (
            rng.integers(
                2**32, size=(segment_len * SAMPLES_PER_KEY, n_walks, 1), dtype=np.uint32
            )
            | 1
        )
        samples = rng.integers(
            segment_len, size=(SAMPLES_PER_KEY, KEYS_PER_WALK, n_walks)
        )
        return cls(
            width,
            coins,
            samples + segment_len * np.arange(SAMPLES_PER_KEY)[:, None, None],
        )

    @classmethod
    def for_recall(
        cls, width: int, edits: int, recall: float, rng: np.random.Generator
    ) -> CGKEmbedding:
        """Generate enough walks that windows ``edits`` random edits apart share a key with probability ``recall``.

        The worst-case bound would require far too many walks, so the per-walk collision rate is estimated by simulation.
        """
        originals = rng.integers(1, 2**32, (_TRIALS, width + edits), dtype=np.uint32)
        edited = np.array(
            [
                _apply_random_edits(original, width, edits, rng)
                for original in originals
            ],
            np.uint32,
        )
        trial = cls.draw(width, _TRIAL_WALKS, rng)
        collisions = trial.keys(originals[:, :width]) == trial.keys(edited)
        hits = (
            collisions.reshape(KEYS_PER_WALK, _TRIAL_WALKS, _TRIALS)
            .any(axis=0)
            .sum(axis=0)
        )
        miss_rate = 1 - (hits + 0.5) / (_TRIAL_WALKS + 1)
        n_walks = 1
        while np.mean(miss_rate**n_walks) > 1 - recall:
            n_walks += 1
        return cls.draw(width, n_walks, rng)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted symbols, indexed by step, walk and window. Walks emit zeros past the end of a window."""
        n_steps, n_walks, _ = self.coins.shape
        symbols = np.pad(windows, ((0, 0), (0, n_steps - self.width))).ravel()
        positions = np.tile(np.arange(len(windows)) * n_steps, (n_walks, 1))
        embedded = np.empty((n_steps, *positions.shape), np.uint32)
        for step, coins in enumerate(self.coins):
            symbols.take(positions, out=embedded[step], mode="clip")
            positions += embedded[step] * coins >> 31
        return embedded

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH keys of each window, one row per hash table. Keys from different tables are distinct."""
        embedded = self.embed(windows)
        walk_ids = np.arange(self.coins.shape[1])
        keys = np.arange(KEYS_PER_WALK * len(walk_ids), dtype=np.uint64).reshape(
            KEYS_PER_WALK, -1, 1
        )
        for steps in self.samples:
            keys = arrays.chain(keys, embedded[steps, walk_ids])
        return keys.reshape(-1, len(windows))


def _apply_random_edits(
    original: np.ndarray, width: int, edits: int, rng: np.random.Generator
) -> list[int]:
    symbols = original.tolist()
    for pos, edit_type, new_symbol in rng.integers(
        [0, 0, 1], [width, 3, 2**32], (edits, 3)
    ).tolist():
        n_removed, inserted = ((1, [new_symbol]), (0, [new_symbol]), (1, []))[edit_type]
        symbols[pos : pos + n_removed] = inserted
    return symbols[:width]


def find_best_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the first substring of ``text`` that is closest to ``pattern``."""
    distance, end = min(
        (distance, end)
        for end, distance in enumerate(_myers_edit_distances(pattern, text))
    )
    reverse_distances = _myers_edit_distances(pattern[::-1], text[:end][::-1])
    return (
        distance,
        end
        - next(
            length for length, dist in enumerate(reverse_distances) if dist == distance
        ),
        end,
    )


def _myers_edit_distances(pattern: Sequence[int], text: Sequence[int]) -> Iterator[int]:
    """Yield the minimum edit distance to a substring ending at offset 0, 1, 2... (Myers's bit-parallel algorithm)."""
    symbol_masks: dict[int, int] = {}
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    distance = len(pattern)
    v_pos = full_mask
    v_neg = 0
    yield distance
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        yield distance
