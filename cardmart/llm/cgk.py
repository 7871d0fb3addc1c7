"""Locality-sensitive hashing for edit distance, using random walks and coordinate sampling.

Uses the embedding from Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding and
computing edit distance in the low distance regime" (STOC 2016). At each step a walk emits the current
symbol, and a random bit derived from the step and that symbol decides whether it advances. Walks over
two similar sequences resynchronize after each edit, so a small edit distance gives a small Hamming
distance, and a few coordinates sampled from the two embeddings often match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_REPETITIONS = 4096
_TRIALS = 1000
_WALK_BATCH_SIZE = 1 << 16


def _random_odd_integers(
    rng: np.random.Generator, shape: tuple[int, ...]
) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class CgkEmbeddings:
    """Independent CGK embeddings of fixed-length windows. Both arrays have shape (steps, walks).

    Attributes:
        coins: Random multipliers. A walk advances if the top bit of ``symbol * coin`` is set.
        weights: The weight of each step's symbol in the walk's hash key; zero for unsampled steps.
    """

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls,
        rng: np.random.Generator,
        length: int,
        num_coordinates: int,
        repetitions: int,
    ) -> CgkEmbeddings:
        """Sample random walks of ``2 * length`` steps, the expected number needed to traverse a window."""
        shape = (2 * length, repetitions)
        is_sampled = np.argsort(rng.random(shape), axis=0) < num_coordinates
        return cls(
            _random_odd_integers(rng, shape),
            _random_odd_integers(rng, shape) * is_sampled,
        )

    @classmethod
    def for_recall(
        cls, length: int, num_edits: int, num_coordinates: int, recall: float
    ) -> CgkEmbeddings:
        """Sample enough walks to reach the target recall in a simulation with randomly edited sequences."""
        rng = np.random.default_rng([length, num_edits])
        unmatched = _random_odd_integers(rng, (_TRIALS, length))
        variants = _apply_random_edits(rng, unmatched, num_edits)
        embeddings: list[CgkEmbeddings] = []
        while not embeddings or len(unmatched) > (1 - recall) * _TRIALS:
            total_repetitions = sum(embedding.repetitions for embedding in embeddings)
            if total_repetitions >= MAX_REPETITIONS:
                raise ValueError(
                    f"A recall of {recall} is out of reach for {num_edits} edits in {length} words."
                )
            embeddings.append(
                cls.draw(rng, length, num_coordinates, max(8, total_repetitions // 2))
            )
            is_matched = (
                embeddings[-1].keys(unmatched) == embeddings[-1].keys(variants)
            ).any(axis=1)
            unmatched = unmatched[~is_matched]
            variants = variants[~is_matched]
        return cls(
            np.hstack([embedding.coins for embedding in embeddings]),
            np.hstack([embedding.weights for embedding in embeddings]),
        )

    @property
    def repetitions(self) -> int:
        """The number of walks."""
        return self.coins.shape[1]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute one hash key per walk for each row of ``uint64`` symbols.

        Walks wrap around at the end of a window, since constant padding would make unrelated windows collide.
        """
        batches = np.array_split(
            windows, len(windows) * self.repetitions // _WALK_BATCH_SIZE + 1
        )
        return np.concatenate([self._keys(batch) for batch in batches])

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        num_steps = len(self.coins)
        symbols = np.pad(
            windows, ((0, 0), (0, num_steps - windows.shape[1])), "wrap"
        ).ravel()
        positions = np.repeat(
            num_steps * np.arange(len(windows))[:, None], self.repetitions, axis=1
        )
        keys = np.zeros(positions.shape, np.uint64)
        for coins, weights in zip(self.coins, self.weights):
            current_symbols = symbols.take(positions)
            keys += current_symbols * weights
            positions += (current_symbols * coins >> 63).view(np.int64)
        return keys


def _apply_random_edits(
    rng: np.random.Generator, sequences: np.ndarray, num_edits: int
) -> np.ndarray:
    """Extend each sequence with random symbols, apply ``num_edits`` random edits and truncate to the original length."""
    count, length = sequences.shape
    texts = np.hstack([sequences, _random_odd_integers(rng, (count, num_edits + 1))])
    columns = np.arange(length + num_edits + 1)
    for _ in range(num_edits):
        # The suffix shifts right for an insertion, left for a deletion and not at all for a substitution.
        position = rng.integers(length, size=(count, 1))
        shift = rng.integers(-1, 2, size=(count, 1))
        texts = np.take_along_axis(
            texts,
            np.clip(columns - shift * (columns >= position), 0, columns[-1]),
            axis=1,
        )
        texts = np.where(
            (columns == position) & (shift >= 0),
            _random_odd_integers(rng, (count, 1)),
            texts,
        )
    return texts[:, :length]
