"""Shingling and circulant MinHash signatures (Li and Li, 2021) for a single text."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

# The odd 64-bit number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two sets with Jaccard similarity ``j`` share no band with probability ``(1 - j**band_size) ** n_bands``. With the
    defaults, that is one in four million at the threshold and lower above it. Signatures use permutations of
    ``2**universe_bits`` positions. ``page_size`` and ``tile_size`` only affect how work is partitioned.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 40
    band_size: int = 4
    universe_bits: int = 22
    seed: int = 42
    page_size: int = 64
    tile_size: int = 512


class CirculantMinHash:
    """MinHash with two permutations instead of one per coordinate: one shuffles the set, the other is rotated."""

    def __init__(self, settings: MinHashSettings) -> None:
        self.settings = settings

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The two permutations, generated lazily from the seed so that they are never serialized with a task."""
        rng = np.random.default_rng(self.settings.seed)
        positions = np.arange(1 << self.settings.universe_bits, dtype=np.uint32)
        return rng.permutation(positions), rng.permutation(positions)

    @cached_property
    def _rotations(self) -> np.ndarray:
        """A view whose element ``[i, k]`` is position ``i`` of the second permutation rotated by ``k``."""
        second_perm = self.permutations[1]
        n_coordinates = self.settings.n_bands * self.settings.band_size
        return sliding_window_view(
            np.concatenate([second_perm, second_perm[: n_coordinates - 1]]),
            n_coordinates,
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit word shingle hashes. A non-blank text shorter than one shingle yields one hash."""
        words = text.lower().split()
        if not words:
            return np.empty(0, np.int64)
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.settings.shingle_words, len(words))
        n_shingles = len(words) - width + 1
        sorted_hashes = np.sort(
            _combine_hashes(
                [hashes[start : start + n_shingles] for start in range(width)]
            )
        )
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty shingle set: its minimum value under each rotation."""
        first_perm = self.permutations[0]
        positions = first_perm[shingles & (len(first_perm) - 1)]
        batch_starts = range(0, len(positions), _SHINGLE_BATCH_SIZE)
        return np.minimum.reduce(
            [
                self._rotations[positions[i : i + _SHINGLE_BATCH_SIZE]].min(axis=0)
                for i in batch_starts
            ]
        )

    def sketch(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the distinct shingle count and the LSH bucket of each band. An empty shingle set has no buckets."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, shingles
        bands = self.signature(shingles).reshape(self.settings.n_bands, -1)
        return len(shingles), _combine_hashes(
            [np.arange(1, len(bands) + 1, dtype=np.uint64), *bands.T]
        )


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine numeric columns into one hash per row. The result depends on column order."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        state = (state ^ column) * _HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state.view(np.int64)
