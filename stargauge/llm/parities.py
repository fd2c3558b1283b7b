"""Parity bitmap sketches that prune most dissimilar pairs without comparing the full sets.

Each member toggles one bit (Mitzenmacher, Pagh and Pham, 2014). Shared members toggle the same bits in both bitmaps,
so the Hamming distance of the bitmaps is a lower bound on the size of the symmetric difference. Lengths are powers of
two, and a longer bitmap is XOR-folded to match a shorter one. The bound holds regardless of hash collisions.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_BITS_PER_MEMBER = 4


def parities(members: np.ndarray) -> np.ndarray:
    """Return the parity bitmap of a set of 64-bit hashes as an array of 64-bit words."""
    n_bits = 1 << max(_MIN_BITS_PER_MEMBER * len(members) - 1, 63).bit_length()
    return np.packbits(np.bincount(members & (n_bits - 1), minlength=n_bits) & 1).view(
        np.int64
    )


def min_symmetric_difference(left: Column, right: Column) -> Column:
    """Return a lower bound on the size of the symmetric difference of two sets, given their bitmaps."""
    n_words = F.least(F.size(left), F.size(right))

    def xor_fold_word(bitmap: Column, start: Column, initial: Column) -> Column:
        indices = F.sequence(start, F.size(bitmap) - 1, n_words)
        return F.aggregate(
            indices, initial, lambda acc, index: acc.bitwiseXOR(bitmap[index])
        )

    def add_differing_bits(acc: Column, index: Column) -> Column:
        return acc + F.bit_count(
            xor_fold_word(
                left, index, xor_fold_word(right, index, F.lit(0).cast("bigint"))
            )
        )

    return F.aggregate(F.sequence(F.lit(0), n_words - 1), F.lit(0), add_differing_bits)


def min_symmetric_differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the pairwise ``min_symmetric_difference`` matrix of ``left`` (rows) and ``right`` (columns)."""
    differences = np.empty((len(left), len(right)), np.int64)
    for (rows, left_group), (columns, right_group) in product(
        _group_by_length(left), _group_by_length(right)
    ):
        n_words = min(left_group.shape[1], right_group.shape[1])
        counts = np.zeros((len(rows), len(columns)), np.int32)
        for left_words, right_words in zip(
            _xor_fold(left_group, n_words).T,
            _xor_fold(right_group, n_words).T,
            strict=True,
        ):
            counts += np.bitwise_count(left_words[:, None] ^ right_words)
        differences[np.ix_(rows, columns)] = counts
    return differences


def _group_by_length(bitmaps: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    lengths = np.array(list(map(len, bitmaps)))
    index_groups = [np.flatnonzero(lengths == length) for length in np.unique(lengths)]
    return [
        (indices, np.stack(bitmaps[indices]).view(np.uint64))
        for indices in index_groups
    ]


def _xor_fold(bitmaps: np.ndarray, n_words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, n_words), axis=1)
