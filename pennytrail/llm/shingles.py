"""Word shingle sets, their MinHash signatures, and their exact intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pennytrail.llm.arrays import (
    distinct,
    lengths_to_offsets,
    sequence_indices,
    runs,
    mix64,
)
from pennytrail.llm.words import TokenizedTexts, word_hashes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Hashes per batch, sized to stay in the CPU cache while all permutations are applied.
_MINHASH_BATCH_SIZE = 1 << 15

# Number of cells in each dense matrix block used to count intersections.
_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `width` words.

    Words are split on whitespace and lowercased. A text with fewer than `width` words, including an
    empty text, produces a single shingle of all its words.
    """
    words = TokenizedTexts.of(texts)
    # Zero-pad each text so that a short one still fills a shingle.
    starts = lengths_to_offsets(words.lengths + width)
    padded = np.zeros(starts[-1], dtype=np.uint64)
    positions = np.arange(len(words.codes)) + width * sequence_indices(words.lengths)
    padded[positions] = word_hashes(pc.utf8_lower(words.vocabulary))[words.codes]
    hashes = padded
    for shift in range(1, width):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + padded[shift:]
    hashes = mix64(hashes)
    counts = np.maximum(words.lengths - width + 1, 1)
    return [
        distinct(hashes[pos : pos + n])
        for pos, n in zip(starts.tolist(), counts.tolist())
    ]


def min_hashes(sets: list[np.ndarray], n_permutations: int, seed: int) -> np.ndarray:
    """Compute MinHash signatures, with one row per set and one column per permutation."""
    multipliers = (
        np.random.default_rng(seed).integers(
            0, 1 << 32, n_permutations, dtype=np.uint32
        )
        | 1
    )
    sizes = np.array(list(map(len, sets)))
    signatures = np.empty((n_permutations, len(sets)), dtype=np.uint32)
    for chunk in runs(sizes, _MINHASH_BATCH_SIZE):
        # Force odd values: odd multipliers permute them, whereas 0 would always be the minimum.
        values = np.concatenate(sets[chunk]).astype(np.uint32) | 1
        starts = lengths_to_offsets(sizes[chunk])[:-1]
        permuted = np.empty_like(values)
        for row, multiplier in zip(signatures, multipliers, strict=True):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row[chunk]
            )
    return signatures.T


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. The diagonal is not meaningful."""
    values = np.concatenate(sets)
    order = values.argsort(kind="stable")
    values = values[order]
    set_ids = sequence_indices(list(map(len, sets)))[order]
    equals_previous = np.append(False, values[1:] == values[:-1])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    width = max(_MATRIX_CELLS // len(sets), 1)
    bounds = np.append(
        np.flatnonzero(np.diff(columns // width, prepend=-1)), len(columns)
    )
    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start, stop in pairwise(bounds):
        block_columns = columns[start:stop] - columns[start]
        matrix = np.zeros((len(sets), block_columns[-1] + 1), dtype=np.float32)
        matrix[set_ids[start:stop], block_columns] = 1
        intersection_sizes += matrix @ matrix.T
    return intersection_sizes
