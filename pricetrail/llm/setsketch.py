"""Shingle sets and their SetSketch registers.

See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021. A register holds the
minimum exponentially distributed hash of a set's members, truncated to a power of `BASE`. The
probability that two sets agree in a register approximates their Jaccard similarity, and the
sketch of a union is the register-wise maximum.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricetrail.llm.batches import to_bytes_and_offsets

# The paper's settings for two-byte registers, which cover sets of up to 10^18 members.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")
SHINGLE_DTYPE = np.dtype("<u8")

# An LSH band consists of the registers that fit in one 64-bit word.
BAND_DTYPE = np.dtype("<u8")
REGISTERS_PER_BAND = BAND_DTYPE.itemsize // REGISTER_DTYPE.itemsize

_WORD_MULTIPLIER = 0x9E3779B97F4A7C15
_SHINGLE_BATCH_SIZE = 1024
_GRID_STEPS = 64
# A pair at the threshold has a log-likelihood gap this large with probability below e^-16.
_LIKELIHOOD_MARGIN = 16.0


class SketchedSets(NamedTuple):
    """A batch of sets, each with its row of sketch registers and its size."""

    registers: np.ndarray
    sets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, registers: pa.Array, shingles: pa.ListArray) -> Self:
        """Build from Arrow columns of packed registers and shingle hashes."""
        register_matrix = (
            to_bytes_and_offsets(registers)[0]
            .view(REGISTER_DTYPE)
            .reshape(len(registers), -1)
        )
        sizes = shingles.value_lengths().to_numpy()
        return cls(register_matrix, shingles.to_numpy(zero_copy_only=False), sizes)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than `width` words
    yields one shingle, and a text without words yields none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), SHINGLE_DTYPE, len(vocabulary)
    )
    hashes_per_text = np.split(
        hashes[encoded.indices.to_numpy()], words.offsets.to_numpy()[1:]
    )[:-1]
    return [
        _hash_shingles(word_hashes, width) if len(word_hashes) else word_hashes
        for word_hashes in hashes_per_text
    ]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(word_hashes) - width + 1, 1)
    shingles = word_hashes[:count].copy()
    for offset in range(1, min(width, len(word_hashes))):
        shingles *= _WORD_MULTIPLIER
        shingles += word_hashes[offset : offset + count]
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def sketch_sets(sets: Sequence[np.ndarray], num_registers: int) -> np.ndarray:
    """Compute one row of registers per set. An empty set's registers are all zero."""
    multipliers = np.array(
        [
            xxhash.xxh32_intdigest(b"register", seed) | 1
            for seed in range(num_registers)
        ],
        np.uint32,
    )
    min_hashes = np.full((len(sets), num_registers), 2**32 - 1, np.uint32)
    for row, members in zip(min_hashes, sets):
        high_bits = (members >> 32).astype(np.uint32)[:, None]
        for start in range(0, len(members), _SHINGLE_BATCH_SIZE):
            hashed = high_bits[start : start + _SHINGLE_BATCH_SIZE] * multipliers
            np.minimum(row, hashed.min(axis=0), out=row)

    # The mapping from uniform hashes to registers is monotonic, so only the minima need mapping.
    exponential = -np.log1p(-(min_hashes + 0.5) / 2**32) / RATE
    levels = np.floor(1 - np.log(exponential) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def estimate_similarity(
    sketches: tuple[np.ndarray, np.ndarray],
    sizes: tuple[np.ndarray, np.ndarray],
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's maximum-likelihood Jaccard estimate and whether it may reach `threshold`.

    Sets must be non-empty. The likelihood is based on the counts of greater, smaller and equal
    registers, given both set sizes. A pair is ruled out only if every similarity at or above
    `threshold` is far less likely than the estimate.
    """
    first, second = sketches
    num_greater, num_smaller, num_equal = (
        mask.sum(axis=1, keepdims=True)
        for mask in (first > second, first < second, first == second)
    )
    first_fraction = (sizes[0] / (sizes[0] + sizes[1]))[:, None]
    max_similarity = (np.minimum(*sizes) / np.maximum(*sizes))[:, None]
    grid = np.hstack(
        [
            max_similarity * np.linspace(0, 1, _GRID_STEPS + 1),
            np.minimum(max_similarity, threshold),
        ]
    )

    def prob_register_greater(size_fraction: np.ndarray) -> np.ndarray:
        exclusive_fraction = size_fraction - (1 - size_fraction) * grid
        return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

    p_greater = prob_register_greater(first_fraction)
    p_smaller = prob_register_greater(1 - first_fraction)
    log_likelihood = sum(
        count * np.log(probability.clip(min=1e-12))
        for count, probability in (
            (num_greater, p_greater),
            (num_smaller, p_smaller),
            (num_equal, 1 - p_greater - p_smaller),
        )
    )
    estimate = grid[np.arange(len(grid)), log_likelihood.argmax(axis=1)]
    is_within_margin = (
        log_likelihood.max(axis=1) - log_likelihood[:, -1] < _LIKELIHOOD_MARGIN
    )
    return estimate, (max_similarity[:, 0] >= threshold) & (
        (estimate >= threshold) | is_within_margin
    )


def is_similar(first: np.ndarray, second: np.ndarray, percent: int) -> bool:
    """Return whether the exact Jaccard similarity of two sets meets the `percent` threshold."""
    overlap = len(np.intersect1d(first, second, assume_unique=True))
    return 100 * overlap >= percent * (len(first) + len(second) - overlap)
