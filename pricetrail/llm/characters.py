"""Character-level language model of corpus words, stored as a table of hashed n-gram counts."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.batches import iter_slices, text_or_empty
from pricetrail.llm.chunks import count_chunks

ORDER = 5
WORD_BOUNDARY = " "

_SLOT_BITS = 22
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BACKOFF_WEIGHT = 4.0
_ESTIMATED_ALPHABET_SIZE = 100
_HASH_BATCH_BYTES = 2**21
_COST_CACHE_SIZE = 200_000


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count character n-grams of length up to `ORDER` in the words of all documents.

    Words are lowercased and padded with `WORD_BOUNDARY`. N-grams are hashed into a fixed
    number of slots, which caps the collected and broadcast table at 16 MB.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**_SLOT_BITS, np.int64)
        for batch in batches:
            for chunk_counts in count_chunks(batch[0]):
                for rows in iter_slices(chunk_counts["chunk"], _HASH_BATCH_BYTES):
                    _add_ngrams(
                        counts,
                        chunk_counts["chunk"][rows],
                        chunk_counts["uses"][rows].to_numpy(),
                    )
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots.astype(np.int32), "uses": counts[slots]})

    slot_counts = (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(count_partition, "slot int, uses long")
        .groupBy("slot")
        .agg(F.sum("uses").cast("float").alias("uses"))
        .toArrow()
    )
    table = np.zeros(2**_SLOT_BITS, np.float32)
    table[slot_counts["slot"].to_numpy()] = slot_counts["uses"].to_numpy()
    return table


def _add_ngrams(counts: np.ndarray, chunks: pa.Array, frequencies: np.ndarray) -> None:
    padded = pc.binary_join_element_wise("", pc.utf8_lower(chunks), "", WORD_BOUNDARY)
    code_points = np.frombuffer(
        "".join(padded.to_numpy(False)).encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, ord(WORD_BOUNDARY)).astype(np.uint64)
    weights = np.repeat(frequencies, pc.utf8_length(padded).to_numpy())

    # An n-gram starts at a letter or the boundary before one, and stops at the next word boundary.
    ends = np.flatnonzero(is_letter | np.roll(is_letter, -1))
    hashes = np.zeros(len(ends), np.uint64)
    for order in range(ORDER):
        hashes = (hashes + code_points[ends]) * _HASH_MULTIPLIER
        np.add.at(counts, (hashes >> (64 - _SLOT_BITS)).view(np.int64), weights[ends])
        can_extend = is_letter[ends] | (order == 0)
        ends = ends[can_extend] + 1
        hashes = hashes[can_extend]


class CharacterModel:
    """Character n-gram model, smoothed by interpolating with lower-order n-grams."""

    def __init__(self, counts: np.ndarray) -> None:
        self._counts = counts
        self._characters = float(counts.sum(dtype=np.float64)) / ORDER
        self._costs: dict[str, float] = {}

    def cost(self, ngram: str) -> float:
        """Return the negative log probability of the n-gram's last character given its prefix."""
        if ngram not in self._costs:
            if len(self._costs) >= _COST_CACHE_SIZE:
                self._costs.clear()
            self._costs[ngram] = -math.log(self._chance(ngram))
        return self._costs[ngram]

    def _chance(self, ngram: str) -> float:
        prob = 1 / _ESTIMATED_ALPHABET_SIZE
        ngram_count = math.inf
        for start in reversed(range(len(ngram))):
            context_count = self._uses(ngram[start:-1])
            # An n-gram can't outnumber its substrings; this cap corrects most hash collisions.
            ngram_count = min(ngram_count, context_count, self._uses(ngram[start:]))
            prob = (ngram_count + _BACKOFF_WEIGHT * prob) / (
                context_count + _BACKOFF_WEIGHT
            )
        return prob

    def _uses(self, ngram: str) -> float:
        hash_value = 0
        for character in ngram:
            hash_value = (hash_value + ord(character)) * _HASH_MULTIPLIER % 2**64
        return (
            self._counts.item(hash_value >> (64 - _SLOT_BITS))
            if ngram
            else self._characters
        )
