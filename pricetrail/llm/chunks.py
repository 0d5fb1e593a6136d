"""Split texts into chunks so that expensive work runs once per distinct chunk.

A chunk is a word with its punctuation and leading whitespace. A text is split before every
space or line feed that follows a non-whitespace character.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetrail.llm.batches import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    iter_slices,
)

_MEMO_BYTES = 32 * 2**20
_COUNT_BATCH_BYTES = 16 * 2**20
_CONVERT_BATCH_BYTES = 2**19


def split_chunks(texts: pa.Array) -> pa.ListArray:
    """Split each text into chunks that concatenate back to it. An empty text has no chunks."""
    data, offsets = to_bytes_and_offsets(texts)
    splits = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    last, second_last, third_last = (
        data.take(splits - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    may_be_space = (second_last == 0xC2) | ((third_last >= 0xE1) & (third_last <= 0xE3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits[(last > ord(" ")) & ~may_be_space]] = True
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = from_bytes_and_offsets(data, chunk_offsets, pa.string())
    return pa.ListArray.from_arrays(np.searchsorted(chunk_offsets, offsets), chunks)


def count_chunks(texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """Yield batches of partial (chunk, uses) counts that sum to the totals for the texts."""
    for batch_slice in iter_slices(texts, _COUNT_BATCH_BYTES):
        counts = split_chunks(texts[batch_slice]).values.value_counts()
        yield pa.record_batch(counts.flatten(), names=["chunk", "uses"])


def concat_groups(groups: pa.ListArray, values: pa.Array) -> pa.Array:
    """Concatenate string or binary `values` by group, given one value per element of `groups`."""
    separator = pa.scalar(b"").cast(values.type)
    return pc.binary_join(pa.ListArray.from_arrays(groups.offsets, values), separator)


class ChunkCache:
    """A memory-bounded cache of a function's result for each chunk."""

    def __init__(self, convert: Callable[[list[str]], pa.Array]) -> None:
        self._convert = convert
        self._chunks = pa.array([], pa.string())
        self._results = convert([])

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Convert the chunks of each text and concatenate the string or binary results."""
        chunks = split_chunks(texts)
        return concat_groups(chunks, self.of_chunks(chunks.values))

    def of_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the result for each chunk, converting only the cache misses."""
        encoded = chunks.dictionary_encode()
        cache_indices = np.full(len(encoded.dictionary), -1)
        dict_indices = (
            pc.index_in(self._chunks, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        slices = iter_slices(misses, _CONVERT_BATCH_BYTES)
        converted = [
            self._convert(misses[batch_slice].to_pylist()) for batch_slice in slices
        ]
        keys = pa.concat_arrays([self._chunks, misses])
        results = pa.concat_arrays([self._results, *converted])

        # Frequent chunks appear early, so evict the newer half when the cache is full.
        n_retained = (
            len(keys) if keys.nbytes + results.nbytes < _MEMO_BYTES else len(keys) // 2
        )
        self._chunks, self._results = keys[:n_retained], results[:n_retained]
        return results.take(cache_indices).take(encoded.indices)
