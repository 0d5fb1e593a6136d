"""Exact byte-pair encoding (BPE): merge the leftmost lowest-ranked pair until none remain."""

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetrail.llm.batches import (
    TOKEN_ID_DTYPE,
    lengths_to_offsets,
    from_bytes_and_offsets,
    pack_ids,
)

# Words up to this length use the vectorized path, with one matrix row per word.
_MATRIX_WIDTH = 24
_NO_ID = -1


class BpeMerges:
    """A BPE vocabulary and its merge rules. Out-of-vocabulary characters are dropped."""

    def __init__(
        self,
        ids: Mapping[str, int],
        pairs: Sequence[Sequence[str]],
        word_suffix: str = "",
    ) -> None:
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)
        }
        self._merged = np.array([ids[left + right] for left, right in pairs], np.int32)

        # The last key is a sentinel for pairs with no merge rule.
        keys = [*((left << 32) + right for left, right in self._ranks), 2**63 - 1]
        order = np.argsort(keys)
        self._keys = np.array(keys)[order]
        self._key_ranks = np.array([*self._ranks.values(), len(pairs)], np.int32)[order]

        # Map each code point to its word-internal and word-final token ids.
        alphabet = map(
            chr, range(max(ord(token) for token in ids if len(token) == 1) + 2)
        )
        char_ids = [
            [ids.get(char + end, _NO_ID) for end in ("", word_suffix)]
            for char in alphabet
        ]
        self._symbols = np.array(char_ids, np.int32)

    def apply(self, words: Sequence[str]) -> pa.Array:
        """Encode each word as packed token ids."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets([len(word) for word in words])
        is_boundary = np.zeros(len(code_points) + 1, np.intp)
        is_boundary[offsets] = 1
        symbols = self._symbols[
            code_points.clip(max=len(self._symbols) - 1), is_boundary[1:]
        ]
        symbols, offsets = (
            symbols[symbols != _NO_ID],
            lengths_to_offsets(symbols != _NO_ID)[offsets],
        )

        lengths = np.diff(offsets)
        is_long = lengths > _MATRIX_WIDTH
        short_word_ids = self._merge_rows(
            symbols[np.repeat(~is_long, lengths)], lengths * ~is_long
        )
        spans = zip(offsets[:-1][is_long], offsets[1:][is_long])
        long_word_ids = [
            self._merge_word(symbols[start:stop].tolist()) for start, stop in spans
        ]
        return pc.replace_with_mask(
            short_word_ids, pa.array(is_long), pack_ids(long_word_ids)
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) + right
        indices = np.searchsorted(self._keys, keys)
        return self._key_ranks[np.where(self._keys[indices] == keys, indices, -1)]

    def _merge_rows(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Merge short words, one pair per unfinished word per pass. The last column is padding."""
        columns = np.arange(_MATRIX_WIDTH + 1, dtype=np.int8)
        ids = np.full((len(lengths), len(columns)), _NO_ID, np.int32)
        ids[columns < lengths[:, None]] = symbols
        ranks = np.full_like(ids, len(self._merged))
        has_next = columns < lengths[:, None] - 1
        ranks[has_next] = self._ranks_of(
            ids[has_next], np.roll(ids, -1, axis=1)[has_next]
        )
        next_index, prev_index = (
            np.tile(columns + step, (len(lengths), 1)) for step in (1, -1)
        )

        rows = np.arange(len(lengths))
        while len(rows):
            left = ranks[rows].argmin(axis=1)
            can_merge = ranks[rows, left] < len(self._merged)
            rows, left = rows[can_merge], left[can_merge]
            right = next_index[rows, left]
            before = prev_index[rows, left]
            after = next_index[rows, right]
            merged = self._merged[ranks[rows, left]]
            ids[rows, left], ids[rows, right] = merged, _NO_ID
            next_index[rows, left], prev_index[rows, after] = after, left
            ranks[rows, before] = self._ranks_of(ids[rows, before], merged)
            ranks[rows, left] = self._ranks_of(merged, ids[rows, after])
            ranks[rows, right] = len(self._merged)
        has_token = ids != _NO_ID
        return from_bytes_and_offsets(
            ids[has_token].astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(has_token.sum(axis=1)),
        )

    def _merge_word(self, symbols: list[int]) -> list[int]:
        """Merge a single word of any length using a min-heap of its adjacent pairs."""
        ids = [*symbols, _NO_ID]
        get_rank = self._ranks.get
        next_index = list(range(1, len(ids) + 1))
        prev_index = list(range(-1, len(ids) - 1))
        pair_ranks = enumerate(map(get_rank, pairwise(ids)))
        heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if get_rank((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = self._merged.item(rank), _NO_ID
            before = prev_index[left]
            after = next_index[right]
            next_index[left], prev_index[after] = after, left
            for first, second in ((before, left), (left, after)):
                if (rank := get_rank((ids[first], ids[second]))) is not None:
                    heappush(heap, (rank, first))
        return [token for token in ids if token != _NO_ID]
