"""Map words to token ids with a minimal acyclic transducer stored in a memory-mapped file.

See Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", 2001.
Each arc consumes one byte and emits the ids determined by that point. Equivalent states are
deduplicated, so words share suffixes as well as prefixes. The file is an Arrow table of arcs,
and all workers on a machine share its memory-mapped pages.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from pricetrail.llm.batches import to_bytes_and_offsets
from pricetrail.llm.chunks import concat_groups
from pricetrail.llm.tokenizer import pack_ids

MAX_WORD_BYTES = 128

# This byte never occurs in valid UTF-8.
_END_OF_WORD = 0xFF
_LABELS = 256


def compile_lexicon(words: Mapping[str, Sequence[int]]) -> bytes:
    """Build and serialize the transducer. Words longer than `MAX_WORD_BYTES` are omitted."""
    entries = sorted(
        (word_bytes + bytes([_END_OF_WORD]), tuple(ids))
        for word, ids in {"": (), **words}.items()
        if len(word_bytes := word.encode()) <= MAX_WORD_BYTES
    )
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, branch in groupby(entries, key=lambda entry: entry[0][depth]):
            branch = list(branch)
            id_prefix = commonprefix([ids for _, ids in branch])
            target = (
                0
                if label == _END_OF_WORD
                else build_state(branch, depth + 1, len(id_prefix))
            )
            arcs.append((label, target, id_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    # States are numbered in post-order, so the start state comes last.
    build_state(entries, 0, 0)
    keys, targets, outputs = zip(
        *(
            (state * _LABELS + label, target, ids)
            for arcs, state in states.items()
            for label, target, ids in arcs
        )
    )
    table = pa.table({"key": keys, "target": targets, "ids": pack_ids(outputs)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A zero-copy reader for a compiled lexicon."""

    def __init__(self, path: str) -> None:
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = arcs["ids"]

    @property
    def n_states(self) -> int:
        return int(self._keys[-1]) // _LABELS + 1

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's packed ids and a found mask. Each step advances all words one byte."""
        data, offsets = to_bytes_and_offsets(words)
        labels = np.insert(data, offsets[1:], _END_OF_WORD)
        rows = np.arange(len(words))
        cursors = offsets[:-1] + rows
        states = np.full(len(words), self.n_states - 1)
        found = np.zeros(len(words), bool)
        steps = [np.empty((2, 0), np.int64)]
        while len(rows):
            keys = states * _LABELS + labels[cursors]
            arcs = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
            has_arc = self._keys[arcs] == keys
            is_last = labels[cursors] == _END_OF_WORD
            steps.append(np.stack([rows[has_arc], arcs[has_arc]]))
            found[rows[has_arc & is_last]] = True
            active = has_arc & ~is_last
            rows = rows[active]
            cursors = cursors[active] + 1
            states = self._targets[arcs[active]]

        rows, arcs = np.hstack(steps)
        order = np.argsort(rows, kind="stable")
        path_offsets = np.searchsorted(rows[order], np.arange(len(words) + 1))
        paths = pa.ListArray.from_arrays(path_offsets, arcs[order])
        return concat_groups(paths, self._outputs.take(paths.values)), found
