"""Incremental token counts that avoid re-encoding the whole document after an edit.

Each document has a segment tree whose leaves are runs of whole chunks, so no pre-token spans two
leaves. Every node stores the character and token counts of its subtree. An edit is located using
the character counts; the affected leaves are re-encoded and their ancestors are updated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricetrail.llm.batches import (
    TOKEN_ID_DTYPE,
    cache_per_worker,
    streamed_udf,
    text_or_empty,
)
from pricetrail.llm.chunks import ChunkCache, split_chunks
from pricetrail.llm.tokenizer import chunk_encoder, read_tokenizer

EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"

_LEAF_CHUNKS = 32
_MAX_LEAF_CHUNKS = 4 * _LEAF_CHUNKS
_TREE_SCHEMA = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_RESULT_SCHEMA = pa.struct(
    {
        "text": pa.string(),
        "n_tokens_before": pa.int64(),
        "n_tokens": pa.int64(),
        "reencoded_chars": pa.int64(),
        "tree": _TREE_SCHEMA,
    }
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    edits: str | None = None,
    tree: str | None = None,
) -> DataFrame:
    """Apply optional edits to rows of (doc_id, text) and count their tokens, without a shuffle.

    Returns (doc_id, text, n_tokens_before, n_tokens, reencoded_chars, tree), with the edited text
    and its updated tree.

    `tree` names a column returned by an earlier call for these texts. A row whose tree is null, or
    doesn't match its text's length, is counted from scratch. `edits` names a column of type
    `EDITS_SCHEMA`, whose positions are zero-based code point offsets into the input text.

    Edits are clipped to the text, and overlapping ranges are removed once. Edits at the same
    position apply in array order. A null edit or start is skipped; a null length, replacement or
    text is treated as empty. Duplicate rows and null ids are processed normally; other columns are
    ignored.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, chunk_encoder, read_tokenizer(tokenizer_path)
    )
    result_col = streamed_udf(
        lambda *columns: _count_batch(get_encoder(), *columns), _RESULT_SCHEMA
    )(
        text_or_empty(),
        (F.col(tree) if tree else F.lit(None)).cast(from_arrow_type(_TREE_SCHEMA)),
        (F.col(edits) if edits else F.lit(None)).cast(EDITS_SCHEMA),
    )
    return docs.select("doc_id", result_col.alias("counted")).select(
        "doc_id", "counted.*"
    )


class _Sizes(NamedTuple):
    """Character and token counts of consecutive chunks or leaves."""

    chars: list[int]
    tokens: list[int]

    def pooled(self, num_leaves: int | None = None) -> Self:
        """Sum the chunk sizes into `num_leaves` even groups, by default of up to `_LEAF_CHUNKS`."""
        num_leaves = num_leaves or max(math.ceil(len(self.chars) / _LEAF_CHUNKS), 1)
        bounds = list(
            pairwise(
                len(self.chars) * leaf // num_leaves for leaf in range(num_leaves + 1)
            )
        )
        return _Sizes(
            *([sum(sizes[start:stop]) for start, stop in bounds] for sizes in self)
        )


@dataclass
class _Region:
    """Contiguous leaves affected by edits, with their span in the original text."""

    leaves: range
    start: int
    stop: int
    edits: list[tuple[int, int, str]]


@dataclass
class _SegmentTree:
    """Subtree sums in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaf_sizes: _Sizes) -> Self:
        width = 1 << (len(leaf_sizes.chars) - 1).bit_length()
        tree = cls(
            *([0] * width + sizes + [0] * (width - len(sizes)) for sizes in leaf_sizes)
        )
        tree._sum_up(range(width))
        return tree

    @property
    def _width(self) -> int:
        return len(self.chars) // 2

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return (index, start, stop) of the leaf containing `position`, or of the nearest leaf."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, start, width = 1, 0, self._width
        while node < width:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - width, start, start + self.chars[node]

    def replace(self, leaves: range, chunk_sizes: _Sizes) -> None:
        """Replace the chunks in `leaves`, rebuilding the tree with more leaves on overflow."""
        width = self._width
        slots = slice(width + leaves.start, width + leaves.stop)
        within_capacity = len(chunk_sizes.chars) <= _MAX_LEAF_CHUNKS * len(leaves)
        self.chars[slots], self.tokens[slots] = chunk_sizes.pooled(
            len(leaves) if within_capacity else None
        )
        if within_capacity:
            self._sum_up(leaves)
        else:
            used_end = max(node for node, chars in enumerate(self.chars) if chars) + 1
            rebuilt = self.over(
                _Sizes(self.chars[width:used_end], self.tokens[width:used_end])
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _sum_up(self, leaves: range) -> None:
        low = self._width + leaves[0]
        high = self._width + leaves[-1]
        while low > 1:
            low, high = low // 2, high // 2
            for sums in (self.chars, self.tokens):
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


def _count_batch(
    encoder: ChunkCache, texts: pa.Array, stored_trees: pa.Array, edits: pa.Array
) -> pa.Array:
    """Build any missing trees, then re-encode the edited regions of all texts in one batch."""
    texts = texts.to_pylist()
    trees = [
        _load_tree(tree, text) for tree, text in zip(stored_trees.to_pylist(), texts)
    ]
    uncached_sizes = _measure_chunks(
        encoder, [text for text, tree in zip(texts, trees) if not tree]
    )
    trees = [tree or _SegmentTree.over(next(uncached_sizes).pooled()) for tree in trees]

    spans = [
        _normalize_edits(doc_edits or [], len(text))
        for doc_edits, text in zip(edits.to_pylist(), texts)
    ]
    regions = [
        _find_edited_regions(tree, doc_spans) for tree, doc_spans in zip(trees, spans)
    ]
    edited_sizes = _measure_chunks(
        encoder,
        [
            _apply_edits(text, region.start, region.stop, region.edits)
            for text, doc_regions in zip(texts, regions)
            for region in doc_regions
        ],
    )

    rows = []
    for text, tree, doc_spans, doc_regions in zip(texts, trees, spans, regions):
        n_tokens_before = tree.tokens[1]
        reencoded_chars = 0
        # Process regions in reverse, since inserting leaves shifts the indices of later ones.
        for region, chunk_sizes in reversed(
            [(region, next(edited_sizes)) for region in doc_regions]
        ):
            tree.replace(region.leaves, chunk_sizes)
            reencoded_chars += sum(chunk_sizes.chars)
        edited_text = _apply_edits(text, 0, len(text), doc_spans)
        rows.append(
            (
                edited_text,
                n_tokens_before,
                tree.tokens[1],
                reencoded_chars,
                (tree.chars, tree.tokens),
            )
        )
    return pa.array(rows, _RESULT_SCHEMA)


def _load_tree(stored_tree: dict | None, text: str) -> _SegmentTree | None:
    is_valid = (
        stored_tree
        and stored_tree["tokens"]
        and (stored_tree["chars"] or [])[1:2] == [len(text)]
    )
    return _SegmentTree(**stored_tree) if is_valid else None


def _measure_chunks(encoder: ChunkCache, texts: list[str]) -> Iterator[_Sizes]:
    """Yield the per-chunk character and token counts for each text."""
    chunks = split_chunks(pa.array(texts, pa.string()))
    char_counts = pc.utf8_length(chunks.values).to_numpy()
    token_counts = (
        pc.binary_length(encoder.of_chunks(chunks.values)).to_numpy()
        // TOKEN_ID_DTYPE.itemsize
    )
    for start, stop in pairwise(chunks.offsets.to_pylist()):
        yield _Sizes(
            char_counts[start:stop].tolist(), token_counts[start:stop].tolist()
        )


def _normalize_edits(
    edits: list[dict | None], n_chars: int
) -> list[tuple[int, int, str]]:
    """Return sorted, non-overlapping (start, stop, replacement) spans clipped to the text."""
    valid_edits = [edit for edit in edits if edit and edit["start"] is not None]
    spans, stop = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], stop), n_chars)
        stop = min(max(edit["start"] + (edit["length"] or 0), start), n_chars)
        spans.append((start, stop, edit["replacement"] or ""))
    return spans


def _find_edited_regions(
    tree: _SegmentTree, spans: list[tuple[int, int, str]]
) -> list[_Region]:
    """Group the leaves affected by the edits into regions.

    A leaf boundary depends on the character on either side of it, so each edit is extended by one
    character in both directions.
    """
    regions: list[_Region] = []
    for span in spans:
        first_leaf, start, _ = tree.locate(span[0] - 1)
        last_leaf, _, stop = tree.locate(span[1])
        if not regions or first_leaf not in regions[-1].leaves:
            regions.append(_Region(range(first_leaf, first_leaf), start, start, []))
        region = regions[-1]
        region.leaves, region.stop = range(region.leaves.start, last_leaf + 1), stop
        region.edits.append(span)
    return regions


def _apply_edits(
    text: str, start: int, stop: int, spans: list[tuple[int, int, str]]
) -> str:
    """Return `text[start:stop]` with the edits applied. All spans must lie within that range."""
    parts = []
    for edit_start, edit_stop, replacement in spans:
        parts += text[start:edit_start], replacement
        start = edit_stop
    return "".join([*parts, text[start:stop]])
