"""Pack documents into training sequences without splitting those that fit in one sequence."""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.batches import TOKEN_ID_DTYPE, lengths_to_offsets
from pricetrail.llm.bins import best_fit_decreasing, improve_by_swaps
from pricetrail.llm.tokenizer import token_ids
from pricetrail.sources.workspace import materialize

_SEQUENCES_PER_BUCKET = 2**32


def split_documents(
    docs: DataFrame, tokenizer: str | Path, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize and split (doc_id, text) rows into (doc_id, piece, start, length, ids) rows.

    Each document is encoded as its token ids followed by `eos_id`. If longer than `capacity`, it
    is split into a first piece holding the remainder, followed by full-length pieces. A null or
    empty text yields only `eos_id`. Duplicate rows and rows with a null doc_id are processed like
    any other. Other columns are ignored.
    """
    id_bytes = TOKEN_ID_DTYPE.itemsize
    eos = F.lit(eos_id.to_bytes(id_bytes, "little"))
    ids = F.concat(token_ids(docs.sparkSession, "text", tokenizer), eos)
    num_tokens = f"(length(ids) div {id_bytes})"
    end_offsets = (
        f"sequence(({num_tokens} - 1) % {capacity} + 1, {num_tokens}, {capacity})"
    )
    start = f"greatest(stop - {capacity}, 0)"
    length = f"least(stop, {capacity})"
    piece = (
        f"struct(number AS piece, {start} AS start, {length} AS length,"
        f" substring(ids, int({id_bytes} * {start} + 1), int({id_bytes} * {length})) AS ids)"
    )
    return docs.select("doc_id", ids.alias("ids")).selectExpr(
        "doc_id", f"inline(transform({end_offsets}, (stop, number) -> {piece}))"
    )


def pack_pieces(pieces: DataFrame, capacity: int, lot_pieces: int = 32768) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` using heuristic bin packing.

    Pieces are hashed into buckets of about `lot_pieces` rows, so each bucket has the same length
    distribution however skewed the corpus is. Each task packs one bucket using only the lengths.
    All columns are preserved, except that an existing sequence_id or offset is replaced. A piece
    whose `length` is null or outside 1 to `capacity` can't be packed and gets nulls.
    """
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("serial"),
            F.col("length").cast("long"),
            F.struct("*").alias("row"),
        )
    )
    num_buckets = max(math.ceil(indexed.count() / lot_pieces), 1)
    assignments = (
        indexed.filter(F.col("length").between(1, capacity))
        .selectExpr(f"pmod(xxhash64(serial), {num_buckets}) AS lot", "serial", "length")
        .repartition(num_buckets, "lot")
        .groupBy("lot")
        .applyInArrow(
            lambda bucket: _pack_bucket(bucket, capacity),
            "serial long, sequence_id long, offset long",
        )
    )
    return indexed.join(assignments, "serial", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into (sequence_id, ids, doc_ids, offsets) training rows."""
    assigned = packed.filter("sequence_id IS NOT NULL")
    grouped = assigned.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _pack_bucket(bucket: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack the bucket's lengths, then assign each slot to a piece of that length."""
    bucket = bucket.sort_by([("length", "ascending"), ("serial", "ascending")])
    bins = improve_by_swaps(
        best_fit_decreasing(bucket["length"].to_pylist(), capacity), capacity
    )
    counts = [len(sizes) for sizes in bins]
    bin_ids = np.repeat(np.arange(len(bins)), counts)
    sizes = np.concatenate(bins)
    flat_offsets = lengths_to_offsets(sizes)[:-1]
    offsets = flat_offsets - flat_offsets[lengths_to_offsets(counts)[bin_ids]]
    slots = np.argsort(sizes, kind="stable")
    first_sequence_id = bucket["lot"][0].as_py() * _SEQUENCES_PER_BUCKET
    return pa.table(
        {
            "serial": bucket["serial"],
            "sequence_id": first_sequence_id + bin_ids[slots],
            "offset": offsets[slots],
        }
    )
