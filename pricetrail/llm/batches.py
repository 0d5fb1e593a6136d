"""Utilities for processing Arrow batches of text with bounded memory usage."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricetrail.functions.text import ColumnOrName

TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 64

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a limit is already configured.

    Each task holds several copies of a batch off-heap, where executor memory is limited.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_BATCH_BYTES))


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Return the text as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build a binary or string array from `data` and element `offsets` without copying the data."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: list[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at zero."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def pack_ids(sequences: Sequence[Sequence[int]]) -> pa.Array:
    """Pack each sequence of token IDs into one binary value, encoded as `TOKEN_ID_DTYPE`."""
    ids = np.fromiter(chain.from_iterable(sequences), TOKEN_ID_DTYPE)
    return from_bytes_and_offsets(
        ids, lengths_to_offsets([len(sequence) for sequence in sequences])
    )


def iter_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of about `target_bytes` each, without splitting any value."""
    _, offsets = to_bytes_and_offsets(values)
    row_starts = offsets[:-1] + _ROW_OVERHEAD_BYTES * np.arange(len(values))
    split_indices = np.flatnonzero(np.diff(row_starts // target_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(values)])
    )


def sliced_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each batch in slices.

    Each slice holds a few megabytes of the first input column. Multiple such UDFs in one select
    share a Python worker. The UDF is marked nondeterministic because Spark would otherwise
    inline it into each filter on its result and evaluate every copy.
    """

    def convert_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(_convert_slices(func, columns)))

    return F.arrow_udf(convert_batch, from_arrow_type(return_type)).asNondeterministic()


def streamed_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an iterator variant of `sliced_udf` for outputs as large as the input text.

    Each slice's result is yielded immediately. The UDF runs in its own Python worker.
    """

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _convert_slices(
                func, batch if isinstance(batch, tuple) else (batch,)
            )

    return F.arrow_udf(
        convert_batches, from_arrow_type(return_type)
    ).asNondeterministic()


def _convert_slices(
    func: Callable[..., pa.Array], columns: tuple
) -> Iterator[pa.Array]:
    for row_slice in iter_slices(columns[0]):
        yield func(*(column[row_slice] for column in columns))
    # Workers are reused across tasks, and their memory pools would otherwise stay at peak size.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def cache_per_worker[Built](
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast `args` and lazily build a model with `factory` once per Python worker.

    Call the returned function inside a task to get the worker's cached instance. If a worker is
    lost, its replacement rebuilds the model.
    """
    broadcast = spark.sparkContext.broadcast({"parts": args})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["parts"])
        return cache["built"]

    return get_or_build
