"""Encode text as token ids using a `tokenizer.json`.

Ids are packed as little-endian unsigned 32-bit integers, the binary format that training loaders
read. The file is read on the driver and broadcast, so executors don't need a local copy.
"""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from pricetrail.functions.text import ColumnOrName
from pricetrail.llm.batches import (
    pack_ids,
    cache_per_worker,
    streamed_udf,
    text_or_empty,
)
from pricetrail.llm.chunks import ChunkCache

_VALIDATION_TEXT = "It's 12.5 km,  or so.\n\nNew lines:\n  1 2 3 (é)\t\n of the end "


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def read_tokenizer(path: str | Path) -> str:
    """Read a tokenizer definition, raising ValueError if its tokens cross chunk boundaries."""
    definition = Path(path).read_text("utf-8")
    tokenizer = load_tokenizer(definition)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    sample_text = " ".join([_VALIDATION_TEXT, *added_tokens, _VALIDATION_TEXT])
    expected_ids = pack_ids(
        [tokenizer.encode(sample_text, add_special_tokens=False).ids]
    )
    if (
        not _build_encoder(tokenizer)
        .of_texts(pa.array([sample_text]))
        .equals(expected_ids)
    ):
        raise ValueError(
            f"the tokenizer in {path} doesn't split text before white space"
        )
    return definition


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Parallelism is off by default because each Spark task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def chunk_encoder(definition: str) -> ChunkCache:
    """Build a caching encoder that maps chunks and texts to packed token ids."""
    return _build_encoder(load_tokenizer(definition))


def _build_encoder(tokenizer: Tokenizer) -> ChunkCache:
    def encode(chunks: list[str]) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return pack_ids([encoding.ids for encoding in encodings])

    return ChunkCache(encode)


def token_ids(
    spark: SparkSession, text: ColumnOrName, tokenizer_path: str | Path
) -> Column:
    """Encode the full text as packed ids without adding special tokens. Null text yields no ids."""
    get_encoder = cache_per_worker(spark, chunk_encoder, read_tokenizer(tokenizer_path))
    return streamed_udf(lambda texts: get_encoder().of_texts(texts), pa.binary())(
        text_or_empty(text)
    )
