"""Byte-pair encoding (BPE) and decoding, with a precomputed lexicon of frequent corpus words.

Words missing from the lexicon fall back to BPE merges, so token ids never depend on the lexicon.
Normalisation and pre-tokenization use the steps defined in the tokenizer file.
"""

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.text import ColumnOrName
from pricetrail.llm.batches import (
    TOKEN_ID_DTYPE,
    lengths_to_offsets,
    to_bytes_and_offsets,
    pack_ids,
    cache_per_worker,
    streamed_udf,
    text_or_empty,
)
from pricetrail.llm.chunks import ChunkCache, count_chunks, concat_groups
from pricetrail.llm.lexicon import MAX_WORD_BYTES, Lexicon, compile_lexicon
from pricetrail.llm.merges import BpeMerges
from pricetrail.llm.sampling import most_frequent_values
from pricetrail.llm.tokenizer import load_tokenizer, read_tokenizer
from pricetrail.sources.files import write_new_file
from pricetrail.sources.workspace import new_scratch_path

_Conversion = Callable[[pa.Array], pa.Array]

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Prefix that distinguishes added tokens from words. It never occurs in a byte-level alphabet.
_ADDED_TOKEN_MARKER = "\0"


def build_lexicon(docs: DataFrame, tokenizer: str | Path, size: int = 50_000) -> str:
    """Build a lexicon file from the words in the `size` most frequent chunks and return its path.

    The file is written to the session's shared directory. Empty input produces an empty lexicon.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(count_chunks(batch[0]) for batch in batches)

    texts = docs.select(text_or_empty().alias("text"))
    chunks = texts.mapInArrow(count_partition, "chunk string, uses long").toDF(
        "value", "uses"
    )
    short_chunks = chunks.filter(F.length("value") <= MAX_WORD_BYTES)
    model = _BpeModel(read_tokenizer(tokenizer))
    words = list(
        {
            word
            for chunk in most_frequent_values(short_chunks, size)
            for word in model.words(chunk)
        }
    )
    ids = (
        np.frombuffer(packed, TOKEN_ID_DTYPE).tolist()
        for packed in model.merge(words).to_pylist()
    )
    path = f"{new_scratch_path(docs.sparkSession, 'lexicon')}.arrow"
    write_new_file(docs.sparkSession, path, compile_lexicon(dict(zip(words, ids))))
    return path


def encode_text(
    spark: SparkSession, text: ColumnOrName, tokenizer: str | Path, lexicon: str
) -> Column:
    """Encode text as packed token ids without adding special tokens. Null text yields no ids.

    `lexicon` must come from `build_lexicon` with the same tokenizer, on any corpus.
    """
    return streamed_udf(_make_encode_fn(spark, tokenizer, lexicon), pa.binary())(
        text_or_empty(text)
    )


def decode_ids(spark: SparkSession, ids: ColumnOrName, tokenizer: str | Path) -> Column:
    """Decode packed token ids to text, including special tokens. Null yields an empty string.

    If the tokenizer has no decoder, tokens are joined with spaces. Unknown ids and a trailing
    partial id are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    aligned_length = F.length(ids) - F.length(ids) % TOKEN_ID_DTYPE.itemsize
    complete_ids = F.coalesce(F.substring(ids, 1, aligned_length), F.lit(b""))
    return streamed_udf(_make_decode_fn(spark, tokenizer), pa.string())(complete_ids)


def round_trip(
    spark: SparkSession, text: ColumnOrName, tokenizer: str | Path, lexicon: str
) -> Column:
    """Encode and decode text in one Python worker, returning a struct of `ids` and `decoded`."""
    encode = _make_encode_fn(spark, tokenizer, lexicon)
    decode = _make_decode_fn(spark, tokenizer)
    return_type = pa.struct({"ids": pa.binary(), "decoded": pa.string()})

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], type=return_type)

    return streamed_udf(encode_and_decode, return_type)(text_or_empty(text))


def _make_encode_fn(
    spark: SparkSession, tokenizer: str | Path, lexicon: str
) -> _Conversion:
    spark.sparkContext.addFile(lexicon)
    get_encoder = cache_per_worker(
        spark, _build_encoder, read_tokenizer(tokenizer), lexicon.rpartition("/")[2]
    )
    return lambda texts: get_encoder().of_texts(texts)


def _make_decode_fn(spark: SparkSession, tokenizer: str | Path) -> _Conversion:
    token_bytes, separator = _build_decode_table(
        json.loads(Path(tokenizer).read_text("utf-8"))
    )
    get_table = cache_per_worker(
        spark, lambda tokens: pa.array([*tokens, None], pa.binary()), token_bytes
    )

    def decode(packed: pa.Array) -> pa.Array:
        data, byte_offsets = to_bytes_and_offsets(packed)
        tokens = get_table().take(
            np.minimum(data.view(TOKEN_ID_DTYPE), len(get_table()) - 1)
        )
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        row_offsets = valid_offsets[byte_offsets // TOKEN_ID_DTYPE.itemsize]
        rows = pa.ListArray.from_arrays(row_offsets, tokens.drop_null())
        joined = pc.binary_join(rows, separator).to_pylist()
        return pa.array((text.decode(errors="replace") for text in joined), pa.string())

    return decode


class _BpeModel:
    """Pre-tokenizes chunks into words and encodes words using the tokenizer's BPE merges."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = BpeMerges(
            model["vocab"], pairs, model.get("end_of_word_suffix") or ""
        )
        self._added = {
            _ADDED_TOKEN_MARKER + token["content"]: token["id"]
            for token in added_tokens
        }
        contents = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, contents)) or '(?!)'})"
        )
        empty_model = {**model, "vocab": {}, "merges": []}
        tokenizer = load_tokenizer(
            json.dumps({**config, "model": empty_model, "added_tokens": []})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def words(self, chunk: str) -> list[str]:
        words = []
        for index, part in enumerate(self._added_pattern.split(chunk)):
            if index % 2:
                words.append(_ADDED_TOKEN_MARKER + part)
            else:
                words += [word for word, _ in self._split(self._normalize(part))]
        return words

    def merge(self, words: list[str]) -> pa.Array:
        is_added = pa.array([word in self._added for word in words], pa.bool_())
        added_ids = pack_ids(
            [[self._added[word]] for word in words if word in self._added]
        )
        return pc.replace_with_mask(self._merges.apply(words), is_added, added_ids)


def _build_encoder(definition: str, lexicon_name: str) -> ChunkCache:
    model = _BpeModel(definition)
    lexicon = Lexicon(SparkFiles.get(lexicon_name))

    def encode(chunks: list[str]) -> pa.Array:
        words = pa.array(
            [model.words(chunk) for chunk in chunks], pa.list_(pa.string())
        )
        dict_encoded = words.values.dictionary_encode()
        ids, found = lexicon.look_up(dict_encoded.dictionary)
        fallback_ids = model.merge(dict_encoded.dictionary.filter(~found).to_pylist())
        ids = pc.replace_with_mask(ids, pa.array(~found), fallback_ids)
        return concat_groups(words, ids.take(dict_encoded.indices))

    return ChunkCache(encode)


def _build_decode_table(config: dict) -> tuple[list[bytes | None], bytes]:
    """Return the id-to-bytes lookup table and the token separator."""
    vocab = config["model"]["vocab"]
    if config["decoder"] is None:
        id_to_bytes, separator = {
            id_: token.encode() for token, id_ in vocab.items()
        }, b" "
    elif config["decoder"]["type"] == "ByteLevel":
        # Visible Latin-1 characters map to themselves; other bytes map to code points from U+0100.
        remapped = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        byte_map = dict(enumerate(remapped, 256))
        id_to_bytes = {
            id_: text.translate(byte_map).encode("latin-1")
            for text, id_ in vocab.items()
        }
        separator = b""
    else:
        raise ValueError(f"the decoder {config['decoder']['type']} is not supported")
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [id_to_bytes.get(id_) for id_ in range(max(id_to_bytes) + 1)], separator
