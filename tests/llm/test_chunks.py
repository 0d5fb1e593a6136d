"""Test the batching, chunking and caching used by the text operators."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm import chunks
from pricetrail.llm.batches import pack_ids, iter_slices
from pricetrail.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from pricetrail.llm.tokenizer import (
    chunk_encoder,
    read_tokenizer,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    edge_case_texts,
    reference_token_ids,
    load_reference_tokenizer,
)


def test_slices_cover_each_value_once_without_splitting():
    values = pa.array(["x" * size for size in (0, 900, 5000, 0, 10, 10, 990)])[1:]
    batches = [values[batch_slice] for batch_slice in iter_slices(values, 1000)]
    assert list(map(len, batches)) == [2, 4] and pa.concat_arrays(batches) == values
    assert list(iter_slices(values[:0])) == [slice(0, 0)]


def test_cache_eviction_preserves_results(monkeypatch):
    monkeypatch.setattr(chunks, "_MEMO_BYTES", 300)
    cache_misses = []

    def to_uppercase(words):
        cache_misses.extend(words)
        return pa.array([word.upper() for word in words], pa.string())

    cache = chunks.ChunkCache(to_uppercase)
    for i in range(40):
        texts = [f"the w{i} the\nv{i % 7}", "", " "]
        assert cache.of_texts(pa.array(texts)).to_pylist() == [
            text.upper() for text in texts
        ]
    assert cache_misses.count("the") == 1 < cache_misses.count("\nv6")


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_chunked_encoding_matches_full_text_encoding(name):
    encoder = chunk_encoder(read_tokenizer(resolve_tokenizer_path(name)))
    tokenizer = load_reference_tokenizer(name)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(edge_case_texts, max_size=4))
    def assert_matches_reference(texts):
        expected = pack_ids([reference_token_ids(tokenizer, text) for text in texts])
        assert encoder.of_texts(pa.array(texts, pa.string())) == expected

    assert_matches_reference()


def test_rejects_tokenizer_incompatible_with_chunking(tmp_path):
    tokenizer_config = json.loads(
        resolve_tokenizer_path(BYTE_TOKENIZER).read_text("utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="white space"):
        read_tokenizer(tmp_path / "other.json")
