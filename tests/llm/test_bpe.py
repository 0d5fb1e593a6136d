"""Test BPE encoding and decoding against the tokenizers library."""

from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm.bpe import build_lexicon, decode_ids, encode_text
from pricetrail.llm.lexicon import Lexicon, compile_lexicon
from pricetrail.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trips
from pricetrail.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import (
    random_edge_case_text,
    documents,
    sort_rows,
    reference_token_ids,
    load_reference_tokenizer,
    edge_case_rows,
)
from tests.support import create_dataframe, stored, to_sorted_tuples

short_words = st.text("abé", min_size=1, max_size=5)
short_id_lists = st.lists(st.integers(0, 2), max_size=3)


def round_trip(tokenizer, text: str | None) -> tuple[bytes, str]:
    ids = reference_token_ids(tokenizer, text)
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


def mapped(output_dir, ids_by_word: dict) -> Lexicon:
    path = output_dir / "lexicon.arrow"
    path.write_bytes(compile_lexicon(ids_by_word))
    return Lexicon(str(path))


def test_round_trip_matches_reference_on_sample_data(spark, sample_dir):
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    expected = []
    for row in stored(sample_dir, "documents"):
        ids, decoded = round_trip(tokenizer, row["text"])
        digests = (sha256(content).hexdigest() for content in (ids, decoded.encode()))
        expected.append((row["doc_id"], len(ids) // 4, *digests))
    assert to_sorted_tuples(bpe_round_trips(spark, sample_dir)) == sorted(expected)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@pytest.mark.parametrize("lexicon_rows", [0, 100])
def test_edge_case_texts_match_reference_with_any_lexicon(spark, name, lexicon_rows):
    rng = Random(0)
    tokenizer_path = resolve_tokenizer_path(name)
    tokenizer = load_reference_tokenizer(name)
    rows = [(n, random_edge_case_text(rng, 40)) for n in range(200)] + edge_case_rows()
    rows.append((999, "".join(map(chr, [*range(0x3000), *range(0x1E900, 0x1FB00)]))))
    lexicon = build_lexicon(
        documents(spark, rows[:lexicon_rows]), tokenizer_path, size=500
    )
    ids_col = encode_text(spark, "text", tokenizer_path, lexicon).alias("ids")
    encoded_df = documents(spark, rows).coalesce(2).select("doc_id", ids_col)
    actual = to_sorted_tuples(
        encoded_df.withColumn("decoded", decode_ids(spark, "ids", tokenizer_path))
    )
    assert actual == sort_rows(
        (doc_id, *round_trip(tokenizer, text)) for doc_id, text in rows
    )
    assert documents(spark, []).select(ids_col).isEmpty()


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = Random(1)
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    sequences = [rng.choices([*range(300), 50256, 70000], k=12) for _ in range(200)]
    packed_sequences = (np.array(ids, "<u4").tobytes() for ids in sequences)
    rows = [(n, ids + b"\1" * (n % 4)) for n, ids in enumerate(packed_sequences)]
    packed_df = create_dataframe(
        spark, {"n": "int", "ids": "binary"}, [*rows, (200, None)]
    )
    decoded_df = packed_df.select(
        "n", decode_ids(spark, "ids", resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    expected = tokenizer.decode_batch([*sequences, []], skip_special_tokens=False)
    assert to_sorted_tuples(decoded_df) == list(enumerate(expected))


@settings(max_examples=100, deadline=None, database=None)
@given(words=st.dictionaries(short_words, short_id_lists), others=st.lists(short_words))
def test_lexicon_lookup_matches_source_dict(tmp_path_factory, words, others):
    lookup_words = [*words, *others]
    lexicon = mapped(tmp_path_factory.mktemp("words"), words)
    ids, found_mask = lexicon.look_up(pa.array(lookup_words, pa.string()))
    for word, packed, is_found in zip(lookup_words, ids.to_pylist(), found_mask):
        assert (
            np.frombuffer(packed, "<u4").tolist() if is_found else None
        ) == words.get(word)


def test_lexicon_shares_states_for_common_suffixes(tmp_path):
    stems = {"walk": 1, "talk": 2, "balk": 3}
    suffixes = {"ing": 8, "ed": 9}
    words = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    expected_states = [
        "start",
        "?",
        "?a",
        "?al",
        "?alk",
        "?alki",
        "?alkin",
        "?alke",
        "whole word",
        "end",
    ]
    assert mapped(tmp_path, words).n_states == len(expected_states)
