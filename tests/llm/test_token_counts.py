"""Tests that incremental token counts match a full re-encoding of the edited text."""

from random import Random

from pyspark.sql import functions as F

from pricetrail.llm.queries import BYTE_TOKENIZER
from pricetrail.llm.token_counts import EDITS_SCHEMA, count_tokens
from pricetrail.llm.tokenizer import resolve_tokenizer_path
from pricetrail.sources.workspace import materialize
from tests.llm.support import (
    random_edge_case_text,
    documents,
    sort_rows,
    reference_token_ids,
    load_reference_tokenizer,
    edge_case_rows,
    random_prose,
)
from tests.support import create_dataframe, collect_dicts, to_sorted_tuples

EDITED_DOC_SCHEMA = {"doc_id": "bigint", "text": "string", "edits": EDITS_SCHEMA}


def counted(docs_df, **columns):
    return count_tokens(docs_df, resolve_tokenizer_path(BYTE_TOKENIZER), **columns)


def random_edits(rng: Random, text: str) -> tuple[list[tuple], str]:
    """Return random non-overlapping edits of varying sizes and the resulting text."""
    boundaries = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 5)))
    edits = []
    for start, stop in zip(boundaries[::2], boundaries[1::2]):
        length = min(stop - start, rng.choice([0, 1, 3, 5000]))
        edits.append(
            (start, length, random_edge_case_text(rng, rng.choice([0, 1, 1, 4, 2500])))
        )
    for start, length, replacement in reversed(edits):
        text = text[:start] + replacement + text[start + length :]
    return edits, text


def test_persisted_trees_stay_correct_across_successive_edits(spark):
    rng = Random(0)
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    texts = [
        random_edge_case_text(rng, rng.choice([0, 1, 50, 2000])) for _ in range(60)
    ]
    counts_df = materialize(counted(documents(spark, enumerate(texts))))
    for _ in range(3):
        edits, texts = zip(*(random_edits(rng, text) for text in texts))
        edits_df = create_dataframe(
            spark, {"doc_id": "bigint", "edits": EDITS_SCHEMA}, enumerate(edits)
        )
        previous_counts = to_sorted_tuples(counts_df, "doc_id", "n_tokens")
        counts_df = materialize(
            counted(counts_df.join(edits_df, "doc_id"), edits="edits", tree="tree")
        )
        expected = [
            (n, text, len(reference_token_ids(tokenizer, text)))
            for n, text in enumerate(texts)
        ]
        assert to_sorted_tuples(counts_df, "doc_id", "text", "n_tokens") == expected
        assert (
            to_sorted_tuples(counts_df, "doc_id", "n_tokens_before") == previous_counts
        )


def test_token_count_is_correct_for_edits_at_every_offset(spark):
    text = "a in\nthe  to " * 25
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    edits = [
        (offset, *edit)
        for offset in range(len(text))
        for edit in ((1, ""), (0, "\n"), (1, "s"))
    ]
    docs_df = create_dataframe(
        spark, EDITED_DOC_SCHEMA, [(n, text, [edit]) for n, edit in enumerate(edits)]
    )
    for row in collect_dicts(counted(docs_df, edits="edits")):
        assert row["n_tokens"] == len(reference_token_ids(tokenizer, row["text"]))


def test_small_edit_in_long_text_reencodes_few_characters(spark):
    docs_df = create_dataframe(
        spark,
        EDITED_DOC_SCHEMA,
        [(1, random_prose(Random(1), 50_000), [(150_000, 4, "new words")])],
    )
    assert 0 < counted(docs_df, edits="edits").first().reencoded_chars < 500


def test_handles_null_out_of_range_and_overlapping_edits(spark):
    cases = {
        "abcdef": [None, (None, 3, "x")],
        "abcdef!": [(99, 5, "!")],
        "<bcdef": [(-4, 5, "<")],
        "a12f": [(2, 3, "2"), (1, 2, "1")],
        "abxycdef": [(2, None, "x"), (2, -1, "y")],
        "": [(0, 99, None)],
    }
    docs_df = create_dataframe(
        spark,
        EDITED_DOC_SCHEMA,
        [(n, "abcdef", edits) for n, edits in enumerate(cases.values())],
    )
    assert to_sorted_tuples(counted(docs_df, edits="edits"), "doc_id", "text") == list(
        enumerate(cases)
    )


def test_rebuilds_stale_tree(spark):
    stale_df = counted(documents(spark, [(1, "one")])).withColumn(
        "text", F.lit("one two three")
    )
    assert counted(stale_df, tree="tree").first().n_tokens == 3


def test_handles_edge_case_rows_and_empty_input(spark):
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    expected = sort_rows(
        (doc_id, len(reference_token_ids(tokenizer, text)))
        for doc_id, text in edge_case_rows()
    )
    assert (
        to_sorted_tuples(
            counted(documents(spark, edge_case_rows())), "doc_id", "n_tokens"
        )
        == expected
    )
    assert counted(documents(spark, [])).isEmpty()
