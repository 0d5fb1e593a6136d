"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricetrail.llm.tokenizer import resolve_tokenizer_path
from tests.support import create_dataframe

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    *(
        "row",
        "key",
        "word",
        "bits",
        "result",
        "kept",
        "node",
        "score",
        "toxic",
        "terms",
        "ids",
    ),
    *(
        "length",
        "start",
        "offset",
        "serial",
        "tree",
        "edits",
        "host",
        "label",
        "found",
        "a.b",
    ),
)

# Text fragments that commonly expose tokenizer bugs.
_EDGE_CASE_FRAGMENTS = (
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        "\x85",
        " ",
        "\u3000",
        "\x1c",
        "\0",
    ),
    *(
        "the",
        "Hello",
        "ΟΔΟΣ",
        "İ",
        "é",
        "é",
        "à",
        "ß",
        "日本語",
        "🙂",
        "'s",
        "'ll",
        "'",
    ),
    *(
        "12",
        "½",
        ".",
        "!!",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|END",
        "</w>",
        "aaaa",
    ),
)
edge_case_texts = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=40
).map("".join)


def random_edge_case_text(rng: Random, num_fragments: int) -> str:
    return "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=num_fragments))


def random_prose(rng: Random, num_words: int) -> str:
    syllables = (
        "ka",
        "lo",
        "mi",
        "ren",
        "su",
        "ta",
        "vo",
        "nel",
        "pri",
        "da",
        "ge",
        "bu",
    )
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit("extra").alias(name) for name in CLASHING_NAMES if name not in df.columns
    )
    return df.select("*", *extra_columns)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with a null source and columns to test name collisions."""
    schema = {"doc_id": "bigint", "text": "string", "source": "string"}
    return with_clashing_columns(create_dataframe(spark, schema, rows))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, duplicate rows and ids, and empty, blank and very long texts."""
    rng = Random(7)
    duplicate_row = (905, random_prose(rng, 30))
    return [
        *(
            (900, None),
            (901, ""),
            (902, " \n\t "),
            (None, random_prose(rng, 20)),
            (None, None),
        ),
        *(
            duplicate_row,
            duplicate_row,
            (906, random_prose(rng, 9)),
            (906, random_prose(rng, 9)),
        ),
        *((907, random_prose(rng, 60_000)), (908, "ab" * 50_000)),
    ]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `to_sorted_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
