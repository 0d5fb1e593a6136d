"""Detect credentials with a high-recall regex, then filter false positives with a random forest.

Scanning uses only built-in Spark expressions. Only candidates and a few characters of context
are shuffled, never the full text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.lexical import entropy, count_matches, matches_per_character
from pricetrail.llm.sampling import bounded_sample, most_frequent_values
from pricetrail.llm.trees import fit_forest
from pricetrail.sources.workspace import materialize

# Matches an assigned value of 8+ characters, or a run of 20+ characters typical of keys.
CANDIDATE_PATTERN = (
    r"""(?<![\w+/-])(?:(?<=[=:] ?["']?)[^\s"'=:,;]{8,}+|[\w+/-]{20,}+)={0,2}"""
)
CONTEXT_CHARS = 32

_SHORTEST_WORD, _LONGEST_WORD = 3, 8

# Keywords in a value's context or file path that make a real credential more or less likely.
_SECRET_WORDS = "api|auth|bearer|credential|key|pass|pwd|secret|token"
_BENIGN_WORDS = (
    "checksum|commit|digest|dummy|etag|example|hash|md5|placeholder|sha\\d|uuid|_id"
)
_CONFIG_PATH_PATTERN = (
    r"\.env|\.ini|\.pem|\.properties|\.toml|\.ya?ml|conf|credential|deploy|settings"
)
_SAMPLE_PATH_PATTERN = r"\.lock|\.md|doc|example|fixture|mock|sample|test|vendor"


@dataclass(frozen=True)
class SecretModel:
    """The dictionary used for feature extraction and the SQL for the probability of a secret."""

    dictionary: Sequence[str]
    secret_chance: str


def common_words(docs: DataFrame, size: int = 4000) -> list[str]:
    """Return the top `size` words of three to eight letters (a-z) by document frequency."""
    word_pattern = f"(?<![a-z])[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![a-z])"
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(word_pattern), 0)
    )
    return most_frequent_values(
        docs.select(F.explode(words).alias("value"), F.lit(1).alias("uses")), size
    )


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return (doc_id, path, start, candidate, before, after) for each match in (doc_id, text) rows.

    `start` is a zero-based code point offset. A null path becomes an empty string, and a null or
    empty text has no candidates. Rows with the same id, path and text are deduplicated. Other
    columns are ignored.
    """
    matches = docs.select(
        "doc_id",
        F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
        "text",
        F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0).alias("found"),
    )
    gaps = F.when(F.size("found") > 0, F.split("text", CANDIDATE_PATTERN))
    context_struct = (
        f"struct(place, candidate, length(gaps[place]) AS skipped,"
        f" right(gaps[place], {CONTEXT_CHARS}) AS before,"
        f" left(gaps[place + 1], {CONTEXT_CHARS}) AS after)"
    )
    # Use inline_outer so Spark doesn't infer a filter that evaluates the regex again.
    candidates = matches.withColumn("gaps", gaps).selectExpr(
        "doc_id",
        "path",
        "xxhash64(text) AS version",
        f"inline_outer(transform(found, (candidate, place) -> {context_struct}))",
    )
    running_window = "OVER (PARTITION BY doc_id, path, version ORDER BY place)"
    return (
        candidates.filter("candidate IS NOT NULL")
        .distinct()
        .selectExpr(
            "doc_id",
            "path",
            f"sum(skipped + length(candidate)) {running_window} - length(candidate) AS start",
            "candidate",
            "before",
            "after",
        )
    )


def train_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_examples: int = 20_000,
    num_trees: int = 24,
    max_depth: int = 6,
) -> SecretModel:
    """Train on at most `max_examples` rows from `find_candidates`, labelled with `is_secret`.

    Rows with a null label or candidate are skipped. A model trained on no rows detects no secrets.
    """
    labelled = findings.selectExpr(
        "path", "candidate", "before", "after", "boolean(is_secret) label"
    )
    sample = bounded_sample(
        labelled.dropna(subset=["candidate", "label"]).fillna(""), max_examples
    )
    features = _feature_columns(dictionary)
    examples = materialize(sample.withColumns(features).select("label", *features))
    return SecretModel(
        dictionary, fit_forest(examples, list(features), num_trees, max_depth)
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return (doc_id, start, length, preview, secret_chance, is_secret) for every candidate.

    Candidates come from `find_candidates`. The preview is redacted to a value's first three
    characters, so the result can be shared.
    """
    with_features = find_candidates(docs, path_col).withColumns(
        _feature_columns(model.dictionary)
    )
    scored = with_features.selectExpr(
        "doc_id",
        "start",
        "bigint(length(candidate)) AS length",
        "concat(left(candidate, 3), '...') AS preview",
        f"{model.secret_chance} AS secret_chance",
    )
    return scored.withColumn("is_secret", F.col("secret_chance") >= threshold)


def _feature_columns(dictionary: Sequence[str]) -> dict[str, Column]:
    value = F.col("candidate")
    path, before, after = (F.lower(name) for name in ("path", "before", "after"))
    return {
        "candidate_length": F.length(value),
        "class_changes": matches_per_character(
            value, "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
        ),
        "digit_changes": matches_per_character(value, "[a-zA-Z][0-9]"),
        "vowel_changes": matches_per_character(value, "(?i)[b-df-hj-np-tv-z][aeiou]"),
        "symbol_ratio": matches_per_character(value, "[^a-zA-Z0-9]"),
        "candidate_entropy": entropy(value),
        "dictionary_coverage": _dictionary_coverage("candidate", dictionary),
        "path_depth": count_matches(path, "/"),
        "settings_path": count_matches(path, _CONFIG_PATH_PATTERN),
        "sample_path": count_matches(path, _SAMPLE_PATH_PATTERN),
        "secret_words": count_matches(before, _SECRET_WORDS),
        "harmless_words": count_matches(F.concat_ws(" ", before, after), _BENIGN_WORDS),
        "is_assigned": count_matches(before, r"""[=:] ?["']?$"""),
        "is_named_secret": count_matches(before, rf"(?:{_SECRET_WORDS})\w*\W+$"),
    }


def _dictionary_coverage(column: str, dictionary: Sequence[str]) -> Column:
    """Compute the fraction of a value's bytes covered by dictionary words.

    The value is sliced as binary because `substring` on a string is linear in the start offset.
    """
    words = (
        ", ".join(f"'{word.lower()}'" for word in dictionary if word.isalpha())
        or "NULL"
    )
    is_word = f"string(substring(bytes, at, size)) IN ({words})"
    word_lengths = f"sequence({_SHORTEST_WORD}, {_LONGEST_WORD})"
    longest_match = f"array_max(filter({word_lengths}, size -> at + size <= length(bytes) + 1 AND {is_word}))"
    remaining = "greatest(sums.left - 1, size)"
    coverage = (
        f"aggregate(transform(sequence(1, length(bytes) + 1), at -> {longest_match}),"
        " struct(0 AS covered, 0 AS left),"
        f" (sums, size) -> struct(sums.covered + int({remaining} > 0) AS covered, {remaining} AS left),"
        " sums -> sums.covered / greatest(length(bytes), 1))"
    )
    return F.expr(f"transform(array(binary(lower({column}))), bytes -> {coverage})[0]")
