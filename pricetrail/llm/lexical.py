"""Measures of how a string is spelled, in built-in expressions. The empty string measures 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_matches(text: Column, pattern: str) -> Column:
    """How often the pattern matches."""
    return F.regexp_count(text, F.lit(pattern))


def matches_per_character(text: Column, pattern: str) -> Column:
    """How often the pattern matches, over the length of the text."""
    return count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))


def entropy(text: Column) -> Column:
    """The Shannon entropy of the text's characters, in bits."""

    def add(bits: Column, character: Column) -> Column:
        share = 1 - F.length(F.replace(text, character)) / F.length(text)
        return bits - share * F.log2(share)

    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return F.aggregate(characters, F.lit(0.0), add)
