"""Restore words obfuscated by leetspeak ("1d10t"), spacing ("i d i o t") or repetition.

Obfuscation is modelled as a noisy channel. Each candidate span is expanded into a lattice of
possible replacements for its characters, and Viterbi decoding finds the path that minimizes the
channel cost plus the character model cost. The unchanged span is one of the paths.
"""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from pricetrail.functions.text import ColumnOrName
from pricetrail.llm.batches import cache_per_worker, streamed_udf, text_or_empty
from pricetrail.llm.characters import ORDER, WORD_BOUNDARY, CharacterModel
from pricetrail.llm.chunks import ChunkCache

# Maps each symbol to the letters it can represent. An asterisk masks a vowel.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Non-space separators inserted between letters; the last two are invisible.
FILLERS = "._*-\u00ad\u200b"

# Noisy channel costs, in nats.
_SUBSTITUTION_COST = 1.0
_UNMAPPED_SYMBOL_COST = 4.0
_FILLER_COST = 0.5
_REPETITION_COST = 2.0

_SYMBOLS = re.escape("".join(LEETSPEAK))
_FILLERS = re.escape(FILLERS)
_LETTER = r"[^\W\d_]"
_UNIT = rf"(?:[^\W_]|[{_SYMBOLS}])"
_IN_TOKEN = rf"[\w{_SYMBOLS}{_FILLERS}]"
_GAP_PATTERN = f"[ {_FILLERS}]{{1,3}}"
_SPACED_WORD_PATTERN = re.compile(
    rf"(?<!\w){_UNIT}(?:{_GAP_PATTERN}{_UNIT}){{2,}}(?!\w)"
)
_SPACED_PREFILTER_PATTERN = (
    rf"(?:^|[^a-z])\S{_GAP_PATTERN}\S{_GAP_PATTERN}\S(?:[^a-z]|$)"
)
_TOKEN_PATTERN = re.compile(rf"{_IN_TOKEN}+")
_OBFUSCATION_PATTERN = re.compile(
    rf"[{_SYMBOLS}{_FILLERS}]{_LETTER}|({_LETTER})(?:\1\1|[\d$@+|]{{1,2}}(?![$@+|]))"
)


def deobfuscate_text(
    spark: SparkSession, text: ColumnOrName, ngram_counts: np.ndarray
) -> Column:
    """Replace obfuscated words with their lowercase decoded form. Null becomes an empty string.

    `ngram_counts` comes from `count_ngrams`. The rest of the text is left unchanged.
    """

    def build_deobfuscator(counts: np.ndarray) -> tuple[Deobfuscator, ChunkCache]:
        decoder = Deobfuscator(counts)
        cache = ChunkCache(
            lambda chunks: pa.array(map(decoder.restore_chunk, chunks), pa.string())
        )
        return decoder, cache

    get_deobfuscator = cache_per_worker(spark, build_deobfuscator, ngram_counts)

    def deobfuscate_batch(texts: pa.Array) -> pa.Array:
        decoder, cache = get_deobfuscator()
        return cache.of_texts(decoder.close_gaps(texts))

    return streamed_udf(deobfuscate_batch, pa.string())(text_or_empty(text))


class Deobfuscator:
    """Decodes spaced-out words at the text level and all other obfuscation per chunk."""

    def __init__(self, ngram_counts: np.ndarray) -> None:
        self._model = CharacterModel(ngram_counts)

    def close_gaps(self, texts: pa.Array) -> pa.Array:
        """Decode each run of three or more spaced-out characters in the texts."""
        is_candidate = pc.match_substring_regex(texts, _SPACED_PREFILTER_PATTERN)
        candidates = texts.filter(is_candidate).to_pylist()
        decoded = [
            _SPACED_WORD_PATTERN.sub(lambda match: self._close_run(match[0]), text)
            for text in candidates
        ]
        return pc.replace_with_mask(texts, is_candidate, pa.array(decoded, texts.type))

    def restore_chunk(self, chunk: str) -> str:
        """Decode each token in the chunk that mixes letters with symbols or repeats a letter."""
        if not _OBFUSCATION_PATTERN.search(chunk.lower()):
            return chunk
        return _TOKEN_PATTERN.sub(lambda match: self._restore_token(match[0]), chunk)

    def _close_run(self, run: str) -> str:
        return self.decode(run) if any(map(str.isalpha, run)) else run

    def _restore_token(self, token: str) -> str:
        word = token.rstrip("!" + FILLERS)
        is_candidate = _OBFUSCATION_PATTERN.search(word.lower())
        return self.decode(word) + token[len(word) :] if is_candidate else token

    def decode(self, text: str) -> str:
        """Return the Viterbi decoding. States are model contexts and paths are linked lists."""
        ngram_cost = self._model.cost
        lowered = text.lower()
        states: dict[str, tuple[float, tuple]] = {WORD_BOUNDARY: (0.0, ())}
        lattice = [_candidate_replacements("".join(run)) for _, run in groupby(lowered)]
        for candidates in [*lattice, [("", WORD_BOUNDARY, 0.0)]]:
            next_states: dict[str, tuple[float, tuple]] = {}
            for prev_context, (prev_cost, path) in states.items():
                for replacement, model_input, channel_cost in candidates:
                    context = prev_context
                    cost = prev_cost + channel_cost
                    for character in model_input:
                        if character != WORD_BOUNDARY:
                            cost += ngram_cost(context + character)
                            context = (context + character)[1 - ORDER :]
                        elif context != WORD_BOUNDARY:
                            cost += ngram_cost(context + character)
                            context = WORD_BOUNDARY
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = (cost, (path, replacement))
            states = next_states

        parts, (_, path) = [], states[WORD_BOUNDARY]
        while path:
            path, replacement = path
            parts.append(replacement)
        decoded = "".join(reversed(parts))
        return text if decoded == lowered else decoded


def _candidate_replacements(run: str) -> list[tuple[str, str, float]]:
    """Return (replacement, model input, cost) candidates for a run of one character."""
    symbol = run[0]
    if symbol.isalpha():
        letters, letter_cost, candidates = symbol, 0.0, []
    else:
        letters = LEETSPEAK.get(symbol, "")
        letter_cost = _SUBSTITUTION_COST
        candidates = [(run, WORD_BOUNDARY, _UNMAPPED_SYMBOL_COST if letters else 0.0)]
    if symbol == " " or symbol in FILLERS:
        candidates.append(("", "", _FILLER_COST))
    for letter in letters:
        for repeats in range(1, min(len(run), 3) + 1):
            cost = letter_cost + _REPETITION_COST * (repeats < len(run))
            candidates.append((letter * repeats, letter * repeats, cost))
    return candidates
