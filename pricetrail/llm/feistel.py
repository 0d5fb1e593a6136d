"""A keyed permutation of mixed-radix numbers, using built-in Spark expressions.

Implements an alternating Feistel network with digit-wise addition (Bellare, Rogaway and Spies,
"The FFX Mode of Operation for Format-Preserving Encryption", 2010). The even positions form one
half and the odd positions the other.
"""

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return F.transform(F.array(value), body)[0]


def permute(digits: Column, radixes: Column, key: str, tweak: Column) -> Column:
    """Encrypt the digits, preserving their radixes. This is a bijection for each key and tweak.

    Each round adds to one half a SHA-256 of the key, the tweak and the other half, so anyone
    with the key can invert it. Only a digest of the key appears in the query plan, but that
    digest is as sensitive as the key itself.
    """
    key_digest = F.lit(sha256(key.encode()).hexdigest())

    def apply_round(state: Column, round_num: Column) -> Column:
        fixed_half = F.filter(state, lambda _, position: position % 2 != round_num % 2)
        message = F.concat_ws(
            "|", key_digest, tweak, F.size(state), round_num, fixed_half.cast("string")
        )

        def shift_digits(digest: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                offset = F.pmod(F.xxhash64(digest, position), radixes[position])
                shifted = ((digit + offset) % radixes[position]).cast("int")
                return F.when(position % 2 == round_num % 2, shifted).otherwise(digit)

            return F.transform(state, shift_digit)

        return let(F.sha2(message, 256), shift_digits)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(NUM_ROUNDS)), digits.cast("array<int>"), apply_round
    )
