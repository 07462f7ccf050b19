"""A keyed permutation of mixed-radix numbers, as a column expression.

Uses an alternating Feistel network whose halves are the numerals at even and odd positions. Each round adds a keyed
hash of one half to the other, each numeral modulo its own radix. The mapping is therefore a format-preserving
bijection, inverted by subtracting in reverse round order. It follows the FFX mode, but is not a certified cipher.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)

from firstdose.llm.expressions import bind

ROUNDS = 12


def numeral(value: Column, radix: Column | int) -> Column:
    """Build the struct for one mixed-radix digit, where ``0 <= value < radix``."""
    return struct(
        value.cast("int").alias("value"), lit(radix).cast("int").alias("radix")
    )


def permute(
    numerals: Column, key: Column, tweak: Column, *, inverse: bool = False
) -> Column:
    """Map an array of ``numeral`` structs to another with the same radices. The key and tweak select the mapping."""
    direction = -1 if inverse else 1

    def apply_round(state: Column, round_idx: Column) -> Column:
        def is_fixed(pos: Column) -> Column:
            return (pos + round_idx) % 2 == 0

        def shift_digits(digest: Column) -> Column:
            def shift_digit(digit: Column, pos: Column) -> Column:
                shift = when(is_fixed(pos), 0).otherwise(
                    pmod(xxhash64(digest, pos), digit["radix"])
                )
                return numeral(
                    pmod(digit["value"] + direction * shift, digit["radix"]),
                    digit["radix"],
                )

            return transform(state, shift_digit)

        fixed_half = F.filter(state, lambda _, pos: is_fixed(pos))["value"]
        message = (
            part.cast("string")
            for part in (key, tweak, round_idx, state["radix"], fixed_half)
        )
        return bind(sha2(concat_ws("|", *message), 256), shift_digits)

    initial_state = numerals.cast("array<struct<value: int, radix: int>>")
    return aggregate(lit(list(range(ROUNDS))[::direction]), initial_state, apply_round)
