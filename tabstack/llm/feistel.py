"""Format-preserving keyed permutations of integers and digit strings, as native Spark expressions.

A value is split into two halves with ranges of any size. Each Feistel round adds a keyed hash of
one half to the other, modulo its range, and swaps them (Bellare et al., 2009). Every round is
invertible, so distinct values stay distinct, and the output has the same ranges as the input.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

N_ROUNDS = 10
KEY_PREFIX = "pseudonym-key-"
_HASH_HEX_DIGITS = 15


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


class FeistelCipher:
    """A family of permutations keyed by one secret; each ``tweak`` selects an independent one."""

    def __init__(self, secret: str):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = KEY_PREFIX + hashlib.sha256(secret.encode()).hexdigest()

    def pair(
        self,
        tweak: Column,
        left: Column,
        right: Column,
        n_left: Column,
        n_right: Column,
    ) -> Column:
        """Permute pairs with 0 <= left < n_left and 0 <= right < n_right, each up to 10^15."""

        def pack_state(*values: Column) -> Column:
            names = "left", "right", "n_left", "n_right"
            return F.struct(
                *[col.cast("bigint").alias(name) for col, name in zip(values, names)]
            )

        def apply_round(state: Column, round_index: Column) -> Column:
            sizes = state["n_left"], state["n_right"]
            message = F.concat_ws(
                "|", F.lit(self._key), round_index, *sizes, state["right"], tweak
            )
            shift = F.conv(
                F.sha2(message, 256).substr(1, _HASH_HEX_DIGITS), 16, 10
            ).cast("bigint")
            return pack_state(
                state["right"],
                (state["left"] + shift) % state["n_left"],
                *reversed(sizes)
            )

        return F.aggregate(
            F.lit(list(range(N_ROUNDS))),
            pack_state(left, right, n_left, n_right),
            apply_round,
        )

    def number(
        self, tweak: Column, value: Column, n_left: Column, n_right: Column
    ) -> Column:
        """Permute integers in the range ``[0, n_left * n_right)``."""
        halves = F.call_function("div", value.cast("bigint"), n_right), value % n_right
        permuted = self.pair(tweak, *halves, n_left, n_right)
        return let(permuted, lambda state: state["left"] * n_right + state["right"])

    def digits(self, tweak: Column, digits: Column, radix: int = 10) -> Column:
        """Permute digit strings, preserving length: up to 30 digits in radix 10, or 18 in 36."""

        def permute(text: Column) -> Column:
            widths = F.ceil(F.length(text) / 2).cast("int"), F.floor(
                F.length(text) / 2
            ).cast("int")
            parts = F.left(text, widths[0]), F.right(text, widths[1])
            numbers = [F.conv(F.concat(F.lit("0"), part), radix, 10) for part in parts]
            permuted = self.pair(
                tweak, *numbers, *[F.round(F.pow(radix, n)) for n in widths]
            )

            def format_digits(state: Column) -> Column:
                encoded = [
                    F.conv(state[half].cast("string"), 10, radix)
                    for half in ("left", "right")
                ]
                return F.concat(
                    *[F.lpad(part, n, "0") for part, n in zip(encoded, widths)]
                )

            return F.lower(let(permuted, format_digits))

        return let(digits, permute)
