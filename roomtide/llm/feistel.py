"""Keyed permutations of numbers and strings using a Feistel network, implemented as column expressions."""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtide.llm.frames import let

NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher with a secret ``key``. Each ``tweak`` gives an independent family of permutations."""

    key: str = field(repr=False)
    tweak: str

    def permute(self, symbols: Column, radices: Column) -> Column:
        """Map an array of integers, each in ``[0, radix)``, bijectively to another array in the same domain.

        Rounds alternate between the two halves: each symbol in one half is shifted, modulo its radix, by a keyed
        SHA-256 of the other half. The output always stays in the domain, so no cycle walking is needed.
        """

        def apply_round(state: Column, round_number: Column, bases: Column) -> Column:
            def is_active_half(index: Column) -> Column:
                return (2 * index < F.size(state)) == (round_number % 2 == 0)

            def shift_active_half(digest: Column) -> Column:
                def shift_symbol(symbol: Column, index: Column) -> Column:
                    offset = F.conv(
                        F.left(_digest(digest, index), F.lit(15)), 16, 10
                    ).cast("long")
                    return F.when(
                        is_active_half(index), (symbol + offset) % bases[index]
                    ).otherwise(symbol)

                return F.transform(state, shift_symbol)

            other_half = F.filter(state, lambda _, index: ~is_active_half(index))
            return let(
                _digest(
                    F.lit(self.key), F.lit(self.tweak), round_number, bases, other_half
                ),
                shift_active_half,
            )

        initial_state = symbols.cast("array<long>")
        rounds = F.sequence(F.lit(1), F.lit(NUM_ROUNDS))
        return let(
            radices,
            lambda bases: F.aggregate(
                rounds,
                initial_state,
                lambda state, round_number: apply_round(state, round_number, bases),
            ),
        )

    def permute_text(self, text: Column, alphabet_size: Column | int = 26) -> Column:
        """Map digits to digits and the first ``alphabet_size`` ASCII letters to that same range, preserving case."""

        def get_base_code(code: Column) -> Column:
            return (
                F.when(code.between(ord("0"), ord("9")), ord("0"))
                .when(code.between(ord("A"), ord("A") + alphabet_size - 1), ord("A"))
                .when(code.between(ord("a"), ord("a") + alphabet_size - 1), ord("a"))
            )

        def permute_characters(characters: Column) -> Column:
            symbols = F.transform(
                characters,
                lambda c: F.coalesce(F.ascii(c) - get_base_code(F.ascii(c)), F.lit(0)),
            )
            base_codes = F.transform(characters, lambda c: get_base_code(F.ascii(c)))
            radices = F.transform(
                base_codes,
                lambda code: F.when(code.isNull(), 1)
                .when(code == ord("0"), 10)
                .otherwise(alphabet_size),
            )
            permuted = self.permute(symbols, radices)
            return F.zip_with(
                characters,
                permuted,
                lambda c, symbol: F.coalesce(
                    F.char(get_base_code(F.ascii(c)) + symbol), c
                ),
            )

        return F.array_join(let(F.split(text, ""), permute_characters), "")


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", *[part.cast("string") for part in parts]), 256)
