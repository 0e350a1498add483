"""Bloom filter for pruning non-matching rows before a join with too many keys to broadcast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.columns import ColumnLike, is_true
from roomtide.session import BLOOM_FILTER_WORDS, materialize


class BloomFilter:
    """A Bloom filter over the ``keys`` of ``build_df``, used to split other DataFrames without shuffling them.

    The filter is broadcast, and its size is bounded regardless of key count. The false positive rate rises as it
    fills, so an exact join must follow. Keys may be null, and must have the same types on both sides.
    """

    def __init__(self, build_df: DataFrame, keys: Sequence[ColumnLike]):
        key_hash = F.xxhash64(*keys)
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (46, 52, 58)
        )
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        self._bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
        self._word = F.pmod(
            key_hash, F.lit(BLOOM_FILTER_WORDS.of(build_df.sparkSession))
        )
        self._words = materialize(
            build_df.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._bits).alias("_bits")
            )
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return every row with a matching key, plus any false positives."""
        return self._looked_up(df).filter(self._may_match()).select(*df.columns)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the complement of :meth:`candidates`: rows that definitely do not match."""
        return self._looked_up(df).filter(~self._may_match()).select(*df.columns)

    def _looked_up(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self._words), self._word == F.col("_word"), "left")

    def _may_match(self) -> Column:
        return is_true(F.col("_bits").bitwiseAND(self._bits) == self._bits)
