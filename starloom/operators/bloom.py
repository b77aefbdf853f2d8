"""A blocked Bloom filter as a table of 64-bit words; each key sets a few bits of one word (Putze et al., 2007)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.runtime.scratch import materialize
from starloom.runtime.sizes import get_broadcast_limit

BITS_PER_KEY, BYTES_PER_WORD = 3, 32
# These load factors give false positive rates of about 1% and 50%, respectively.
KEYS_PER_WORD, MAX_KEYS_PER_WORD = 4, 32


@dataclass(frozen=True)
class BloomFilter:
    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column) -> BloomFilter | None:
        """Build a filter of 64-bit key hashes within the broadcast limit, or return None if it would saturate."""
        n_keys = df.count()
        n_words = min(
            1 + n_keys // KEYS_PER_WORD, get_broadcast_limit(df) // BYTES_PER_WORD
        )
        if n_keys >= n_words * MAX_KEYS_PER_WORD:
            return None
        words = df.groupBy(_word(key_hash, n_words).alias("_word")).agg(
            F.bit_or(_bits(key_hash)).alias("_bits")
        )
        return cls(materialize(words), n_words)

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        probe = F.col("_probe")
        temp_cols = ["_probe", *self.words.columns]
        join_condition = _word(probe, self.n_words) == F.col("_word")
        joined = df.withColumn("_probe", key_hash).join(
            F.broadcast(self.words), join_condition, "left"
        )
        might_contain = F.col("_bits").bitwiseAND(_bits(probe)).eqNullSafe(_bits(probe))
        return joined.filter(might_contain).drop(*temp_cols), joined.filter(
            ~might_contain
        ).drop(*temp_cols)


def _word(key_hash: Column, n_words: int) -> Column:
    return F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % n_words


def _bits(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        ),
    )
