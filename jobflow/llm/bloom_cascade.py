"""Exact set membership as a column expression, for keys from a universe that is known in advance.

The first Bloom filter stores the member keys. The second stores the first filter's false positives from the
universe, the third stores the member keys that are false positives of the second, and so on until a filter has
no false positives. The first filter to reject a key determines its membership. Bits are set on the executors
and only the bitsets are collected: a few bytes per member key, regardless of the size of the universe.
"""

from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    xxhash64,
)

from jobflow.sources.scratch import materialize_as_table

# Limits the size of the cascade, which is embedded in the query plan: about 3 MB for a universe of 10 ** 13 keys.
MAX_KEYS = 500_000
# Hash probes per key after the first level, giving each filter a false positive rate of 2 ** -_LATER_LEVEL_PROBES.
_LATER_LEVEL_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored in signed 64-bit ``words``. Different seeds give independent false positives."""

    words: tuple[int, ...]
    probes: int
    seed: int

    def may_contain(self, key: Column) -> Column:
        # One string reaches the JVM much faster than a literal per word, and is constant-folded into an array.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            word_index, bit_index = _bit_position(
                key, probe, self.seed, len(self.words)
            )
            return bit_get(get(words, word_index), bit_index) == 1

        return forall(sequence(lit(1), lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately store member and non-member keys."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. Exact within the universe; false positives are possible outside it."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_contain(key) & ~is_member
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade from the ``key`` columns of ``members`` and ``universe``. Both may contain duplicates."""
    level_keys = materialize_as_table(members.select("key").distinct())
    n_members = level_keys.count()
    if n_members > MAX_KEYS:
        raise ValueError(
            f"a cascade holds at most {MAX_KEYS} keys; divide the list among several"
        )
    if n_members == 0:
        return BloomCascade(())
    # The estimate only sizes the first filter, so that it has about as many false positives as keys.
    n_universe = universe.agg(approx_count_distinct(xxhash64("key"))).first()[0]
    levels = [
        build_filter(
            level_keys, n_members, ceil(log2(max(n_universe / n_members, 2))), seed=0
        )
    ]
    false_positives = (
        universe.select("key")
        .filter(levels[0].may_contain(col("key")))
        .distinct()
        .subtract(level_keys)
    )
    while n_false_positives := (
        false_positives := materialize_as_table(false_positives)
    ).count():
        levels.append(
            build_filter(
                false_positives,
                n_false_positives,
                _LATER_LEVEL_PROBES,
                seed=len(levels),
            )
        )
        level_keys, false_positives = false_positives, level_keys.filter(
            levels[-1].may_contain(col("key"))
        )
    return BloomCascade(tuple(levels))


def build_filter(keys: DataFrame, n_keys: int, probes: int, seed: int) -> BloomFilter:
    """Build a Bloom filter for up to ``n_keys`` values of ``key``, with a false positive rate of ``2 ** -probes``."""
    n_words = ceil(n_keys * probes / log(2) / 64)
    word_index, bit_index = _bit_position(col("key"), col("probe"), seed, n_words)
    words_by_index = dict(
        keys.withColumn("probe", explode(sequence(lit(1), lit(probes))))
        .groupBy(word_index)
        .agg(bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index)))
        .collect()
    )
    return BloomFilter(
        tuple(words_by_index.get(index, 0) for index in range(n_words)), probes, seed
    )


def _bit_position(
    key: Column, probe: Column, seed: int, n_words: int
) -> tuple[Column, Column]:
    digest = xxhash64(lit(seed), probe, key)
    return pmod(shiftright(digest, 6), n_words).cast("int"), digest.bitwiseAND(63).cast(
        "int"
    )
