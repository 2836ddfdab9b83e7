"""A Bloom filter cascade: exact set membership over a known universe of keys, as a column expression.

The first level holds the member keys. The second holds the first level's false positives from the rest of the universe,
the third holds the second level's false positives among the members, and so on until a level has no false positives.
Each level is sized so that the next has fewer keys, so the cascade takes a few bytes per member regardless of the size
of the universe. See Larisch et al., "CRLite", IEEE S&P 2017. Only built-in Spark functions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.tables import materialise

# The levels are embedded in the query plan, so their total size is capped. This fits several million member keys.
MAX_BYTES = 16 << 20
_MIN_PROBES = 3


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words, in which each key sets ``probes`` bits."""

    words: tuple[int, ...]
    probes: int
    seed: int

    @classmethod
    def build(
        cls, keys: DataFrame, num_words: int, num_probes: int, seed: int
    ) -> "BloomFilter":
        """Build a filter of ``num_words`` words from the ``key`` column."""
        bits_df = keys.select(
            F.explode(_bit_positions(F.col("key"), num_words, num_probes, seed)).alias(
                "bit"
            )
        )
        mask = F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")
        words = [0] * num_words
        for word_index, value in (
            bits_df.groupBy(F.shiftright("bit", 6)).agg(F.bit_or(mask)).collect()
        ):
            words[word_index] = value
        return cls(tuple(words), num_probes, seed)

    def may_hold(self, key: Column) -> Column:
        # The optimiser constant-folds the string into one array, which is much cheaper than a literal per word.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )
        return F.forall(
            _bit_positions(key, len(self.words), self.probes, self.seed),
            lambda bit: F.getbit(
                F.get(words, F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")
            )
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters, each encoding the false positives of the previous one."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
    ) -> "BloomCascade":
        """Build a cascade that encodes which keys of ``universe_df`` are in ``members_df``.

        Both inputs need a non-null ``key`` column and may contain duplicates. If the levels would exceed ``max_bytes``,
        raises ``ValueError`` before collecting them.
        """
        included_df = materialise(members_df.select("key").distinct())
        excluded_df = universe_df.select("key")
        num_excluded = excluded_df.agg(F.approx_count_distinct("key")).first()[0]
        levels: list[BloomFilter] = []
        while num_included := included_df.count():
            num_probes = max(
                _MIN_PROBES,
                math.ceil(math.log2(2 * max(num_excluded, 1) / num_included)),
            )
            num_words = math.ceil(num_included * num_probes / math.log(2) / 64)
            if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
                raise ValueError(
                    f"The cascade needs more than {max_bytes} bytes; raise max_bytes or split the list"
                )
            levels.append(
                BloomFilter.build(included_df, num_words, num_probes, seed=len(levels))
            )
            false_positives_df = _exclude_keys(
                excluded_df.filter(levels[-1].may_hold(F.col("key"))), included_df
            )
            included_df, excluded_df, num_excluded = (
                materialise(false_positives_df),
                included_df,
                num_included,
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether a key is a member. The result is exact for members and for keys in the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.may_hold(key) & ~is_member
        return is_member


def _bit_positions(key: Column, num_words: int, num_probes: int, seed: int) -> Column:
    probe_ids = F.sequence(F.lit(1), F.lit(num_probes))
    return F.transform(
        probe_ids,
        lambda probe: F.pmod(
            F.xxhash64(F.lit(seed), probe, key), F.lit(64 * num_words)
        ),
    )


def _exclude_keys(keys: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the distinct keys not in ``excluded_df``. Partial aggregation collapses hot keys before the shuffle."""
    union_df = keys.withColumn("excluded", F.lit(False)).union(
        excluded_df.withColumn("excluded", F.lit(True))
    )
    return (
        union_df.groupBy("key")
        .agg(F.bool_or("excluded").alias("excluded"))
        .filter(~F.col("excluded"))
        .select("key")
    )
