"""Deterministic shuffling and sharding, using a seeded permutation of global row numbers.

A Feistel network permutes the integers below a power of four. Reapplying it until the result is a valid row number,
known as cycle walking, permutes the row numbers themselves (Black and Rogaway, 2002). A row's shard and slot can be
computed directly from its row number, and vice versa.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.sqltext import constant
from wardlight.llm.batches import scramble
from wardlight.llm.columns import unpack_row, pack_row
from wardlight.llm.tables import materialise
from wardlight.sources.storage import Location

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1``, determined by ``seed``."""

    size: int
    seed: int = 0

    def apply(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""

        def encrypt(
            left: np.ndarray, right: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            for key in self._keys():
                left, right = right, left ^ self._noise(right, key)
            return left, right

        return self._walk(row_numbers, encrypt)

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""

        def decrypt(
            left: np.ndarray, right: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            for key in self._keys()[::-1]:
                left, right = right ^ self._noise(left, key), left
            return left, right

        return self._walk(positions, decrypt)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    def _keys(self) -> np.ndarray:
        return scramble(
            scramble(np.full(_FEISTEL_ROUNDS, self.seed))
            + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64)
        )

    def _noise(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        return scramble(half ^ key) >> 64 - self._half_bits

    def _walk(self, numbers: np.ndarray, cipher: Callable) -> np.ndarray:
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            left, right = cipher(*np.divmod(values[pending], 1 << self._half_bits))
            values[pending] = left << self._half_bits | right
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add a ``row_number`` ordered by ``order_by``, and the shuffled ``shard`` and ``slot``, all zero-based.

    Shard sizes differ by at most one row and slots are contiguous; the shuffled position is ``slot * shards + shard``.
    The result depends on the rows and the seed, not on the input partitioning. Nulls sort first, and ties are broken
    by a hash of the row. Duplicate rows each get their own slot. The text, null or not, has no other effect.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    keyed_df = df.select(pack_row(), F.struct(*order_by).alias("key")).withColumn(
        "tie", F.xxhash64(F.to_json("row"))
    )
    numbered_df, row_count = _add_row_numbers(keyed_df, ["key", "tie"])
    permutation = FeistelPermutation(row_count, seed)

    @F.arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    permuted_df = numbered_df.withColumn("position", permute("row_number"))
    shard = (F.col("position") % shards).cast("int")
    slot = F.expr(f"position DIV {shards:d}")
    return unpack_row(
        permuted_df, F.struct("row_number", shard.alias("shard"), slot.alias("slot"))
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Publish one directory per shard. Reading its files in name order yields the rows in slot order.

    The number of tasks that write a shard scales with its size.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    Location(sharded_df.sparkSession, output_dir).publish(
        sorted_df.write.partitionBy("shard").parquet
    )


def _add_row_numbers(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add ``row_number`` with a single shuffle, and also return the row count. Only partition sizes are collected."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The lower 33 bits hold the row's index within its partition, and the upper bits hold the partition id.
    sorted_df = materialise(sorted_df.withColumn("id", F.monotonically_increasing_id()))
    partition_id = F.shiftright("id", 33).cast("int")
    local_index = F.col("id") % 2**33
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    return (
        sorted_df.withColumn(
            "row_number", F.get(constant(offsets), partition_id) + local_index
        ),
        offsets[-1],
    )
