"""Joins between a large, skewed event table and a narrow lookup table that also grows with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.session import get_shuffle_partitions
from wardlight.sources.storage import materialize

# A lookup with a few fixed-width columns takes tens of megabytes at this row count.
BROADCAST_ROWS = 1_000_000
# Salt buckets are sized so that this many fill an average task, small enough for hashing to distribute them evenly.
_SALT_BUCKETS_PER_TASK = 16
# To keep hot key detection cheap, sample only as many events as this many average-sized keys would have.
_MAX_PROFILED_KEYS = 1_000_000


def join_lookup(
    events: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join events to a lookup table without sending all events of a hot key to one task.

    The lookup is counted, so it should be stored or materialized. A small lookup is broadcast to avoid shuffling the
    events. Falls back to ``salted_join`` if the lookup is large or the session has broadcast joins disabled.
    """
    broadcast_enabled = not events.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    lookup_rows = lookup.count()
    if broadcast_enabled and lookup_rows <= broadcast_rows:
        return events.join(F.broadcast(lookup), list(keys), how)
    return salted_join(
        events,
        lookup,
        keys,
        how,
        _MAX_PROFILED_KEYS / max(lookup_rows, _MAX_PROFILED_KEYS),
    )


def salted_join(
    events: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    measured_share: float = 1.0,
    lookup_hint: str | None = None,
) -> DataFrame:
    """Perform an inner or left-sided shuffle join that salts hot keys and replicates only their lookup rows.

    AQE skew join optimisation does not help here: Spark skips it when an aggregation on the same key follows. Key sizes
    are estimated by sampling a ``measured_share`` fraction of the events. This affects only partitioning; every row is
    joined. ``lookup_hint`` names a join strategy, such as ``shuffle_hash``; without one, Spark chooses.
    """
    keys = list(keys)
    hot_keys = F.broadcast(
        _find_hot_keys(events.select(*keys).sample(measured_share, seed=0), keys)
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))
    # Cast the row to a string so that it can be hashed even if it has map columns.
    row_string = F.struct(*events.columns).cast("string")
    # Hash the partition id too, to spread duplicate rows; unlike a random salt, it is stable across task retries.
    salt = F.when(
        num_buckets > 1,
        F.pmod(F.xxhash64(F.spark_partition_id(), row_string), num_buckets),
    ).otherwise(0)
    salted = (
        events.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_pieces")
    )
    all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), num_buckets - 1))
    replicated = (
        lookup.join(hot_keys, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_pieces")
    )
    return salted.join(
        replicated.hint(lookup_hint) if lookup_hint else replicated,
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def _find_hot_keys(events: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that need multiple salt buckets, with the bucket count in ``_pieces``.

    The result has fewer rows than ``_SALT_BUCKETS_PER_TASK`` times the number of shuffle partitions.
    """
    key_counts = materialize(events.groupBy(*keys).agg(F.count("*").alias("_rows")))
    total_rows = key_counts.agg(F.sum("_rows")).first()[0] or 0
    bucket_size = (
        total_rows
        // (_SALT_BUCKETS_PER_TASK * get_shuffle_partitions(events.sparkSession))
        + 1
    )
    return key_counts.filter(F.col("_rows") > bucket_size).select(
        *keys, F.ceil(F.col("_rows") / bucket_size).alias("_pieces")
    )
