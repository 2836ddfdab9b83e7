"""Helpers for reading corpus tables, materialising intermediate tables and joining on skewed keys."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.joins import salted_join
from wardlight.session import get_shuffle_partitions
from wardlight.sources.storage import create_scratch_folder
from wardlight.sources.tables import get_table_location

_MATERIALISE_CONF = {
    # Shuffle files are not needed once the table is written, so clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: the JVM and Python hold several copies of each batch of texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Rows sampled per shuffle partition to detect hot keys, regardless of table size.
_MEASURED_ROWS_PER_TASK = 500


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``pages`` or ``conversations`` without enforcing a schema."""
    return spark.read.parquet(get_table_location(spark, data_dir, table_name).path)


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives the optimiser accurate size statistics, which
    matters in iterative jobs.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark).path
    with ExitStack() as stack:
        for conf_key, value in _MATERIALISE_CONF.items():
            stack.callback(spark.conf.set, conf_key, spark.conf.get(conf_key))
            spark.conf.set(conf_key, value)
        df.write.parquet(path, mode="append", compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def skew_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a narrow lookup table with a shuffle hash join, salting hot keys to spread them across tasks.

    Adaptive execution measures skew in compressed bytes, which underestimates duplicate rows, so this uses row counts.
    ``df`` is scanned more than once, so it should be a projection of an input or a materialised table.
    """
    sample_size = _MEASURED_ROWS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return salted_join(
        df,
        lookup,
        [join_key],
        how,
        sample_size / max(df.count(), sample_size),
        "shuffle_hash",
    )
