"""Training rows binned to one byte per feature and cached in blocks for repeated passes during tree training."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardlight.functions.matrices import lists_to_matrix
from wardlight.sources.storage import materialize

# Bins per feature and the sample size for computing bin edges, as in Spark ML. All rows are then binned.
BINS = 32
_SAMPLE_SIZE = 10_000
# Each task emits its own histograms, so use one task per core unless that exceeds this many blocks per task.
_BLOCKS_PER_TASK = 24
# Concurrent fits share the cores, but each gets at least this many tasks.
_MIN_TASKS = 2
_BLOCK_SCHEMA = (
    "number bigint, n_train bigint, bins binary, label binary, weight binary"
)


@dataclass(frozen=True)
class Block:
    """A block of training rows followed by validation rows. ``bins`` has shape (features, stays)."""

    number: int
    n_train: int
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    margin: np.ndarray | float = 0.0

    def draws(self, seed: int) -> np.ndarray:
        """Return a random 16-bit integer for each training row, deterministic across passes and tasks."""
        return (
            np.random.PCG64([seed, 0, self.number])
            .random_raw(self.n_train // 4 + 1)
            .view(np.uint16)[: self.n_train]
        )


@dataclass(frozen=True)
class BinnedRows:
    """An RDD of blocks, the upper bin edges of each feature, and the bin indices of the sampled rows."""

    blocks: RDD
    edges: np.ndarray
    sample: np.ndarray


@contextmanager
def binned_rows(
    rows: DataFrame, n_train: int, seed: int, fits_at_once: int = 1
) -> Iterator[BinnedRows]:
    """Bin the rows of a ``LearningSet`` into one block per partition, and cache them until the context exits."""
    rows = rows.withColumn("_vector", vector_to_array("_vector"))
    sample = (
        rows.filter("NOT _held_out")
        .sample(min(1.0, _SAMPLE_SIZE / n_train), seed)
        .toArrow()
    )
    values = lists_to_matrix(sample["_vector"]).T
    edges = np.array(
        [
            _compute_bin_edges(feature_values, sample["_weight"].to_numpy())
            for feature_values in values
        ]
    )

    n_blocks = rows.rdd.getNumPartitions()
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_cores = max(_MIN_TASKS, math.ceil(n_cores / fits_at_once))
    n_tasks = min(n_blocks, n_cores * math.ceil(n_blocks / n_cores / _BLOCKS_PER_TASK))
    encoded_df = rows.withColumn("number", F.spark_partition_id()).mapInArrow(
        partial(_encode, edges), _BLOCK_SCHEMA
    )
    blocks = materialize(
        encoded_df.repartitionById(n_tasks, F.col("number").cast("int"))
    ).rdd.map(_decode_block)
    try:
        yield BinnedRows(
            blocks.persist(StorageLevel.MEMORY_AND_DISK), edges, _to_bins(values, edges)
        )
    finally:
        blocks.unpersist()


def _compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the midpoints between adjacent distinct values, keeping only those at weighted quantiles if too many."""
    distinct, inverse = np.unique(values, return_inverse=True)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(edges) >= BINS:
        value_weights = np.bincount(inverse, weights)
        midranks = (value_weights.cumsum() - value_weights / 2)[1:]
        steps = np.arange(1, BINS)
        # A frequent value can span several quantiles, so shift the duplicate edges to the following values.
        indices = (
            np.maximum.accumulate(
                midranks.searchsorted(steps * value_weights.sum() / BINS, "right")
                - steps
            )
            + steps
        )
        edges = edges[indices[indices < len(edges)]]
    return np.pad(edges, (0, BINS - len(edges)), constant_values=np.inf)


def _to_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    if np.isnan(values).any():
        raise ValueError("Training needs a number for every feature of every row")
    return np.array(
        [feature_edges.searchsorted(row) for row, feature_edges in zip(values, edges)],
        dtype=np.uint8,
    )


def _encode(
    edges: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    binned_batches = [
        (
            _to_bins(lists_to_matrix(batch["_vector"]).T, edges),
            batch.drop_columns("_vector"),
        )
        for batch in batches
    ]
    if binned_batches:
        metadata = pa.Table.from_batches(
            batch_metadata for _, batch_metadata in binned_batches
        )
        is_validation = metadata["_held_out"].to_numpy()
        order = np.argsort(is_validation, kind="stable")
        block = {
            "number": metadata["number"][0].as_py(),
            "n_train": int((~is_validation).sum()),
            "bins": np.hstack([bins for bins, _ in binned_batches])
            .take(order, axis=1)
            .tobytes(),
            "label": metadata["label"].to_numpy().astype(np.int8)[order].tobytes(),
            "weight": metadata["_weight"].to_numpy()[order].tobytes(),
        }
        yield pa.RecordBatch.from_pylist([block])


def _decode_block(row: Row) -> Block:
    label = np.frombuffer(row.label, np.int8)
    bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(label))
    return Block(row.number, row.n_train, bins, label, np.frombuffer(row.weight))
