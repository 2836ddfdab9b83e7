"""NumPy-backed text batches for vectorised processing on executors."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Target chunk size, which bounds a task's working memory. A chunk may exceed it by at most one document.
CHUNK_BYTES = 1 << 21

NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class Texts:
    """Byte strings stored in a contiguous buffer: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, treating nulls as empty strings."""
        array = array.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        return (data[start:end] for start, end in pairwise(self.bounds.tolist()))

    def decoded(self) -> list[str]:
        """Decode the strings as UTF-8. Invalid bytes become the replacement character."""
        return [text.decode(errors="replace") for text in self]

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def chunks(self, chunk_bytes: int) -> Iterator[tuple[int, "Texts"]]:
        """Yield (first string index, chunk) pairs of about ``chunk_bytes`` bytes each, without splitting strings."""
        start_indices = np.flatnonzero(
            run_start_mask(self.bounds[:-1] // chunk_bytes)
        ).tolist()
        for start, end in pairwise([*start_indices, len(self)]):
            bounds = self.bounds[start : end + 1]
            yield start, Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def words(
        self, word_bytes: np.ndarray = NON_WHITESPACE, breaks: np.ndarray | None = None
    ) -> "Words":
        """Tokenise into maximal runs of bytes set in the 256-entry ``word_bytes`` mask, also splitting at ``breaks``."""
        in_word = word_bytes.take(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[
            self.bounds if breaks is None else np.append(self.bounds, breaks)
        ] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(
            Texts(self.data[in_word], lengths_to_offsets(ends - starts)),
            starts,
            ends,
            starts.searchsorted(self.bounds),
        )


@dataclass(frozen=True)
class Words:
    """The words in a text batch and their byte offsets. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    spellings: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(
    offsets: np.ndarray, positions: np.ndarray | None = None
) -> np.ndarray:
    """Return the index of the segment containing each position. Defaults to all positions."""
    if positions is None:
        return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return offsets.searchsorted(positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mixer for 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) passes. The combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``width`` hashes."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left >> 29
        mixed ^= left
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed += right
        return mixed

    return reduce_windows(hashes, width, combine)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def map_text_batches(
    func: Callable[[Texts], Mapping[str, object]],
    schema: str,
    text_col: Column | str = "text",
) -> Column:
    """Build a struct column by applying ``func`` to text chunks. It must return one value per text for each field."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for _, chunk in Texts.of(texts).chunks(CHUNK_BYTES):
            values = func(chunk)
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        _release_freed_memory()
        return pa.concat_arrays(results)

    # The UDF is deterministic, but marking it nondeterministic stops a filter on its result from evaluating it twice.
    return F.arrow_udf(process_batch, struct_type).asNondeterministic()(text_col)


def _release_freed_memory() -> None:
    """Return freed memory to the OS. Python workers are reused and would otherwise hold it during later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


class _DeferredCall:
    """A wrapper that unpickles to the result of ``func(*args)``."""

    def __init__(self, func: Callable, *args: object) -> None:
        self.call = func, args

    def __reduce__(self) -> tuple:
        return self.call


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its code. Each Python worker caches it across tasks."""
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, cloudpickle.dumps(value))
    )


def broadcast_factory(
    spark: SparkSession, factory: Callable, *args: object
) -> Broadcast:
    """Like ``broadcast_with_code``, but each worker builds the object. Use when it is larger than its arguments."""
    return broadcast_with_code(spark, _DeferredCall(factory, *args))
