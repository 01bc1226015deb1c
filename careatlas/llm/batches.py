"""Helpers for converting Arrow batches to and from NumPy, in slices that bound a task's memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, forall, lit, make_valid_utf8

from careatlas.functions.columns import ColumnOrName, as_column
from careatlas.session import ship_package

ArrowFunction = Callable[[pa.Array], pa.Array]

SLICE_BYTES = 1 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = (
    256  # Fixed per-row overhead, so that a slice of empty texts is bounded too.
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def configure_executors(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size, unless the session already sets one.

    Batches are held off-heap and copied several times on the way to Python, where they are processed in slices anyway.
    """
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 * SLICE_BYTES)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash of every sliding window of ``width`` unsigned values."""
    n_windows = len(values) - width + 1
    hashes = values[:n_windows].astype(np.uint64)
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += values[shift : shift + n_windows]
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def iter_bounded_slices(row_bytes: np.ndarray) -> Iterator[slice]:
    """Iterate over consecutive row slices, each of at most ``SLICE_BYTES`` plus one row."""
    slice_ids = lengths_to_offsets(row_bytes + _ROW_BYTES)[:-1] // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(row_bytes)]))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    return iter_bounded_slices(pc.binary_length(texts).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per list, zero-padded to ``width``."""
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


def sanitize_text(text: ColumnOrName) -> Column:
    """Make ``text`` safe to pass to Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def map_arrow_slices(
    func: ArrowFunction, result_type: str, column: Column, row_bytes: ArrowFunction
) -> Column:
    """Apply ``func`` to size-bounded slices of ``column`` in an Arrow UDF. It must return one value per row."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_bounded_slices(row_bytes(batch).to_numpy()):
                yield func(batch[row_slice])

    configure_executors(SparkSession.active())
    return arrow_udf(apply_to_slices, result_type)(column)


def map_text_slices(func: ArrowFunction, result_type: str) -> Column:
    """Apply ``func`` to slices of the sanitized ``text`` column. Individual values are never split."""
    return map_arrow_slices(
        func, result_type, sanitize_text("text"), lambda texts: pc.binary_length(texts)
    )


def is_finite_vector(vector: ColumnOrName) -> Column:
    """Check that a vector is non-null and contains only finite numbers. The result is never null."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))
