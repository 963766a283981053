"""Helpers for converting feature vectors between Arrow batches and NumPy inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Returns one score per row of a feature matrix. Runs inside a task.
Scorer = Callable[[np.ndarray], np.ndarray]


class BroadcastArrays[T]:
    """A dataclass of arrays, broadcast to the executors. The caller is responsible for limiting its size.

    Only the fields are broadcast, since unpickling the class itself would require this package on the executors.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._kind, self._fields = type(value), spark.sparkContext.broadcast(
            vars(value)
        )

    @property
    def value(self) -> T:
        return self._kind(**self._fields.value)

    def release(self) -> None:
        """Destroy the broadcast variable. Nothing that depends on it may be evaluated afterwards."""
        self._fields.destroy()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a small table to compressed Arrow IPC bytes, which are far cheaper to shuffle than its rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(value: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by `serialize_table`."""
    return pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def split_into_chunks(array: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    """Split an array into consecutive chunks of up to `chunk_size` rows. Sizes below 1 are treated as 1."""
    chunk_size = max(chunk_size, 1)
    return [
        array[start : start + chunk_size] for start in range(0, len(array), chunk_size)
    ]


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value of an integer array with its indices, in ascending order of value."""
    order = np.argsort(values, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
        if len(indices):
            yield int(values[indices[0]]), indices


def rank_within_groups(groups: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its group, ordered lexicographically by `sort_keys`."""
    order = np.lexsort([*reversed(sort_keys), groups])
    ranks = np.empty(len(groups), int)
    ranks[order] = np.arange(len(groups)) - groups[order].searchsorted(groups[order])
    return ranks


def log_odds_to_probabilities(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-log_odds))


def number_per_row(
    compute: Callable[[np.ndarray], np.ndarray], vectors: Column | str
) -> Column:
    """Apply a matrix-to-vector function to batches of an array column."""

    @arrow_udf("double")
    def apply(batch: pa.Array) -> pa.Array:
        return pa.array(compute(to_matrix(batch)))

    return apply(vectors)


def array_per_row(
    compute: Callable[[np.ndarray], np.ndarray], vectors: Column | str
) -> Column:
    """Apply a matrix-to-matrix function to batches of an array column."""

    @arrow_udf("array<double>")
    def apply(batch: pa.Array) -> pa.Array:
        return to_list_array(compute(to_matrix(batch)))

    return apply(vectors)
