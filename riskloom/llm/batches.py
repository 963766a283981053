"""Helpers for text batches within tasks: size limits, prefetching and flattened variable-length arrays."""

import threading
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# A worker prefetches a batch once a send has blocked this long. The wait grows with each buffered batch, up to a limit.
STALL_SECONDS = 0.5
MAX_BATCHES_AHEAD = 16


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at `BATCH_BYTES`, unless a limit is already configured.

    The kernels need tens of bytes per byte of text, so this bounds Python worker memory.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    return rows


def map_with_prefetch[T, R](
    func: Callable[[T], R], batches: Iterator[T]
) -> Iterator[R]:
    """Apply `func` to each batch in order, prefetching input while output is blocked.

    Results as large as their input batches fill the worker-executor socket in both directions. If the OS then
    drops a packet for lack of buffer space, the send can block until the worker reads, which it normally does
    only after sending. A background thread keeps reading during a blocked send to avoid this deadlock.
    """
    prefetched = deque()
    result_sent = threading.Event()

    def prefetch_while_blocked() -> None:
        while (
            not result_sent.wait(STALL_SECONDS * (1 + len(prefetched)))
            and len(prefetched) < MAX_BATCHES_AHEAD
        ):
            if (batch := next(batches, None)) is None:
                return
            prefetched.append(batch)

    with ThreadPoolExecutor(max_workers=1) as pool:
        while (
            batch := prefetched.popleft() if prefetched else next(batches, None)
        ) is not None:
            result = func(batch)
            result_sent.clear()
            prefetch_future = pool.submit(prefetch_while_blocked)
            try:
                yield result
            finally:
                result_sent.set()
            prefetch_future.result()


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets in a flat array, followed by the last row's end offset."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array, treating null lists as empty."""
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def iter_chunk_slices(texts: Sequence[bytes | str], size: int) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, ending each when its total length reaches `size` or the input ends."""
    start, chunk_length = 0, 0
    for end, text in enumerate(texts, 1):
        chunk_length += len(text)
        if chunk_length >= size or end == len(texts):
            yield slice(start, end)
            start, chunk_length = end, 0


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
