"""NumPy helpers for ragged arrays and for packing records into bucketed rows before a shuffle.

Shuffling one record per word would be dominated by per-row overhead. Operators instead pack records into one row per
bucket, with array-valued columns. Spark groups the packed rows by bucket, and the number of buckets is chosen to keep
each one small.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element of a ragged array within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def get_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def reduce_over_runs(
    reducer: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each run and repeat the result for every element of that run."""
    return np.repeat(reducer.reduceat(values, offsets[:-1]), np.diff(offsets))


def get_run_lengths(offsets: np.ndarray) -> np.ndarray:
    """For each element, return the length of its run."""
    return np.repeat(np.diff(offsets), np.diff(offsets))


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged array. Empty segments sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def argsort_small_ints(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. NumPy uses a linear-time radix sort if they fit in 16 bits."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def to_ragged_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, along with their offsets."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_ragged_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_object_array(strings: pa.Array) -> np.ndarray:
    return strings.to_numpy(zero_copy_only=False)


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `max_weight`. A heavier element gets its own slice."""
    cumulative_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + max_weight, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def pack_by_bucket(
    buckets: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Pack records into one row per `bucket`, collecting each column's values into an array."""
    order = argsort_small_ints(buckets)
    offsets = get_run_offsets(buckets[order])
    list_columns = {
        name: to_list_array(pa.array(values).take(order), offsets)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int32), **list_columns}
    )


def unpack_buckets(packed: pa.Table, *column_names: str) -> list[np.ndarray]:
    """Flatten the given list columns of `packed` into one NumPy array each."""
    return [
        packed[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in column_names
    ]
