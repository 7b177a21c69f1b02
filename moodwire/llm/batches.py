"""Helpers for processing Arrow batches and NumPy arrays in Spark tasks."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
Shared = Callable[[], T]

_SLICE_LENGTH = 1 << 12


def share(spark: SparkSession, value: T) -> Shared[T]:
    """Broadcast an object with its class and return a getter for the worker's cached copy."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> T:
        state = broadcast.value
        if "value" not in state:
            state["value"] = cloudpickle.loads(state.pop("pickled"))
        return state["value"]

    return get_value


def in_portions(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so `column`, which must be non-null, has at most `size` bytes plus one row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        chunk_starts = np.unique(byte_offsets // size, return_index=True)[1].tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within that run, given the run lengths."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split an array into runs of the given lengths and return them as an Arrow binary array."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def sum_over_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
    dtype: DTypeLike,
) -> np.ndarray:
    """Sum the arrays that `compute` returns per partition, all of the given `length` and `dtype`.

    The arrays are reduced slice by slice on the executors, so the driver collects only the sum.
    """

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            values = compute(itertools.chain([first_batch], batches)).ravel()
            starts = np.arange(0, length, _SLICE_LENGTH)
            lengths = np.minimum(length - starts, _SLICE_LENGTH)
            yield pa.record_batch(
                {"start": starts, "values": as_binary(values, lengths)}
            )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                sums[start] = sums.get(start, np.float64(0)) + np.frombuffer(
                    values.as_py(), dtype
                )
        if sums:
            values = [slice_sum.astype(dtype).tobytes() for slice_sum in sums.values()]
            yield pa.record_batch({"start": list(sums), "values": values})

    schema = "start bigint, values binary"
    slices = df.mapInArrow(compute_slices, schema).repartition("start")
    total = np.zeros(length, dtype)
    for start, values in slices.mapInArrow(sum_slices, schema).collect():
        total[start : start + _SLICE_LENGTH] = np.frombuffer(values, dtype)
    return total
