"""Process Arrow batches in chunks of bounded size and view them as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

# Target chunk size, small enough that a chunk's intermediate arrays fit in the CPU cache.
PART_BYTES = 1 << 18
# Fixed overhead added to each row's size, which caps the number of rows per chunk.
ROW_BYTES = 16


def use_small_batches(spark: SparkSession) -> None:
    """Limit Parquet reader batches to 256 rows and Arrow batches to 2 MB, unless already set in the session.

    Spark's defaults suit narrow rows. With text columns, each task and Python worker would use hundreds of megabytes.
    """
    batch_sizes = {
        "spark.sql.parquet.columnarReaderBatchSize": "256",
        "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    }
    for conf_key, size in batch_sizes.items():
        spark.conf.set(conf_key, spark.conf.get(conf_key, size))


def as_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and malformed UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def as_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def chunked_arrow_udf(
    function: Callable[..., pa.Array | Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on chunks of a few hundred kilobytes, sized by its first argument.

    ``function`` must return one value per row, as an Arrow array or a Python sequence.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            function(*(column[chunk] for column in columns))
            for chunk in parts(columns[0])
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return F.arrow_udf(apply, return_type)


def parts(values: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about ``PART_BYTES`` each. Oversized values are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(values).to_numpy().astype(np.int64) + ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // PART_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer ``keys`` into chunks of about ``PART_BYTES``, without splitting any group."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = run_starts(*(pending[key].to_numpy() for key in keys))
        rows_per_chunk = PART_BYTES * len(pending) // max(1, pending.nbytes) + 1
        boundaries = group_starts[run_starts(group_starts // rows_per_chunk)].tolist()
        yield from (pending[start:end] for start, end in pairwise(boundaries))
        pending = pending[max(boundaries, default=0) :]
    if pending is not None and len(pending):
        yield pending


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each value's start offset, with the total length as the final offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting a contiguous byte buffer into values of the given lengths."""
    buffers = [None, pa.py_buffer(prefix_sums(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys, including the first run."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
