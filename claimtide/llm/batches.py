"""Helpers for running Arrow and NumPy kernels on text columns in size-bounded batches."""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from claimtide.functions import ColumnOrName
from claimtide.session import is_local

SLICE_BYTES = 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the Unicode replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    text: ColumnOrName,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to slices of a text column. Texts passed to the kernel are never null or split."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[chunk].cast(pa.string()))
                for chunk in iter_slices(texts, slice_bytes)
            ]
        )

    return map_batches(sanitize_text(text), apply_to_slices, return_type)


def map_batches(
    column: ColumnOrName, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``kernel`` to batches of ``column`` as an Arrow UDF."""

    def apply(batch: pa.Array) -> pa.Array:
        result = kernel(batch)
        # Arrow's pool otherwise retains freed memory, which NumPy cannot reuse and an idle worker does not need.
        pa.default_memory_pool().release_unused()
        return result

    configure_workers(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def configure_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes to handle large rows, unless the session sets its own limit.

    In local mode, also default the workers' ``PYTHONPATH`` to this library's location. On a cluster the
    library is installed or shipped with the job.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    if is_local(spark):
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).resolve().parents[2])
        )


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes`` each; an oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of (range index, value)."""
    lengths = stops - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a non-null string array's bytes, and the string offsets into that view."""
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
