"""Shared utilities for operators that run Python on the executors."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoremill.frames import to_struct_type
from scoremill.scratch import new_scratch_path
from scoremill.sources.folders import Folder

type Batches = Iterable[pa.RecordBatch]

# Batch size limits for converting rows to and from Python objects. A batch ends when it reaches either limit.
BATCH_ROWS = 1024
BATCH_BYTES = 8 * 2**20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per SparkContext, so they do not need it installed."""
    package = Path(__file__).parents[1]
    # If the package is not a directory, it was loaded from an archive that spark-submit has already distributed.
    if spark.sparkContext in _shipped_contexts or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    name = f"{package.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.create()}/{name}")
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, work: Callable[..., Batches], schema: str | StructType, **kwargs
) -> DataFrame:
    """Run ``work(batches, **kwargs)`` over the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(
        partial(_run_and_release_memory, partial(work, **kwargs)), schema
    )


def _run_and_release_memory(
    work: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Run ``work``, then release unused Arrow memory so a reused worker does not retain the task's peak allocation."""
    yield from work(batches)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_records(
    df: DataFrame, work: Callable[..., Iterable[dict]], schema: str, **kwargs
) -> DataFrame:
    """Like :func:`map_batches`, but ``work`` takes and yields rows as dictionaries."""
    struct = to_struct_type(schema)
    return map_batches(
        df,
        _apply_to_records,
        struct,
        convert=partial(work, **kwargs),
        layout=to_arrow_schema(struct),
    )


def _apply_to_records(
    batches: Batches,
    convert: Callable[[Iterable[dict]], Iterable[dict]],
    layout: pa.Schema,
) -> Batches:
    chunks = (
        batch.slice(start, BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), BATCH_ROWS)
    )
    results, buffered_bytes = [], 0
    for result in convert(record for chunk in chunks for record in chunk.to_pylist()):
        results.append(result)
        buffered_bytes += sum(
            len(value) for value in result.values() if isinstance(value, str | bytes)
        )
        if len(results) >= BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(results, layout)
            results, buffered_bytes = [], 0
    if results:
        yield pa.RecordBatch.from_pylist(results, layout)


def iter_single_row_batches(batches: Batches) -> Batches:
    """Yield each row as its own batch, for functions that process one block at a time."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices of similar total size, each exceeding ``limit`` by at most one item."""
    starts = np.cumsum(sizes) - sizes
    total = max(int(sizes.sum()), 1)
    slice_ids = starts * -(-total // limit) // total
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(sizes)])


def rebatch_by_text_bytes(batches: Batches, limit: int) -> Batches:
    """Split batches so each holds up to roughly ``limit`` bytes of ``text``. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        yield from (batch[row_slice] for row_slice in balanced_slices(sizes, limit))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array. Inverse of :func:`concat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
