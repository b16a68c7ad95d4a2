"""Arrow helpers that bound task memory usage by byte size rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20

_ROW_BYTES = 256
_ROWS_PER_BATCH = 64


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges that exceed ``target_size`` by at most their last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def iter_blocks(values: pa.Array, target_size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield array slices of roughly ``target_size`` bytes (for strings) or elements (for lists)."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    _release_memory()
    for start, end in chunk_ranges(
        length_fn(values).fill_null(0).to_numpy(), target_size
    ):
        yield values[start:end]
    _release_memory()


def map_by_length(
    texts: pa.Array, func: Callable[[pa.Array], pa.Array], target_size: int
) -> Iterator[pa.Array]:
    """Apply ``func`` to blocks of similar-length texts and yield the results in the original order."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    order = np.argsort(sizes, kind="stable")
    _release_memory()
    results = [
        func(texts.take(order[start:end]))
        for start, end in chunk_ranges(sizes[order], target_size)
    ]
    _release_memory()
    if results:
        yield pa.concat_arrays(results).take(np.argsort(order))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and flattened ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as dicts, for processing whole files and pages.

    Fields missing from an output record are set to null.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for record in func(_records(batches)):
            buffer.append(record)
            buffer_size += _ROW_BYTES + sum(
                len(value)
                for value in record.values()
                if isinstance(value, str | bytes)
            )
            if buffer_size >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _release_memory() -> None:
    """Release unused Arrow memory to the OS. Spark reuses Python workers, so retained memory affects later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()
