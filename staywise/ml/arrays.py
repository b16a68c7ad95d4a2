"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 80_000


def column_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy()
    return values.reshape(len(column), len(values) // max(len(column), 1))


def matrix_to_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], target_rows: int = BLOCK_ROWS
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``target_rows`` rows so a task can pre-aggregate more rows at once."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer).combine_chunks()


def squared_distances(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances from each vector in ``sources`` (any shape) to each row of ``targets``."""
    distances = sources @ (-2.0 * targets.T)
    distances += np.square(sources).sum(axis=-1, keepdims=True)
    distances += np.square(targets).sum(axis=1)
    return np.maximum(distances, 0.0, out=distances)
