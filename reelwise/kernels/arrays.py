"""Conversions between Arrow columns of equal-length lists and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty list column to a float64 matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize matrix rows to a binary column. Spark copies binary values in bulk, but lists element by element."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def unpack_rows(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a non-empty binary column produced by :func:`pack_rows` into a matrix."""
    column = column.combine_chunks().cast(pa.large_binary())
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:end], dtype).reshape(len(column), -1)
