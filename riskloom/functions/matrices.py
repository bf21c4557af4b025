"""Conversions between NumPy matrices and Arrow columns of equal-length numeric arrays.

A column holds either lists or packed rows. A packed row stores a one-byte code per value: the value itself for
small non-negative integers, a NaN sentinel, or an escape code that refers to the next double in the row's ``others``.
Spark copies these two binary fields in bulk, whereas it copies arrays element by element.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

PACKED_TYPE = "struct<codes:binary,others:binary>"
ESCAPE_CODE = 255
CODE_TO_VALUE = np.array([*range(254), np.nan, np.nan])

_NAN_CODE = 254
_TRANSPOSE_BLOCK_ROWS = 256


def _get_binary_buffer(column: pa.Array) -> np.ndarray:
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], lengths.cumsum() * data.itemsize])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def get_packed_parts(
    column: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the code matrix, followed by the row indices, column indices and values of the escaped entries."""
    codes, escaped = map(_get_binary_buffer, column.flatten())
    width = len(codes) // max(len(column), 1)
    rows, cols = np.divmod(np.flatnonzero(codes == ESCAPE_CODE), max(width, 1))
    return codes.reshape(len(column), width), rows, cols, escaped.view(float)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_struct(column.type):
        codes, rows, cols, escaped = get_packed_parts(column)
        transposed = CODE_TO_VALUE[np.ascontiguousarray(codes.T)]
        transposed[cols, rows] = escaped
        return transposed.T
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def iter_columns(column: pa.Array, col_indices: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield the selected columns of ``to_matrix``. For packed input, decode only those columns, one at a time."""
    if not len(column):
        yield from np.empty((len(col_indices), 0))
    elif not pa.types.is_struct(column.type):
        yield from to_matrix(column).T[col_indices]
    else:
        codes, rows, cols, escaped = get_packed_parts(column)
        sort_order = cols.astype(np.min_scalar_type(codes.shape[1])).argsort(
            kind="stable"
        )
        offsets = np.cumsum([0, *np.bincount(cols, minlength=codes.shape[1])])
        for col, col_codes in zip(col_indices, _transpose_columns(codes, col_indices)):
            values = CODE_TO_VALUE.take(col_codes)
            escaped_indices = sort_order[offsets[col] : offsets[col + 1]]
            values[rows[escaped_indices]] = escaped[escaped_indices]
            yield values


def _transpose_columns(codes: np.ndarray, col_indices: Sequence[int]) -> np.ndarray:
    starts, col_indices = range(0, len(codes), _TRANSPOSE_BLOCK_ROWS), np.array(
        col_indices, int
    )
    return np.concatenate(
        [
            codes[start : start + _TRANSPOSE_BLOCK_ROWS].T[col_indices]
            for start in starts
        ],
        axis=1,
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _codes(values: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        codes = values.astype(np.uint8)
    is_nan = np.isnan(values)
    is_escaped = (
        (codes != values) | (codes >= _NAN_CODE) | np.signbit(values)
    ) & ~is_nan
    return np.ascontiguousarray(
        codes * ~is_nan
        | is_nan * np.uint8(_NAN_CODE)
        | is_escaped * np.uint8(ESCAPE_CODE)
    )


def _packed(
    codes: np.ndarray, matrix: np.ndarray, col_order: np.ndarray
) -> pa.StructArray:
    """Build packed rows from ``codes``, which encode the columns of ``matrix`` listed in ``col_order``."""
    rows, cols = np.divmod(np.flatnonzero(codes == ESCAPE_CODE), max(len(col_order), 1))
    parts = (
        _to_binary_array(codes, np.full(len(matrix), len(col_order))),
        _to_binary_array(
            matrix[rows, col_order[cols]], np.bincount(rows, minlength=len(matrix))
        ),
    )
    return pa.StructArray.from_arrays(parts, ["codes", "others"])


def pack_matrix(matrix: np.ndarray) -> pa.StructArray:
    """Losslessly encode a matrix of doubles as packed rows."""
    return _packed(_codes(matrix), matrix, np.arange(matrix.shape[1]))


def assemble_packed(
    columns: Iterable[pa.Array], col_order: np.ndarray, fill_values: np.ndarray
) -> pa.StructArray:
    """Concatenate ``columns`` horizontally and pack the matrix columns listed in ``col_order``.

    NaNs in the leading columns are replaced with ``fill_values`` before reordering.
    Unescaped values are copied as one-byte codes, without decoding.
    """
    parts = [
        get_packed_parts(
            arr if pa.types.is_struct(arr.type) else pack_matrix(to_matrix(arr))
        )
        for arr in columns
    ]
    codes = np.concatenate([part[0] for part in parts], axis=1)
    fill_values = np.concatenate(
        [fill_values, np.full(codes.shape[1] - len(fill_values), np.nan)]
    )
    codes ^= (codes == _NAN_CODE) * (_codes(fill_values) ^ np.uint8(_NAN_CODE))
    escaped_matrix = np.tile(fill_values, (len(codes), 1))
    col_offset = 0
    for part_codes, rows, cols, escaped in parts:
        escaped_matrix[rows, col_offset + cols] = escaped
        col_offset += part_codes.shape[1]
    return _packed(codes.take(col_order, axis=1), escaped_matrix, col_order)


def small_slices(column: pa.Array) -> list[pa.Array]:
    """Split the column into slices whose matrices fit in the CPU cache."""
    return [
        column.slice(start, _TRANSPOSE_BLOCK_ROWS)
        for start in range(0, max(len(column), 1), _TRANSPOSE_BLOCK_ROWS)
    ]
