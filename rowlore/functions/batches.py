"""Utilities for splitting Arrow batches for NumPy processing and reassembling the results."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import TypeVar

import numpy as np
import pyarrow as pa

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch, pa.Table)


def chunks(rows: Rows, size: int) -> Iterator[Rows]:
    """Yield consecutive slices of at most ``size`` rows."""
    return (rows.slice(start, size) for start in range(0, len(rows), size))


def group_row_indices(
    batch: pa.RecordBatch | pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct key in a batch with its row indices."""
    indices = np.arange(len(batch))
    if not keys:
        yield (), indices
        return
    indexed = pa.table({key: batch[key] for key in keys} | {"place": indices})
    grouped = indexed.group_by(list(keys), use_threads=False).aggregate(
        [("place", "list")]
    )
    for key, group_indices in zip(
        zip(*(grouped[key].to_pylist() for key in keys)), grouped["place_list"]
    ):
        yield key, group_indices.values.to_numpy()


def groups(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield each distinct key in a batch with its rows."""
    for key, indices in group_row_indices(batch, keys):
        yield key, batch if len(indices) == len(batch) else batch.take(indices)


def runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield one iterator of slices per key from batches sorted by ``keys``. Groups need not fit in memory."""
    keyed_slices = (
        (key, batch.slice(indices.min(), len(indices)))
        for batch in batches
        for key, indices in sorted(
            group_row_indices(batch, keys), key=lambda group: group[1].min()
        )
    )
    for _, run in groupby(keyed_slices, key=lambda item: item[0]):
        yield (rows for _, rows in run)


def scatter_to_array(
    parts: Iterable[tuple[np.ndarray, pa.Array]], num_rows: int, dtype: pa.DataType
) -> pa.Array:
    """Scatter ``(indices, values)`` pairs into an array of length ``num_rows``. Unassigned rows are null."""
    source_indices = np.full(num_rows, -1)
    values = [pa.array([], dtype)]
    offset = 0
    for indices, part in parts:
        source_indices[indices] = np.arange(offset, offset + len(part))
        values.append(part.cast(dtype))
        offset += len(part)
    return pa.concat_arrays(values).take(
        pa.array(source_indices, mask=source_indices < 0)
    )


def build_binary_array(data: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``data``, with one value per entry in ``end_offsets``."""
    offsets = np.concatenate([[0], end_offsets]).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(end_offsets),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def get_binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's data buffer (at least one byte) and its ``len(column) + 1`` offsets."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return np.frombuffer(data_buffer or b"\0", np.uint8), offsets


def try_cast_array(column: pa.Array, dtype: pa.DataType) -> tuple[pa.Array, np.ndarray]:
    """Cast a column to ``dtype`` and return it with a success mask. Values that fail to cast become null.

    Arrow casts succeed or fail for the whole array, so the few invalid values are located by bisection.
    """
    try:
        return column.cast(dtype), np.ones(len(column), bool)
    except pa.ArrowInvalid:
        if mid := len(column) // 2:
            parts, masks = zip(
                try_cast_array(column[:mid], dtype), try_cast_array(column[mid:], dtype)
            )
            return pa.concat_arrays(parts), np.concatenate(masks)
    except pa.ArrowNotImplementedError:
        pass
    return pa.nulls(len(column), dtype), column.is_null().to_numpy(zero_copy_only=False)
