"""Array and packed binary representations of vectors.

The public API uses ``embedding``, an ``array<float>``. Internally, vectors are transferred and stored
as ``vector``, a binary value: one header byte giving the element width, then the elements. These are
little-endian float32, or int8 where that is lossless, as with counts and quantized models.
Parquet, shuffles and Arrow then handle one value per record instead of hundreds.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from rowlore.functions.batches import (
    build_binary_array,
    get_binary_buffers,
    scatter_to_array,
)
from rowlore.session import ship_package

PACKED_TYPE = "struct<vector: binary, norm: double>"

_NUMBER_TYPES = {1: np.dtype("i1"), 4: np.dtype("<f4")}


def all_finite(column: str = "embedding") -> Column:
    """Check that the array is non-empty and has no null, NaN or infinite elements.

    Unlike ``forall``, ``array_max`` and ``array_contains`` support codegen. NaN sorts above infinity, and
    ``array_contains`` returns null for an absent value if the array has a null. ``exists`` short-circuits on the
    first element; it also keeps both scans out of whole-stage codegen, where they were measured to take twice as long.
    """
    within_bounds = f"array_max({column}) < float('inf') AND NOT array_contains({column}, float('-inf'))"
    return expr(f"(exists({column}, value -> true) AND {within_bounds}) IS TRUE")


def all_zero(column: str = "embedding") -> Column:
    return expr(f"array_size({column}) > 0 AND forall({column}, value -> value = 0)")


def pack(df: DataFrame) -> DataFrame:
    """Replace ``embedding`` with ``vector`` and its Euclidean ``norm``. No-op if already packed."""
    if "embedding" not in df.columns:
        return df
    ship_package(df.sparkSession)
    df = df.withColumn("_packed", arrow_udf(_pack_batch, PACKED_TYPE)("embedding"))
    return df.select("*", "_packed.*").drop("embedding", "_packed")


def unpack(df: DataFrame) -> DataFrame:
    """Replace ``vector`` with ``embedding``. Spark prunes the UDF if that column is unused."""
    ship_package(df.sparkSession)
    return df.withColumn(
        "embedding", arrow_udf(_unpack_batch, "array<float>")("vector")
    ).drop("vector")


def _pack_batch(embeddings: pa.Array) -> pa.Array:
    return build_packed_array(iter_matrices(embeddings), len(embeddings))


def _unpack_batch(vectors: pa.Array) -> pa.Array:
    parts = (
        (
            indices,
            pa.FixedSizeListArray.from_arrays(
                matrix.astype(np.float32).ravel(), matrix.shape[1]
            ),
        )
        for indices, matrix in iter_matrices(vectors)
    )
    return scatter_to_array(parts, len(vectors), pa.list_(pa.float32()))


def iter_matrices(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group non-null packed or unpacked vectors by dimension and dtype, yielding ``(row indices, matrix)`` pairs."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    indices = np.flatnonzero(vectors.is_valid())
    if pa.types.is_list(vectors.type):
        data = (
            vectors.values.to_numpy(zero_copy_only=False)
            .astype("<f4", copy=False)
            .view(np.uint8)
        )
        offsets = 4 * vectors.offsets.to_numpy().astype(np.int64)
        starts = offsets[indices]
        widths = np.full(len(indices), 4)
    else:
        data, offsets = get_binary_buffers(vectors)
        starts = offsets[indices] + 1
        widths = data[offsets[indices]]
    sizes = offsets[indices + 1] - starts
    for size, width in set(zip(sizes.tolist(), widths.tolist())):
        group_mask = (sizes == size) & (widths == width)
        yield indices[group_mask], sliding_window_view(data, size)[
            starts[group_mask]
        ].view(_NUMBER_TYPES[width])


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack packed or unpacked vectors of equal dimension into a matrix. Nulls become all-zero rows."""
    parts = list(iter_matrices(vectors))
    if len(parts) == 1 and not vectors.null_count:
        return parts[0][1]
    dims = sorted({part.shape[1] for _, part in parts})
    if len(dims) > 1:
        raise ValueError(f"Vectors of {dims} values can't be compared.")
    matrix = np.zeros((len(vectors), dims[0] if dims else 0), np.float32)
    for indices, part in parts:
        matrix[indices] = part
    return matrix


def build_packed_array(
    parts: Iterable[tuple[np.ndarray, np.ndarray]], num_rows: int
) -> pa.Array:
    """Build a ``(vector, norm)`` column from row indices and float32 or integer matrices. Other rows hold nulls."""
    vectors, norms = [], []
    for indices, matrix in parts:
        for mask, values in _split_by_storage_dtype(matrix):
            vectors.append((indices[mask], _to_binary_array(values)))
            norms.append((indices[mask], pa.array(_l2_norms(values))))
    columns = [
        scatter_to_array(vectors, num_rows, pa.binary()),
        scatter_to_array(norms, num_rows, pa.float64()),
    ]
    return pa.StructArray.from_arrays(columns, ["vector", "norm"])


def _split_by_storage_dtype(matrix: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(mask, rows)`` pairs for rows that cast losslessly to int8 and for the rest as float32."""
    with np.errstate(invalid="ignore"):
        int8_matrix = matrix.astype(np.int8)
    # Compare bit patterns rather than values to preserve signed zeros.
    bits_dtype = f"i{matrix.itemsize}"
    lossless = (
        int8_matrix.astype(matrix.dtype).view(bits_dtype) == matrix.view(bits_dtype)
    ).all(axis=1)
    return [
        (lossless, int8_matrix[lossless]),
        (~lossless, matrix[~lossless].astype(np.float32, copy=False)),
    ]


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    values = matrix.astype(select_product_dtype(matrix, matrix))
    return np.sqrt(np.vecdot(values, values), dtype=np.float64)


def select_product_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Choose the dtype for dot products between two sets of vectors.

    float32 is twice as fast, and is exact for int8 inputs as long as no sum can exceed 2^24.
    """
    both_int8 = left.dtype == right.dtype == np.int8
    return np.float32 if both_int8 and left.shape[1] * 128**2 <= 2**24 else np.float64


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    rows = np.hstack(
        [np.full((len(matrix), 1), matrix.itemsize, np.uint8), matrix.view(np.uint8)]
    )
    return build_binary_array(rows.ravel(), np.arange(1, len(rows) + 1) * rows.shape[1])
