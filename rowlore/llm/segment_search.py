"""Exact top-k search, pruned by segment means and standard deviations (Hwang, Han and Ahn, CVPR 2012).

Split two vectors into the same segments. Their squared distance is at least the sum, over the segments, of
``length * ((mean - mean')^2 + (std - std')^2)``, and shorter segments give a tighter bound. Since
``2 * dot(q, x) = |q|^2 + |x|^2 - distance^2``, a lower bound on the distance gives an upper bound on the inner
product. Pairs are pruned from coarse to fine segments, and only the remaining candidates are scored exactly.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, transform, when
from pyspark.sql.types import IntegralType

from rowlore.llm.tiles import (
    Tile,
    as_matrix,
    paired_dot_products,
    search_tiles,
    filter_valid_vectors,
)
from rowlore.sources.files import materialized

# Bounds are relaxed by this fraction of |q| * |x|, which far exceeds any floating-point rounding error.
_ROUNDING_MARGIN = 1e-9
# Above this fraction of remaining candidates, one dense matrix product is faster than gathering individual pairs.
_DENSITY_THRESHOLD = 1 / 32


def quantize(vector: str | Column, steps: int = 64) -> Column:
    """Quantize each component x to the integer ``floor(steps * x)``. Null, NaN and infinite values become null."""
    return transform(
        vector,
        lambda value: when(
            F.abs(value) < float("inf"), floor(value.cast("double") * steps)
        ),
    )


def search(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    segment_lengths: Sequence[int] = (16, 4, 2),
    skip_own: bool = True,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    If both inputs hold integer vectors, the score is an exact long that saturates at +/-(2^63 - 1). Otherwise it
    is a double. Ties are broken by the smaller id. A query is compared only with vectors of the same dimension,
    and returns all of them if there are fewer than ``k``. Zero vectors are included; see
    ``tiles.filter_valid_vectors`` for the rows that are excluded.

    Args:
        segment_lengths: segment length at each pruning level, coarse to fine. Affects speed, never the result.
        skip_own: whether to exclude the vector with the same id as the query.
    """
    is_integral = all(
        isinstance(df.schema[vector].dataType.elementType, IntegralType)
        for df in (corpus, queries)
    )

    def build_tile(query_batch: pa.Table, corpus_batch: pa.Table) -> Tile:
        return build_segmented_tile(
            as_matrix(query_batch["vector"]),
            as_matrix(corpus_batch["vector"]),
            segment_lengths,
        )

    query_df, corpus_df = (
        materialized(filter_valid_vectors(df, key, vector)) for df in (queries, corpus)
    )
    return search_tiles(
        query_df,
        corpus_df,
        build_tile,
        k=k,
        score_type="bigint" if is_integral else "double",
        skip_own=skip_own,
    )


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute each segment's mean and standard deviation, scaled by the square root of its length.

    The last segment may be shorter. The transform preserves norms and never increases distances, so the inner
    product of two rows of statistics is an upper bound on that of the original vectors.
    """
    starts = np.arange(0, vectors.shape[1], segment_length)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    sum_squares = np.add.reduceat(
        np.square(vectors - np.repeat(means, sizes, axis=1)), starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares)])


def build_segmented_tile(
    queries: np.ndarray, vectors: np.ndarray, segment_lengths: Sequence[int]
) -> Tile:
    """Build a tile whose candidate filter never prunes a pair that meets its query's score threshold."""
    matrices = queries.astype(np.float64), vectors.astype(np.float64)
    levels = [
        [segment_statistics(matrix, length) for matrix in matrices]
        for length in segment_lengths
    ]
    query_norms, vector_norms = (np.linalg.norm(matrix, axis=1) for matrix in matrices)

    def filter_candidates(
        query_slice: slice, vector_slice: slice, thresholds: np.ndarray
    ) -> np.ndarray:
        thresholds = (
            thresholds
            - _ROUNDING_MARGIN
            * query_norms[query_slice]
            * vector_norms[vector_slice].max()
        )
        is_candidate = np.ones((len(thresholds), len(vector_norms[vector_slice])), bool)
        for query_stats, vector_stats in levels:
            if np.count_nonzero(is_candidate) > _DENSITY_THRESHOLD * is_candidate.size:
                is_candidate &= (
                    query_stats[query_slice] @ vector_stats[vector_slice].T
                    >= thresholds[:, None]
                )
            else:
                query_idx, vector_idx = np.nonzero(is_candidate)
                bounds = paired_dot_products(
                    query_stats[query_slice],
                    query_idx,
                    vector_stats[vector_slice],
                    vector_idx,
                )
                is_candidate[query_idx, vector_idx] = bounds >= thresholds[query_idx]
        return is_candidate

    dtype = np.float64
    if queries.dtype.kind == vectors.dtype.kind == "i":
        dtype = _select_exact_dtype(
            max(query_norms.max(), 1) * max(vector_norms.max(), 1)
        )
    return Tile(queries.astype(dtype), vectors.astype(dtype), filter_candidates)


def _select_exact_dtype(max_sum: float) -> type:
    """Return the fastest dtype that represents all integers up to ``max_sum`` exactly."""
    return np.float32 if max_sum < 2**23 else np.int64 if max_sum < 2**62 else object
