"""Approximate inner-product search over randomly rotated one-bit codes (Gao and Long, SIGMOD 2024).

Each vector's residual from the centroid is randomly rotated and quantized to one sign bit per dimension. With
three scalars per vector, the signs give an unbiased estimate of any inner product and a bound on its error.
A vector is scored exactly only if its upper bound reaches the query's current k-th best score.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, exists, posexplode, size

from rowlore.functions.batches import build_binary_array, scatter_to_array
from rowlore.llm.arrays import flatten_bytes
from rowlore.llm.frames import prepare_session, with_struct_fields
from rowlore.llm.tiles import Tile, as_matrix, search_tiles, filter_valid_vectors
from rowlore.sources.files import materialized

_CODE_TYPE = pa.struct(
    {
        "bits": pa.binary(),
        "scale": pa.float64(),
        "shift": pa.float64(),
        "error": pa.float64(),
    }
)
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class BitIndex:
    """An index of valid vectors and their one-bit codes.

    Attributes:
        codes: ``id``, ``vector``, the packed signs ``bits``, and the scalars that turn a product with the
            signs into an estimate (``scale``, ``shift``) and its standard ``error``.
        centres: the centroids, keyed by vector dimension.
        seed: the seed of the random rotation.
    """

    codes: DataFrame
    centres: dict[int, np.ndarray]
    seed: int


def build_index(
    df: DataFrame, *, key: str = "vec_id", vector: str = "embedding", seed: int = 0
) -> BitIndex:
    """Build a one-bit index, skipping zero vectors and those rejected by ``tiles.filter_valid_vectors``."""
    prepare_session(df.sparkSession)
    vectors = materialized(_filter_nonzero_vectors(df, key, vector))
    centroids = _compute_centroids(vectors)

    @arrow_udf("bits binary, scale double, shift double, error double")
    def quantize_vectors(column: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(column).to_numpy()
        groups = (
            (np.flatnonzero(lengths == length), centroids[length])
            for length in np.unique(lengths)
        )
        codes = (
            (indices, encode(as_matrix(column.take(indices)), centroid, seed))
            for indices, centroid in groups
        )
        return scatter_to_array(codes, len(column), _CODE_TYPE)

    return BitIndex(
        with_struct_fields(vectors, quantize_vectors("vector")), centroids, seed
    )


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int = 20,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    confidence: float = 2.5,
    skip_own: bool = True,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Scores are exact double-precision inner products, with ties broken by the smaller id. A query is compared
    only with vectors of the same dimension, and returns all of them if there are fewer than ``k``. Zero or
    invalid query vectors return no rows.

    Args:
        confidence: the width of the error bound in standard errors. At 2.5, a true neighbour is missed with
            a probability of about 0.6% at most, regardless of the data.
        skip_own: whether to exclude the vector with the same id as the query.
    """
    centroids, seed = index.centres, index.seed

    def build_tile(query_table: pa.Table, candidates: pa.Table) -> Tile:
        matrix = as_matrix(query_table["vector"]).astype(np.float64)
        return build_quantized_tile(
            matrix, candidates, centroids[matrix.shape[1]], seed, confidence
        )

    valid_queries = materialized(_filter_nonzero_vectors(queries, key, vector))
    return search_tiles(
        valid_queries,
        index.codes,
        build_tile,
        k=k,
        score_type="double",
        skip_own=skip_own,
    )


def encode(vectors: np.ndarray, centroid: np.ndarray, seed: int) -> pa.StructArray:
    """Quantize each vector to packed sign bits and correction scalars."""
    length = len(centroid)
    residuals = vectors - centroid
    rotated = residuals @ _random_rotation_matrix(length, seed)
    squared_norms = np.square(rotated).sum(axis=1)
    l1_norms = np.abs(rotated).sum(axis=1)
    scale = squared_norms / np.where(l1_norms > 0, l1_norms, 1)
    # The scaled signs equal the residual plus orthogonal quantization noise in a uniformly random direction.
    noise_norms = np.sqrt(np.maximum(length * scale**2 - squared_norms, 0))
    error = noise_norms / np.sqrt(max(length - 1, 1)) + _ROUNDING_MARGIN * np.sqrt(
        squared_norms
    )
    bits = np.packbits(rotated > 0, axis=1)
    packed = build_binary_array(
        bits.ravel(), bits.shape[1] * np.arange(1, len(bits) + 1)
    )
    return pa.StructArray.from_arrays(
        [packed, scale, residuals @ centroid, error], _CODE_TYPE.names
    )


def build_quantized_tile(
    queries: np.ndarray,
    candidates: pa.Table,
    centroid: np.ndarray,
    seed: int,
    confidence: float,
) -> Tile:
    """Build a tile that prefilters candidates using only their quantized codes."""
    length = len(centroid)
    bits = flatten_bytes(candidates["bits"].combine_chunks())[0].reshape(
        len(candidates), -1
    )
    scalars = np.column_stack(
        [candidates["shift"].to_numpy(), confidence * candidates["error"].to_numpy()]
    )
    scale = candidates["scale"].to_numpy()[:, None]
    rotated = (queries - centroid) @ _random_rotation_matrix(length, seed)
    factors = np.column_stack(
        [rotated, np.ones(len(queries)), np.linalg.norm(rotated, axis=1)]
    )
    centroid_scores = queries @ centroid

    def prefilter_candidates(
        query_span: slice, span: slice, thresholds: np.ndarray
    ) -> np.ndarray:
        signs = np.where(
            np.unpackbits(bits[span], axis=1, count=length), scale[span], -scale[span]
        )
        upper_bounds = factors[query_span] @ np.hstack([signs, scalars[span]]).T
        return upper_bounds >= (thresholds - centroid_scores[query_span])[:, None]

    return Tile(
        queries,
        as_matrix(candidates["vector"]).astype(np.float64),
        prefilter_candidates,
    )


def _filter_nonzero_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return filter_valid_vectors(
        df.filter(exists(vector, lambda value: value != 0)), key, vector
    )


def _compute_centroids(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Compute a centroid per vector length, rounded to single precision to mask summation-order differences."""
    values = vectors.select(
        size("vector").alias("length"), posexplode("vector").alias("place", "value")
    )
    means = (
        values.groupBy("length", "place")
        .agg(avg("value").cast("float").alias("mean"))
        .toArrow()
    )
    means = means.sort_by("place")
    lengths, values = means["length"].to_numpy(), means["mean"].to_numpy().astype(
        np.float64
    )
    return {int(length): values[lengths == length] for length in np.unique(lengths)}


@lru_cache(maxsize=4)
def _random_rotation_matrix(length: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((length, length)))
    return q * np.sign(np.diag(r))
